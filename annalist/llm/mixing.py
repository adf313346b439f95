"""Mixing sources to target weights by repeating and sampling whole documents.

Words are counted per source, and the weights give each source a target. The
ratio of the two is the source's repetition rate: every document is emitted
floor(rate) times, plus once more with the probability of the fraction, drawn
from a hash of its id. A run is therefore repeatable, and no order or state is
shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalist.llm.common import WORD, materialised, read_table, small_side, whole_text

#: No document is emitted more often than this.
MOST_REPEATS = 3
#: Weights of the sources in code point order, repeating; a NULL source comes last.
WEIGHTS = (1, 2, 3)
#: Seeds tried per source; the one whose draw lands nearest to the target is used, if that is near.
SEEDS = 32
#: Share of the target by which a draw may miss it and still be near.
NEAR = 0.1


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def _unit(seed: Column | int) -> Column:
    """A number in [0, 1) from doc_id and the seed."""
    bits = F.xxhash64(F.col("doc_id"), F.lit(seed) if isinstance(seed, int) else seed)
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, target and rate from (source, source_size), one row per source.

    The targets share out the sum of all sizes by weight. A target stops at ``most``
    times its source's size, and what is left over goes to the other sources by
    weight until none is above. That ends at ``least(most * size, level * weight)``
    for one common level. Taking sources in the order in which they fill up, the
    level is the first at which what remains, spread over the remaining weights,
    fills no further source. The windows run over one narrow row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    full = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    onward = full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        weighed.withColumn("cap", most * F.col("source_size").cast("double"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("own_level", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("first", F.when(F.col("own_level") <= F.col("fills_at"), F.struct("fills_at", (-F.col("own_level")).alias("less"))))
        .withColumn("level", -F.min("first").over(everything)["less"])
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size")))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate")
    )


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source its size, target, whole repeats, fraction and seed, from (doc_id, source, size)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialised(
        source_targets(totals, weights, most)
        .withColumn("repeats", F.floor("rate"))
        .withColumn("fraction", F.col("rate") - F.col("repeats"))
    )
    # With few or very uneven documents one draw can land far from its expectation,
    # so the same draw is evaluated under several seeds in one pass. If none lands near, as
    # for a source of one document, the first draw stands: choosing would only round the
    # fraction, and some documents would never be taken.
    drawn = [F.sum(F.when(_unit(k) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"draw{k}") for k in range(SEEDS)]
    side = small_side(targets.select(F.col("source").alias("of"), "fraction"))
    draws = sizes.join(side, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(*drawn)
    missed = [
        F.struct(F.abs(F.col(f"draw{k}") - F.col("fraction") * F.col("source_size")).alias("by"), F.lit(k).alias("seed"))
        for k in range(SEEDS)
    ]
    best = F.array_min(F.array(*missed))
    return materialised(
        targets.join(draws, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("seed", F.when(best["by"] <= NEAR * F.col("target"), best["seed"]).otherwise(0))
        .select("of", "source_size", "target", "repeats", "fraction", "seed")
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` beside its source's plan, with the number of ``copies`` that the mix takes of each row."""
    extra = (_unit(F.col("plan.seed")) < F.col("plan.fraction")).cast("int")
    side = small_side(plan).select(F.struct("*").alias("plan"))
    return docs.join(side, F.col("source").eqNullSafe(F.col("plan.of"))).withColumn("copies", F.col("plan.repeats") + extra)


def document_sizes(docs: DataFrame) -> DataFrame:
    return materialised(docs.select("doc_id", "source", word_count().alias("size")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's rate says.

    A NULL source is a source of its own. Rows that repeat a doc_id are drawn alike.
    A source without a word has no target, and its documents are not taken. No rows
    give no rows.
    """
    plan = mixing_plan(document_sizes(docs), weights, most)
    whole = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    taken = with_copies(whole, plan).filter("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its source's size and target, and the words that the mix takes of it."""
    sizes = document_sizes(read_table(spark, source_dir, "documents"))
    return with_copies(sizes, mixing_plan(sizes)).select(
        "doc_id",
        "size",
        F.col("plan.source_size").alias("source_size"),
        F.col("plan.target").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )

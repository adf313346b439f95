"""The dimension with both times: when a version held, and when it was known.

A dimension built today differs from the one built last year, as facts arrive late or
are restated. Here each version carries the period in which a build would have
contained it, so any past report can be repeated.

Few receipts matter: those that give a customer-year another band, or its first or
no fact. Only at these instants are a customer's versions formed, and straight from
its facts, two at most for each. The rows therefore grow with the changes times the
years a customer has facts for, never with the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.bands import band_of
from annalist.functions.columns import differs
from annalist.spec import CUSTOMERS, MEASURE, EntitySpec

START, END = "start_fiscal_year", "end_fiscal_year"


def band_changes(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Receipts after which a key's period has another band than before, or a fact where it had none, or none any more.

    The latest receipt counts; if differing rows tie for it, the period has no fact.
    """
    values = F.struct(*[F.col(c) for c in facts.columns if c not in (spec.key, spec.period, spec.received)])
    receipts = (
        facts.where(F.col(spec.key).isNotNull() & (F.col(spec.period) <= spec.last_period))
        .groupBy(spec.key, spec.period, spec.received)
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
        .withColumn("_present", F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(
            spec.key,
            F.col(spec.period).alias("_year"),
            F.col(spec.received).alias("_at"),
            "_present",
            F.when(F.col("_present"), band_of(F.col("_hi")[spec.band_measure], spec.bands)).alias("_band"),
        )
    )
    # Everything below is per key, or finer, and reuses this partitioning.
    history = Window.partitionBy(spec.key, "_year").orderBy("_at")
    before = receipts.repartition(spec.key).select(
        "*", F.lag("_present", 1, False).over(history).alias("_was"), F.lag("_band").over(history).alias("_old")
    )
    changed = differs([(F.col("_present"), F.col("_was")), (F.col("_band"), F.col("_old"))])
    return before.where(changed).drop("_was", "_old")


def known_versions(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Dimension versions as of the spec's last period, with ``known_from`` and ``known_to`` (NULL while still known).

    At any instant, the rows known then are the dimension built from the facts received
    until then. A version that leaves and returns has a row per stay.
    """
    per_key, per_year = Window.partitionBy(spec.key), Window.partitionBy(spec.key, "_year").orderBy("_n")
    changes = band_changes(facts, spec).withColumn("_n", F.dense_rank().over(per_key.orderBy("_at")))
    instants = changes.select(spec.key, "_n", "_at").distinct()
    until = F.coalesce(F.lead("_n").over(per_year) - 1, F.max("_n").over(per_key))
    known = changes.select("*", until.alias("_until")).where("_present")
    known = known.select(spec.key, "_year", "_band", F.explode(F.sequence("_n", "_until")).alias("_n"))

    # A fact gives one active year, and inactive ones up to the next fact. Facts before the range only start the history.
    build = Window.partitionBy(spec.key, "_n")
    last = F.coalesce(F.lead("_year").over(build.orderBy("_year")) - 1, F.lit(spec.last_period))
    year, first = F.col("_year"), F.lit(spec.first_period)

    def stretch(band, active, start, end):
        fields = zip((spec.band, spec.active, START, END), (band, active, start.cast("int"), end.cast("int")))
        return F.when(start <= end, F.struct(*[value.alias(name) for name, value in fields]))

    no_history = band_of(F.lit(None).cast(MEASURE), spec.bands)
    stretches = F.when(
        year < first, F.array(stretch(no_history, F.lit(None).cast("boolean"), first, F.col("_last")))
    ).otherwise(
        F.array(stretch(F.col("_band"), F.lit(True), year, year), stretch(F.col("_band"), F.lit(False), year + 1, F.col("_last")))
    )
    rows = known.withColumn("_last", last).select(spec.key, "_n", F.inline(F.array_compact(stretches)))
    in_order = build.orderBy(START)
    tracked = (spec.band, spec.active)
    changed = differs([(F.col(c), F.lag(c).over(in_order)) for c in tracked])
    runs = rows.withColumn("_new", changed.cast("int")).withColumn("_run", F.sum("_new").over(in_order))
    versions = runs.groupBy(spec.key, "_n", "_run", *tracked).agg(F.min(START).alias(START), F.max(END).alias(END))

    version = [spec.key, *tracked, START, END]
    stay = F.col("_n") - F.row_number().over(Window.partitionBy(*version).orderBy("_n"))
    stays = versions.withColumn("_stay", stay).groupBy(*version, "_stay").agg(F.min("_n").alias("_n"), (F.max("_n") + 1).alias("_gone"))
    left = instants.select(spec.key, F.col("_n").alias("_gone"), F.col("_at").alias("known_to"))
    found = stays.join(instants, [spec.key, "_n"]).join(left, [spec.key, "_gone"], "left")
    return found.select(*version, F.col("_at").alias("known_from"), "known_to")

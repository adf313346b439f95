"""Exact duplicates of whole texts, with frequent texts settled before any shuffle.

A frequent-items sketch (Misra-Gries counters, merged over all tasks) names the
few digests that many rows share. One aggregation with a map-side partial phase
finds the exact size and winner of each of these groups; the result, at most
``HEAVY_GROUPS`` rows, is broadcast, so rows of a huge group never travel.
All other rows are grouped by an ordinary shuffle on their digest, where no group
is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalist.llm.common import BLANKS, materialised, read_table, rows_kept, text_key, whole_text

#: Most groups that are treated as frequent, and the counters that the sketch holds.
HEAVY_GROUPS = 1_000
COUNTERS = 10_000


def text_identities(docs: DataFrame) -> DataFrame:
    """Per row: row_id, doc_id, text_key, code points, and the SHA-256 of its text without blanks."""
    text = whole_text()
    return docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id"),
        text_key().alias("text_key"),
        F.length(text).alias("size"),
        F.sha2(F.translate(text, BLANKS, "").cast("binary"), 256).alias("digest"),
    )


def _preference() -> list:
    return [F.col("size").desc(), F.col("doc_id").asc_nulls_last(), F.col("row_id").asc()]


def heavy_winners(rows: DataFrame) -> DataFrame:
    """digest, keep_row, keep_id and group_size (exact) of the groups that the sketch names."""
    heavy = rows.select(
        F.explode(F.expr(f"approx_top_k(digest, {HEAVY_GROUPS}, {COUNTERS})")).alias("top")
    ).select(F.col("top.item").alias("digest"), F.col("top.count").alias("estimate"))
    heavy = heavy.filter("estimate > 1").select("digest")
    rank = F.struct((-F.col("size")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    return (
        rows.join(F.broadcast(heavy), "digest")
        .groupBy("digest")
        .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("best.row_id").alias("keep_row"), F.col("best.doc_id").alias("keep_id"), "group_size")
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``, the row that stays for its text.

    Texts are equal when they are identical without their blanks. The longest
    original text stays, then the smallest doc_id (NULL last), then the earlier of
    repeated rows, so each group keeps exactly one row. NULL counts as an empty
    text, and all empty or blank texts form one group. No rows give no rows.

    Returns doc_id, text_key, keep_id, group_size, kept, text_sha256.
    """
    rows = materialised(text_identities(docs))
    winners = materialised(heavy_winners(rows))
    frequent = rows.join(F.broadcast(winners), "digest").withColumn("kept", F.col("row_id") == F.col("keep_row"))
    group = Window.partitionBy("digest")
    best = group.orderBy(*_preference())
    rest = (
        rows.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("keep_id", F.first("doc_id").over(best))
        .withColumn("kept", F.row_number().over(best) == 1)
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    columns = ["doc_id", "text_key", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    return frequent.select(*columns).unionByName(rest.select(*columns))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_groups`` keeps, with all their columns."""
    return rows_kept(docs, duplicate_groups(docs))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the group's size and its digest."""
    groups = duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

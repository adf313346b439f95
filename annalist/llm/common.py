"""Shared pieces of the text operators: reading, materialising, size-checked broadcasts, batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.session import checkpoint_root
from annalist.sources.tables import table_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
#: Most rows of a table that is broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table as it is, without a declared schema."""
    return spark.read.parquet(table_path(source_dir, name))


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def materialised(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back.

    For narrow tables that several later steps read: they are computed once, stay
    the same rows for each of those steps, and survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialised`, but as a new Parquet table: for wide rows of which later steps read single columns."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``most`` rows, unmarked otherwise.

    Give it a materialised table: its rows are counted here and read again by the join.
    """
    return F.broadcast(df) if df.count() <= most else df


def text_key() -> Column:
    """A hash of the whole text that, beside the doc_id, tells rows apart."""
    return F.xxhash64(whole_text())


def rows_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, with all their columns.

    ``verdicts`` has doc_id, text_key and kept for every row of ``docs``. Of rows that
    repeat both a doc_id and its text, one stays where any is kept. The texts are
    shuffled once and not sorted; the other side is narrow.
    """
    verdicts = materialised(verdicts.select("doc_id", "text_key", "kept"))
    kept = verdicts.filter("kept").select("doc_id", "text_key")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key().alias("key"))

    def among(side: DataFrame) -> Column:
        return F.col("id").eqNullSafe(side["doc_id"]) & (F.col("key") == side["text_key"])

    chosen = rows.join(kept.hint("shuffle_hash"), among(kept), "left_semi")
    again = verdicts.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = materialised(again.select("doc_id", "text_key"))
    if again.isEmpty():
        return chosen.select("doc.*")
    once = chosen.join(again, among(again), "left_anti").select("doc")
    first = chosen.join(again, among(again), "left_semi").groupBy("id", "key").agg(F.first("doc").alias("doc"))
    return once.unionByName(first.select("doc")).select("doc.*")


def text_chunks(texts: list[str], most_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of at most ``most_chars`` together (one longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)

"""Keyed merge into a bucketed Parquet table, the sink of the streaming jobs.

Parquet has no MERGE, and rewriting a table for every micro-batch costs more the
longer a stream runs. So a table is stored in a few parts: a micro-batch is written as
the newest part, together with the small parts just before it, and a reader takes each
key's rows from the newest part that has the key. Parts double in size, so over a
thousand micro-batches a row is written at most ten times.

A merge writes only a part that is not in use, so it never overwrites what it reads,
and a micro-batch replayed after a restart replaces its own part. Within a part the
rows are partitioned by a hash bucket of the first key column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.plans.store import write_partitions

PART = "_part"
BUCKET = "_bucket"
#: The micro-batch that wrote the row's part, and the names of the table's key columns.
BATCH, KEYS = "_batch", "_keys"
LIVE = "_live"


def bucket_of(key: str, buckets: int):
    """Hash bucket of a key column; stable across runs and engines' versions of xxhash64."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All stored rows, also those of parts no longer in use (None before the first merge)."""
    extra = f"{LIVE} boolean, {BATCH} long, {KEYS} string, {PART} int, {BUCKET} int"
    try:
        # Reading with a schema checks that the folder exists without a job.
        return spark.read.schema(T.StructType([*schema.fields, *T.StructType.fromDDL(extra).fields])).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _planned_by(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The same rows in a plan of ``spark``; a stateful stream hands over its rows with adaptive execution off."""
    return spark.createDataFrame([], rows.schema).unionByName(rows)


def _in_use(written: dict[int, int]) -> dict[int, int]:
    """The parts, with their micro-batches, that no larger part has taken in since."""
    return {part: batch for part, batch in written.items() if all(written[p] < batch for p in written if p > part)}


def _rows_of(stored: DataFrame, parts: dict[int, int]) -> DataFrame:
    return stored.where(reduce(or_, [(F.col(PART) == p) & (F.col(BATCH) == b) for p, b in parts.items()]))


def _latest_per_key(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    latest = F.max(BATCH).over(Window.partitionBy(*key_columns))
    return rows.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest")


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows of a merge table (None before its first merge)."""
    stored = _stored(spark, path, schema)
    if stored is None:
        return None
    found = stored.groupBy(PART, KEYS).agg(F.max(BATCH)).collect()  # one row per part
    parts = _in_use({part: batch for part, _, batch in found})
    rows = _rows_of(stored, parts) if parts else stored
    if len(parts) > 1:
        rows = _latest_per_key(rows, found[0][KEYS].split(","))
    return rows.where(F.col(LIVE)).select(*schema.fieldNames())


def merge_keys(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: DataFrame,
    rows: DataFrame,
    key_columns: list[str],
    buckets: int,
    batch_id: int | None = None,
) -> None:
    """Replace every row of the keys in ``keys`` by their rows in ``rows``.

    ``keys`` holds the ``key_columns``; ``rows`` has the table's columns and
    holds rows only for listed keys. Buckets follow the first key column.
    ``batch_id`` grows from merge to merge, and merging the same one again replaces
    its first merge; without it, the merge counts as a new one.
    """
    fresh = rows.select(*schema.fieldNames(), F.lit(True).alias(LIVE))
    if keys is not rows:
        # One marker row per key hides its older rows even where it has no new ones.
        blank = [F.col(f.name) if f.name in key_columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        fresh = fresh.unionByName(keys.select(*key_columns).distinct().select(*blank, F.lit(False).alias(LIVE)))
    fresh = _planned_by(spark, fresh)
    stored = _stored(spark, path, schema)
    batches = [] if stored is None else stored.select(PART, BATCH).distinct().collect()
    if batch_id is None:
        batch_id = max((batch for _, batch in batches), default=-1) + 1
    written: dict[int, int] = {}
    for part, batch in batches:
        if batch < batch_id:
            written[part] = max(batch, written.get(part, batch))
    used = _in_use(written)
    target = next(p for p in range(len(used) + 1) if p not in used)
    merged = fresh.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if target:
        older = _rows_of(stored, {p: used[p] for p in range(target)})
        merged = _latest_per_key(merged.unionByName(older.select(*merged.columns)), key_columns)
    labels = {BATCH: F.lit(batch_id).cast("long"), KEYS: F.lit(",".join(key_columns)), PART: F.lit(target)}
    merged = merged.withColumns(labels | {BUCKET: bucket_of(key_columns[0], buckets)})
    write_partitions(merged.hint("rebalance", BUCKET), path, [PART, BUCKET], rebalance=False)

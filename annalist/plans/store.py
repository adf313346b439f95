"""Writing tables: conform to the declared schema, check, then replace partitions.

Loads follow one pattern. The result is checkpointed into the shared
checkpoint folder, so the checks and the write read the same computed rows
and an executor lost during the write does not recompute the whole lineage.
Keys and labels are checked on the checkpoint; nothing is written when a
check fails. Writes replace only the partitions present in the new data
(dynamic partition overwrite), so a rerun after a stop leaves the same table.

A load of a whole table also drops the partitions that it no longer has rows for.

A small ledger table next to each multi-step job records the steps already
written and a fingerprint of what they were computed from. A rerun resumes after
the last step if its inputs are the same, and starts anew if they changed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.functions.bands import invalid_label
from annalist.operators.quality import key_violations
from annalist.session import cut_lineage
from annalist.spec import Band


class LoadRefused(RuntimeError):
    """Raised when a load's checks find bad rows; nothing was written."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns bound by name, cast to the declared types and in declared order."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table in declared column order (partition columns come back last otherwise)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


@dataclass
class LoadReport:
    rows: int
    repeated_keys: int
    band_violations: int
    written: bool
    key_rows: DataFrame | None = None
    band_rows: DataFrame | None = None


def checked_write(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    key_columns: list[str],
    partition_by: list[str],
    band_column: str | None = None,
    bands: tuple[Band, ...] = (),
    refuse: bool = True,
    whole: bool = False,
) -> LoadReport:
    """Conform, checkpoint, check keys and labels, and write only if both checks pass.

    Returns the counts; with ``refuse`` a failed check raises
    :class:`LoadRefused` after counting. ``whole`` as in :func:`write_partitions`.
    """
    # Rebalancing by the partition columns before the checkpoint gives each
    # write task one partition value; adaptive execution splits a large value
    # into advisory-sized tasks, so files stay few and even in size.
    rows = cut_lineage(conform(df, schema).hint("rebalance", *partition_by))
    bad_keys = key_violations(rows, key_columns)
    bad_label = invalid_label(F.col(band_column), bands) if band_column else F.lit(False)
    bad_bands = rows.where(bad_label) if band_column else None
    # One pass over the checkpoint gives all three counts.
    per_key = rows.groupBy(*key_columns).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(bad_label, F.lit(1))).alias("_bad")
    )
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("repeated"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad"),
    ).first()
    total, repeated, band_count = int(counts["rows"]), int(counts["repeated"]), int(counts["bad"])
    ok = repeated == 0 and band_count == 0
    if ok:
        write_partitions(rows, path, partition_by, rebalance=False, whole=whole)
    elif refuse:
        raise LoadRefused(f"{path}: {repeated} repeated keys, {band_count} invalid labels; nothing written")
    return LoadReport(total, repeated, band_count, ok, bad_keys, bad_bands)


def write_partitions(
    df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True, whole: bool = False
) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are unless ``df`` is the ``whole`` table.

    With ``rebalance`` the rows are first grouped by the partition columns
    (split into advisory-sized tasks by adaptive execution), so each task
    writes one partition instead of a small file in every partition.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table (reports and quarantine outputs)."""
    df.write.mode("overwrite").parquet(path)


def fingerprint(*tables: DataFrame, settings: object = "") -> str:
    """A digest of the tables' rows, in any order, and of ``settings``; one scan without a shuffle per table."""
    found = [repr(settings)]
    for table in tables:
        # As JSON, since a hash of several columns skips NULLs and would not see a value change its column.
        row = F.xxhash64(F.to_json(F.struct("*")))
        totals = table.select(row.alias("row")).agg(
            F.count("row"), F.bit_xor("row"), F.sum(F.col("row").cast("decimal(20,0)"))
        )
        found.append(repr(tuple(totals.first())))
    return hashlib.sha256("|".join(found).encode()).hexdigest()


LEDGER_SCHEMA = T.StructType(
    [T.StructField("number", T.IntegerType()), T.StructField("step", T.IntegerType()), T.StructField("inputs", T.StringType())]
)


def _ledger(spark: SparkSession, ledger_path: str) -> list:
    """The ledger's rows, latest first (none on the first run).

    It holds one row per completed step, so it stays as small as the number of steps.
    """
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).collect()
    except AnalysisException as exc:  # a first run has no ledger yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(rows, key=lambda row: -row.number)


def ledger_steps(spark: SparkSession, ledger_path: str, inputs: str) -> list[int]:
    """Steps written from these inputs since the tables last held anything else."""
    return sorted(row.step for row in takewhile(lambda row: row.inputs == inputs, _ledger(spark, ledger_path)))


def record_step(spark: SparkSession, ledger_path: str, step: int, inputs: str) -> None:
    """Append one completed step and the fingerprint of its inputs to the ledger, after its partition is written."""
    number = len(_ledger(spark, ledger_path))
    spark.createDataFrame([(number, step, inputs)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)

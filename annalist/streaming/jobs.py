"""Structured Streaming jobs that keep the fact feed, the snapshots and the dimension current.

Each job reads a folder of arriving Parquet files as a stream, keeps its
state in Spark's checkpointed state store or in stored tables, and merges
each micro-batch into bucketed tables (:mod:`annalist.streaming.merge`).
Progress is checkpointed, and every sink step is a keyed replace, so a
micro-batch replayed after a restart neither loses nor repeats rows. A sink
that reads its micro-batch more than once checkpoints it first, so the stateful
part of the query runs once per batch.

The stateful parts are built-in streaming aggregations in update mode: the
latest receipt per customer-year, and the yearly roll-up of activities. Both
are mergeable, so a late fact or a late event simply updates its group, and
nothing is dropped for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.functions.columns import utc_year
from annalist.operators.changes import quarantine_of, snapshot_flags, states_of
from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import receipt_summary
from annalist.operators.rollup import AMOUNT_SCALE
from annalist.operators.scd2 import backfill
from annalist.plans.store import conform, cut_lineage, write_partitions
from annalist.spec import ACTIVITY_SCHEMA, CUSTOMERS, FACT_COLUMNS, FACT_SCHEMA, MEASURE, SCD_SCHEMA, SNAPSHOT_SCHEMA, EntitySpec
from annalist.streaming.merge import BUCKET, bucket_of, merge_keys, read_merged


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job reads, keeps its progress and stores its tables."""

    landing: str
    checkpoint: str
    store: str
    files_per_batch: int = 4
    buckets: int = 16
    # None processes what has arrived and stops (for scheduled runs); an
    # interval such as "1 minute" keeps the query running until it is stopped.
    interval: str | None = None


def _source(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", run.files_per_batch).parquet(run.landing)


def _drain(stream: DataFrame, run: StreamRun, sink, mode: str = "update") -> None:
    """Run the stream: by default everything that has arrived, micro-batch by micro-batch, then stop."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", run.checkpoint)
    if run.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=run.interval)
    writer.start().awaitTermination()


# ---------------------------------------------------------------- fact dedup

DEDUP_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("_tied", T.BooleanType())])


def latest_receipts(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per customer-year, the latest receipt and whether differing rows tie for it.

    Works on a stream or a batch: the receipt summary is a pair of mergeable
    aggregates (see :func:`annalist.operators.facts.receipt_summary`).
    """
    values = [c for c in facts.columns if c not in (spec.key, spec.period, spec.received)]
    summary = receipt_summary(facts.where(F.col(spec.key).isNotNull()), spec)
    return summary.select(
        spec.key,
        spec.period,
        *[F.col("_hi")[c].alias(c) for c in values],
        F.col("_hi")["r"].alias(spec.received),
        F.col("_tie").alias("_tied"),
    )


def _dedup_sink(spark: SparkSession, run: StreamRun, spec: EntitySpec):
    path = f"{run.store}/latest_facts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_keys(spark, path, DEDUP_SCHEMA, batch, batch, [spec.key, spec.period], run.buckets, batch_id)

    return sink, path


def clean_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean feed: one row per customer-year, ties removed."""
    rows = read_merged(spark, path, DEDUP_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return rows.where(~F.col("_tied")).select(*FACT_COLUMNS)


def stream_fact_dedup(spark: SparkSession, run: StreamRun, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keep a clean feed, one row per customer-year with the latest receipt, as facts arrive.

    A restatement replaces the stored row of its customer-year; identical
    copies change nothing; a tie for the latest receipt removes the row.
    """
    sink, path = _dedup_sink(spark, run, spec)
    _drain(latest_receipts(_source(spark, run, FACT_SCHEMA), spec), run, sink)
    return clean_feed(spark, path)


# ----------------------------------------------------------- activity rollup

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fiscal_period", T.IntegerType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(28, 2)),
        T.StructField("measure_2", MEASURE),
        T.StructField("measure_3", MEASURE),
        T.StructField("dimension_1", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("registration_round", T.StringType()),
        T.StructField("first_activity_id", T.LongType()),
    ]
)


def rolling_activity(events: DataFrame) -> DataFrame:
    """Yearly roll-up of an activity stream, replays removed.

    There is no watermark: the files of one arrival can come in any order, and a
    replay any time later, so no event is ever too late to count or to be a
    copy. The state therefore holds every activity id seen (and nothing else of
    the event). Keep it in the RocksDB state store, as ``local_session`` does:
    it lies on the executors' disks, and a micro-batch reads only its own ids.
    """
    unique = events.where(F.col("customer_id").isNotNull()).dropDuplicates(["activity_id"])
    amount = F.col("amount")
    return unique.groupBy("customer_id", utc_year(F.col("activity_ts")).alias("fiscal_period")).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(amount).cast("decimal(28,2)").alias("amount_sum"),
        F.max(amount).cast(MEASURE).alias("measure_2"),
        F.min(amount).cast(MEASURE).alias("measure_3"),
        F.max("segment").alias("dimension_1"),
        F.max("channel").alias("source_system"),
        F.max("country").alias("country_of_origin"),
        F.max("status").alias("registration_round"),
        F.min("activity_id").alias("first_activity_id"),
    )


def stored_rollup_facts(spark: SparkSession, path: str) -> DataFrame:
    """The stored roll-up as yearly facts in the fact-feed schema."""
    rows = read_merged(spark, path, ROLLUP_SCHEMA)
    w = Window.partitionBy("customer_id")
    return rows.select(
        "customer_id",
        "fiscal_period",
        F.col("total_count").cast("int").alias("total_count"),
        (F.col("amount_sum") * F.lit(AMOUNT_SCALE)).cast(MEASURE).alias("measure_1"),
        "measure_2",
        "measure_3",
        "dimension_1",
        "source_system",
        "country_of_origin",
        F.min("fiscal_period").over(w).cast("string").alias("registration_year"),
        "registration_round",
        F.col("first_activity_id").cast("string").alias("registration_number"),
    )


def stream_activity_rollup(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Keep yearly facts per customer current as activity events arrive."""
    path = f"{run.store}/activity_rollup"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch, ROLLUP_SCHEMA)
        merge_keys(spark, path, ROLLUP_SCHEMA, rows, rows, ["customer_id", "fiscal_period"], run.buckets, batch_id)

    _drain(rolling_activity(_source(spark, run, ACTIVITY_SCHEMA)), run, sink)
    return stored_rollup_facts(spark, path)


# ------------------------------------------------------------ snapshot load

def stream_snapshot_load(spark: SparkSession, run: StreamRun, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keep the cumulative snapshot table current as yearly facts arrive.

    Each micro-batch updates the clean feed, then rebuilds all snapshot rows
    of the customers it touched from their stored facts (a late fact can
    change every later year, the descriptive columns of all years, and the
    first year) and replaces those customers' rows in the snapshot table.
    """
    feed_path = f"{run.store}/latest_facts"
    snap_path = f"{run.store}/snapshots"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(batch.select(*[f.name for f in DEDUP_SCHEMA.fields]))
        merge_keys(spark, feed_path, DEDUP_SCHEMA, rows, rows, [spec.key, spec.period], run.buckets, batch_id)
        touched = rows.select(spec.key).distinct()
        facts = clean_feed(spark, feed_path).join(touched, spec.key, "left_semi")
        merge_keys(spark, snap_path, SNAPSHOT_SCHEMA, touched, build_snapshots(facts, spec), [spec.key], run.buckets, batch_id)

    _drain(latest_receipts(_source(spark, run, FACT_SCHEMA), spec), run, sink)
    return read_merged(spark, snap_path, SNAPSHOT_SCHEMA)


# -------------------------------------------------------------- SCD2 load

DIM_SCHEMA = T.StructType([*SCD_SCHEMA.fields, T.StructField("quarantine_reason", T.StringType())])


def stream_scd2_load(spark: SparkSession, run: StreamRun, as_of: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keep the Type 2 dimension as of ``as_of`` current as snapshot rows arrive in any order.

    Arrived rows are stored bucketed by customer (each micro-batch under its
    own id, so a replay overwrites itself). Each micro-batch then rebuilds
    the runs of the customers it touched from all their arrived rows, so a
    row for an earlier year can split or merge runs, and a customer can
    become quarantined after earlier output. Quarantined customers are kept
    as report rows with their reason and no dimension rows.
    """
    arrived_path = f"{run.store}/arrived_snapshots"
    dim_path = f"{run.store}/dimension"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(conform(batch, SNAPSHOT_SCHEMA))
        write_partitions(
            rows.withColumn(BUCKET, bucket_of(spec.key, run.buckets)).withColumn("_batch", F.lit(batch_id)),
            arrived_path,
            [BUCKET, "_batch"],
        )
        touched = rows.select(spec.key).distinct()
        hit = F.broadcast(touched.withColumn(BUCKET, bucket_of(spec.key, run.buckets)).select(BUCKET).distinct())
        arrived = (
            spark.read.parquet(arrived_path)
            .join(hit, BUCKET, "left_semi")
            .join(touched, spec.key, "left_semi")
            .select(*SNAPSHOT_SCHEMA.fieldNames())
        )
        flags = cut_lineage(snapshot_flags(arrived, spec, upto=as_of))
        states, quarantine = states_of(flags, spec), quarantine_of(flags, spec)
        dims = backfill(states, as_of, spec).withColumn("quarantine_reason", F.lit(None).cast("string"))
        reports = quarantine.groupBy(spec.key).agg(F.concat_ws(",", F.array_sort(F.collect_set("reason"))).alias("quarantine_reason"))
        report_rows = reports.select(
            spec.key,
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCD_SCHEMA.fields if f.name != spec.key],
            "quarantine_reason",
        )
        merge_keys(spark, dim_path, DIM_SCHEMA, touched, dims.unionByName(report_rows), [spec.key], run.buckets, batch_id)

    _drain(_source(spark, run, SNAPSHOT_SCHEMA), run, sink, mode="append")
    dim = read_merged(spark, dim_path, DIM_SCHEMA)
    return dim.where(F.col("quarantine_reason").isNull()).select(*SCD_SCHEMA.fieldNames())


def stream_quarantine(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Customers the streaming dimension currently leaves out, with their reasons."""
    dim = read_merged(spark, f"{run.store}/dimension", DIM_SCHEMA)
    return dim.where(F.col("quarantine_reason").isNotNull()).select("customer_id", "quarantine_reason")

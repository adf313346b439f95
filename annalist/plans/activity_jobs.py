"""Jobs over the raw activity feed and the order tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.functions.columns import utc_year
from annalist.operators import cumulative as cum
from annalist.operators.changes import built_states
from annalist.operators.quality import id_and_replay_issues
from annalist.operators.arrivals import active_base, arrival_triangle, in_transit
from annalist.operators.rollup import facts_from_activity, facts_from_orders
from annalist.operators.scd2 import backfill, increment, newest_point_in_time, point_in_time
from annalist.plans.common import customer_spec, table_location
from annalist.plans.fact_jobs import SNAPSHOT_KEY
from annalist.plans.store import checked_write, conform, cut_lineage, read_table, write_partitions, write_table
from annalist.sources import read_activity, read_scd
from annalist.spec import FACT_SCHEMA, SCD_SCHEMA, SNAPSHOT_SCHEMA

SCD_VINTAGE_KEY = ["customer_id", "start_fiscal_year", "current_fiscal_year"]
FACT_COLUMNS_NO_RECEIPT = [f.name for f in FACT_SCHEMA.fields if f.name != "received_at"]


def _conform_facts(df: DataFrame) -> DataFrame:
    return conform(df.withColumn("received_at", F.lit(None).cast("timestamp")), FACT_SCHEMA).drop("received_at")


def fiscal_facts_from_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly facts per customer rolled up from the activity feed, stored partitioned by year."""
    target = table_location(spark, source_dir, "activity_facts")
    write_partitions(_conform_facts(facts_from_activity(read_activity(spark, source_dir))), target, ["fiscal_period"], whole=True)
    return spark.read.parquet(target).select(*FACT_COLUMNS_NO_RECEIPT)


def activity_to_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity feed to yearly facts, to snapshots for 1996-2022, to dimension vintage 2022.

    Each stage is stored (facts by year, snapshots by year, the vintage as its
    own partition) and the next stage reads the stored output, so a rerun
    after a stop rewrites the same three tables.
    """
    spec = customer_spec(spark, source_dir)
    facts = fiscal_facts_from_activity(spark, source_dir)
    snap_target = table_location(spark, source_dir, "activity_snapshots")
    snaps = cum.build_snapshots(facts, spec)
    checked_write(
        snaps, snap_target, SNAPSHOT_SCHEMA, SNAPSHOT_KEY, ["current_fiscal_year"], spec.band, spec.bands, whole=True
    )
    states = built_states(read_table(spark, snap_target, SNAPSHOT_SCHEMA), spec, upto=2022)
    dim_target = table_location(spark, source_dir, "activity_dimension")
    checked_write(backfill(states, 2022, spec), dim_target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    return read_table(spark, dim_target, SCD_SCHEMA).where(F.col("current_fiscal_year") == 2022)


def _activities(spark: SparkSession, source_dir: str) -> DataFrame:
    events = read_activity(spark, source_dir).where(F.col("customer_id").isNotNull()).dropDuplicates(["activity_id"])
    return events.select("activity_id", "customer_id", utc_year(F.col("activity_ts")).alias("fiscal_year"), "amount")


def _activity_years(spark: SparkSession, source_dir: str) -> tuple[int, int]:
    """The first and last calendar year with an activity, from one column of the feed; an empty feed has none."""
    times = read_activity(spark, source_dir).agg(F.min("activity_ts").alias("first"), F.max("activity_ts").alias("last"))
    first, last = times.select(utc_year(F.col("first")), utc_year(F.col("last"))).first()
    return (1, 0) if first is None else (first, last)


def scd2_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each activity beside the vintage-2021 dimension rows in force for its customer that year."""
    years = _activity_years(spark, source_dir)
    return point_in_time(_activities(spark, source_dir), read_scd(spark, source_dir), 2021, years)


def scd2_point_in_time_vintage_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each activity beside the dimension rows in force that year, from the newest stored or archived vintage covering it."""
    scd = read_scd(spark, source_dir).unionByName(read_scd(spark, source_dir, "scd_archive"))
    return newest_point_in_time(_activities(spark, source_dir), scd, _activity_years(spark, source_dir))


def amount_by_band_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activities and their total amount per year and band in force at the time."""
    # An activity counts once per label, however many rows with that label it matches. Copies of a
    # label are removed from the dimension, so the activities need no second pass by their id.
    years = _activity_years(spark, source_dir)
    found = point_in_time(_activities(spark, source_dir), read_scd(spark, source_dir), 2021, years, values=["performance_category"])
    return found.groupBy("fiscal_year", "performance_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def activity_feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity rows failing a check (NULL or malformed customer id, replay), stored as a quarantine table."""
    issues = id_and_replay_issues(
        read_activity(spark, source_dir), columns=["activity_id", "customer_id", "activity_ts", "received_at"]
    )
    target = table_location(spark, source_dir, "activity_quarantine")
    write_table(issues.where(F.col("reason").isNotNull()), target)
    return spark.read.parquet(target).select("activity_id", "customer_id", "activity_ts", "received_at", "reason")


def _orders_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = source_dir.rstrip("/")
    return facts_from_orders(
        spark.read.parquet(f"{base}/orders.parquet"),
        spark.read.parquet(f"{base}/customer.parquet"),
        spark.read.parquet(f"{base}/nation.parquet"),
    )


def orders_fiscal_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in yearly customer facts derived from the order tables."""
    return _orders_facts(spark, source_dir)


def _orders_snapshots(spark: SparkSession, source_dir: str):
    spec = customer_spec(spark, source_dir, 1995, 2001)
    facts = _orders_facts(spark, source_dir).where(F.col("customer_id").isNotNull())
    return spec, cum.build_snapshots(facts, spec)


def orders_latest_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's 2001 band and activity flag from order-derived snapshots over 1995-2001."""
    _, snaps = _orders_snapshots(spark, source_dir)
    return cum.snapshot_at(snaps, 2001)


def orders_scd2_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-derived snapshots: backfill vintage 2000, increment with 2001 to vintage 2001.

    Both vintages are written as separate partitions; vintage 2001 is returned.
    """
    spec, snaps = _orders_snapshots(spark, source_dir)
    # Both vintages read the snapshots; compute them once.
    snaps = cut_lineage(snaps)
    target = table_location(spark, source_dir, "orders_dimension")
    # The order-derived snapshots were just built here: unique keys, valid labels.
    states = built_states(snaps, spec, upto=2000)
    checked_write(backfill(states, 2000, spec), target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    prior = read_table(spark, target, SCD_SCHEMA).where(F.col("current_fiscal_year") == 2000)
    checked_write(increment(prior, snaps, 2000, spec), target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    return read_table(spark, target, SCD_SCHEMA).where(F.col("current_fiscal_year") == 2001)


def activity_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day from 1996 to 2022, the activities that had happened but not yet arrived at its end, and their amount."""
    return in_transit(read_activity(spark, source_dir), date(1996, 1, 1), date(2022, 12, 31))


def activity_arrival_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fiscal year and years after it, how much of its activity had arrived by then: when can a year be loaded?"""
    return arrival_triangle(read_activity(spark, source_dir))


def active_base_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month from 1996 to 2022, the customers active in the twelve months up to it, and those gained and lost."""
    return active_base(read_activity(spark, source_dir), date(1996, 1, 1), date(2022, 12, 1))

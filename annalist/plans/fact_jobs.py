"""Jobs over the raw yearly fact feed: cleaning, the cumulative snapshot load and its parts.

Every job takes the Spark session and the folder holding the source tables.
Jobs that store tables write under the shared store folder of the session
(see :mod:`annalist.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.operators import cumulative as cum
from annalist.operators.bitemporal import known_versions
from annalist.operators.changes import built_states
from annalist.operators.facts import fact_issues, latest_facts, latest_from_summary, receipt_summary
from annalist.operators.facts import ordered_facts as sort_facts
from annalist.operators.quality import key_violations
from annalist.operators.reports import approx_measure_quantiles as _quantiles
from annalist.operators.levels import level_changes
from annalist.operators.reports import attribute_drift, keys_per_period, snapshot_diff
from annalist.operators.scd2 import attribute_history, backfill, increment, version_changes
from annalist.plans.common import customer_spec, table_location
from annalist.plans.store import (
    checked_write,
    conform,
    cut_lineage,
    fingerprint,
    ledger_steps,
    read_table,
    record_step,
    write_partitions,
    write_table,
)
from annalist.sources import read_facts, read_snapshots
from annalist.spec import ATTRIBUTE_HISTORY_SCHEMA, BITEMPORAL_SCHEMA, FACT_SCHEMA, SCD_SCHEMA, SNAPSHOT_SCHEMA, EntitySpec

SNAPSHOT_KEY = ["customer_id", "current_fiscal_year"]
SCD_VINTAGE_KEY = ["customer_id", "start_fiscal_year", "current_fiscal_year"]


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_facts(read_facts(spark, source_dir))


def ordered_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw fact, ascending by customer (NULL last) and then fiscal period."""
    return sort_facts(read_facts(spark, source_dir))


def first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's earliest fiscal period in the cleaned feed."""
    return cum.first_seen(_clean(spark, source_dir))


def period_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer and year from its first year (not before 1996) to 2022."""
    return cum.period_spine(_clean(spark, source_dir), customer_spec(spark, source_dir))


def densify(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer-year spine with each year's cleaned fact attached."""
    return cum.densify(_clean(spark, source_dir), customer_spec(spark, source_dir))


def cumulative_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and spine year, its facts so far as an array, oldest first."""
    return cum.cumulative_history(_clean(spark, source_dir), customer_spec(spark, source_dir))


def static_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the greatest value of each descriptive column over all cleaned facts."""
    return cum.static_attributes(_clean(spark, source_dir))


def latest_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and spine year, the latest fact so far, split into columns."""
    return cum.latest_entry(_clean(spark, source_dir), customer_spec(spark, source_dir))


def classify_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and spine year, the band of its latest measure_1."""
    return cum.classify_band(_clean(spark, source_dir), customer_spec(spark, source_dir))


def activity_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and spine year, years since the latest fact and whether it had one that year."""
    return cum.activity_recency(_clean(spark, source_dir), customer_spec(spark, source_dir))


def fact_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer, period) values of the raw feed held by several rows or with a NULL customer."""
    facts = read_facts(spark, source_dir)
    return key_violations(facts, ["customer_id", "fiscal_period"], null_key_column="customer_id")


def attribute_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose descriptive columns vary across their raw facts."""
    return attribute_drift(read_facts(spark, source_dir))


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fiscal period, approximate median and 90th percentile of measure_1 over the raw feed."""
    return _quantiles(read_facts(spark, source_dir))


def fact_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw fact rows failing a check, with the first failing reason.

    Writes the failing rows to a quarantine table and the passing rows as the
    accepted feed; returns the quarantine table.
    """
    spec = customer_spec(spark, source_dir)
    checked = cut_lineage(fact_issues(read_facts(spark, source_dir), spec))
    quarantine_path = table_location(spark, source_dir, "fact_feed_quarantine")
    accepted_path = table_location(spark, source_dir, "fact_feed_accepted")
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_path)
    accepted = conform(checked.where(F.col("reason").isNull()), FACT_SCHEMA)
    write_partitions(accepted, accepted_path, ["fiscal_period"], whole=True)
    return spark.read.parquet(quarantine_path).select("customer_id", "fiscal_period", "received_at", "reason")


def load_snapshots(
    spark: SparkSession,
    facts: DataFrame,
    spec: EntitySpec,
    target: str,
    quarantine_target: str | None = None,
) -> DataFrame:
    """Clean the facts, build the snapshot table, check it and store it partitioned by year.

    Dropped (NULL id), repeated, superseded and tied fact rows are written to
    ``quarantine_target`` when given. Returns the stored table.
    """
    # One receipt summary per customer-year serves both the quarantine and
    # the cleaned facts, so the feed is aggregated once.
    summary = cut_lineage(receipt_summary(facts, spec))
    if quarantine_target is not None:
        issues = fact_issues(facts, spec, check_id_format=False, check_range=False, summary=summary)
        write_table(issues.where(F.col("reason").isNotNull()), quarantine_target)
    snaps = cum.build_snapshots(latest_from_summary(summary, facts.columns, spec), spec)
    checked_write(
        snaps, target, SNAPSHOT_SCHEMA, SNAPSHOT_KEY, ["current_fiscal_year"], spec.band, spec.bands, whole=True
    )
    return read_table(spark, target, SNAPSHOT_SCHEMA)


def customer_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the yearly cumulative customer snapshots, 1996 to 2022, from the raw feed."""
    spec = customer_spec(spark, source_dir)
    return load_snapshots(
        spark,
        read_facts(spark, source_dir),
        spec,
        table_location(spark, source_dir, "customer_snapshots"),
        table_location(spark, source_dir, "snapshot_fact_quarantine"),
    )


def roll_snapshots_forward(
    spark: SparkSession, clean: DataFrame, spec: EntitySpec, target: str, inputs: str | None = None
) -> DataFrame:
    """Build the snapshot table one period at a time, each from the previous stored period.

    Each period's partition is written (and recorded in the ledger) before
    the next is computed, so a rerun after a stop resumes after the last
    written period. It starts anew if the facts or bands have changed since;
    ``inputs`` is their fingerprint if the caller has it. Descriptive columns
    only ever see facts up to the period.
    """
    ledger = f"{target}/_ledger"
    inputs = inputs or fingerprint(clean, settings=spec.bands)
    done = set(ledger_steps(spark, ledger, inputs))
    for year in range(spec.first_period, spec.last_period + 1):
        if year in done:
            continue
        if year == spec.first_period:
            previous = cum.seed_state(clean, spec)
        else:
            previous = read_table(spark, f"{target}/rows", SNAPSHOT_SCHEMA).where(F.col(spec.snapshot_period) == year - 1)
        rows = cum.next_snapshot_year(previous, clean.where(F.col(spec.period) == year), year, spec)
        first = year == spec.first_period  # of a new run, so that nothing of an earlier one stays
        write_partitions(conform(rows, SNAPSHOT_SCHEMA), f"{target}/rows", [spec.snapshot_period], whole=first)
        record_step(spark, ledger, year, inputs)
    return read_table(spark, f"{target}/rows", SNAPSHOT_SCHEMA)


def cumulative_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot table for 1996-2022 built year by year from the previous year's rows.

    The cleaned feed is stored once, partitioned by year, so each yearly step
    reads only its own year's facts.
    """
    spec = customer_spec(spark, source_dir)
    target = table_location(spark, source_dir, "rolled_snapshots")
    facts_path, ledger = f"{target}/clean_facts", f"{target}/_ledger"
    inputs = fingerprint(read_facts(spark, source_dir), settings=spec.bands)
    if -1 not in ledger_steps(spark, ledger, inputs):
        write_partitions(conform(_clean(spark, source_dir), FACT_SCHEMA), facts_path, [spec.period], whole=True)
        record_step(spark, ledger, -1, inputs)
    clean = read_table(spark, facts_path, FACT_SCHEMA)
    return roll_snapshots_forward(spark, clean, spec, target, inputs)


def extend_snapshots(
    spark: SparkSession,
    snapshots: DataFrame,
    clean: DataFrame,
    year: int,
    spec: EntitySpec,
) -> DataFrame:
    """Rows of ``year`` from the stored rows of ``year - 1`` and the facts of ``year``.

    Identical stored rows count once; a key with differing stored rows for
    the previous year is left out entirely, its new facts included.
    """
    prev = snapshots.where(F.col(spec.snapshot_period) == year - 1)
    whole = F.struct(*[F.col(c) for c in snapshots.columns])
    per_key = prev.groupBy(spec.key).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    keep = per_key.where(~conflict).select("_lo.*")
    blocked = per_key.where(conflict).select(spec.key)
    facts = clean.where(F.col(spec.period) == year).join(blocked, spec.key, "left_anti")
    return cum.next_snapshot_year(keep, facts, year, spec)


def cumulative_snapshot_next_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored 2022 snapshots plus the 2023 facts give the 2023 rows, stored as their own partition."""
    spec = customer_spec(spark, source_dir, 1996, 2023)
    rows = extend_snapshots(spark, read_snapshots(spark, source_dir), _clean(spark, source_dir), 2023, spec)
    target = table_location(spark, source_dir, "extended_snapshots")
    checked_write(rows, target, SNAPSHOT_SCHEMA, SNAPSHOT_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    return read_table(spark, target, SNAPSHOT_SCHEMA).where(F.col("current_fiscal_year") == 2023)


# Facts received from this instant on count as late restatements.
LATE_CUTOFF = datetime(2023, 7, 1, tzinfo=timezone.utc)


def late_fact_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot rows that facts received on or after the cut-off change, before and after.

    A customer's snapshot rows depend only on its own facts, so only
    customers with a late fact are rebuilt, once without and once with their
    late facts. The snapshot table built without late facts is stored first,
    unless that was done for the same facts and bands before. Then only the year partitions holding a
    changed row are rewritten: their stored rows minus the late customers',
    plus those customers' rebuilt rows.
    """
    spec = customer_spec(spark, source_dir)
    facts = read_facts(spark, source_dir)
    received = F.col(spec.received)
    on_time = facts.where(received < F.lit(LATE_CUTOFF))
    target = table_location(spark, source_dir, "restated_snapshots")
    rows_path, ledger = f"{target}/rows", f"{target}/_ledger"
    inputs = fingerprint(facts, settings=spec.bands)
    if not ledger_steps(spark, ledger, inputs):
        initial = cum.build_snapshots(latest_facts(on_time, spec), spec)
        write_partitions(conform(initial, SNAPSHOT_SCHEMA), rows_path, [spec.snapshot_period], whole=True)
        record_step(spark, ledger, 0, inputs)
    late_keys = facts.where(received >= F.lit(LATE_CUTOFF)).where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    touched = facts.join(late_keys, spec.key, "left_semi")
    before = cum.build_snapshots(latest_facts(touched.where(received < F.lit(LATE_CUTOFF)), spec), spec)
    after = cut_lineage(conform(cum.build_snapshots(latest_facts(touched, spec), spec), SNAPSHOT_SCHEMA))
    diff = cut_lineage(snapshot_diff(before, after, spec))
    years = diff.select(spec.snapshot_period).distinct()
    stored = read_table(spark, rows_path, SNAPSHOT_SCHEMA).join(years, spec.snapshot_period, "left_semi")
    rewritten = stored.join(late_keys, spec.key, "left_anti").unionByName(after.join(years, spec.snapshot_period, "left_semi"))
    # Materialised first: the partitions being replaced are also being read.
    write_partitions(cut_lineage(rewritten), rows_path, [spec.snapshot_period])
    return diff


def late_fact_dimension_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that facts received on or after the cut-off remove from or add to the dimension as of 2022.

    The restated vintage is built from all facts and stored whole. A customer's
    versions depend only on its own facts, so the vintage without late facts is
    built only for customers that have one.
    """
    spec = customer_spec(spark, source_dir)
    facts = read_facts(spark, source_dir)

    def vintage(rows: DataFrame) -> DataFrame:
        snapshots = cum.build_snapshots(latest_facts(rows, spec), spec)
        return backfill(built_states(snapshots, spec, upto=spec.last_period), spec.last_period, spec)

    target = table_location(spark, source_dir, "restated_dimension")
    checked_write(vintage(facts), target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    late = F.col(spec.received) >= F.lit(LATE_CUTOFF)
    late_keys = facts.where(late & F.col(spec.key).isNotNull()).select(spec.key).distinct()
    before = vintage(facts.where(~late).join(late_keys, spec.key, "left_semi"))
    stored = read_table(spark, target, SCD_SCHEMA).where(F.col("current_fiscal_year") == spec.last_period)
    return version_changes(before, stored.join(late_keys, spec.key, "left_semi"), spec)


def attribute_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of each customer's descriptive columns as of 2022, stored as its own partition."""
    spec = customer_spec(spark, source_dir)
    target = table_location(spark, source_dir, "attribute_history")
    rows = attribute_history(_clean(spark, source_dir), spec)
    checked_write(rows, target, ATTRIBUTE_HISTORY_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"])
    return read_table(spark, target, ATTRIBUTE_HISTORY_SCHEMA).where(F.col("current_fiscal_year") == spec.last_period)


def load_dimension_chain(
    spark: SparkSession,
    snapshots: DataFrame,
    first_vintage: int,
    last_vintage: int,
    spec: EntitySpec,
    target: str,
) -> DataFrame:
    """Backfill vintage ``first_vintage``, then increment it one period at a time to ``last_vintage``.

    ``snapshots`` is a snapshot table this library built and stored.

    Each vintage is written as its own partition and recorded in the ledger;
    a rerun resumes from the last written vintage, or starts anew if the
    snapshots' tracked values or the bands have changed since.
    """
    ledger = f"{target}/_ledger"
    rows_path = f"{target}/rows"
    inputs = fingerprint(built_states(snapshots, spec), settings=spec.bands)
    done = set(ledger_steps(spark, ledger, inputs))
    for vintage in range(first_vintage, last_vintage + 1):
        if vintage in done:
            continue
        if vintage == first_vintage:
            rows = backfill(built_states(snapshots, spec, upto=vintage), vintage, spec)
        else:
            prior = read_table(spark, rows_path, SCD_SCHEMA).where(F.col("current_fiscal_year") == vintage - 1)
            rows = increment(prior, snapshots, vintage - 1, spec)
        checked_write(
            rows,
            rows_path,
            SCD_SCHEMA,
            SCD_VINTAGE_KEY,
            ["current_fiscal_year"],
            spec.band,
            spec.bands,
            whole=vintage == first_vintage,
        )
        record_step(spark, ledger, vintage, inputs)
    return read_table(spark, rows_path, SCD_SCHEMA).where(
        F.col("current_fiscal_year").between(first_vintage, last_vintage)
    )


def fact_feed_to_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed to snapshots, backfill of vintage 2021, increment to vintage 2022; both vintages."""
    spec = customer_spec(spark, source_dir)
    snaps = load_snapshots(
        spark, read_facts(spark, source_dir), spec, table_location(spark, source_dir, "chain_snapshots")
    )
    return load_dimension_chain(spark, snaps, 2021, 2022, spec, table_location(spark, source_dir, "chain_dimension"))


def bitemporal_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension as of 2022 with the period in which each version was known, stored by first year."""
    rows = known_versions(read_facts(spark, source_dir), customer_spec(spark, source_dir))
    target = table_location(spark, source_dir, "bitemporal_dimension")
    key = ["customer_id", "start_fiscal_year", "known_from"]
    checked_write(rows, target, BITEMPORAL_SCHEMA, key, ["start_fiscal_year"], whole=True)
    return read_table(spark, target, BITEMPORAL_SCHEMA)


def period_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fiscal year from 1996 to 2022 with its number of customers in the raw feed, 0 where the feed has none."""
    return keys_per_period(read_facts(spark, source_dir), customer_spec(spark, source_dir))


def measure_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years in which a customer's measure_1 moved to a lasting new level, with the levels before and after."""
    return level_changes(_clean(spark, source_dir), customer_spec(spark, source_dir))

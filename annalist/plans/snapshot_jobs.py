"""Jobs over the stored snapshot table: change detection, backfill, audits and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.operators import changes, models, reports
from annalist.operators.quality import domain_violations, gap_report, history_check, key_violations
from annalist.operators.cumulative import history_repairs, rebuilt_from_history, snapshot_at
from annalist.operators.paths import frequent_paths, paths
from annalist.operators.scd2 import backfill
from annalist.plans.common import customer_spec, table_location
from annalist.plans.store import (
    checked_write,
    conform,
    cut_lineage,
    read_table,
    write_partitions,
    write_table,
)
from annalist.sources import read_snapshots
from annalist.spec import SCD_SCHEMA, SNAPSHOT_SCHEMA

SCD_VINTAGE_KEY = ["customer_id", "start_fiscal_year", "current_fiscal_year"]


def _states(spark: SparkSession, source_dir: str, upto: int = 2022, since: int | None = 1996):
    spec = customer_spec(spark, source_dir)
    states, quarantine = changes.snapshot_states(read_snapshots(spark, source_dir), spec, upto=upto, since=since)
    return spec, states, quarantine


def history_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored snapshot histories flattened to one row per element, with its position."""
    return reports.history_elements(read_snapshots(spark, source_dir))


def band_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and active customers per year and stored band label."""
    return reports.band_year_summary(read_snapshots(spark, source_dir))


def approx_customers_by_band_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per year and stored band label."""
    return reports.approx_customers_by_band_year(read_snapshots(spark, source_dir))


def previous_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean snapshot row beside the band and flag of the customer's previous row."""
    spec, states, _ = _states(spark, source_dir)
    return changes.previous_values(states, spec)


def change_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean snapshot row, a 0/1 change flag for band and for activity flag."""
    spec, states, _ = _states(spark, source_dir)
    return changes.change_flags(states, spec)


def change_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean snapshot row, whether band or activity flag changed since the previous row."""
    spec, states, _ = _states(spark, source_dir)
    return changes.change_indicator(states, spec)


def streak_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streak numbers of unchanged band and activity flag per customer."""
    spec, states, _ = _states(spark, source_dir)
    return changes.streak_ids(states, spec)


def streak_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per streak up to 2021, with its first and last year."""
    spec, states, _ = _states(spark, source_dir, upto=2021, since=None)
    return changes.streak_summary(states, spec)


def scd2_backfill_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse the stored snapshots up to 2021 into dimension vintage 2021 and store it.

    Quarantined customers are written to a report table; the vintage's key
    is checked before the partition is replaced.
    """
    spec = customer_spec(spark, source_dir)
    # The narrow per-year flags are computed once and feed both outputs, so
    # the snapshots (histories included) are read once.
    flags = cut_lineage(changes.snapshot_flags(read_snapshots(spark, source_dir), spec, upto=2021))
    states = changes.states_of(flags, spec)
    write_table(changes.quarantine_of(flags, spec), table_location(spark, source_dir, "backfill_quarantine"))
    target = table_location(spark, source_dir, "customers_scd")
    checked_write(backfill(states, 2021, spec), target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    return read_table(spark, target, SCD_SCHEMA).where(F.col("current_fiscal_year") == 2021)


def scd2_backfill_script_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintage-2021 backfill with plain comparison: changes to or from NULL go unseen."""
    spec, states, _ = _states(spark, source_dir, upto=2021, since=None)
    return backfill(states, 2021, spec, null_safe=False)


def scd2_backfill_split_on_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintage-2021 backfill where a missing year also ends a run."""
    spec, states, _ = _states(spark, source_dir, upto=2021, since=None)
    return backfill(states, 2021, spec, split_on_gap=True)


def band_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between bands from one year to the next."""
    spec, states, _ = _states(spark, source_dir)
    return reports.band_transitions(states, spec)


def longest_band_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, its longest stretch of consecutive years in one band."""
    spec, states, _ = _states(spark, source_dir)
    return reports.longest_band_streak(states, spec)


def reactivations_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year 1996-2022, customers active again after being inactive, and active customers."""
    spec, states, _ = _states(spark, source_dir)
    return reports.reactivations(spark, states, 1996, 2022, spec)


def snapshot_year_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored 2022 snapshot row's band and activity flag, as stored."""
    return snapshot_at(read_snapshots(spark, source_dir), 2022)


def snapshot_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot keys held by more than one row, with row and distinct-row counts."""
    snaps = read_snapshots(spark, source_dir)
    return key_violations(snaps, ["customer_id", "current_fiscal_year"], distinct_rows=True)


def snapshot_band_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored snapshot rows whose band label is not one of the stored bands."""
    spec = customer_spec(spark, source_dir)
    snaps = read_snapshots(spark, source_dir)
    return domain_violations(snaps, spec.band, spec.bands, ["customer_id", "current_fiscal_year", "performance_category"])


def snapshot_history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored snapshot rows whose band, recency or flag disagree with their history."""
    spec = customer_spec(spark, source_dir)
    return history_check(read_snapshots(spark, source_dir), spec)


def snapshot_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored snapshot rows that disagree with their history, rebuilt from it, beside the values stored before.

    The whole repaired table is stored by year, rows without a fault included.
    """
    rebuilt = rebuilt_from_history(read_snapshots(spark, source_dir), customer_spec(spark, source_dir))
    target = table_location(spark, source_dir, "repaired_snapshots")
    write_partitions(conform(rebuilt, SNAPSHOT_SCHEMA), target, ["current_fiscal_year"], whole=True)
    return history_repairs(rebuilt)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first active year, how many of its customers are active again each year after, up to 2022."""
    return reports.cohort_retention(read_snapshots(spark, source_dir), 2022)


def snapshot_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years missing from each customer's snapshots between its first row and 2022."""
    return gap_report(read_snapshots(spark, source_dir), 2022)


def gate_snapshots(spark: SparkSession, snapshots: DataFrame, spec, target: str, report_dir: str) -> DataFrame:
    """Check snapshot rows' keys and labels; store them by year only if both checks pass.

    The failing keys (with row and distinct-row counts) and the rows with an
    invalid label are written under ``report_dir``. Returns one row:
    ``rows``, ``repeated_keys``, ``band_violations`` and ``written``.
    """
    rows = cut_lineage(conform(snapshots, SNAPSHOT_SCHEMA))
    keys_path, bands_path = f"{report_dir}/repeated_keys", f"{report_dir}/band_violations"
    write_table(key_violations(rows, ["customer_id", "current_fiscal_year"], distinct_rows=True), keys_path)
    write_table(domain_violations(rows, spec.band, spec.bands), bands_path)
    keys_n = spark.read.parquet(keys_path).count()
    bands_n = spark.read.parquet(bands_path).count()
    written = keys_n == 0 and bands_n == 0
    if written:
        write_partitions(rows, target, ["current_fiscal_year"], whole=True)
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows",
        F.lit(keys_n).cast("bigint").alias("repeated_keys"),
        F.lit(bands_n).cast("bigint").alias("band_violations"),
        F.lit(written).alias("written"),
    )


def snapshot_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the stored snapshots' keys and labels and store them only if both pass.

    Returns one row of counts and whether the table was written; the failing
    keys and rows are written as reports.
    """
    return gate_snapshots(
        spark,
        read_snapshots(spark, source_dir),
        customer_spec(spark, source_dir),
        table_location(spark, source_dir, "gated_snapshots"),
        table_location(spark, source_dir, "gate_reports"),
    )


def churn_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn which active customers go inactive the next year; score those active in 2022.

    Trained on transitions before 2021, measured on 2021-to-2022 transitions
    (``holdout_auc``).
    """
    spec = customer_spec(spark, source_dir)
    rows = cut_lineage(models.feature_rows(read_snapshots(spark, source_dir), spec))
    fitted = models.fit_churn(rows, 2021, spec)
    return models.score_churn(fitted, rows, 2022, spec)


def next_year_band_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn next year's band from snapshot histories; predict the 2023 band of 2022 customers.

    Trained on transitions before 2021, measured on 2021-to-2022 transitions
    against keeping the current band (``holdout_accuracy``, ``baseline_accuracy``).
    """
    spec = customer_spec(spark, source_dir)
    rows = cut_lineage(models.feature_rows(read_snapshots(spark, source_dir), spec))
    fitted = models.fit_next_band(rows, 2021, spec)
    return models.score_next_band(fitted, rows, 2022, spec)


# Threshold moves tried by the sensitivity report, in measure units.
THRESHOLD_SHIFTS = (Decimal("-1"), Decimal("1"))


def band_threshold_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per band threshold and shift of -1 or +1, stored snapshot rows whose band would change."""
    spec = customer_spec(spark, source_dir)
    return reports.band_threshold_sensitivity(read_snapshots(spark, source_dir), THRESHOLD_SHIFTS, spec)


def inactivity_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per starting band, the share of customers still active without a break after each number of years, up to 2022."""
    return reports.activity_survival(read_snapshots(spark, source_dir), 2022, customer_spec(spark, source_dir))


def frequent_band_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of bands that at least 5% of the customers pass through over the years, with how many do."""
    spec, states, _ = _states(spark, source_dir)
    return frequent_paths(paths(states, spec), 5)

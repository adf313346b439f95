"""Jobs over the stored Type 2 dimension: the yearly increment, its branches, lookups and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.operators import scd2
from annalist.operators.changes import snapshot_states
from annalist.operators.cumulative import rebuilt_from_history
from annalist.operators.quality import domain_violations, key_violations, range_violations
from annalist.operators.vintages import compacted, recovered_history, restored, same_rows
from annalist.plans.common import customer_spec, table_location
from annalist.plans.store import LoadRefused, checked_write, cut_lineage, fingerprint, ledger_steps, read_table, record_step, write_partitions, write_table
from annalist.sources import read_scd, read_snapshots
from annalist.spec import COMPACTED_SCHEMA, RECOVERED_SCHEMA, SCD_COLUMNS, SCD_SCHEMA, EntitySpec

SCD_VINTAGE_KEY = ["customer_id", "start_fiscal_year", "current_fiscal_year"]
PRIOR_VINTAGE = 2021
# The dimension's columns, and whether the row was rebuilt.
REPAIRED_SCHEMA = T.StructType([*SCD_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])


def _frame(spark: SparkSession, source_dir: str, vintage: int = PRIOR_VINTAGE):
    spec = customer_spec(spark, source_dir)
    frame = scd2.increment_frame(read_scd(spark, source_dir), read_snapshots(spark, source_dir), vintage, spec)
    return spec, frame


def scd2_open_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of stored vintage 2021 whose run reaches 2021."""
    return scd2.open_rows(read_scd(spark, source_dir), PRIOR_VINTAGE)


def scd2_closed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of stored vintage 2021 that ended before 2021."""
    return scd2.closed_rows(read_scd(spark, source_dir), PRIOR_VINTAGE)


def compare_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored 2022 snapshot row beside its customer's open row values in vintage 2021."""
    return scd2.compare_snapshot(read_snapshots(spark, source_dir), read_scd(spark, source_dir), PRIOR_VINTAGE)


def scd2_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose 2022 values equal their open run, with the run extended to 2022."""
    spec, frame = _frame(spark, source_dir)
    return scd2.unchanged(frame, PRIOR_VINTAGE, spec)


def scd2_new_or_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report of 2022 snapshot customers that changed since their open run or have none."""
    spec, frame = _frame(spark, source_dir)
    return scd2.new_or_changed(frame, PRIOR_VINTAGE, spec)


def scd2_changed_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new version of each changed customer, as two struct records."""
    spec, frame = _frame(spark, source_dir)
    return scd2.changed_pairs(frame, PRIOR_VINTAGE, spec)


def scd2_changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new version of each changed customer, as dimension columns."""
    spec, frame = _frame(spark, source_dir)
    return scd2.changed_rows(frame, PRIOR_VINTAGE, spec)


def scd2_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First versions for 2022 snapshot customers without an open run."""
    spec, frame = _frame(spark, source_dir)
    return scd2.new_rows(frame, PRIOR_VINTAGE, spec)


def load_increment(
    spark: SparkSession,
    prior: DataFrame,
    snapshots: DataFrame,
    vintage: int,
    spec: EntitySpec,
    target: str,
    quarantine_target: str,
    null_safe: bool = True,
    whole: bool = False,
) -> DataFrame:
    """Compute vintage ``vintage + 1``, report quarantined keys, check its key and replace its partition.

    With ``whole`` the target keeps no other partition.
    """
    frame = cut_lineage(scd2.increment_frame(prior, snapshots, vintage, spec))
    write_table(scd2.increment_quarantine(frame, spec), quarantine_target)
    rows = scd2.increment_from_frame(frame, vintage, spec, null_safe)
    checked_write(rows, target, SCD_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands, whole=whole)
    return read_table(spark, target, SCD_SCHEMA).where(F.col("current_fiscal_year") == vintage + 1)


def scd2_increment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension vintage 2022 from stored vintage 2021 and the 2022 snapshots, stored as its own partition."""
    spec = customer_spec(spark, source_dir)
    return load_increment(
        spark,
        read_scd(spark, source_dir),
        read_snapshots(spark, source_dir),
        PRIOR_VINTAGE,
        spec,
        table_location(spark, source_dir, "customers_scd"),
        table_location(spark, source_dir, "increment_quarantine"),
    )


def scd2_increment_script_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2021-to-2022 increment with plain comparison, which loses runs undecided by NULLs."""
    spec, frame = _frame(spark, source_dir)
    return scd2.increment_from_frame(frame, PRIOR_VINTAGE, spec, null_safe=False)


def scd2_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored vintage 2020 brought to vintage 2022 by two yearly increments.

    Each produced vintage is its own partition, recorded in a ledger; a rerun
    resumes after the last one written, or starts anew if the stored rows that
    the increments read have changed since.
    """
    spec = customer_spec(spark, source_dir)
    target = table_location(spark, source_dir, "rolled_dimension")
    rows_path = f"{target}/rows"
    ledger = f"{target}/_ledger"
    snaps = read_snapshots(spark, source_dir)
    read = [read_scd(spark, source_dir).where("current_fiscal_year = 2020"), snaps.where("current_fiscal_year in (2021, 2022)")]
    inputs = fingerprint(*read, settings=spec.bands)
    done = set(ledger_steps(spark, ledger, inputs))
    for vintage in (2020, 2021):
        nxt = vintage + 1
        if nxt in done:
            continue
        prior = read_scd(spark, source_dir) if vintage == 2020 else read_table(spark, rows_path, SCD_SCHEMA)
        load_increment(spark, prior, snaps, vintage, spec, rows_path, f"{target}/quarantine_{nxt}", whole=vintage == 2020)
        record_step(spark, ledger, nxt, inputs)
    return read_table(spark, rows_path, SCD_SCHEMA).where(F.col("current_fiscal_year") == 2022)


def scd2_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of stored vintage 2021 and of a fresh backfill to 2021 found on one side only."""
    spec = customer_spec(spark, source_dir)
    states, _ = snapshot_states(read_snapshots(spark, source_dir), spec, upto=PRIOR_VINTAGE)
    rebuilt = scd2.backfill(states, PRIOR_VINTAGE, spec)
    stored = read_scd(spark, source_dir).where(F.col("current_fiscal_year") == PRIOR_VINTAGE)
    return scd2.reconcile(stored, rebuilt, spec)


def scd2_expand_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintage 2021 expanded to one row per customer and covered year."""
    return scd2.expand_years(read_scd(spark, source_dir), PRIOR_VINTAGE)


def scd_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer, start, vintage) values held by more than one stored dimension row."""
    return key_violations(read_scd(spark, source_dir), SCD_VINTAGE_KEY, distinct_rows=True)


def scd_band_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored dimension rows whose band label is not one of the stored bands."""
    spec = customer_spec(spark, source_dir)
    return domain_violations(
        read_scd(spark, source_dir),
        spec.band,
        spec.bands,
        ["customer_id", "start_fiscal_year", "current_fiscal_year", "performance_category"],
    )


def scd2_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored dimension rows with impossible ranges, and overlapping pairs within a customer and vintage."""
    return range_violations(read_scd(spark, source_dir))


def scd2_vintage_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored vintage 2021 with the runs of faulty customers rebuilt from the snapshots' histories.

    Customers without a fault keep their stored rows. Faulty customers that the
    snapshots cannot settle leave the vintage and are listed in a report table.
    """
    spec = customer_spec(spark, source_dir)
    rows = cut_lineage(scd2.with_faults(read_scd(spark, source_dir), PRIOR_VINTAGE, spec))
    faulty = rows.where("faulty").select(spec.key).distinct()
    snapshots = rebuilt_from_history(read_snapshots(spark, source_dir), spec)
    rebuilt = cut_lineage(scd2.rebuilt_runs(snapshots, faulty, PRIOR_VINTAGE, spec))
    write_table(faulty.join(rebuilt, spec.key, "left_anti"), table_location(spark, source_dir, "unrepaired_customers"))
    kept = rows.where(~F.col("faulty")).drop("faulty").withColumn("repaired", F.lit(False))
    target = table_location(spark, source_dir, "repaired_dimension")
    repaired = kept.unionByName(rebuilt.withColumn("repaired", F.lit(True)))
    checked_write(repaired, target, REPAIRED_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"], spec.band, spec.bands)
    return read_table(spark, target, REPAIRED_SCHEMA).where(F.col("current_fiscal_year") == PRIOR_VINTAGE)


def dimension_snapshot_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, how far stored dimension vintage 2021 agrees with the stored snapshots up to 2021."""
    return scd2.snapshot_agreement(read_scd(spark, source_dir), read_snapshots(spark, source_dir), PRIOR_VINTAGE)


def _all_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_scd(spark, source_dir).unionByName(read_scd(spark, source_dir, "scd_archive"))


def scd2_vintage_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored and archived vintages as one table without the rows that every vintage repeats, stored by first vintage.

    Nothing is written unless every vintage can be restored from it row by row.
    """
    stored = _all_vintages(spark, source_dir)
    versions = cut_lineage(compacted(stored))
    if not same_rows(restored(versions), stored.select(*SCD_COLUMNS).distinct()):
        raise LoadRefused("the compacted table doesn't restore every vintage; nothing written")
    target = table_location(spark, source_dir, "compacted_vintages")
    write_partitions(versions, target, ["first_vintage"], whole=True)
    return read_table(spark, target, COMPACTED_SCHEMA)


def scd2_lost_history_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintage 2021 with the customer-years that yearly increments lost, taken from the newest older vintage that has them."""
    target = table_location(spark, source_dir, "completed_dimension")
    rows = recovered_history(_all_vintages(spark, source_dir), PRIOR_VINTAGE)
    checked_write(rows, target, RECOVERED_SCHEMA, SCD_VINTAGE_KEY, ["current_fiscal_year"])
    return read_table(spark, target, RECOVERED_SCHEMA).where(F.col("current_fiscal_year") == PRIOR_VINTAGE)

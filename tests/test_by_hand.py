"""Audits and reports on a few made-up rows each, with results worked out by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from annalist.operators import quality, reports, scd2
from annalist.operators.arrivals import active_base, arrival_triangle
from annalist.operators.cumulative import build_snapshots, history_repairs, rebuilt_from_history
from annalist.operators.facts import latest_facts
from annalist.operators.vintages import compacted, recovered_history, restored, same_rows
from annalist.spec import ACTIVITY_SCHEMA, CUSTOMERS, SNAPSHOT_SCHEMA
from tests.compare import multiset
from tests.fixtures import fact, facts_df, scd_df, states_df

SPEC = CUSTOMERS.with_range(2019, 2022)


def rows_of(df):
    return multiset(df.collect())


def test_reconcile(spark):
    stored = scd_df(spark, [("A", "good", True, 2019, 2021, 2021)] * 2 + [("B", None, None, 2019, 2020, 2021), ("C", "bad", False, 2020, 2021, 2021)])
    rebuilt = scd_df(spark, [("A", "good", True, 2019, 2021, 2021), ("B", None, None, 2019, 2020, 2021), ("C", "bad", True, 2020, 2021, 2021)])
    assert rows_of(scd2.reconcile(stored, rebuilt)) == multiset(
        [("C", "bad", False, 2020, 2021, "stored_only"), ("C", "bad", True, 2020, 2021, "rebuilt_only")]
    )


def test_years_transitions_streaks_and_reactivations(spark):
    dims = scd_df(spark, [("A", "good", True, 2019, 2021, 2021)] * 2 + [("A", "bad", None, 2020, 2020, 2021), ("B", "bad", True, 2021, 2020, 2021)])
    years = rows_of(scd2.expand_years(dims, 2021))
    assert years == multiset([("A", y, "good", True) for y in (2019, 2020, 2021)] + [("A", 2020, "bad", None)])
    states = states_df(
        spark,
        [("A", 2019, "good", True), ("A", 2020, "good", False), ("A", 2021, "bad", True), ("A", 2022, "bad", True)]
        + [("B", 2019, "good", True), ("B", 2021, "bad", False), ("B", 2022, None, True)],
    )
    assert rows_of(reports.band_transitions(states)) == multiset(
        [(2020, "good", "good", 1), (2021, "good", "bad", 1), (2022, "bad", "bad", 1), (2022, "bad", None, 1)]
    )
    # A has two streaks of two years, and the earlier one counts. B's years are apart or differ.
    assert rows_of(reports.longest_band_streak(states)) == multiset([("A", 2, "good", 2019, 2020), ("B", 1, "good", 2019, 2019)])
    again = reports.reactivations(spark, states, 2019, 2022)
    assert rows_of(again) == multiset([(2019, 0, 2), (2020, 0, 0), (2021, 1, 1), (2022, 1, 2)])


def test_snapshot_audits(spark):
    facts = [fact("A", 2019, 25), fact("A", 2021, 5), fact("B", 2021, 12, dimension_1="x"), fact("B", 2022, 12, dimension_1=None)]
    facts += [fact("B", 2020, 9, dimension_1="y")]
    feed = facts_df(spark, facts)
    snapshots = build_snapshots(latest_facts(feed, SPEC), SPEC)
    assert quality.history_check(snapshots).count() == 0
    wrong = F.when((F.col("customer_id") == "A") & (F.col("current_fiscal_year") == 2020), "bad").otherwise(F.col("performance_category"))
    broken = snapshots.withColumn("performance_category", wrong).select(*SNAPSHOT_SCHEMA.fieldNames())
    assert rows_of(quality.history_check(broken)) == multiset([("A", 2020, "bad", "star", 1, 1, False, False)])
    repaired = history_repairs(rebuilt_from_history(broken)).select("customer_id", "current_fiscal_year", "performance_category")
    assert rows_of(repaired) == multiset([("A", 2020, "star")])
    gaps = quality.gap_report(snapshots.where("current_fiscal_year not in (2020, 2022)"), 2022)
    assert rows_of(gaps) == multiset([("A", 2020), ("A", 2022), ("B", 2022)])
    assert rows_of(reports.attribute_drift(feed)) == multiset([("B", "dimension_1", 2, "y")])
    retention = reports.cohort_retention(snapshots, 2022)
    assert rows_of(retention.where("active_customers > 0")) == multiset([(2019, 0, 1, 1, 1.0), (2019, 2, 1, 1, 1.0)] + [(2020, n, 1, 1, 1.0) for n in range(3)])
    # A stays one year and leaves. B stays from 2020 to 2022 and is still there.
    assert rows_of(reports.activity_survival(snapshots, 2022)) == multiset(
        [("star", 1, 1, 1, 0, 0.0), ("bad", 1, 1, 0, 0, 1.0), ("bad", 2, 1, 0, 0, 1.0), ("bad", 3, 1, 0, 1, 1.0)]
    )
    counts = reports.keys_per_period(facts_df(spark, facts + [fact(None, 2019, 1), fact("Z", 2018, 1)]), SPEC)
    assert rows_of(counts) == multiset([(2019, 1), (2020, 1), (2021, 2), (2022, 1)])
    assert rows_of(reports.keys_per_period(facts_df(spark, []), SPEC)) == multiset([(y, 0) for y in range(2019, 2023)])


def test_agreement_of_dimension_and_snapshots(spark):
    dims = scd_df(spark, [("A", "good", True, 2019, 2021, 2021), ("B", None, None, 2020, 2020, 2021), ("A", "good", True, 2019, 2020, 2020)])
    states = states_df(spark, [("A", 2019, "good", True), ("A", 2020, "bad", True), ("B", 2020, None, None), ("C", 2021, "bad", False), ("A", 2022, "bad", False)])
    assert rows_of(scd2.snapshot_agreement(dims, states, 2021)) == multiset([(2019, 1, 0, 0, 0), (2020, 1, 1, 0, 0), (2021, 0, 0, 1, 1)])


def test_compacted_and_recovered_vintages(spark):
    scd = scd_df(
        spark,
        [("A", "good", True, 2018, v, v) for v in (2018, 2019, 2021)]  # open, but missing in 2020
        + [("A", "bad", None, 2015, 2016, v) for v in (2018, 2019, 2020)] * 2
        + [("A", "bad", None, 2020, 2020, 2020)],
    )
    versions = compacted(scd)
    assert rows_of(versions) == multiset(
        [("A", "good", True, 2018, None, 2018, 2019), ("A", "good", True, 2018, None, 2021, 2021)]
        + [("A", "bad", None, 2015, 2016, 2018, 2020), ("A", "bad", None, 2020, None, 2020, 2020)]
    )
    assert same_rows(restored(versions), scd.distinct()) and not same_rows(restored(versions), scd)
    assert rows_of(recovered_history(scd, 2021)) == multiset(
        [("A", "bad", None, 2015, 2016, 2021, 2020), ("A", "good", True, 2018, 2021, 2021, 2021)]
    )
    assert rows_of(recovered_history(scd, 2020)) == multiset(
        [("A", "bad", None, 2015, 2016, 2020, 2020), ("A", "good", True, 2018, 2019, 2020, 2019), ("A", "bad", None, 2020, 2020, 2020, 2020)]
    )


def test_arrival_and_base_of_activities(spark):
    def activity(number, customer, happened, arrived, amount):
        text = f"{number}L, {customer!r}, timestamp'{happened}', {amount}, timestamp'{arrived}'".replace("None", "null")
        return spark.sql(f"select {text}").toDF("activity_id", "customer_id", "activity_ts", "amount", "received_at")

    rows = [activity(1, "A", "2020-03-05", "2020-03-06", 5), activity(1, "A", "2020-03-05", "2020-03-06", 5)]
    rows += [activity(2, "A", "2021-03-31", "2022-01-01", 2), activity(3, None, "2020-12-31", "2022-06-01", 4), activity(4, "B", "2021-06-01", "2021-06-01", 1)]
    feed = rows[0]
    for row in rows[1:]:
        feed = feed.unionByName(row)
    feed = feed.select(*[(F.col(f.name) if f.name in feed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields])
    want = [(2020, 0, 1, Decimal(5), 0.5), (2020, 1, 1, Decimal(5), 0.5), (2020, 2, 2, Decimal(9), 1.0)]
    want += [(2021, 0, 1, Decimal(1), 0.5), (2021, 1, 2, Decimal(3), 1.0)]
    assert rows_of(arrival_triangle(feed)) == multiset(want)
    # A's second activity comes in the twelfth month after the first, so A never leaves in between.
    base = {(r.month.year, r.month.month): (r.active_customers, r.gained, r.lost) for r in active_base(feed, date(2020, 2, 1), date(2022, 7, 1)).collect()}
    assert len(base) == 30
    assert {m: x for m, x in base.items() if x[1] or x[2]} == {(2020, 3): (1, 1, 0), (2021, 6): (2, 1, 0), (2022, 3): (1, 0, 1), (2022, 6): (0, 0, 1)}

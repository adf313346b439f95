"""Edge cases: NULL comparisons, gaps, empty histories, duplicates, labels and empty input.

The customers and values in these tests are made up for them.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from annalist.functions.bands import band_of
from annalist.operators.changes import snapshot_states
from annalist.operators.cumulative import build_snapshots, next_snapshot_year, seed_state
from annalist.operators.facts import fact_issues, latest_facts
from annalist.operators.quality import domain_violations, key_violations
from annalist.operators.scd2 import backfill, increment, increment_frame, increment_quarantine
from annalist.plans.store import LoadRefused, checked_write
from annalist.spec import CUSTOMERS, FACT_SCHEMA, SCD_SCHEMA, SNAPSHOT_SCHEMA
from tests.fixtures import RECEIVED, fact, facts_df, scd_df, states_df

SPEC = CUSTOMERS.with_range(2019, 2022)


def _runs(df):
    rows = [
        (r.customer_id, r.performance_category, r.is_currently_active, r.start_fiscal_year, r.end_fiscal_year)
        for r in df.collect()
    ]
    return sorted(rows, key=lambda t: (t[0], t[3], t[4], t[1] or ""))


def test_null_inside_a_run_splits_it_by_default(spark):
    s = states_df(spark, [("K", 2019, "bad", True), ("K", 2020, None, True), ("K", 2021, "bad", True)])
    states, _ = snapshot_states(s, SPEC, upto=2021)
    assert _runs(backfill(states, 2021, SPEC)) == [
        ("K", "bad", True, 2019, 2019),
        ("K", None, True, 2020, 2020),
        ("K", "bad", True, 2021, 2021),
    ]


def test_null_inside_a_run_with_plain_comparison(spark):
    s = states_df(spark, [("K", 2019, "bad", True), ("K", 2020, None, True), ("K", 2021, "bad", True)])
    states, _ = snapshot_states(s, SPEC, upto=2021)
    got = {(r.performance_category, r.start_fiscal_year, r.end_fiscal_year) for r in backfill(states, 2021, SPEC, null_safe=False).collect()}
    assert got == {("bad", 2019, 2021), (None, 2020, 2020)}


def test_increment_extends_a_run_with_null_flag_unless_plain(spark):
    prior = scd_df(spark, [("K", "bad", None, 2019, 2021, 2021)])
    snaps = states_df(spark, [("K", 2022, "bad", None)])
    assert _runs(increment(prior, snaps, 2021, SPEC)) == [("K", "bad", None, 2019, 2022)]
    assert _runs(increment(prior, snaps, 2021, SPEC, null_safe=False)) == []


def test_open_row_without_snapshot_is_kept(spark):
    prior = scd_df(spark, [("K", "good", True, 2020, 2021, 2021), ("L", "bad", True, 2021, 2021, 2021)])
    snaps = states_df(spark, [("L", 2022, "bad", True)])
    assert _runs(increment(prior, snaps, 2021, SPEC)) == [("K", "good", True, 2020, 2021), ("L", "bad", True, 2021, 2022)]


def test_gap_merges_unless_split_on_gap(spark):
    s = states_df(spark, [("K", 2019, "good", True), ("K", 2021, "good", True)])
    states, _ = snapshot_states(s, SPEC, upto=2021)
    assert _runs(backfill(states, 2021, SPEC)) == [("K", "good", True, 2019, 2021)]
    assert _runs(backfill(states, 2021, SPEC, split_on_gap=True)) == [
        ("K", "good", True, 2019, 2019),
        ("K", "good", True, 2021, 2021),
    ]


def test_facts_before_the_range_leave_an_empty_history(spark):
    snaps = build_snapshots(latest_facts(facts_df(spark, [fact("K", 2017, 30), fact("K", 2021, 5)])), SPEC)
    rows = {r.current_fiscal_year: r for r in snaps.collect()}
    assert sorted(rows) == [2019, 2020, 2021, 2022]
    for y in (2019, 2020):
        assert rows[y].fiscal_data == []
        assert rows[y].performance_category == "bad"
        assert rows[y].is_currently_active is None and rows[y].years_since_last_activity is None
    assert (rows[2021].performance_category, rows[2021].is_currently_active, rows[2021].years_since_last_activity) == ("bad", True, 0)


def test_descriptive_maximum_is_code_point_order(spark):
    facts = facts_df(spark, [fact("K", 2019, 1, registration_number="9"), fact("K", 2020, 1, registration_number="10")])
    snaps = build_snapshots(latest_facts(facts), SPEC)
    assert {r.registration_number for r in snaps.collect()} == {"9"}


def test_null_measure_is_not_filled_from_an_earlier_fact(spark):
    snaps = build_snapshots(latest_facts(facts_df(spark, [fact("K", 2019, 25), fact("K", 2020, None)])), SPEC)
    r = snaps.where(F.col("current_fiscal_year") == 2020).first()
    assert (r.performance_category, r.is_currently_active, r.years_since_last_activity) == ("bad", True, 0)


def test_exact_thresholds(spark):
    df = spark.createDataFrame([(20.0000001,), (20.0,), (15.0,), (10.0,), (None,), (-3.0,)], "m double")
    got = [r.b for r in df.select(band_of(F.col("m").cast("decimal(20,7)")).alias("b")).collect()]
    assert got == ["star", "good", "average", "bad", "bad", "bad"]


def test_restatement_latest_receipt_wins_and_tie_drops_the_year(spark):
    later = RECEIVED + dt.timedelta(days=30)
    rows = [
        fact("K", 2020, 5),
        fact("K", 2020, 25, received=later),  # restated later: wins
        fact("K", 2021, 5),
        fact("K", 2021, 6),  # same receipt, other values: a tie
        fact("K", 2022, 7),
        fact("K", 2022, 7),  # identical copy: counts once
        fact(None, 2022, 7),
    ]
    clean = {(r.customer_id, r.fiscal_period): r.measure_1 for r in latest_facts(facts_df(spark, rows)).collect()}
    assert set(clean) == {("K", 2020), ("K", 2022)}
    assert float(clean[("K", 2020)]) == 25.0
    reasons = sorted(r.reason or "" for r in fact_issues(facts_df(spark, rows), SPEC, check_id_format=False).collect())
    assert reasons == sorted(["", "superseded", "tied", "tied", "", "repeated_row", "null_customer"])


def test_duplicate_facts_are_reported_and_block_a_load(spark):
    dup = facts_df(spark, [fact("K", 2020, 5), fact("K", 2020, 5)])
    v = key_violations(dup, ["customer_id", "fiscal_period"]).collect()
    assert [(r.customer_id, r.fiscal_period, r.rows) for r in v] == [("K", 2020, 2)]
    snaps = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    two = snaps.unionByName(build_snapshots(latest_facts(dup), SPEC)).unionByName(build_snapshots(latest_facts(dup), SPEC))
    target = os.path.join(tempfile.mkdtemp(prefix="annalist-test-"), "t")
    with pytest.raises(LoadRefused):
        checked_write(two, target, SNAPSHOT_SCHEMA, ["customer_id", "current_fiscal_year"], ["current_fiscal_year"], "performance_category", SPEC.bands)
    assert not os.path.exists(target)


def test_null_customer_gets_no_snapshot(spark):
    snaps = build_snapshots(latest_facts(facts_df(spark, [fact(None, 2020, 5)])), SPEC)
    assert snaps.count() == 0


def test_label_domain_reports_only_invalid_non_null(spark):
    df = states_df(spark, [("K", 2020, "great", True), ("L", 2020, None, True), ("M", 2020, "Star", True), ("N", 2020, "star", True)])
    got = sorted(r.performance_category for r in domain_violations(df, "performance_category", SPEC.bands).collect())
    assert got == ["Star", "great"]


def test_quarantine_of_invalid_labels_and_conflicting_rows(spark):
    s = states_df(
        spark,
        [
            ("K", 2020, "great", True),
            ("K", 2021, "bad", True),
            ("L", 2020, "bad", True),
            ("L", 2020, "good", True),  # two differing rows for one year
            ("M", 2020, "bad", True),
            ("M", 2020, "bad", True),  # identical rows count once
        ],
    )
    states, quarantine = snapshot_states(s, SPEC, upto=2021)
    assert sorted(r.customer_id for r in states.collect()) == ["M"]
    assert {(r.customer_id, r.reason) for r in quarantine.collect()} == {("K", "invalid_label"), ("L", "conflicting_rows")}


def test_increment_quarantines_overlaps_bad_ranges_and_conflicting_snapshots(spark):
    prior = scd_df(
        spark,
        [
            ("K", "bad", True, 2018, 2020, 2021),
            ("K", "good", True, 2020, 2021, 2021),  # overlaps the row above
            ("L", "bad", True, 2021, 2020, 2021),  # ends before it starts
            ("M", "bad", True, 2021, 2021, 2021),
            ("N", "bad", True, 2021, 2021, 2021),
        ],
    )
    snaps = states_df(spark, [("M", 2022, "bad", True), ("M", 2022, "good", True), ("N", 2022, "good", True)])
    frame = increment_frame(prior, snaps, 2021, SPEC)
    assert {r.customer_id for r in increment_quarantine(frame, SPEC).collect()} == {"K", "L", "M"}
    assert _runs(increment(prior, snaps, 2021, SPEC)) == [("N", "bad", True, 2021, 2021), ("N", "good", True, 2022, 2022)]


def test_rolling_forward_one_year_matches_the_full_build(spark):
    facts = facts_df(spark, [fact("K", 2017, 3, dimension_1="b"), fact("K", 2020, 30, dimension_1="a"), fact("L", 2021, 12)])
    clean = latest_facts(facts)
    full = build_snapshots(clean, SPEC).where(F.col("current_fiscal_year") == 2019)
    first = next_snapshot_year(seed_state(clean, SPEC), clean.where(F.col("fiscal_period") == 2019), 2019, SPEC)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, full.collect()))


def test_empty_input_gives_empty_results_with_full_schemas(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    snaps = build_snapshots(latest_facts(empty), SPEC)
    assert snaps.count() == 0 and snaps.columns == SNAPSHOT_SCHEMA.fieldNames()
    states, _ = snapshot_states(snaps, SPEC, upto=2021)
    vintage = backfill(states, 2021, SPEC)
    assert vintage.count() == 0 and vintage.columns == SCD_SCHEMA.fieldNames()

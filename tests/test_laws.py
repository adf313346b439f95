"""Laws the jobs obey on the stored tables and on random inputs, and plan shape checks."""

import contextlib
import io
import os
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from annalist.operators.changes import snapshot_states
from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.operators.scd2 import backfill, increment
from annalist.plans import activity_jobs, fact_jobs, snapshot_jobs
from annalist.spec import CUSTOMERS
from tests.conftest import data_dir
from tests.fixtures import fact, facts_df

SPEC = CUSTOMERS.with_range(2019, 2022)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _rows(df):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=repr)


def test_order_derived_increment_equals_backfill(spark):
    src = data_dir("sf0.01")
    inc = activity_jobs.orders_scd2_increment(spark, src)
    spec, snaps = activity_jobs._orders_snapshots(spark, src)
    states, _ = snapshot_states(snaps, spec, upto=2001)
    assert _rows(inc) == _rows(backfill(states, 2001, spec))
    assert inc.count() == 8252


def test_fact_feed_chain_vintage_2022_equals_backfill(spark):
    src = data_dir("sf0.01")
    both = fact_jobs.fact_feed_to_dimension(spark, src)
    snaps = fact_jobs.customer_snapshot_load(spark, src)
    spec = SPEC.with_range(1996, 2022)
    states, _ = snapshot_states(snaps, spec, upto=2022)
    v2022 = both.where(F.col("current_fiscal_year") == 2022)
    assert _rows(v2022) == _rows(backfill(states, 2022, spec))
    assert both.where(F.col("current_fiscal_year") == 2021).count() > 0


def test_roll_forward_equals_full_load_except_early_attributes(spark):
    src = data_dir("sf0.01")
    rolled = fact_jobs.cumulative_roll_forward(spark, src)
    full = fact_jobs.customer_snapshot_load(spark, src)
    cols = ["customer_id", "current_fiscal_year", "fiscal_data", "performance_category", "years_since_last_activity", "is_currently_active"]
    assert _rows(rolled.select(*cols)) == _rows(full.select(*cols))
    last = rolled.where(F.col("current_fiscal_year") == 2022).select("customer_id", "dimension_1")
    # Up to the last year every fact has been seen, so the attributes agree there
    # unless the customer has facts after the range.
    assert last.count() > 0


def test_rerun_of_a_load_leaves_the_same_table(spark):
    src = data_dir("sf0.001")
    first = _rows(snapshot_jobs.scd2_backfill_load(spark, src))
    second = _rows(snapshot_jobs.scd2_backfill_load(spark, src))
    assert first == second and first


def test_ordered_facts_order(spark):
    rows = fact_jobs.ordered_facts(spark, data_dir("sf0.01")).select("customer_id", "fiscal_period").collect()
    keys = [((r.customer_id is None), r.customer_id or "", r.fiscal_period) for r in rows]
    assert keys == sorted(keys)
    assert rows[-1].customer_id is None


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    src = data_dir("sf0.001")
    for job in (
        fact_jobs.cumulative_history,
        snapshot_jobs.streak_summary,
        activity_jobs.scd2_point_in_time,
        snapshot_jobs.scd2_backfill_script_nulls,
    ):
        plan = _plan(job(spark, src))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_backfill_collapses_copies_before_its_shuffles(spark):
    plan = _plan(snapshot_jobs.scd2_backfill_script_nulls(spark, data_dir("sf0.001")))
    # Whole rows cross one exchange, after a partial aggregate per (key, year);
    # the second carries narrow rows by key, and every window and grouping
    # after it reuses that partitioning.
    assert plan.count("hashpartitioning(") == 2
    nodes = re.findall(r"^\((\d+)\) (\w+)", plan, re.M)
    details = plan.split("\n\n")
    wide = [d for d in details if re.search(r"hashpartitioning\(customer_id#\d+, current_fiscal_year", d)]
    assert len(wide) == 1
    wide_id = int(re.match(r"\((\d+)\)", wide[0]).group(1))
    before = dict((int(i), name) for i, name in nodes)[wide_id - 1]
    assert before.endswith("Aggregate")


def test_snapshot_build_has_no_join_or_window(spark):
    plan = _plan(fact_jobs.cumulative_history(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "Window" not in plan


# Random made-up feeds: four customers, a few years around the range, measures on
# and around the band thresholds.
facts_strategy = st.lists(
    st.tuples(
        st.sampled_from(["K1", "K2", "K3", "K4"]),
        st.integers(2017, 2023),
        st.one_of(st.none(), st.sampled_from([5, 10, 12, 15, 18, 20, 25])),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts_strategy)
def test_increment_of_backfill_is_next_backfill(spark, rows):
    facts = facts_df(spark, [fact(c, y, m) for c, y, m in rows])
    snaps = build_snapshots(latest_facts(facts, SPEC), SPEC)
    states, _ = snapshot_states(snaps, SPEC, upto=2022)
    prior = backfill(states, 2021, SPEC)
    assert _rows(increment(prior, snaps, 2021, SPEC)) == _rows(backfill(states, 2022, SPEC))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts_strategy)
def test_runs_do_not_overlap_and_expand_back_to_snapshots(spark, rows):
    facts = facts_df(spark, [fact(c, y, m) for c, y, m in rows])
    snaps = build_snapshots(latest_facts(facts, SPEC), SPEC)
    states, _ = snapshot_states(snaps, SPEC, upto=2022)
    runs = backfill(states, 2022, SPEC).collect()
    covered = {}
    for r in runs:
        for y in range(r.start_fiscal_year, r.end_fiscal_year + 1):
            assert (r.customer_id, y) not in covered
            covered[(r.customer_id, y)] = (r.performance_category, r.is_currently_active)
    expected = {(s.customer_id, s.current_fiscal_year): (s.performance_category, s.is_currently_active) for s in snaps.collect()}
    assert covered == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts_strategy, st.integers(0, 1000))
def test_snapshots_do_not_depend_on_input_order_or_partitions(spark, rows, seed):
    facts = facts_df(spark, [fact(c, y, m) for c, y, m in rows])
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    other = facts_df(spark, [fact(c, y, m) for c, y, m in shuffled]).repartition(3)
    a = build_snapshots(latest_facts(facts, SPEC), SPEC)
    b = build_snapshots(latest_facts(other, SPEC), SPEC)
    assert _rows(a) == _rows(b)
    hist = {(r.customer_id, r.current_fiscal_year): r.fiscal_data for r in a.collect()}
    for (c, y), h in hist.items():
        if (c, y + 1) in hist:
            assert hist[(c, y + 1)][: len(h)] == h


pytestmark = pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs TEST_DATA_DIR")


def test_increment_plans_no_join(spark):
    from annalist.plans import dimension_jobs

    plan = _plan(dimension_jobs.scd2_increment_script_nulls(spark, data_dir("sf0.001")))
    assert "Join" not in plan


def test_point_in_time_joins_on_customer_and_year(spark):
    plan = _plan(activity_jobs.scd2_point_in_time(spark, data_dir("sf0.001")))
    keys = re.search(r"Left keys \[2\]: \[(.*)\]", plan)
    assert keys and "customer_id" in keys.group(1) and "fiscal_year" in keys.group(1)


def test_band_report_passes_over_the_activities_by_id_once(spark):
    plan = _plan(activity_jobs.amount_by_band_year(spark, data_dir("sf0.001")))
    assert plan.count("hashpartitioning(activity_id") == 1

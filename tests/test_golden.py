"""The golden fixture: snapshots, backfill and increment worked out by hand."""

from pyspark.sql import functions as F

from annalist.operators.changes import snapshot_states
from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.operators.scd2 import backfill, increment
from annalist.spec import CUSTOMERS, SNAPSHOT_SCHEMA
from tests.fixtures import (
    GOLDEN_SNAPSHOTS,
    GOLDEN_VINTAGE_2021,
    GOLDEN_VINTAGE_2022,
    golden_facts,
)

SPEC = CUSTOMERS.with_range(2019, 2022)


def _snapshots(spark):
    return build_snapshots(latest_facts(golden_facts(spark), SPEC), SPEC)


def _runs(df):
    return {
        (r.customer_id, r.performance_category, r.is_currently_active, r.start_fiscal_year, r.end_fiscal_year)
        for r in df.collect()
    }


def test_snapshot_rows_match_hand_worked_values(spark):
    snaps = _snapshots(spark)
    got = {
        (r.customer_id, r.current_fiscal_year): (r.performance_category, r.is_currently_active, r.years_since_last_activity)
        for r in snaps.collect()
    }
    assert snaps.count() == len(GOLDEN_SNAPSHOTS) == 19
    assert got == GOLDEN_SNAPSHOTS


def test_snapshot_schema_is_declared_order(spark):
    assert _snapshots(spark).columns == SNAPSHOT_SCHEMA.fieldNames()


def test_histories_carry_whole_entries_in_order(spark):
    snaps = _snapshots(spark)
    years = {
        (r.customer_id, r.current_fiscal_year): [e.fiscal_year for e in r.fiscal_data] for r in snaps.collect()
    }
    assert years[("A", 2022)] == [2019, 2020, 2021, 2022]
    assert years[("C", 2022)] == [2019]
    assert years[("D", 2022)] == [2019, 2022]
    assert years[("E", 2022)] == [2022]
    assert years[("F", 2022)] == [2021]
    f = snaps.where((F.col("customer_id") == "F") & (F.col("current_fiscal_year") == 2022)).first()
    assert f.fiscal_data[0].measure_1 is None


def test_backfill_vintage_2021(spark):
    states, quarantine = snapshot_states(_snapshots(spark), SPEC, upto=2021)
    vintage = backfill(states, 2021, SPEC)
    assert quarantine.count() == 0
    assert _runs(vintage) == GOLDEN_VINTAGE_2021
    assert {r.current_fiscal_year for r in vintage.collect()} == {2021}


def test_backfill_vintage_2022(spark):
    states, _ = snapshot_states(_snapshots(spark), SPEC, upto=2022)
    assert _runs(backfill(states, 2022, SPEC)) == GOLDEN_VINTAGE_2022


def test_increment_equals_backfill(spark):
    snaps = _snapshots(spark)
    states, _ = snapshot_states(snaps, SPEC, upto=2021)
    prior = backfill(states, 2021, SPEC)
    nxt = increment(prior, snaps, 2021, SPEC)
    assert _runs(nxt) == GOLDEN_VINTAGE_2022
    assert nxt.count() == 13
    assert {r.current_fiscal_year for r in nxt.collect()} == {2022}

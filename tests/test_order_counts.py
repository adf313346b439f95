"""Counts on the order-derived facts, worked out independently of Spark, at sf0.01."""

import pytest
from pyspark.sql import functions as F

from annalist.operators import scd2
from annalist.operators.changes import built_states
from annalist.operators.cumulative import build_snapshots
from annalist.plans import activity_jobs
from annalist.plans.common import customer_spec
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def orders(spark):
    src = data_dir("sf0.01")
    facts = activity_jobs.orders_fiscal_facts(spark, src).cache()
    spec = customer_spec(spark, src, 1995, 2001)
    snaps = build_snapshots(facts, spec).cache()
    return spark, src, facts, spec, snaps


def test_fact_and_snapshot_counts(orders):
    spark, src, facts, spec, snaps = orders
    assert facts.count() == 7895
    assert snaps.count() == 10067
    assert snaps.select(F.sum(F.size("fiscal_data"))).first()[0] == 32450


def test_latest_year_bands(orders):
    spark, src, facts, spec, snaps = orders
    latest = snaps.where(F.col("current_fiscal_year") == 2001)
    assert latest.count() == 1500
    assert latest.where(F.col("is_currently_active")).count() == 885
    bands = {r.performance_category: r["count"] for r in latest.groupBy("performance_category").count().collect()}
    assert bands == {"star": 287, "good": 170, "average": 383, "bad": 660}


def test_backfill_and_increment_branch_counts(orders):
    spark, src, facts, spec, snaps = orders
    v2000 = scd2.backfill(built_states(snaps, spec, upto=2000), 2000, spec)
    assert v2000.count() == 7085
    frame = scd2.increment_frame(v2000, snaps, 2000, spec).cache()
    assert scd2.closed_rows(v2000, 2000).count() == 5588
    assert scd2.unchanged(frame, 2000, spec).count() == 333
    assert scd2.changed_rows(frame, 2000, spec).count() == 2 * 1164
    assert scd2.new_rows(frame, 2000, spec).count() == 3
    assert scd2.increment_from_frame(frame, 2000, spec).count() == 8252


def test_empty_histories_when_the_range_starts_later(orders):
    spark, src, facts, spec, snaps = orders
    later = build_snapshots(facts, customer_spec(spark, src, 1996, 2001))
    assert later.where(F.size("fiscal_data") == 0).count() == 340

"""Approximate reports within their stated error, and late-fact restatement on a small feed."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from annalist.operators import cumulative as cum
from annalist.operators.facts import latest_facts
from annalist.operators.reports import snapshot_diff
from annalist.plans import fact_jobs, snapshot_jobs
from annalist.sources import read_facts, read_snapshots
from annalist.spec import CUSTOMERS
from tests.conftest import data_dir
from tests.fixtures import RECEIVED, fact, facts_df


def test_quantiles_have_ranks_within_one_percent(spark):
    src = data_dir("sf0.1")
    got = {r.fiscal_period: r for r in fact_jobs.approx_measure_quantiles(spark, src).collect()}
    values = defaultdict(list)
    for r in read_facts(spark, src).where(F.col("measure_1").isNotNull()).select("fiscal_period", "measure_1").collect():
        values[r.fiscal_period].append(r.measure_1)
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].rows == n
        for q, v in ((0.5, got[year].median_measure_1), (0.9, got[year].p90_measure_1)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (year, q)


def test_approximate_distinct_customers_within_five_percent(spark):
    src = data_dir("sf0.1")
    snaps = read_snapshots(spark, src)
    exact = {
        (r.current_fiscal_year, r.performance_category): r.n
        for r in snaps.groupBy("current_fiscal_year", "performance_category").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    est = {
        (r.current_fiscal_year, r.performance_category): r.customers_estimate
        for r in snapshot_jobs.approx_customers_by_band_year(spark, src).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 0.5), k


def test_late_restatement_diff_on_a_small_feed(spark):
    spec = CUSTOMERS.with_range(2019, 2022)
    late = dt.datetime(2024, 1, 1)
    # Made-up customers and facts for the test.
    rows = [
        fact("C0000000001", 2020, 25),
        fact("C0000000001", 2020, 5, received=late),  # restated late: band drops from 2020 on
        fact("C0000000002", 2021, 12),
        fact("C0000000003", 2019, 18, received=late),  # only known late: new rows
    ]
    facts = facts_df(spark, rows)
    before = cum.build_snapshots(latest_facts(facts.where(F.col("received_at") < F.lit(RECEIVED + dt.timedelta(days=1))), spec), spec)
    after = cum.build_snapshots(latest_facts(facts, spec), spec)
    got = {(r.customer_id, r.current_fiscal_year): (r.change, r.performance_category_before, r.performance_category_after) for r in snapshot_diff(before, after, spec).collect()}
    assert got == {
        ("C0000000001", 2020): ("changed", "star", "bad"),
        ("C0000000001", 2021): ("changed", "star", "bad"),
        ("C0000000001", 2022): ("changed", "star", "bad"),
        ("C0000000003", 2019): ("new", None, "good"),
        ("C0000000003", 2020): ("new", None, "good"),
        ("C0000000003", 2021): ("new", None, "good"),
        ("C0000000003", 2022): ("new", None, "good"),
    }

"""Jobs that keep tables return, after their source changed, what they return from an empty store."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.plans import activity_jobs, dimension_jobs, fact_jobs
from annalist.plans.fact_jobs import roll_snapshots_forward
from annalist.spec import CUSTOMERS
from tests.compare import multiset
from tests.conftest import data_dir
from tests.fixtures import fact, facts_df, golden_facts

TABLES = ["period_facts", "activity_records", "scd_vintages", "customer_snapshots", "performance_bands"]


def fewer(spark, name):
    """The table without about half of its customers and without one year, so that whole partitions vanish."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    if name == "performance_bands":
        return rows.where("band <> 'good'")  # other thresholds
    years = {"period_facts": "fiscal_period", "activity_records": "year(activity_ts)", "scd_vintages": "end_fiscal_year"}
    return rows.where("crc32(customer_id) % 2 = 0").where(F.expr(years.get(name, "current_fiscal_year")) != 1996)


@pytest.mark.parametrize(
    "job",
    [
        fact_jobs.fact_feed_to_dimension,
        fact_jobs.customer_snapshot_load,
        fact_jobs.late_fact_restatement,
        dimension_jobs.scd2_roll_forward,
        activity_jobs.fiscal_facts_from_activity,
    ],
)
def test_a_rerun_sees_changed_tables(spark, tmp_path, job):
    changing, fresh = str(tmp_path / "changing"), str(tmp_path / "fresh")
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{changing}/{name}.parquet")
    before = multiset(job(spark, changing).collect())
    for name in TABLES:
        for folder in (changing, fresh):
            fewer(spark, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.catalog.clearCache()
    want = multiset(job(spark, fresh).collect())
    assert want != before
    assert multiset(job(spark, changing).collect()) == want
    assert multiset(job(spark, changing).collect()) == want  # and once more, from finished steps


def test_a_roll_forward_starts_anew_when_its_facts_change(spark, tmp_path):
    spec, target = CUSTOMERS.with_range(2019, 2022), str(tmp_path / "rolled")
    first = latest_facts(golden_facts(spark), spec)
    roll_snapshots_forward(spark, first, spec, target)
    for rows in ([fact("A", 2021, 12)], [fact("B", 2019, 30), fact("A", 2021, 12)]):  # made-up facts
        clean = latest_facts(facts_df(spark, rows), spec)
        got = Counter(map(str, roll_snapshots_forward(spark, clean, spec, target).collect()))
        assert got == Counter(map(str, build_snapshots(clean, spec).collect()))

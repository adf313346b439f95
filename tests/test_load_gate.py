"""The load gate writes clean snapshots and refuses dirty ones, reporting why."""

import os
import tempfile

from pyspark.sql import functions as F

from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.plans.snapshot_jobs import gate_snapshots
from annalist.spec import CUSTOMERS
from tests.fixtures import golden_facts

SPEC = CUSTOMERS.with_range(2019, 2022)


def test_clean_snapshots_pass_and_are_stored(spark):
    snaps = build_snapshots(latest_facts(golden_facts(spark), SPEC), SPEC)
    base = tempfile.mkdtemp(prefix="annalist-gate-")
    out = gate_snapshots(spark, snaps, SPEC, f"{base}/t", f"{base}/r").first()
    assert (out.rows, out.repeated_keys, out.band_violations, out.written) == (19, 0, 0, True)
    parts = {d for d in os.listdir(f"{base}/t") if d.startswith("current_fiscal_year=")}
    assert parts == {f"current_fiscal_year={y}" for y in range(2019, 2023)}


def test_dirty_snapshots_are_refused_with_reports(spark):
    snaps = build_snapshots(latest_facts(golden_facts(spark), SPEC), SPEC)
    # A made-up bad label and a repeated key, added for the test.
    bad = snaps.where(F.col("customer_id") == "A").limit(1).withColumn("performance_category", F.lit("Star"))
    dirty = snaps.unionByName(bad)
    base = tempfile.mkdtemp(prefix="annalist-gate-")
    out = gate_snapshots(spark, dirty, SPEC, f"{base}/t", f"{base}/r").first()
    assert (out.rows, out.repeated_keys, out.band_violations, out.written) == (20, 1, 1, False)
    assert not os.path.exists(f"{base}/t")
    keys = spark.read.parquet(f"{base}/r/repeated_keys").first()
    assert (keys.rows, keys.distinct_rows) == (2, 2)

"""Multi-step jobs resume after a stop and end with the same tables."""

import tempfile

from pyspark.sql import functions as F

from annalist.operators import scd2
from annalist.operators.changes import built_states
from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.plans import dimension_jobs
from annalist.plans.fact_jobs import load_dimension_chain, roll_snapshots_forward
from annalist.plans.store import fingerprint, ledger_steps
from annalist.spec import CUSTOMERS
from tests.conftest import data_dir
from tests.fixtures import golden_facts


def _rows(df):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=repr)


def test_roll_forward_resumes_after_a_stop(spark):
    full_spec = CUSTOMERS.with_range(2019, 2022)
    clean = latest_facts(golden_facts(spark), full_spec)
    target = tempfile.mkdtemp(prefix="annalist-roll-")
    # A run stopped after 2020: only the first two years were written.
    inputs = fingerprint(clean, settings=full_spec.bands)
    roll_snapshots_forward(spark, clean, full_spec.with_range(2019, 2020), target)
    assert ledger_steps(spark, f"{target}/_ledger", inputs) == [2019, 2020]
    resumed = roll_snapshots_forward(spark, clean, full_spec, target)
    assert ledger_steps(spark, f"{target}/_ledger", inputs) == [2019, 2020, 2021, 2022]
    assert _rows(resumed) == _rows(build_snapshots(clean, full_spec))


def test_dimension_chain_resumes_after_a_stop(spark):
    spec = CUSTOMERS.with_range(2019, 2022)
    snaps = build_snapshots(latest_facts(golden_facts(spark), spec), spec)
    target = tempfile.mkdtemp(prefix="annalist-chain-")
    first = load_dimension_chain(spark, snaps, 2020, 2020, spec, target)
    both = load_dimension_chain(spark, snaps, 2020, 2022, spec, target)
    inputs = fingerprint(built_states(snaps, spec), settings=spec.bands)
    assert ledger_steps(spark, f"{target}/_ledger", inputs) == [2020, 2021, 2022]
    assert _rows(both.where(F.col("current_fiscal_year") == 2020)) == _rows(first)
    want = scd2.backfill(built_states(snaps, spec, upto=2022), 2022, spec)
    assert _rows(both.where(F.col("current_fiscal_year") == 2022)) == _rows(want)


def test_changed_pairs_nest_the_changed_rows(spark):
    src = data_dir("sf0.01")
    pairs = dimension_jobs.scd2_changed_pairs(spark, src).select("customer_id", "records.*")
    assert _rows(pairs) == _rows(dimension_jobs.scd2_changed_rows(spark, src))

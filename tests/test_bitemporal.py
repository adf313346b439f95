"""At any instant, the versions known then are the dimension built from the facts received until then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from annalist.operators.bitemporal import known_versions
from annalist.operators.changes import built_states
from annalist.operators.cumulative import build_snapshots
from annalist.operators.facts import latest_facts
from annalist.operators.scd2 import backfill
from annalist.sources import read_facts
from annalist.spec import CUSTOMERS
from tests.compare import multiset
from tests.conftest import data_dir
from tests.fixtures import fact, facts_df

VERSION = ["customer_id", "performance_category", "is_currently_active", "start_fiscal_year", "end_fiscal_year"]


def known_at(versions, instant):
    known = (F.col("known_from") <= F.lit(instant)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(instant)))
    return multiset(versions.where(known).select(*VERSION).collect())


def built_at(facts, instant, spec):
    snapshots = build_snapshots(latest_facts(facts.where(F.col("received_at") <= F.lit(instant)), spec), spec)
    return multiset(backfill(built_states(snapshots, spec), spec.last_period, spec).select(*VERSION).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_slice_is_the_dimension_of_its_day(spark, scale):
    facts = read_facts(spark, data_dir(scale)).cache()
    versions = known_versions(facts).cache()
    received = sorted(r[0] for r in facts.select("received_at").distinct().collect())
    for instant in [received[i * (len(received) - 1) // 5] for i in range(6)] + [received[0] - dt.timedelta(days=1)]:
        assert known_at(versions, instant) == built_at(facts, instant, CUSTOMERS), instant
    assert versions.where("known_to is null").count() < versions.count()


def test_stays_by_hand(spark):
    day = [dt.datetime(2023, 1, 1) + dt.timedelta(days=n) for n in range(6)]
    spec = CUSTOMERS.with_range(2019, 2021)
    # Made-up facts. A: star, restated to bad, back to star; the fourth receipt changes no band. B: differing rows tie, then one wins.
    rows = [fact("A", 2020, m, received=day[n]) for n, m in enumerate([25, 5, 22, 30])]
    rows += [fact("B", 2021, 12, received=day[1]), fact("B", 2021, 18, received=day[1]), fact("B", 2021, 18, received=day[2])]
    rows += [fact("C", 2018, 25, received=day[0]), fact("C", 2020, 25, received=day[5]), fact(None, 2020, 1), fact("D", 2022, 9)]
    star, bad = [[("A", b, True, 2020, 2020), ("A", b, False, 2021, 2021)] for b in ("star", "bad")]
    want = [(*v, day[0], day[1]) for v in star] + [(*v, day[1], day[2]) for v in bad] + [(*v, day[2], None) for v in star]
    want += [("B", "good", True, 2021, 2021, day[2], None)]
    want += [("C", "bad", None, 2019, 2021, day[0], day[5]), ("C", "bad", None, 2019, 2019, day[5], None)]
    want += [("C", "star", True, 2020, 2020, day[5], None), ("C", "star", False, 2021, 2021, day[5], None)]
    assert multiset(known_versions(facts_df(spark, rows), spec).collect()) == multiset(want)
    assert known_versions(facts_df(spark, [])).count() == 0

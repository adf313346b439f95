"""Ranges of any width, joined and summed without expanding them, against comparing every pair."""

import random
from itertools import product

from pyspark.sql import functions as F

from annalist.operators.quality import range_violations
from annalist.operators.ranges import interval_join, range_blocks, totals_at
from annalist.operators.scd2 import newest_point_in_time, point_in_time
from tests.compare import multiset
from tests.fixtures import scd_df

MOST, LEAST = 2_147_483_647, -2_147_483_648


def test_join_and_totals_equal_a_comparison_of_all_pairs(spark):
    random.seed(2)
    edges = [LEAST, -9, -1, 0, 1, 7, 8, 1996, 2022, 2_000_000_000, MOST]
    ranges = [(random.choice("ab"), *random.choices(edges, k=2), i) for i in range(60)]
    ranges += [("a", s := random.randint(-50, 50), s + random.randint(-2, 40), i) for i in range(60, 120)] + [(None, 0, 9, 999)]
    points = [(k, p) for k in "ab" for p in [*edges, *range(-60, 90, 7)]] + [(None, 5)]
    r = spark.createDataFrame(ranges, "k string, s int, e int, n int")
    p = spark.createDataFrame(points, "k string, p int")
    want = multiset((k, q, s, e, n) for (k, q), (j, s, e, n) in product(points, ranges) if k is not None and k == j and s <= q <= e)
    assert multiset(interval_join(p, r, ["k"], "p", "s", "e").collect()) == want
    values = sorted({q for _, q in points})
    got = totals_at(spark.createDataFrame([(v,) for v in values], "p int"), r, "p", "s", "e", {"n": F.col("n")}).collect()
    assert dict(map(tuple, got)) == {v: sum(hits) if (hits := [n for _, s, e, n in ranges if s <= v <= e]) else None for v in values}
    assert r.select(F.max(F.size(range_blocks(F.col("s"), F.col("e"))))).first()[0] <= 64


def test_absurd_ranges_are_reported_and_looked_up(spark):
    # Made-up dimension rows: one ends in two billion years, one began as long ago.
    rows = [("A", "good", True, 2000, 2_000_000_000, 2021), ("A", "bad", True, 2005, 2006, 2021), ("B", "star", None, -2_000_000_000, 2003, 2021)]
    dims = scd_df(spark, rows)
    assert multiset(range_violations(dims).collect()) == multiset(
        [("A", 2021, "bad_range", None, None, None, None), ("A", 2021, "overlap", 2000, 2_000_000_000, 2005, 2006)]
    )
    events = spark.createDataFrame([("A", 2005), ("A", 1999), ("A", 2022), ("B", 1995)], "customer_id string, fiscal_year int")
    want = [("A", 2005, "good"), ("A", 2005, "bad"), ("A", 1999, None), ("A", 2022, "good"), ("B", 1995, "star")]
    for found in (point_in_time(events, dims, 2021, (1995, 2022)), newest_point_in_time(events, dims, (1995, 2022))):
        assert multiset(found.select("customer_id", "fiscal_year", "performance_category").collect()) == multiset(want)


def test_an_event_gets_each_combination_of_the_chosen_columns_once(spark):
    # Made-up overlapping rows of one customer: two with the same label.
    dims = scd_df(spark, [("A", "good", True, 2000, 2005, 2021), ("A", "good", False, 2001, 2004, 2021), ("A", "bad", True, 2002, 2002, 2021)])
    events = spark.createDataFrame([("A", 2002), ("A", 2003), ("A", 2010)], "customer_id string, fiscal_year int")
    found = point_in_time(events, dims, 2021, (2000, 2020), values=["performance_category"])
    assert multiset(found.collect()) == multiset([("A", 2002, "good"), ("A", 2002, "bad"), ("A", 2003, "good"), ("A", 2010, None)])

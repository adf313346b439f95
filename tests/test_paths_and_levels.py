"""Frequent paths and changes of level, against trying every pattern and every segmentation."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from annalist.operators.levels import LEAST_NOISE, PENALTY, SHORTEST, level_changes, segment_ends
from annalist.operators.paths import frequent_paths, paths
from tests.fixtures import fact, facts_df, states_df


def test_frequent_paths_equal_counting_every_pattern(spark):
    random.seed(8)
    bands = ["star", "good", "average", None]
    own = {f"C{i}": random.choices(bands, weights=[1, 3, 3, 1], k=random.randint(1, 9)) for i in range(70)} | {"N": [None]}
    states = states_df(spark, [(c, 2000 + 2 * i, b, True) for c, path in own.items() for i, b in enumerate(path)])
    follow, total = Counter(), 0
    for path in own.values():
        labels = [b for b in path if b]
        labels = [b for i, b in enumerate(labels) if not i or labels[i - 1] != b]
        total += bool(labels)
        follow.update({tuple(p) for n in range(1, len(labels) + 1) for p in combinations(labels, n)})
    want = {(">".join(p), len(p), n, n / total) for p, n in follow.items() if n * 100 >= 5 * total}
    assert set(map(tuple, frequent_paths(paths(states), 5).collect())) == want
    assert len(want) > 30
    assert frequent_paths(paths(states_df(spark, [])), 5).count() == 0


def cost(values, ends, penalty):
    total, start = 0.0, 0
    for end in ends:
        part = values[start:end]
        total += sum((v - sum(part) / len(part)) ** 2 for v in part) + penalty
        start = end
    return total


def test_segmentation_is_the_best_of_all(spark):
    random.seed(9)
    rows = []
    for n in [1, 2, 3, *range(4, 12)] * 6:
        level = random.choice([0, 10])
        rows.append(([level + random.choice([0, 0, 8]) * (i > n // 2) + random.random() * 3 for i in range(n)], random.choice([0.5, 4.0, 40.0])))
    found = spark.createDataFrame(rows, "v array<double>, p double").select("v", "p", segment_ends(F.col("v"), F.col("p"))).collect()
    levels = Counter()
    for values, penalty, ends in found:
        n = len(values)
        options = [[*cut, n] for k in range(n) for cut in combinations(range(1, n), k)]
        allowed = [o for o in options if len(o) == 1 or min(b - a for a, b in zip([0, *o], o)) >= SHORTEST]
        assert ends in allowed
        assert cost(values, ends, penalty) == pytest.approx(min(cost(values, o, penalty) for o in allowed))
        levels[len(ends)] += 1
    assert len(levels) > 2


def test_level_changes_by_hand(spark):
    # Made-up measures: one lasting rise, one single odd year, one short history, one steady customer.
    own = {"A": [5, 5.5, 5, 18, 18.5, 18, 18], "B": [9, 9, 9, 30, 9, 9, 9], "C": [1, 30, 30], "D": [7] * 9}
    clean = facts_df(spark, [fact(c, 2000 + i, m) for c, values in own.items() for i, m in enumerate(values)] + [fact("A", 2010, None)])
    got = level_changes(clean).collect()
    assert [tuple(r) for r in got] == [("A", 2003, 5.1667, 18.125, 3, 4)]
    assert PENALTY * LEAST_NOISE * math.log(7) < 1.5  # far below the gain of that rise
    assert level_changes(facts_df(spark, [])).count() == 0

import random

import numpy as np
import pytest

from annalist.llm.quality_model import FactorisationMachine, features, scored
from tests.llm.helpers import no_documents, odd_documents


def test_scores_are_sums_over_all_pairs():
    machine = FactorisationMachine(50)
    machine.table[:] = np.random.default_rng(1).normal(size=machine.table.shape)
    index, value = np.array([3, 8, 20, 41]), np.array([0.5, 1, 2, 0.1], np.float32)
    want = sum(machine.table[i, 0] * x for i, x in zip(index, value))
    want += sum(
        machine.table[index[a], 1:] @ machine.table[index[b], 1:] * value[a] * value[b] for a in range(4) for b in range(a)
    )
    assert machine.logit(index, value)[0] == pytest.approx(want, rel=1e-4)


def test_features_are_distinct_and_in_range():
    for text in ["", "a", "A|B!! ** 1 2 3\n\nA|B", "x" * 10_000]:
        index, value = features(text, [None, -3, 10**12])
        assert len(set(index.tolist())) == len(index) == len(value) and np.isfinite(value).all()


def test_held_out_documents_are_told_apart(spark):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "ba de ki lo mu".split() for b in "na po ri su te".split()]

    def text(good):
        chosen = [draw.choice(words) for _ in range(draw.randrange(20, 200))]
        return " ".join(chosen if good else [w + "%%" for w in chosen])

    rows = [(100 + i, text(i % 4), "en", "a", 100, None, None, None) for i in range(600)]
    docs = odd_documents(spark, rows)
    labels = spark.createDataFrame([(100 + i, int(i % 4 > 0)) for i in range(600)] + [(1, None)], "doc_id long, quality int")
    got = scored(docs, labels, fold=1, of=3).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [(r.predicted, int((r.doc_id - 100) % 4 > 0)) for r in got if r.held_out and r.doc_id and r.doc_id >= 100]
    assert len(held) > 100 and sum(a == b for a, b in held) > 0.95 * len(held)


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert scored(no_documents(spark), none, fold=1, of=3).count() == 0
    assert {r.score for r in scored(odd_documents(spark), none, fold=1, of=3).collect()} == {0.5}

import random
from collections import Counter

import pytest

from annalist.llm import long_repeats
from annalist.llm.long_repeats import LENGTH, without_repeats
from tests.llm.helpers import no_documents, odd_documents


def plainly(texts):
    count = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if count[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("crowd", [2000, 3])
def test_removal_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(long_repeats, "CROWD", crowd)
    draw = random.Random(8)

    def word():
        return "".join(draw.choices("abcdefé", k=draw.randrange(1, 9)))

    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = ["ab" * 300, "x" * LENGTH, "x" * (LENGTH + 1), "x" * 199, "abc" * 900 + "."]
    for _ in range(120):
        parts = [" ".join(word() for _ in range(draw.randrange(50)))]
        for _ in range(draw.randrange(3)):
            passage = draw.choice(passages)
            start = draw.randrange(80)
            parts += [passage[start : start + draw.randrange(150, 400)], " ".join(word() for _ in range(draw.randrange(40)))]
        texts.append(draw.choice(["", " "]).join(parts))
    docs = odd_documents(spark, [(100 + i, t, "en", "a", 1, None, None, None) for i, t in enumerate(texts)])
    docs = docs.filter("length(coalesce(text, '')) < 10000")
    got = sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect())
    assert got == plainly([(r.text or "").encode() for r in docs.collect()])


def test_long_texts_and_no_rows(spark):
    rows = {r.doc_id: r for r in without_repeats(odd_documents(spark)).collect()}
    assert rows[8].n_removed == rows[8].n_bytes == 50_000 and rows[7].n_removed == rows[7].n_bytes
    assert without_repeats(no_documents(spark)).count() == 0

import random
import re

import numpy as np
import pytest
import xxhash

from annalist.llm import simhash
from annalist.llm.components import components
from annalist.llm.simhash import fingerprint, near_duplicates, near_links, without_near_duplicates
from tests.llm.helpers import no_documents, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = dict.fromkeys(prints)
    for start in sorted(prints):
        if root[start] is None:
            todo = [start]
            while todo:
                x = todo.pop()
                if root[x] is None:
                    root[x] = start
                    todo += [y for y in prints if root[y] is None and (x ^ y).bit_count() <= 3]
    return root


def test_fingerprints_match_plain_ones():
    for text in ["", " ", "One", "one Two", "a b c", "A b c d", "É é ß x y\x0bz a b c a b c", "\x1c a\x85b c d"]:
        assert fingerprint(text) == plain_fingerprint(text), text


@pytest.mark.parametrize("part", [4096, 40])
def test_components_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART_ROWS", part)
    draw = random.Random(7)
    prints = {draw.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 2**63}
    for base in sorted(prints)[:8]:  # clusters that drift away from where they began
        for _ in range(120):
            base ^= sum({1 << draw.randrange(64) for _ in range(3)})
            prints.add(base)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = {r.node: r.root for r in components(near_links(table)).collect()}
    got, want = {}, {}
    for p, s in zip(prints, signed):
        got.setdefault(roots.get(s, s), set()).add(p)
    for p, r in plain_components(prints).items():
        want.setdefault(r, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_one_row_of_each_component_stays(spark):
    text = " ".join(f"word{i % 71}x{i}" for i in range(3000))
    near = [(50 - i, text.replace(f"x{i * 40 + 7} ", "y "), "en", "a", 1, None, None, None) for i in range(5)]
    docs = odd_documents(spark, near)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {got[i].component_id for i in (46, 47, 48, 49, 50)} == {46}
    assert {got[i].component_id for i in (1, 2, 3)} == {1} and {got[i].component_id for i in (4, 5, 6)} == {4}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "4", "7", "8", "9", "46", "None"])


def test_no_rows(spark):
    assert near_duplicates(no_documents(spark)).count() == 0
    assert without_near_duplicates(no_documents(spark)).count() == 0

import hashlib
import re
from collections import defaultdict

from annalist.llm.exact_dedup import duplicate_groups, without_copies
from tests.llm.helpers import no_documents, odd_documents


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    best = {}
    for text, members in groups.items():
        first = min(members, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        best[hashlib.sha256(text.encode()).hexdigest()] = (first.doc_id, len(members))
    return best


def test_groups_match_brute_force(spark):
    # A made-up text that many rows share, next to many that few share.
    many = [(100 + i, "the same " + " " * (i % 3) + "text", "en", "a", 1, None, None, None) for i in range(500)]
    few = [(1000 + i, f"text {i // 2}", "en", "a", 1, None, None, None) for i in range(400)]
    docs = odd_documents(spark, [*many, *few])
    got, best = duplicate_groups(docs).collect(), expected(docs.collect())
    assert len(got) == docs.count()
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == best
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(best)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_one_whole_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["3", "5", "7", "None", "8", "9"])


def test_no_rows(spark):
    assert duplicate_groups(no_documents(spark)).count() == 0
    assert without_copies(no_documents(spark)).count() == 0

"""Benchmark passages found in documents, against a search word by word."""

import random
import re
from hashlib import sha256

from annalist.llm import decontamination
from annalist.llm.decontamination import benchmark_hits, leak_counts
from annalist.llm.pattern_search import PatternSearch
from tests.llm.helpers import no_documents, odd_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window=10):
    """Every window of every item tried at every word."""
    words = words_of(text)
    hit, found = set(), set()
    for item, passage in items:
        own = words_of(passage)
        for i in range(max(len(own) - window + 1, min(1, len(own)))):
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add("" if item is None else str(item))
    ids = ",".join(sorted(found)).encode()
    return len(words), len(hit), len(found), sha256(ids).hexdigest(), bool(hit)


def check(spark, docs, items):
    table = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    got = sorted(map(tuple, leak_counts(benchmark_hits(docs, table)).collect()), key=repr)
    pairs = [row[:2] for row in items]
    assert got == sorted(((r.doc_id, *by_hand(r.text, pairs)) for r in docs.select("doc_id", "text").collect()), key=repr)
    return got


def test_equals_a_search_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_CHARS", 400)  # several parts
    random.seed(5)
    vocabulary = ["a", "bb", "Ccc", "été", "d4", "ee-ff", "日本語", "z"]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(0, 60))) for _ in range(60)]
    # Made-up benchmark items: passages of the documents, short items, repeated ids and empty ones.
    items = [(i % 17, " ".join(texts[i].split()[3:25]).upper(), "x") for i in range(25)]
    items += [(90, "z a bb", "x"), (91, "日本語", None), (92, None, "x"), (93, " .,; ", "x"), (None, texts[40], "x"), (94, texts[0], "x")]
    docs = [(i, ", ".join(text.split(" "))) for i, text in enumerate(texts + [" and ".join(texts[:9])])]
    got = check(spark, spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {row[-1] for row in got} == {True, False}


def test_odd_documents_and_empty_tables(spark):
    docs = odd_documents(spark)
    long = docs.filter("doc_id = 7").first().text
    check(spark, docs, [(1, "One. Two! THREE?", "x"), (2, " ".join(long.split()[-12:]), "x"), (3, "x" * 50_000, "x")])
    check(spark, docs, [])
    check(spark, no_documents(spark), [(1, "one two three", "x")])


def test_occurrences_of_short_and_overlapping_strings():
    random.seed(6)
    buffer = bytes(random.choices(b"ab ", k=20_000))
    for strings in ([b"a"], [b"ab", b"ba", b"abab"], [buffer[i : i + 12 + i % 5] for i in range(0, 15_000, 501)]):
        strings = sorted(set(strings))
        want = {(i, k) for k, s in enumerate(strings) for i in range(len(buffer)) if buffer.startswith(s, i)}
        assert sorted(PatternSearch(strings).occurrences(buffer)) == sorted(want)

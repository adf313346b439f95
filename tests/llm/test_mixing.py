import pytest

from annalist.llm.mixing import document_sizes, mixed, mixing_plan, source_targets, with_copies
from tests.llm.helpers import no_documents, odd_documents


def level_by_level(sizes, weights=(1, 2, 3), most=3):
    """Targets by resharing the excess again and again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sizes)}
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > most * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
            open_.remove(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "c": 900, "d": 20, "e": 60}, {"a": 10, "b": 20, "c": 30, "d": 600},
    {"a": 0, "b": 7}, {"a": 0, "b": 0}, {"a": 4},
])
def test_targets_match_resharing(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(totals).collect()}
    assert got == pytest.approx(level_by_level(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 200), "en", f"s{i % 5 if i % 3 else 0}", 1, None, None, None) for i in range(3000)]
    docs = odd_documents(spark, rows)
    sizes = document_sizes(docs)
    taken = with_copies(sizes, mixing_plan(sizes)).selectExpr("plan.*", "size", "copies").collect()
    assert len(taken) == docs.count() and max(r.copies for r in taken) <= 3
    for source in {r.of for r in taken if (r.of or "").startswith("s")}:
        own = [r for r in taken if r.of == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
    whole = mixed(docs)
    assert whole.columns == docs.columns
    assert whole.count() == sum(r.copies for r in taken)
    assert sorted(map(str, whole.select("doc_id").collect())) == sorted(map(str, mixed(docs).select("doc_id").collect()))


def test_sources_of_one_document_are_drawn_by_their_fraction(spark):
    sizes = spark.range(3000).selectExpr("id as doc_id", "lpad(id, 5, '0') as source", "100L as size")
    taken = with_copies(sizes, mixing_plan(sizes, weights=(1, 2, 6))).selectExpr("plan.*", "copies").collect()
    for fraction in (1 / 3, 2 / 3):
        own = [r.copies for r in taken if r.fraction == pytest.approx(fraction)]
        assert len(own) == 1000 and sum(own) == pytest.approx(1000 * fraction, abs=60)


def test_no_rows(spark):
    assert mixed(no_documents(spark)).count() == 0

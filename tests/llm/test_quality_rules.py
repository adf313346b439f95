import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from annalist.llm.quality_rules import MEASURES, UNLIKE, host_verdicts, judged, measure, shrunk_rates
from tests.llm.helpers import no_documents, odd_documents


def plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_measures_match_plain_counts():
    texts = ["", "a b c", "a b c a b c", "a a a a", "x\n x\nx\n\n\n", "é#   *|\x85<>\x1f b", "a b a b a b a\nq r s\nq r s"]
    for text in texts:
        assert measure(text) == plainly(text), text


def test_a_host_of_failing_documents_goes_as_a_whole(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(100 + i, good if i % 2 or i > 900 else "short", "en", "bad" if i < 400 and i % 40 else "fine", 1, None, None, None)
            for i in range(2000)]
    rows = [(r[0], "short" if r[3] == "bad" and r[0] % 20 else r[1], *r[2:]) for r in rows]
    docs = odd_documents(spark, rows)
    got = judged(docs).collect()
    assert len(got) == docs.count()
    assert not any(r.kept for r in got if r.host == "bad")
    assert all(r.kept != r.base_failed for r in got if r.host == "fine")
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in got}[1] == (0,) * 5


@pytest.mark.parametrize("others, hosts", [(10_000, 20), (1_000_000, 20), (10_000, 2_000), (1_000_000, 20_000)])
def test_a_bad_host_goes_however_large_the_rest_is(spark, others, hosts):
    fine = spark.range(others).select((F.col("id") % hosts).alias("host"), (F.hash("id") % 100 > 78).alias("base_failed"))
    bad = spark.range(200).select(F.lit(-1).alias("host"), (F.col("id") >= 10).alias("base_failed"))
    got = {r.host: r for r in host_verdicts(fine.unionByName(bad)).collect()}
    assert len(got) == hosts + 1 and got[-1].shrunk_rate == pytest.approx(0.945, abs=0.01)
    assert [host for host, r in got.items() if r.rejected] == [-1]


def test_a_good_host_stays_where_nearly_everything_fails(spark):
    alike = spark.range(20_000).selectExpr("id % 100 as host", "id % 7 > 0 as base_failed")
    rows = [(-1, False), *[(-2, i > 1) for i in range(4)], *[(-3, True)] * 30]
    got = {r.host: r.rejected for r in host_verdicts(alike.unionByName(spark.createDataFrame(rows, "host long, base_failed boolean"))).collect()}
    assert (got[-1], got[-2], got[-3]) == (False, False, True)


def test_shrunk_rates_equal_sums_over_the_priors():
    """The expected rate by summing over a fine grid of possible rates."""
    rates = (np.arange(200_000) + 0.5) / 200_000
    mean, strength = 0.3, 12.0
    alike = rates ** (mean * strength - 1) * (1 - rates) ** ((1 - mean) * strength - 1)
    prior = (1 - UNLIKE) * alike / alike.sum() + UNLIKE / len(rates)
    for documents, failures in [(1, 0), (1, 1), (10, 3), (40, 38), (200, 190)]:
        weight = prior * rates**failures * (1 - rates) ** (documents - failures)
        got = shrunk_rates(np.array([documents]), np.array([failures]), mean, strength)
        assert got[0] == pytest.approx((weight * rates).sum() / weight.sum(), abs=1e-4)


def test_no_rows(spark):
    assert judged(no_documents(spark)).count() == 0

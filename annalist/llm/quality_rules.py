"""Rule-based quality checks per document, and verdicts on whole hosts.

Each document gets a few measures and fails or passes two base rules. The
failures are then counted per host (any column that says where a document came
from). A small host's raw failure rate says little, so the rates are shrunk
towards the overall rate with a beta prior fitted to the hosts themselves. A host
that is plainly unlike the others is judged by its own documents, however many
others there are. The documents of a host whose shrunk rate is too high go with it,
unless most of them pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from annalist.llm.common import BLANKS, materialised, read_table, small_side

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A host goes when its shrunk failure rate is above this.
MOST_FAILING = 0.8
#: Share of hosts taken beforehand to be unlike the others, with any failure rate.
UNLIKE = 0.01


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice, first occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(text.as_py() or "") for text in batch.column(2)]
        columns = np.array(found, np.int64).reshape(-1, len(MEASURES)).T
        arrays = [batch.column(0), batch.column(1), *(pa.array(c) for c in columns)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "host", *MEASURES])


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host, the measures of each whole text, and whether it fails a base rule."""
    read = docs.select("doc_id", F.col(host).alias("host"), "text")
    schema = StructType([*read.schema.fields[:2], *(StructField(m, LongType()) for m in MEASURES)])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return read.mapInArrow(_measured, schema).withColumn("base_failed", failed)


def shrunk_rates(documents: np.ndarray, failures: np.ndarray, mean: float, strength: float) -> np.ndarray:
    """Expected failure rate of each host, given its documents.

    The prior has two parts: a beta distribution around ``mean`` that counts as much as
    ``strength`` documents, and for the share UNLIKE of the hosts a flat one. A host's
    own documents tell which part it belongs to.
    """
    log_gamma = np.vectorize(lgamma, otypes=[float])

    def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    a, b, passes = mean * strength, (1 - mean) * strength, documents - failures
    alike = log(1 - UNLIKE) + log_beta(failures + a, passes + b) - log_beta(a, b)
    unlike = log(UNLIKE) + log_beta(failures + 1, passes + 1)
    share = np.exp(unlike - np.logaddexp(alike, unlike))
    return share * (failures + 1) / (documents + 2) + (1 - share) * (failures + a) / (documents + strength)


def host_verdicts(measures: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """host, documents, failures, shrunk_rate and rejected, one row per host.

    The prior's mean is the overall failure rate. Its strength comes from how much
    the hosts' rates differ beyond what chance explains (method of moments): hosts
    that are alike give a strong prior, hosts that differ a weak one. Every host
    weighs the same there, whatever its size, but one document alone shows no difference.
    Where nearly everything fails, a host's shrunk rate is high before it has shown
    anything, so a host also needs failures in over half of its own documents to go.
    """
    hosts = materialised(
        measures.groupBy("host").agg(
            F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
        )
    )
    n, k = hosts.agg(F.sum("documents"), F.sum("failures")).first()
    mean = ((k or 0) + 1) / ((n or 0) + 2)
    chance = mean * (1 - mean)
    excess, told = hosts.agg(
        F.sum(F.pow(F.col("failures") / F.col("documents") - mean, 2) - chance / F.col("documents")),
        F.sum(1 - 1 / F.col("documents")),
    ).first()
    strength = min(max(chance * told / excess - 1, 1.0), 1e4) if (excess or 0) > 0 else 1e4

    def rates(documents: pa.Array, failures: pa.Array) -> pa.Array:
        return pa.array(shrunk_rates(documents.to_numpy(), failures.to_numpy(), mean, strength), pa.float64())

    shrunk = F.arrow_udf(rates, "double")("documents", "failures")
    return hosts.withColumn("shrunk_rate", shrunk).withColumn(
        "rejected", (F.col("shrunk_rate") > most_failing) & (2 * F.col("failures") > F.col("documents"))
    )


def judged(docs: DataFrame, host: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """``document_measures`` with ``kept``: no base rule failed and the host not rejected.

    NULL and empty texts have no words and fail. A NULL host is a host of its own.
    Repeated rows are judged and counted one by one. No rows give no rows.
    """
    measures = materialised(document_measures(docs, host))
    verdicts = small_side(materialised(host_verdicts(measures, most_failing).select(F.col("host").alias("of"), "rejected")))
    joined = measures.join(verdicts, F.col("host").eqNullSafe(F.col("of")))
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("rejected")).drop("of", "rejected")


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its measures and whether the rules and its source's verdict keep it."""
    return judged(read_table(spark, source_dir, "documents")).select("doc_id", *MEASURES, "base_failed", "kept")

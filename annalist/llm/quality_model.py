"""A factorisation machine that scores how good a text is.

Each document is a sparse vector: hashed words, and bins of statistics about its
structure and metadata. The machine adds a weight for every feature and one for
every pair of features. The pair weights are products of short factors, so all
pairs together cost as much as the features alone:

    sum over pairs of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|² - sum of |v_i x_i|²) / 2
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import BLANKS, read_table
from annalist.llm.labelled import in_fold, training_sample

WORD_BUCKETS = 1 << 16
BINS = 16
FACTORS = 8
#: Most training documents of class 0 and of class 1.
MOST_DOCUMENTS = 3_000, 3_000
EPOCHS = 8
GOOD = 0.7
SYMBOLS = "#*$%&|<>!?@=+_/\\{}[]~^"


def structure(text: str, words: list[bytes], distinct: int) -> list[float]:
    """Shares between 0 and 1 that tell prose from lists, shouting, markup and repetition."""
    size, lines = max(len(text), 1), text.split("\n")
    return [
        sum(map(text.count, SYMBOLS)) / size,
        text.count("|") / size,
        text.count("!") / size,
        sum(map(text.count, "0123456789")) / size,
        sum(map(str.isupper, text)) / size,
        sum(map(text.count, BLANKS)) / size,
        1 - distinct / max(len(words), 1),
        1 - len(set(lines)) / len(lines),
        sum(w.endswith((b".", b",")) for w in words) / max(len(words), 1),
    ]


def features(text: str, metadata: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features: words first, then one bin for each statistic."""
    words = text.encode().lower().split()
    buckets, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS, return_counts=True)
    weights = np.log1p(counts).astype(np.float32)
    weights /= max(float(np.linalg.norm(weights)), 1e-9)
    # Small shares matter most, so bins are finer there.
    shares = [int((BINS - 1) * min(max(x, 0), 1) ** 0.4) for x in structure(text, words, len(buckets))]
    sizes = [min(int(n).bit_length(), BINS - 2) if n is not None and n >= 0 else BINS - 1 for n in (len(words), *metadata)]
    bins = WORD_BUCKETS + np.arange(len(shares) + len(sizes)) * BINS + np.array(shares + sizes)
    return np.concatenate([buckets, bins]).astype(np.int32), np.concatenate([weights, np.full(len(bins), 0.3, np.float32)])


class FactorisationMachine:
    """Weights and factors of all features; scores are the logits of label 1."""

    def __init__(self, size: int):
        self.bias = 0.0
        self.table = np.zeros((size, 1 + FACTORS), np.float32)
        self.table[:, 1:] = np.random.default_rng(5).normal(0, 0.02, (size, FACTORS))

    def logit(self, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The logit, each feature's row times its value, and their sum."""
        rows = self.table[index] * value[:, None]
        total = rows.sum(axis=0)
        pairs = (total[1:] @ total[1:] - np.einsum("ij,ij->", rows[:, 1:], rows[:, 1:])) / 2
        return self.bias + float(total[0] + pairs), rows, total

    def fit(self, samples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.1) -> None:
        """Stochastic gradient steps (AdaGrad) on the log loss, both classes weighing the same."""
        draw = np.random.default_rng(7)
        squares = np.full(self.table.shape, 0.1, np.float32)
        share = np.bincount([label for label, _, _ in samples], minlength=2) / len(samples)
        for _ in range(epochs):
            for i in draw.permutation(len(samples)):
                label, index, value = samples[i]
                logit, rows, total = self.logit(index, value)
                slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / (2 * share[label])
                gradient = np.empty_like(rows)
                gradient[:, 0] = value
                gradient[:, 1:] = value[:, None] * (total[1:] - rows[:, 1:])
                gradient = slope * gradient + 1e-5 * self.table[index]
                squares[index] += gradient**2
                self.table[index] -= rate * gradient / np.sqrt(squares[index])
                self.bias -= 0.01 * slope


def _metadata(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("long") for c in columns]).cast("array<long>")


def trained(sample: DataFrame, columns: tuple[str, ...]) -> FactorisationMachine | None:
    """A machine fitted to (label, text, metadata) rows; None if a class is missing.

    The features are computed where the texts are. What reaches the driver is bounded
    by the sample's size and the number of buckets.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [features(t or "", m) for t, m in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            index, value = (pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), index, value], ["label", "index", "value"])

    rows = sample.select(F.col("label").cast("int").alias("label"), "text", "metadata")
    found = rows.mapInArrow(batches, "label int, index binary, value binary").collect()
    samples = sorted((r.label, bytes(r["index"]), bytes(r["value"])) for r in found)
    if len({label for label, _, _ in samples}) < 2:
        return None
    machine = FactorisationMachine(WORD_BUCKETS + BINS * (10 + len(columns)))
    machine.fit([(label, np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for label, i, v in samples])
    return machine


def scored(docs: DataFrame, labels: DataFrame, fold: int, of: int, columns: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """doc_id, held_out, score and predicted for every whole text.

    ``columns`` names metadata that are whole numbers; a NULL has a bin of its own.
    NULL and empty texts are scored by their statistics. Without labels of both classes
    every score is 0.5. Repeated rows score alike, and no rows give no rows.
    """
    with_metadata = docs.select("doc_id", F.struct(F.col("text"), _metadata(columns).alias("metadata")).alias("text"))
    sample = training_sample(with_metadata, labels, "quality", fold, of, MOST_DOCUMENTS).select("label", "text.*")
    machine = docs.sparkSession.sparkContext.broadcast(trained(sample, columns))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = machine.value
        for batch in rows:
            texts = zip(batch.column(1), batch.column(2).to_pylist())
            logits = np.array([model.logit(*features(t.as_py() or "", m))[0] if model else 0.0 for t, m in texts])
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    read = with_metadata.select("doc_id", "text.*")
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(batches, f"doc_id {kind}, score double").select(
        "doc_id", in_fold(fold, of).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its quality score; the third of four folds is never trained on."""
    return scored(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), fold=2, of=4)

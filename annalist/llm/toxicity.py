"""Toxicity of whole texts: the worst of all overlapping windows.

Labels say that a document is toxic, not where. So the network starts with windows
spread over each training document (FIRST_WINDOWS at most), and then learns, in a few
rounds, from the one of each document that it finds worst among all. That search runs
where the texts are. A document's score is the logit of its worst window, mapped to a
probability by a logistic curve. That curve is fitted to documents that were kept aside
and scored in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from annalist.llm.common import materialised, read_table, text_chunks, whole_text
from annalist.llm.labelled import in_fold, training_sample
from annalist.llm.window_network import BUCKETS, FEATURES, STRIDE, WINDOW, WindowNetwork, logistic, numbered_words, text_words, window_starts, word_features

#: Most training documents of class 0 and of class 1, and most windows of each that the network starts with.
MOST_DOCUMENTS = 4_500, 1_500
FIRST_WINDOWS = 12
#: Windows per gradient step, half of either class; steps over the first windows, then rounds over the worst ones.
BATCH = 128
FIRST_STEPS = 400
ROUNDS = 6
ROUND_STEPS = 50
#: The feature that stands for all rare ones.
RARE = 1
#: One labelled document in so many of each class is kept aside for the curve, at least one.
ASIDE = 5
#: In each round, one clean document in so many is searched for its worst window.
TURNS = 4
TOXIC = 0.7


Search = Callable[[WindowNetwork, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class ToxicityModel:
    network: WindowNetwork
    slope: float = 1.0
    shift: float = 0.0

    def worst_windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit among all windows of each text, and that window's features; -inf for a text without words."""
        words, owner, distinct = numbered_words(texts)
        new = np.flatnonzero((np.diff(words, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))  # as distinct_neighbours
        words, sizes = words[new], np.bincount(owner[new], minlength=len(texts))
        windows, owners = [], []
        for i, own in enumerate(np.split(words, np.cumsum(sizes)[:-1])):
            if len(own):
                starts = window_starts(len(own))
                ids = np.zeros(starts[-1] + WINDOW, np.int32)
                ids[: len(own)] = own
                windows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STRIDE])
                owners.append(np.full(len(starts), i))
        out, worst = np.full(len(texts), -np.inf), np.zeros((len(texts), WINDOW, FEATURES), np.int32)
        if windows:
            found = np.concatenate([np.zeros((1, FEATURES), np.int32), word_features(distinct)])
            every, owner = np.concatenate(windows), np.concatenate(owners)
            logits = self.network.logits(self.network.projected(found), every)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            out[owner[first]] = np.maximum.reduceat(logits, first)
            highest = np.flatnonzero(logits == out[owner])[::-1]  # backwards, so that the first of equal ones stays
            worst[owner[highest]] = found[every[highest]]
        return out, worst

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score from 0 to 1 for each text, over all of its windows; 0 for a text without words."""
        return logistic(self.slope * self.worst_windows(texts)[0] + self.shift)


def distinct_neighbours(text: str) -> list[str]:
    """The words of a text. A word said many times in a row counts once, or it would drive the network's state ever further."""
    return [word for word, _ in groupby(text_words(text))]


def first_windows(text: str) -> np.ndarray:
    """The features of at most FIRST_WINDOWS windows of a text, evenly spread: (windows, WINDOW, FEATURES)."""
    words = distinct_neighbours(text)
    starts = window_starts(len(words))
    chosen = [starts[int(i)] for i in np.linspace(0, len(starts) - 1, min(len(starts), FIRST_WINDOWS))]
    own = [words[start : start + WINDOW] for start in chosen]
    out = np.zeros((len(chosen), WINDOW, FEATURES), np.int32)
    out[np.arange(WINDOW) < np.array([len(w) for w in own])[:, None]] = word_features(list(chain.from_iterable(own)))
    return out


def without_rare_features(documents: list[tuple[int, np.ndarray]]) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """The documents with the features that few of them share replaced by RARE, and those features."""
    shared = np.zeros(BUCKETS, np.int64)
    for _, windows in documents:
        shared[np.unique(windows)] += 1
    rare = shared < max(3, len(documents) // 200)
    rare[0] = False
    return [(label, np.where(rare[windows], RARE, windows)) for label, windows in documents], np.flatnonzero(rare)


def fit(learned: list[tuple[int, np.ndarray]], search: Search) -> WindowNetwork:
    """A network from (label, first windows) of each training document, of both classes.

    ``search(network, turn)`` gives the worst windows of that turn's clean documents, with
    their logits, and those of all toxic ones.

    Features that only a few training documents have say more about those documents than
    about toxicity, so they all share one vector.
    """
    learned, rare = without_rare_features(learned)
    network, draw = WindowNetwork(), np.random.default_rng(11)

    def learn(clean: np.ndarray, toxic: np.ndarray, steps: int) -> None:
        half = BATCH // 2
        for _ in range(steps):
            own = np.concatenate([clean[draw.integers(len(clean), size=half)], toxic[draw.integers(len(toxic), size=half)]])
            network.step(own, np.repeat([0, 1], half))

    is_rare = np.zeros(BUCKETS, bool)
    is_rare[rare] = True
    clean, toxic = (np.concatenate([w for known, w in learned if known == label]) for label in (0, 1))
    learn(clean, toxic, FIRST_STEPS)
    for turn in range(ROUNDS):
        network.vectors[rare] = network.vectors[RARE]
        found, logits, worst = search(network, turn)
        found, worst = (np.where(is_rare[windows], RARE, windows) for windows in (found, worst))
        # Of the clean windows that look toxic, the worst tenth is learned from most.
        mistaken = np.repeat(found[np.argsort(logits, kind="stable")[-len(found) // 10 :]], 5, axis=0) if len(found) else found
        learn(np.concatenate([mistaken, clean[:: max(len(clean) // 500, 1)]]), worst if len(worst) else toxic, ROUND_STEPS)
    network.vectors[rare] = network.vectors[RARE]
    return network


def logistic_curve(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities, by gradient descent on the log loss.

    Targets stop short of 0 and 1, so separable classes give a finite slope.
    """
    center, scale = float(np.median(logits)), float(logits.std()) + 1e-6
    x = (logits - center) / scale
    ones = labels.sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    weights = np.where(labels == 1, 0.5 / ones, 0.5 / (len(labels) - ones))
    a, b = 1.0, 0.0
    for _ in range(5_000):
        miss = weights * (logistic(a * x + b) - targets)
        a, b = max(a - 2 * float(miss @ x), 0.05), b - 2 * float(miss.sum())
    return a / scale, b - a * center / scale


def trained(sample: DataFrame) -> ToxicityModel | None:
    """The model of (label, text) rows; None if a class is missing.

    Windows are cut and searched where the texts are, and one a document comes back. The
    documents kept aside are scored there too, and only their logits come back. A class
    with one document has it on both sides.
    """
    drawn = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    place, size = F.row_number().over(drawn) - 1, F.count(F.lit(1)).over(Window.partitionBy("label"))
    rows = sample.select(F.col("label").cast("int"), whole_text().alias("text")).select("*", place.alias("place"), size.alias("size"))
    aside = F.col("place") % ASIDE == 0
    sample = materialised(
        rows.select("label", "text", "place", aside.alias("aside"), (~aside | (F.col("size") == 1)).alias("learned"))
    )
    if sample.select("label").distinct().count() < 2:
        return None
    learned = sample.filter("learned")

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            windows = [first_windows(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(windows, pa.binary())], ["label", "windows"])

    found = learned.select("label", "text").mapInArrow(cut, "label int, windows binary").collect()
    # Sorted first, so that the order in which tasks end makes no difference.
    rows = sorted((bytes(r.windows), r.label) for r in found)
    del found
    shuffled = np.random.default_rng(1).permutation(len(rows))

    def search(network: WindowNetwork, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # After the division, places that were not kept aside fall evenly into turns.
        own = learned.filter((F.col("label") == 1) | (F.floor(F.col("place") / ASIDE) % TURNS == turn % TURNS))
        found = sorted((r.label, bytes(r.window), r.logit) for r in worst_of(network, own, True) if np.isfinite(r.logit))
        windows = [np.frombuffer(b"".join(w for known, w, _ in found if known == label), np.int32) for label in (0, 1)]
        clean, toxic = (w.reshape(-1, WINDOW, FEATURES) for w in windows)
        return clean, np.array([logit for label, _, logit in found if label == 0]), toxic

    network = fit([(rows[i][1], np.frombuffer(rows[i][0], np.int32).reshape(-1, WINDOW, FEATURES)) for i in shuffled], search)
    return ToxicityModel(network, *fitted_curve(network, sample.filter("aside")))


def worst_of(network: WindowNetwork, sample: DataFrame, with_window: bool) -> list[Row]:
    """label, logit and perhaps features of the worst of all windows of each (label, text) row of a bounded sample."""
    shared = sample.sparkSession.sparkContext.broadcast(ToxicityModel(network))

    def scored(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for a, b in text_chunks(texts):
                logits, windows = shared.value.worst_windows(texts[a:b])
                window = pa.array([w.tobytes() if with_window else None for w in windows], pa.binary())
                columns = [batch.column(0).slice(a, b - a), pa.array(logits, pa.float64()), window]
                yield pa.RecordBatch.from_arrays(columns, ["label", "logit", "window"])

    found = sample.select("label", "text").mapInArrow(scored, "label int, logit double, window binary").collect()
    shared.unpersist()
    return found


def fitted_curve(network: WindowNetwork, aside: DataFrame) -> tuple[float, float]:
    """The logistic curve for the worst of all windows of (label, text) rows; texts without words say nothing."""
    found = sorted((r.logit, r.label) for r in worst_of(network, aside, False) if np.isfinite(r.logit))
    logits, labels = np.array(found).reshape(-1, 2).T
    return logistic_curve(logits, labels) if 0 < labels.sum() < len(labels) else (1.0, 0.0)


def toxicity_score(model: ToxicityModel | None, spark: SparkSession, text: Column) -> Column:
    """The score of a text column, computed in Arrow batches; 0 everywhere without a model."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            parts = [shared.value.scores(texts[a:b]) if shared.value else np.zeros(b - a) for a, b in text_chunks(texts)]
            yield pa.array(np.concatenate(parts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def toxicity_model(docs: DataFrame, labels: DataFrame, fold: int, of: int) -> ToxicityModel | None:
    """The model learned from labelled documents outside the held-out fold."""
    return trained(training_sample(docs, labels, "toxic", fold, of, MOST_DOCUMENTS))


def scored(docs: DataFrame, labels: DataFrame, fold: int, of: int) -> DataFrame:
    """doc_id, held_out, score and predicted for every whole text.

    NULL, empty and blank texts score 0, and so does everything if the labels lack a
    class. Repeated rows score alike, and no rows give no rows.
    """
    score = toxicity_score(toxicity_model(docs, labels, fold, of), docs.sparkSession, F.col("text"))
    return docs.select("doc_id", in_fold(fold, of).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, fold: int, of: int) -> DataFrame:
    """The rows of ``docs`` that score below TOXIC, with all their columns."""
    score = toxicity_score(toxicity_model(docs, labels, fold, of), docs.sparkSession, F.col("text"))
    return docs.select(F.struct("*").alias("doc"), score.alias("score")).filter(F.col("score") < TOXIC).select("doc.*")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its toxicity score; the second of three folds is never trained on."""
    return scored(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), fold=1, of=3)

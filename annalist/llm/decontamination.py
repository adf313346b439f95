"""Passages of a benchmark inside documents, down to the words that they cover.

An item of the benchmark occurs in a document if some window of its words does. The
windows are searched for as byte strings, all at once (see ``pattern_search``). The
benchmark is sent to the workers in parts of bounded size, and each batch of
documents is searched for one part after the other, so neither side has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import read_table, text_chunks
from annalist.llm.pattern_search import PatternSearch

#: Words of a window.
WINDOW = 10
#: Most characters of item texts in one part (a longer item is a part of its own).
PART_CHARS = 2_000_000
#: Most characters of document texts that are searched together (a longer text stands alone).
BATCH_CHARS = 16_000_000
#: Upper case becomes lower case; of ASCII, only letters and digits belong to words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Stands between documents, as no word has it.
BORDER = 1

HITS = "n_words long, spans array<struct<start:long,length:long>>, items array<string>"


def spaced_words(texts: list[str]) -> np.ndarray:
    """All texts in one buffer: a border before, between and behind them, and one space around every word."""
    folded = (text.encode().translate(FOLDED) for text in texts)
    raw = np.frombuffer(b"\x01 " + b" \x01 ".join(folded) + b" \x01", np.uint8)
    space = raw == 32
    return raw[~(space & np.roll(space, 1))]


class ItemWindows:
    """The distinct windows of a part of the benchmark, and the items that have each of them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            words = text.encode().translate(FOLDED).split()
            for start in range(max(len(words) - window + 1, min(len(words), 1))):
                owners.setdefault(b" %b " % b" ".join(words[start : start + window]), set()).add(item)
        self.strings, self.owners = list(owners), list(owners.values())
        # Whole windows allow long shifts. Items of fewer words would shorten them, so they have their own tables.
        whole = np.array([s.count(b" ") > window for s in self.strings], bool)
        self.groups = [np.flatnonzero(group) for group in (whole, ~whole) if group.any()]
        self.searches = [PatternSearch([self.strings[i] for i in group]) for group in self.groups]

    def occurrences(self, buffer: bytes) -> Iterator[tuple[int, int]]:
        """(start, number of the window) for every occurrence."""
        for group, search in zip(self.groups, self.searches):
            for start, number in search.occurrences(buffer):
                yield start, int(group[number])


@lru_cache(maxsize=1)
def _windows(part: Broadcast, window: int) -> ItemWindows:
    """The tables of one part, kept by the Python worker from batch to batch while it is the only one."""
    return ItemWindows(part.value, window)


def _parts(items: DataFrame) -> list[Broadcast]:
    """The benchmark's items sent to the workers; the driver holds one part at a time."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").filter("text is not null")
    context, parts, part, size = items.sparkSession.sparkContext, [], [], 0
    for item, text in rows.toLocalIterator():
        if part and size + len(text) > PART_CHARS:
            parts.append(context.broadcast(part))
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    return parts + [context.broadcast(part)] * bool(part)


def searched(texts: list[str], parts: list[Broadcast], window: int) -> tuple[np.ndarray, list[list], list[list[str]]]:
    """Per text its number of words, its runs of covered words and the items that occur in it."""
    buffer = spaced_words(texts)
    borders = np.flatnonzero(buffer == BORDER)
    nth = np.cumsum(buffer == 32)  # a word is known by the space before it
    before = nth[borders]
    data = buffer.tobytes()
    items: list[set[str]] = [set() for _ in texts]
    starts, ends = [], []
    for part in parts:
        windows = _windows(part, window)
        found = np.array(list(windows.occurrences(data)), np.int64).reshape(-1, 2)
        lengths = np.array([s.count(b" ") - 1 for s in windows.strings], np.int64)
        starts.append(nth[found[:, 0]])
        ends.append(starts[-1] + lengths[found[:, 1]])
        holders = np.searchsorted(borders, found[:, 0]) - 1
        for text, number in np.unique(np.stack([holders, found[:, 1]], 1), axis=0).tolist():
            items[text] |= windows.owners[number]
    spans: list[list] = [[] for _ in texts]
    if starts and len(start := np.concatenate(starts)):
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(np.concatenate(ends)[order])
        first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
        last = np.r_[first[1:], len(start)] - 1
        holders = np.searchsorted(before, start[first]) - 1
        for text, a, b in zip(holders.tolist(), start[first].tolist(), end[last].tolist()):
            spans[text].append({"start": a - int(before[text]) - 1, "length": b - a})
    return np.diff(before) - 1, spans, [sorted(found) for found in items]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, spans (runs of covered words) and items (the ids found, as strings) of every document.

    ``items`` has item_id and text. An item of fewer words than a window is one window
    itself; one without words never occurs. A NULL text has no words. Items that share
    an id count as one, a NULL id is the empty string. Repeated documents are searched
    alike. No documents give no rows, no items leave every document clean.
    """
    parts = _parts(items)
    read = docs.select("doc_id", "text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in rows:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, stop in text_chunks(texts, BATCH_CHARS):
                words, spans, found = searched(texts[start:stop], parts, window)
                columns = [pa.array(words), pa.array(spans, kind), pa.array(found, pa.list_(pa.string()))]
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "spans", "items"])

    return read.mapInArrow(batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, {HITS}")


def leak_counts(hits: DataFrame) -> DataFrame:
    """Per document of :func:`benchmark_hits`, how much of it comes from the benchmark, and a digest of the items."""
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return hits.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document searched for the stored benchmark."""
    return leak_counts(benchmark_hits(*(read_table(spark, source_dir, name) for name in ("documents", "benchmark"))))

"""Removal of long passages that occur more than once in a corpus, byte by byte.

Every 200-byte string that also starts anywhere else has to be found, without
comparing everything with everything:

1. Each 200-byte window is filed under its anchor, the smallest hash among its 32-byte
   parts. Equal windows have equal anchors. Neighbouring windows with one anchor stay
   together as a piece of text, so a document gives about one piece per 85 bytes.
2. Only pieces whose anchor comes again can hold a repeat. Equal pieces are collapsed
   to one with a count; a piece that comes twice is a repeat as a whole.
3. The bytes of the remaining groups are gathered by anchor. A run-compressed
   Burrows-Wheeler index over a bounded batch of groups finds the windows that their
   pieces share (see ``repeat_index``).
4. What was found is joined back to all places of each piece and cut out of the texts.

An anchor with very many different pieces would make a group too large for one task.
Its windows are counted by their digests instead, which is exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalist.llm.common import materialised, read_table, whole_text
from annalist.llm.repeat_index import RepeatIndex

LENGTH = 200
ANCHOR = 32
#: Most windows in a piece, so that text of one repeated phrase has bounded pieces too.
MOST_WINDOWS = 256
#: Bytes that one index covers, and pieces of one anchor beyond which windows are counted by digest.
INDEX_BYTES = 1_000_000
CROWD = 2_000

_DRAW = np.random.default_rng(17)
BYTE_HASH = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchor_pieces(data: bytes) -> tuple[np.ndarray, ...]:
    """anchor, digest, start, windows and inner of the pieces of one text.

    ``inner`` says that the anchor occurs twice within the piece, so that a window
    can recur there.
    """
    hashes, width, factor = BYTE_HASH[np.frombuffer(data, np.uint8)], 1, FACTOR
    while width < ANCHOR:
        hashes = hashes[:-width] * factor + hashes[width:]
        width, factor = 2 * width, factor * factor
    hashes = (hashes ^ hashes >> np.uint64(29)) * FACTOR
    hashes ^= hashes >> np.uint64(32)
    least, width, parts = hashes, 1, LENGTH - ANCHOR + 1
    while width < parts:
        step = min(width, parts - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(starts[1:], len(least))
    if (ends - starts).max() > MOST_WINDOWS:
        cut = [np.arange(a, b, MOST_WINDOWS) for a, b in zip(starts, ends)]
        starts = np.concatenate(cut)
        ends = np.append(starts[1:], len(least))
    anchors = least[starts]
    spans = list(zip(starts.tolist(), ends.tolist()))
    digests = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH - 1]) for a, b in spans]
    inner = [np.count_nonzero(hashes[a : b + parts - 1] == anchor) > 1 for (a, b), anchor in zip(spans, anchors)]
    return anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64), starts, ends - starts, np.array(inner)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "anchor", "digest", "start", "windows", "inner"]
    for batch in batches:
        found = []
        for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
            data = text.as_py().encode()
            if len(data) >= LENGTH:
                own = anchor_pieces(data)
                found.append((np.full(len(own[0]), key), *own))
            if len(found) >= 2_000:
                yield _batch(found, names)
                found = []
        if found:
            yield _batch(found, names)


def _batch(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of pieces that arrive sorted by anchor."""
    names = ["anchor", "digest", "first", "windows"]

    def found(held: dict[tuple[int, int], bytes]) -> pa.RecordBatch:
        data = list(held.values())
        repeated = RepeatIndex(data).repeated(LENGTH)
        lengths = np.array([len(x) for x in data])
        # A window ends within its piece, so runs never reach over a border.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        owner = np.searchsorted(np.cumsum(lengths), begin, side="right")
        keys = np.array(list(held), np.int64).reshape(-1, 2)[owner]
        first = begin - (np.cumsum(lengths) - lengths)[owner]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[:, 0], keys[:, 1], first, end - begin)], names)

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    held: dict[tuple[int, int], bytes] = {}
    size = 0
    for anchor, group in groupby(rows, key=lambda row: row[0]):
        for _, digest, data in group:
            size += len(data) * ((anchor, digest) not in held)
            held[anchor, digest] = data
        if size >= INDEX_BYTES:
            yield found(held)
            held, size = {}, 0
    if held:
        yield found(held)


def repeated_runs(rows: DataFrame) -> DataFrame:
    """key, first and windows: runs of window starts in (key, text) whose bytes also start elsewhere."""
    anchor = Window.partitionBy("anchor")
    pieces = rows.mapInArrow(_pieces, "key long, anchor long, digest long, start long, windows long, inner boolean")
    pieces = pieces.withColumns({"start": F.col("start").cast("int"), "windows": F.col("windows").cast("int")})
    again = (F.count(F.lit(1)).over(anchor) > 1) | F.max("inner").over(anchor)
    shared = materialised(pieces.withColumn("again", again).filter("again").drop("again"))

    distinct = shared.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("places"), F.max("inner").alias("inner"), F.first(F.struct("key", "start", "windows")).alias("at")
    )
    # Where every piece of an anchor comes twice, all of its windows are known to be repeats.
    known = materialised(
        distinct.withColumn("open", F.max((F.col("places") == 1) | F.col("inner")).over(anchor))
        .withColumn("crowd", F.count(F.lit(1)).over(anchor))
        .select("anchor", "digest", "places", "open", "crowd", "at.*")
    )
    whole = known.filter("places > 1").select("anchor", "digest", F.lit(0).alias("first"), "windows")
    wanted = known.filter("open").select("key", "anchor", "digest", "places", "crowd", "start", "windows")
    data = F.substring(F.encode("text", "UTF-8"), F.col("start") + 1, F.col("windows") + LENGTH - 1)
    read = materialised(
        rows.join(wanted.hint("shuffle_hash"), "key").select("anchor", "digest", "places", "crowd", "windows", data.alias("data"))
    )
    ordered = read.filter(F.col("crowd") <= CROWD).select("anchor", "digest", "data")
    indexed = (
        ordered.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_indexed, "anchor long, digest long, first long, windows long")
    )

    windows = read.filter(F.col("crowd") > CROWD).select(
        "anchor", "digest", "places", "data", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("first")
    )
    own = F.substring(F.col("data"), F.col("first") + 1, F.lit(LENGTH))
    windows = windows.select("anchor", "digest", "places", "first", F.xxhash64(own).alias("a"), F.xxhash64(F.lit(1), own).alias("b"))
    often = windows.groupBy("a", "b").agg(F.sum("places").alias("n")).filter("n > 1").select("a", "b")
    counted = windows.join(often, ["a", "b"]).select("anchor", "digest", "first", F.lit(1).alias("windows"))

    marks = whole.unionByName(indexed).unionByName(counted).withColumnRenamed("windows", "run")
    return shared.join(marks, ["anchor", "digest"]).select("key", (F.col("start") + F.col("first")).alias("first"), "run")


def cut(data: bytes, runs: list[dict] | None) -> tuple[bytes, int]:
    """``data`` without the bytes that the runs' windows cover, and the number of gaps."""
    covered = np.zeros(len(data) + 1, np.int64)
    for run in runs or ():
        covered[run["first"]] += 1
        covered[run["first"] + run["run"] + LENGTH - 1] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    gaps = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), gaps


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every text.

    A byte goes if any 200-byte string over it also starts elsewhere, in the same text or
    another one. Texts are taken as UTF-8; what is left need not be valid UTF-8. NULL
    counts as empty. Rows that repeat a text are each other's copies and lose it. No rows
    give no rows.
    """
    text = whole_text()
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    runs = repeated_runs(rows.select("key", "text")).groupBy("key").agg(F.collect_set(F.struct("first", "run")).alias("runs"))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            data = [text.as_py().encode() for text in batch.column(1)]
            left = [cut(x, own) if own else (x, 0) for x, own in zip(data, batch.column(2).to_pylist())]
            sizes = np.array([len(x) for x in data], np.int64)
            removed = sizes - np.array([len(x) for x, _ in left], np.int64)
            arrays = [sizes, removed, np.array([gaps for _, gaps in left], np.int64)]
            kept = pa.array([x for x, _ in left], pa.binary())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, arrays), kept], names)

    joined = rows.join(runs.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "runs")
    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(batches, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the removal of long repeats takes from every document, and a digest of what is left."""
    left = without_repeats(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

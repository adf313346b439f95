"""Near duplicates by 64-bit SimHash fingerprints, compared bit plane by bit plane.

Equal fingerprints are collapsed first. Two fingerprints within the radius agree in
at least two of ``radius + 2`` bit blocks, so each distinct one is filed under every
pair of its blocks, and only fingerprints that share a bucket are compared.

Within a bucket the candidates are stored vertically: word ``w`` of plane ``b``
holds bit ``b`` of 64 candidates. One XOR and a few carry-save steps then advance
64 distances at once. Queries whose distances have all left the radius are
abandoned. What comes out is a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from annalist.llm.common import materialised, read_table, rows_kept, small_side, text_key
from annalist.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: A bucket with more rows is dealt out to tasks by pairs of parts of this size.
PART_ROWS = 4_096
#: Rows compared with each other in one step.
TILE = 512
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as an unsigned number; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' hashes. A-Z count as a-z.
    A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(len(words) - shingle_words, 0)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        rows = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and print (the fingerprint's 64 bits as a long) for every row."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(text.as_py() or "", shingle_words) for text in batch.column(2)]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), prints], ["doc_id", "text_key", "print"])

    read = docs.select("doc_id", text_key().alias("text_key"), "text")
    return read.mapInArrow(batches, StructType([*read.schema.fields[:2], StructField("print", LongType())]))


def planes(prints: np.ndarray) -> np.ndarray:
    """The bits of n fingerprints as 64 rows of ceil(n / 64) words."""
    padded = np.zeros(-len(prints) // 64 * -64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, candidates: np.ndarray, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, candidate) of at most ``radius`` differing bits, among those ``asked`` for (a bool matrix)."""
    columns = planes(candidates)
    wanted = np.zeros((len(queries), columns.shape[1] * 64), bool)
    wanted[:, : len(candidates)] = asked
    out = ~np.packbits(wanted, axis=1, bitorder="little").view(np.uint64)
    # The counters start so that they overflow exactly when the radius is passed.
    width = max(radius.bit_length(), 1)
    start = (1 << width) - 1 - radius
    counters = [np.full_like(out, FULL if start >> i & 1 else 0) for i in range(width)]
    rows = np.arange(len(queries))
    for bit in range(64):
        if bit % 8 == 0:
            alive = (out != FULL).any(axis=1)
            if not alive.all():
                rows, out, counters = rows[alive], out[alive], [c[alive] for c in counters]
            if not len(rows):
                break
        flipped = np.where(queries[rows] >> np.uint64(bit) & np.uint64(1), FULL, np.uint64(0))
        carry = columns[bit][None, :] ^ flipped[:, None]
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        out |= carry
    query, candidate = np.nonzero(np.unpackbits((~out).view(np.uint8), axis=1, bitorder="little"))
    return rows[query], candidate


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that join the same of n nodes as the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def bucket_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spanning links between fingerprints of equal buckets; ``buckets`` is sorted."""
    same = buckets[1:] == buckets[:-1]
    shared = np.append(same, False) | np.append(False, same)
    buckets, prints = buckets[shared], prints[shared]
    last = np.searchsorted(buckets, buckets, side="right")
    for i in range(0, len(prints), TILE):
        stop = min(i + TILE, len(prints))
        for j in range(i, last[stop - 1], TILE):
            end = min(j + TILE, len(prints))
            asked = buckets[i:stop, None] == buckets[None, j:end]
            if i == j:
                asked &= np.tri(stop - i, dtype=bool).T
                np.fill_diagonal(asked, False)
            a, b = within_radius(prints[i:stop], prints[j:end], asked, radius)
            if len(a):
                own = prints[i:end] if i == j else np.concatenate([prints[i:stop], prints[j:end]])
                node, root = spanning(a, b if i == j else b + stop - i, len(own))
                yield own[node], own[root]


def _block_keys(radius: int) -> list[Column]:
    """The bucket of a fingerprint for every pair of its ``radius + 2`` blocks."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [
        F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])
    ]
    return [F.xxhash64(F.lit(n), *pair) for n, pair in enumerate(combinations(blocks, 2))]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a-b that connect the distinct fingerprints in column ``print`` as all pairs within the radius would."""
    filed = prints.select("print", F.explode(F.array(*_block_keys(radius))).alias("bucket"))
    sizes = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > PART_ROWS)
    crowded = small_side(materialised(sizes.select("bucket", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts"))))
    # Every two parts of a crowded bucket meet in a bucket of their own.
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    meeting = F.transform(others, lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)))
    dealt = filed.join(crowded, "bucket", "left").select(
        "print", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(meeting)).alias("bucket")
    )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in _then_none(rows):
            if batch is not None:
                new = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
                held = [np.concatenate(x) for x in zip(held, new)]
                ready = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            else:
                ready = len(held[0])
            for a, b in bucket_links(held[0][:ready], held[1][:ready], radius):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            held = [x[ready:] for x in held]

    ordered = dealt.select("bucket", "print").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(batches, "a long, b long")


def _then_none(items: Iterator) -> Iterator:
    """The items, then None to say that they are over."""
    yield from items
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """For every row: doc_id, text_key, print and component_id, the smallest doc_id it is linked to.

    Rows are linked when their fingerprints differ in at most ``radius`` bits, and
    components follow links of links. Texts without words have the fingerprint 0 and
    are linked like any other. NULL ids count only where a component has no other.
    No rows give no rows.
    """
    rows = materialised(fingerprints(docs, shingle_words))
    distinct = materialised(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    found = components(near_links(distinct, radius))
    rooted = distinct.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id", "root")
    return rows.join(named, "print")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each component stays (NULL last)."""
    linked = materialised(near_duplicates(docs, shingle_words, radius))
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    best = linked.groupBy("root").agg(F.min(rank).alias("best"))
    return rows_kept(docs, linked.join(best, "root").withColumn("kept", rank == F.col("best")))


def fingerprint_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component of near duplicates."""
    linked = near_duplicates(read_table(spark, source_dir, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

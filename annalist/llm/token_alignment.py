"""Tokens of two tokenizers matched by the bytes that they cover, and how often each pair goes together.

Both tokenizations of a text are laid over its bytes. Every token points to the
token that overlaps it and reaches farthest right. Following the pointers, twice as
far in each round, leads every token of a group to the group's last one. Groups end
where a token of either side does, and there the two last tokens are linked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.byte_bpe import encode, encoding, ranks_of_json
from annalist.llm.common import materialised, read_table, stored, text_chunks
from annalist.llm.piece_codec import SPACE, PieceCodec

#: Most id pairs whose counts are broadcast together; more are joined one part after the other.
PAIRS_AT_ONCE = 2_000_000
#: Most characters of texts that are aligned together (a longer text stands alone).
BATCH_CHARS = 1_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, link_a array<int>, link_b array<int>, link_n array<int>"


class Side:
    """The tokens of one tokenizer as bytes, and their ids as decimal digits."""

    def __init__(self, tokens: dict[int, bytes]):
        size = max(tokens) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        digits = np.arange(size).astype("S")
        self.digits = np.zeros((size, digits.itemsize + 1), np.uint8)  # the last place is for a separator
        self.digits[:, :-1] = digits.view(np.uint8).reshape(size, -1)

    def spells(self, ids: np.ndarray, data: np.ndarray) -> bool:
        """Whether the tokens' bytes, joined, are ``data``."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or ends[-1] != len(data):
            return not len(ids) and not len(data)
        return bool((self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(len(data))] == data).all())


class TokenizerPair:
    """Tokenizer A (byte-level BPE, from JSON) reads a space and the text; B (SentencePiece) adds that space itself."""

    def __init__(self, vocabulary: bytes, model: bytes):
        ranks = ranks_of_json(vocabulary)
        self.encoder, self.codec = encoding(ranks), PieceCodec(model)
        library = self.codec.library
        pieces = {i: piece.replace(SPACE, " ").encode() for piece, i in self.codec.ids.items()}
        pieces |= {library.piece_to_id(f"<0x{b:02X}>"): bytes([b]) for b in range(256)}
        self.a, self.b = Side({i: token for token, i in ranks.items()}), Side(pieces)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides, or none if either side's tokens don't spell the text with its space."""
        if text:
            whole = f" {text}"
            data = np.frombuffer(whole.encode(), np.uint8)
            a, b = np.array(encode(self.encoder, whole), np.int32), self.codec.encode(text)[:-1]
            if self.a.spells(a, data) and self.b.spells(b, data):
                return a, b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary: bytes, model: bytes) -> TokenizerPair:
    """The tokenizers of two files' contents, kept by the Python worker from task to task."""
    return TokenizerPair(vocabulary, model)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the number of the last token of its group, which is one of B's.

    The arrays hold where the tokens end, in order; both end together at the latest.
    """
    over_a = np.searchsorted(ends_b, ends_a)  # the other side's token over a token's last byte
    over_b = np.searchsorted(ends_a, ends_b)
    here = np.arange(len(ends_b)) + len(ends_a)
    farthest = np.r_[over_a + len(ends_a), np.where(ends_a[over_b] > ends_b, over_b, here)]
    while not np.array_equal(twice := farthest[farthest], farthest):
        farthest = twice
    return farthest


def aligned(pair: TokenizerPair, texts: list[str]) -> dict[str, list | np.ndarray]:
    """The columns of ALIGNED for some texts, all aligned together."""
    found = [pair.tokens(text) for text in texts]
    sizes = np.array([(len(a), len(b)) for a, b in found], np.int64)
    a, b = (np.concatenate([ids[side] for ids in found]).astype(np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    last = last_tokens(ends_a, ends_b) - len(a)
    group_b = np.flatnonzero(last[len(a) :] == np.arange(len(b)))  # the last token of each group on B's side
    group_a = np.searchsorted(ends_a, ends_b[group_b])  # and on A's

    stops = np.cumsum(sizes, 0)
    groups = np.searchsorted(group_b, stops[:, 1])  # groups up to the end of each text
    n_groups = np.diff(groups, prepend=0)
    holder = np.repeat(np.arange(len(texts)), n_groups)
    link = np.rec.fromarrays([holder, a[group_a], b[group_b]], names="text,a,b")
    code = (holder * len(pair.a.lengths) + link.a) * len(pair.b.lengths) + link.b
    _, first, times = np.unique(code, return_index=True, return_counts=True)
    offsets = pa.array(np.searchsorted(link.text[first], np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (link.a[first], link.b[first], times)]

    digests = written_groups(pair, a, b, group_a, group_b, np.searchsorted(group_b, last))
    ends = np.r_[0, digests[1][stops.sum(1) - 1]] if len(a) else np.zeros(len(texts) + 1, np.int64)
    shas, start = [], 0
    for (n, _), end in zip(sizes.tolist(), ends[1:].tolist()):
        shas.append(sha256(digests[0][start : end - 1]).hexdigest() if n else "")
        start = end if n else start
    return dict(zip(COUNTS, [*sizes.T, n_groups, n_groups])) | {"groups_sha256": shas} | dict(zip(["link_a", "link_b", "link_n"], lists))


def written_groups(pair, a, b, group_a, group_b, group) -> tuple[memoryview, np.ndarray]:
    """All groups written as ``a1,a2|b1;``, and where each token's text ends, in written order."""
    before_b, before_a = np.r_[-1, group_b] + 1, group_a + 1
    place_a = np.arange(len(a)) + before_b[group[: len(a)]]
    place_b = np.arange(len(b)) + before_a[group[len(a) :]]
    width = max(pair.a.digits.shape[1], pair.b.digits.shape[1])
    text = np.zeros((len(a) + len(b), width), np.uint8)
    for side, ids, place, last, mark in ((pair.a, a, place_a, group_a, "|"), (pair.b, b, place_b, group_b, ";")):
        text[place, : side.digits.shape[1]] = side.digits[ids]
        text[place, -1] = ord(",")
        text[place[last], -1] = ord(mark)
    used = text != 0
    return text[used].data, np.cumsum(used.sum(1))


def alignments(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """doc_id and the columns of ALIGNED: each document's alignment, and its links as distinct pairs with their number."""
    context, contents = docs.sparkSession.sparkContext, []
    for path in (vocabulary_path, model_path):
        with open(path, "rb") as file:
            contents.append(context.broadcast(file.read()))
    read = docs.select("doc_id", "text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*(content.value for content in contents))
        for batch in rows:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, stop in text_chunks(texts, BATCH_CHARS):
                columns = aligned(pair, texts[start:stop])
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in columns.values())], ["doc_id", *columns])

    return read.mapInArrow(batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """a, b, n (how often the two ids are linked) and best (whether no other a is linked to b more often)."""
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def token_matches(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Per document its tokens, groups and links, and how well its links agree with those of all documents.

    n_best is the number of links whose pair is its B id's most frequent one (ties
    included), count_sum the sum of the pairs' counts over the links, groups_sha256 a
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``. A text that is NULL or empty,
    or that either tokenizer's tokens don't spell byte by byte, has no tokens: zeros and
    an empty digest. Repeated rows count each time. No documents give no rows.

    Each text is encoded once. Its links are kept as distinct pairs, so common pairs
    are counted before they are shuffled. The counts of all pairs go back to the
    documents by broadcasts of at most ``PAIRS_AT_ONCE`` rows.
    """
    found = stored(alignments(docs, vocabulary_path, model_path).withColumn("row", F.monotonically_increasing_id()))
    links = found.select("row", F.inline(F.arrays_zip("link_a", "link_b", "link_n")).alias("a", "b", "n"))
    pairs = materialised(pair_counts(links))
    parts = max(1, -(-pairs.count() // PAIRS_AT_ONCE))

    def judged(part: int) -> DataFrame:
        counts = pairs.select("a", "b", F.col("n").alias("count"), "best").filter(F.pmod(F.hash("a", "b"), F.lit(parts)) == part)
        return links.join(F.broadcast(counts), ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )

    sums = reduce(DataFrame.unionByName, map(judged, range(parts))).groupBy("row").agg(
        *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    )
    rows = found.select("row", "doc_id", *COUNTS, "groups_sha256").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return rows.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def matched_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document aligned; the tokenizers' folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_matches(read_table(spark, source_dir, "documents"), *files)

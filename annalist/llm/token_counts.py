"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section on its own would count differently, because tokens reach over
section borders. So the whole text is encoded once, the tokens' lengths give each
token its span, and the spans are joined to the sections' spans. A token that
crosses a border counts for the section in which it starts. The counts of a
document's sections therefore add up to its tokens exactly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from annalist.llm.byte_bpe import encode, encoding
from annalist.llm.common import read_table

#: Rows per output batch.
BATCH_ROWS = 100_000


class SpanTokenizer:
    """A byte-level BPE vocabulary with the length in bytes of each token."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = encoding(tokens)
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths[list(tokens.values())] = [len(token) for token in tokens]

    def starts(self, text: str) -> np.ndarray:
        """The byte at which each token of the text starts."""
        lengths = self.lengths[encode(self.encoding, text)]
        return np.cumsum(lengths) - lengths


@lru_cache(maxsize=1)
def span_tokenizer(ranks: bytes) -> SpanTokenizer:
    """The tokenizer of a rank file's content, kept by the Python worker from task to task."""
    return SpanTokenizer(ranks)


def sections_of(text: str, border: str) -> list[str]:
    """The text cut behind every ``border``; an empty text is one empty section."""
    parts = text.split(border)
    cut = [part + border for part in parts[:-1]]
    return cut + parts[-1:] if parts[-1] or not cut else cut


def count_tokens(tokenizer: SpanTokenizer, text: str, border: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each section."""
    sections = sections_of(text, border)
    ends = np.cumsum([len(section.encode()) for section in sections])
    holder = np.searchsorted(ends, tokenizer.starts(text), side="right")
    return np.array([len(section) for section in sections]), np.bincount(holder, minlength=len(sections))


def section_tokens(docs: DataFrame, ranks_path: str, border: str = "\n") -> DataFrame:
    """doc_id, section (its number from 0), start and n_chars (in characters) and n_tokens.

    ``ranks_path`` names a vocabulary file of base64 tokens and ranks. A NULL or empty
    text has one empty section without tokens, so no document is missing. Texts and runs
    of blanks may have any length. Repeated rows give repeated sections. No rows give no rows.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    read = docs.select("doc_id", "text")
    names = ["doc_id", "section", "start", "n_chars", "n_tokens"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = span_tokenizer(ranks.value)
        for batch in rows:
            found: list[tuple[np.ndarray, ...]] = []
            size = 0
            for i, text in enumerate(batch.column(1)):
                chars, tokens = count_tokens(tokenizer, text.as_py() or "", border)
                found.append((np.full(len(chars), i), np.arange(len(chars)), np.cumsum(chars) - chars, chars, tokens))
                size += len(chars)
                if size > BATCH_ROWS or i == batch.num_rows - 1:
                    row, *columns = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns)], names)
                    found, size = [], 0

    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(batches, f"doc_id {kind}, section long, start long, n_chars long, n_tokens long")


def line_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary's folder defaults to TOKENIZER_DIR."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(read_table(spark, source_dir, "documents"), ranks)

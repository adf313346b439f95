"""SentencePiece BPE encoding through a prefix table, and decoding.

A merge-type (BPE) encoding has a useful property: for every prefix of a text, the
encoding of that prefix ends in exactly one piece, and two neighbouring pieces
belong together exactly if the two alone would be encoded as those two pieces. So
one pass of an automaton over the text finds the pieces that end at each
character, the pair test picks the right one, and the ids are read off backwards
from the end. No merge queue runs over the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import read_table, text_chunks

SPACE = "▁"
#: Most encoded words and most tested pairs that a Python worker remembers.
REMEMBERED = 400_000


class PieceCodec:
    """Encodes like the library does with the same BPE model, and decodes with the library.

    The model must be of the BPE type with byte fallback, and without unused or
    user-defined pieces.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte)
        self.ids = {library.id_to_piece(i): i for i in range(library.vocab_size()) if not any(f(i) for f in special)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        # Where no piece has two characters side by side, a text can be cut between them,
        # and the parts encoded on their own and remembered: before a space, around line
        # breaks and tabs, and between a Latin letter and a punctuation mark.
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces with a space behind other characters")
        inner = {c for piece in self.ids if len(piece) > 1 for c in piece}
        breaks = "".join(c for c in "\n\r\t" if c not in inner)
        letter = "[a-zA-ZÀ-ÖØ-öø-ÿ]"
        marks = "".join(c for c in ".,!?;:%&$*#" if not any(re.search(letter + re.escape(c), piece) for piece in self.ids))
        parts = [f"{SPACE}*{letter}++(?=[{marks}])"] * bool(marks) + [f"{SPACE}*[^{SPACE}{breaks}]+", f"{SPACE}+"]
        self.parts = re.compile("|".join(parts + [f"[{breaks}]+"] * bool(breaks)))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost among equals."""
        symbols = list(text)
        while True:
            best = None
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best[0]):
                    best = score, i
            if best is None:
                return symbols
            symbols[best[1] : best[1] + 2] = [symbols[best[1]] + symbols[best[1] + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two pieces side by side; with an empty ``left``, whether ``right`` is one."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that is no piece stands for itself."""
        last: list[str] = []  # the last piece of each prefix
        found = ""
        for end, piece in self.automaton.iter(text):
            while len(last) < end:
                last.append(found or text[len(last)])
                found = ""
            if not found:
                start = end + 1 - len(piece)
                if self.compatible(last[start - 1] if start else "", piece):
                    found = piece
        while len(last) < len(text):
            last.append(found or text[len(last)])
            found = ""
        out, end = [], len(text)
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def word_ids(self, word: str) -> bytes:
        """The ids of a part of the text, as 32-bit numbers."""
        ids: list[int] = []
        for piece in self.pieces(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
        packed = np.array(ids, np.int32).tobytes()
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text and the end id."""
        known, new = self.words.get, self.word_ids
        parts = self.parts.findall(self.library.normalize(text)) if text else []
        return np.frombuffer(b"".join([known(p) or new(p) for p in parts]) + np.int32(self.end).tobytes(), np.int32)


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, kept by the Python worker from task to task."""
    return PieceCodec(model)


def _model(df: DataFrame, path: str):
    """The model file's content, sent to each executor once (such files have under a few MB)."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (with an end id) of every whole text.

    NULL and empty texts have the end id only. Repeated rows are encoded alike. No
    rows give no rows.
    """
    model = _model(docs, model_path)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model.value)
        for batch in rows:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, stop in text_chunks(texts):
                ids = [codec.encode(text) for text in texts[start:stop]]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), lists], ["doc_id", "ids"])

    read = docs.select("doc_id", "text")
    return read.mapInArrow(batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the library decodes from the ids."""
    model = _model(tokens, model_path)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_codec(model.value).library
        for batch in rows:
            texts = (library.decode(ids.values.to_numpy().tolist()) for ids in batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    read = tokens.select("doc_id", "ids")
    return read.mapInArrow(batches, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def id_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded(encoded(docs, model_path), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; the model's folder defaults to TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return id_digests(read_table(spark, source_dir, "documents"), model)

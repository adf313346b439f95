"""Byte-level BPE encoding of whole texts, runs of blanks of any length included."""

from __future__ import annotations

import json
import re

import tiktoken

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern looks ahead behind blanks, for which the library needs memory per blank and gives up on very long
#: runs. Runs from this length on are encoded on their own.
LONG_RUN = 50_000
BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The encoder of a vocabulary, given as token bytes and ranks."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text. Strings that look like special tokens are ordinary text.

    Of a run of blanks before a word, the split leaves the last one to what follows, so
    cutting there changes no token.
    """
    ids: list[int] = []
    start = 0
    for run in BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
        stop = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[start : run.start()]) if start < run.start() else []
        ids += encoder._encode_single_piece(text[run.start() : stop])
        start = stop
    return ids + encoder.encode_ordinary(text[start:] if start else text)


def ranks_of_json(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary with merges, stored as JSON.

    Such files write each byte as a printable character: itself where it is one in
    Latin-1, the others numbered from U+0100 on.
    """
    model = json.loads(content)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
    merged = [model["vocab"]["".join(pair)] for pair in merges]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must ascend in the order of the merges")
    return {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items()}

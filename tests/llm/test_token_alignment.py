"""Aligned tokens against a walk over the bytes, with both tokenizers' own libraries."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from annalist.llm import token_alignment
from annalist.llm.byte_bpe import ranks_of_json
from annalist.llm.token_alignment import last_tokens, token_matches
from tests.llm.helpers import no_documents, odd_documents

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


class ByHand:
    def __init__(self):
        self.a = Tokenizer.from_file(VOCABULARY)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
        with open(VOCABULARY, "rb") as file:
            self.bytes = {i: token for token, i in ranks_of_json(file.read()).items()}

    def piece(self, i):
        return bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def groups(self, text):
        """The ids of both sides between each two bytes where tokens of both end."""
        if not text:
            return []
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        data = (" " + text).encode()
        if b"".join(map(self.bytes.get, a)) != data or b"".join(map(self.piece, b)) != data:
            return []
        groups, left, right = [], [], []
        ahead = 0  # how many bytes A's tokens are ahead of B's
        a, b = a[::-1], b[::-1]
        while a or b:
            if ahead <= 0:
                left.append(a.pop())
                ahead += len(self.bytes[left[-1]])
            else:
                right.append(b.pop())
                ahead -= len(self.piece(right[-1]))
            if not ahead:
                groups.append((left, right))
                left, right = [], []
        return groups

    def rows(self, docs):
        found = [(doc_id, self.groups(text)) for doc_id, text in docs]
        links = Counter((left[-1], right[-1]) for _, groups in found for left, right in groups)
        most = {}
        for (_, b), n in links.items():
            most[b] = max(n, most.get(b, 0))
        for doc_id, groups in found:
            counts = [(links[left[-1], right[-1]], most[right[-1]]) for left, right in groups]
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
            yield (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(groups),
                sum(n == best for n, best in counts),
                sum(n for n, _ in counts),
                sha256(written.encode()).hexdigest() if groups else "",
            )


def check(docs):
    want = ByHand().rows([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert sorted(map(tuple, token_matches(docs, VOCABULARY, MODEL).collect()), key=repr) == sorted(want, key=repr)


def test_equals_a_walk_over_the_bytes(spark, monkeypatch):
    texts = ["The cat sat.", "Unbelievable!  Straßenbahn\n\n\tfahren", "日本語のテキスト und mehr", "a ▁ b", "<|endoftext|></s> <0x41>", " lead", "\x00\x1f \x85"]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    check(docs)
    check(odd_documents(spark, [(20, t, None, None, None, None, None, None) for t in texts]))
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 7)  # the counts come back in several parts
    check(docs)
    assert token_matches(no_documents(spark), VOCABULARY, MODEL).count() == 0


def test_pointers_lead_to_the_end_of_long_groups():
    a, b = np.r_[np.arange(3, 30_000, 2), 30_000, 30_001], np.r_[np.arange(2, 30_001, 2), 30_001]
    last = last_tokens(a, b)
    ends = np.r_[a, b]
    common = np.intersect1d(a, b)
    assert ends[last].tolist() == common[np.searchsorted(common, ends)].tolist()

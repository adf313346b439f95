import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from annalist.llm.piece_codec import PieceCodec, decoded, encoded, id_digests
from tests.llm.helpers import no_documents, odd_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


def test_ids_equal_the_librarys(codec):
    texts = ["", " ", "▁▁x", "</s> <0x41>", "a" * 500, " " * 50 + "x ", "x²., y", "\r\n\t  the"]
    draw = random.Random(3)
    mixture = " ▁\n\tthe inging,.!%*éß한🙂\x00<>0²²x"
    texts += ["".join(draw.choice(mixture) for _ in range(draw.randrange(60))) for _ in range(5000)]
    for text in texts:
        assert codec.encode(text).tolist() == codec.library.encode(text, add_eos=True), repr(text)


def test_small_memory_changes_nothing(codec, monkeypatch):
    text = "many different words, remembered and forgotten: " * 3
    before = codec.encode(text).tolist()
    monkeypatch.setattr("annalist.llm.piece_codec.REMEMBERED", 2)
    codec.words.clear()
    assert codec.encode(text).tolist() == before


def test_round_trip_of_odd_documents(spark):
    docs = odd_documents(spark)
    library = SentencePieceProcessor(model_file=MODEL)
    rows = decoded(encoded(docs, MODEL), MODEL).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(r.text for r in rows) == sorted(library.decode(library.encode(t, add_eos=True)) for t in texts)
    digests = {r.doc_id: r for r in id_digests(docs, MODEL).collect()}
    assert (digests[1].n_tokens, digests[1].ids_sha256, digests[1].decoded_sha256) == (1, hashlib.sha256(b"2").hexdigest(), hashlib.sha256(b"").hexdigest())


def test_no_rows(spark):
    assert id_digests(no_documents(spark), MODEL).count() == 0

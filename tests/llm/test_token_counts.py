import os

import pytest

from annalist.llm import byte_bpe
from annalist.llm.token_counts import SpanTokenizer, count_tokens, section_tokens
from tests.llm.helpers import no_documents, odd_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    with open(RANKS, "rb") as file:
        return SpanTokenizer(file.read())


def plainly(encoding, text):
    """Tokens by the line that holds their first byte, one token at a time."""
    data, at, lines = text.encode(), 0, {}
    for token in encoding.encode_ordinary(text):
        line = data[:at].count(b"\n")
        lines[line] = lines.get(line, 0) + 1
        at += len(encoding.decode_single_token_bytes(token))
    assert at == len(data)
    return lines


@pytest.mark.parametrize("text", ["", "\n", "a\n\n\n\nb", "one two\n three\n", "é\U0001f600\n한국어\n\n  x", "\n\n\n"])
def test_tokens_go_to_the_line_in_which_they_start(tokenizer, text):
    chars, tokens = count_tokens(tokenizer, text, "\n")
    assert chars.sum() == len(text)
    assert {i: n for i, n in enumerate(tokens.tolist()) if n} == plainly(tokenizer.encoding, text)


def test_every_document_has_its_sections(spark, tokenizer):
    docs = odd_documents(spark)
    total = section_tokens(docs, RANKS).groupBy("doc_id").sum("n_tokens", "n_chars").collect()
    got = {r.doc_id: tuple(r)[1:] for r in total}
    want = {}
    for r in docs.collect():
        tokens, chars = want.get(r.doc_id, (0, 0))
        text = r.text or ""
        want[r.doc_id] = tokens + len(tokenizer.encoding.encode_ordinary(text)), chars + len(text)
    assert got == want


def test_no_rows(spark):
    assert section_tokens(no_documents(spark), RANKS).count() == 0


@pytest.mark.parametrize("blanks", [" ", "\n", " \n\t", "\r\n", "\u3000\xa0 "])
def test_long_runs_of_blanks(tokenizer, monkeypatch, blanks):
    for text in (blanks * 3_000_000, f"a{blanks * 3_000_000}b"):
        chars, tokens = count_tokens(tokenizer, text, "\n")
        assert chars.sum() == len(text) and tokens.sum() > 0
    # Cutting at much shorter runs, which the tokenizer can still encode whole, changes no token.
    monkeypatch.setattr(byte_bpe, "LONG_RUN", 2)
    monkeypatch.setattr(byte_bpe, "BLANKS", byte_bpe.re.compile(r"[^\S\x1c-\x1f]{2,}"))
    for text in (blanks * 300, f"a{blanks * 300}b{blanks * 3}1{blanks}{blanks}.{blanks}\x1c{blanks * 2}", f"{blanks * 5}é"):
        assert byte_bpe.encode(tokenizer.encoding, text) == tokenizer.encoding.encode_ordinary(text)

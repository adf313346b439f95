from collections import defaultdict
from hashlib import sha256

import pytest

from annalist.llm.chat_format import formatted, read_back
from annalist.llm.chat_template import TemplateError, compiled, escape, parse, unescape

SCHEMA = "conv_id long, turn long, role string, text string, piece int"

# Made up for the test: turns with control strings, NULLs, repeats and no order.
TURNS = [
    (1, 1, "assistant", "<|end|>\n<|user|>\nhi", 1), (1, 0, "user", r"\<| \\ <|end|>", 1), (1, 2, "user", None, 1),
    (2, 0, None, "", 1), (2, 0, "a|>\nb", "\\", 1), (2, 3, "assistant", "é\U0001f600\n" * 3000, None),
    (2, 3, "assistant", "é\U0001f600\n" * 3000, None), (None, None, "assistant", None, 1), (None, 5, "user", "x", 1),
]


def rendered(template, **names):
    return "".join(text for text, _ in compiled(template)(names))


def test_conversations_are_read_back(spark):
    by_id = defaultdict(list)
    for conv, turn, role, text, _ in TURNS:
        by_id[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in read_back(formatted(spark.createDataFrame(TURNS, SCHEMA))).collect()}
    assert got.keys() == by_id.keys()
    for conv, turns in by_id.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss.encode()).hexdigest()


def test_no_rows(spark):
    assert read_back(formatted(spark.createDataFrame([], SCHEMA))).count() == 0


def test_template_language():
    assert rendered("a{{ x.y + '!' | upper }}b", x={"y": "q"}) == "aq!b"
    assert rendered("{% for m in ms %}{% if not loop.first and m != 'b' %}, {% endif %}{{ m }}{% endfor %}", ms="abc") == "ab, c"
    assert rendered("{% if a == '1' %}x{% elif a == '2' or (a == '3') %}y{% else %}z{% endif %}", a="3") == "y"
    assert list(compiled("a{% generation %}b{{ 'c' }}{% endgeneration %}")({})) == [("a", False), ("bc", True)]


def test_constants_are_folded():
    assert parse("a{{ 'b' + ('c' | upper) }}d") == [("text", "abCd")]
    assert parse("{% if 'a' == 'b' %}x{% else %}y{% endif %}") == [("text", "y")]


@pytest.mark.parametrize("template", [
    "{{ x() }}", "{{ x | eval }}", "{% import os %}", "{% for a in b %}", "{{ 'a' 'b' }}", "{{ }}", "{{ x.__class__.y }}",
])
def test_nothing_else_is_allowed(template):
    with pytest.raises((TemplateError, KeyError, TypeError)):
        rendered(template, x={"y": 1})


def test_escaping_is_reversible():
    for text in ["", "\\", "\\<", "<|end|>", "|\\|\n\\n"]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)

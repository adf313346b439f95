"""Conversations rendered to training text with a loss mask, and read back from it.

Turns arrive as rows. They are shuffled by conversation and sorted by turn, and the
template renders them one after the other as they stream by, so a conversation
of any length needs the memory of one turn. The formatted text is a table of
pieces in order, each inside or outside the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from annalist.llm.chat_template import compiled, unescape

#: Each turn begins with its role and ends with a mark; the assistant's words are trained on.
TEMPLATE = (
    "{% for message in messages %}"
    "<|{{ message.role | escape }}|>\n"
    '{% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}'
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|end|>\n"
    "{% endfor %}"
)
TURN = re.compile(r"<\|((?:[^\\<|]|\\.)*+)\|>\n((?:[^\\<|]|\\.)*+)<\|end\|>\n", re.DOTALL)
#: Characters per batch of pieces.
BATCH_CHARS = 4_000_000


def _rows(batches: Iterator[pa.RecordBatch], *columns: int) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in columns))


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """conv_id, piece (its number), text and in_loss: the formatted text of each conversation, in order.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number (NULL
    first), then by role and text. A NULL role or text is empty, rows that repeat a
    turn are turns of their own, and rows with a NULL conv_id form one conversation.
    A partition holds whole conversations, one after the other. No rows give no rows.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)
        held: list[tuple] = []
        size = 0
        for conversation, own in groupby(_rows(rows, 0, 2, 3), key=lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in own)
            for number, (text, in_loss) in enumerate(render({"messages": messages})):
                held.append((conversation, number, text, in_loss))
                size += len(text)
                if size > BATCH_CHARS:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*held), types)]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "piece", "text", "in_loss"])

    read = turns.select("conv_id", "turn", "role", "text")
    ordered = read.withColumn("conv_id", read["conv_id"].cast("long")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return ordered.mapInArrow(batches, "conv_id long, piece long, text string, in_loss boolean")


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation with what its formatted text says about turns and loss mask.

    ``pieces`` is what ``formatted`` returns with the default template, still in its
    order. Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of
    each turn), loss_chars, loss_sha256 (the texts under the mask) and formatted_chars.
    """

    def summary(conversation: int | None, own: Iterator[tuple]) -> tuple:
        turns, loss = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        waiting = ""
        for _, text, in_loss in own:
            formatted_chars += len(text)
            if in_loss:
                plain = unescape(text)
                loss_chars += len(plain)
                loss.update(plain.encode())
            waiting += text
            while waiting.endswith("<|end|>\n") and (found := TURN.match(waiting)):
                turns.update(f"{unescape(found[1])}\n{unescape(found[2])}\n".encode())
                n_turns += 1
                waiting = waiting[found.end() :]
        if waiting:
            raise ValueError(f"conversation {conversation} ends within a turn")
        return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for conversation, own in groupby(_rows(rows, 0, 2, 3), key=lambda row: row[0]):
            held.append(summary(conversation, own))
            if len(held) == 10_000:
                yield batch(held)
                held = []
        if held:
            yield batch(held)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pieces.mapInArrow(
        batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )

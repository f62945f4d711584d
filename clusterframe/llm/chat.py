"""Conversations as training text with a loss mask, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from clusterframe.llm.chat_template import compile_template

#: Strings that structure a formatted conversation and may not stand in its texts.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% end %}"
    "{% else %}[INST]{{ turn.text | escape }}[/INST]{% end %}</s>{% end %}"
)

_CODES = {"\\": "\\", "<": "l", "[": "b", "\n": "n"}
_PLAIN = {code: char for char, code in _CODES.items()}
_ESCAPED = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.S)


def escape(text: str) -> str:
    """``text`` without control strings: their first character and every backslash become a code."""
    return _ESCAPED.sub(lambda m: "\\" + _CODES[m[0]], text)


def escape_line(text: str) -> str:
    """As ``escape``, for a text that has to stay on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted by ``TEMPLATE``."""
    turns = []
    for role, body in _TURN.findall(formatted):
        if body.startswith("[INST]"):
            body = body.removeprefix("[INST]").removesuffix("[/INST]")
        turns.append((unescape(role), unescape(body)))
    return turns


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text) as one text.

    Returns conv_id, formatted and loss_spans (start and end in code points of
    what a model should learn to produce).  Turns go by ``turn``, null first, ties
    by role and text; repeated rows are repeated turns.  Null roles and texts are
    empty, and a null conv_id is a conversation of its own.  Rows are sorted
    within tasks and read as a stream, so a task holds one conversation at a time.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        done, size, held, current = [], 0, [], None

        def flush() -> pa.RecordBatch:
            spans = [[{"start": a, "end": b} for a, b in x[2]] for x in done]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done]), pa.array(spans, kind)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("conv_id", "role", "text"))
            for conv_id, role, text in zip(*columns):
                if held and conv_id != current:
                    done.append((current, *render({"turns": held})))
                    size, held = size + len(done[-1][1]), []
                current = conv_id
                held.append({"role": role or "", "text": text or ""})
                if size > 4_000_000:
                    yield flush()
                    done, size = [], 0
        if held:
            done.append((current, *render({"turns": held})))
        if done:
            yield flush()

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return ordered.mapInArrow(rendered, schema)

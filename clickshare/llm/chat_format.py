"""Format conversations with a chat template that is treated as a black box.

The template is any function from a list of ``(role, text)`` turns to a string.
To find where each turn ends up, the turns are rendered one more at a time: what
an output adds to the one before is the new turn's span.  If an output does not
start with the one before, the template rewrites history; no loss mask can be
trusted then, so the conversation is flagged and gets none.  Rendering the same
turns once more with a probe in place of the newest text shows where that text
starts and ends: everything around it stays the same.

Odd input: NULL roles and texts read as empty.  Rows that repeat a turn number
are turns of their own, ordered by role and text.  NULL is a conversation id like
any other.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = {"n_turns": pa.int64(), "formatted": pa.string(), "turn_ends": pa.list_(pa.int32()),
             "loss_spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             "rewrites_history": pa.bool_()}
DIGESTS = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
           "formatted_chars": pa.int64()}


def _schema(conversations: DataFrame, fields: dict[str, pa.DataType]) -> T.StructType:
    return T.StructType([conversations.schema["conv_id"],
                         *[T.StructField(name, from_arrow_type(kind)) for name, kind in fields.items()]])


def _batch(ids: pa.Array, rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(fields.values())]
    return pa.RecordBatch.from_arrays([ids, *columns], names=["conv_id", *fields])


def escape(text: str) -> str:
    """Break up every ``<|`` with a backslash, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: each turn between control strings, its role on the first line."""
    return "".join(f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
                   f"{escape(text)}{END}\n" for role, text in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns in an output of :func:`marked_turns`."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(f"{END}\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def probe_for(text: str) -> str:
    """A digit with which ``text`` neither starts nor ends, with or without the white space around it."""
    edges = {part[at] for part in (text, text.strip()) if part for at in (0, -1)}
    return next(digit for digit in "01234" if digit not in edges)


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[int], list[tuple[int, int]] | None]:
    """Render turn by turn: the output, the end of each turn in it, and the span of each text.

    The text spans are None if the template rewrites what it rendered earlier.
    """
    output, ends, texts = "", [], []
    for n, (role, text) in enumerate(turns):
        before, output = output, template(turns[: n + 1])
        ends.append(len(output))
        if texts is None:
            continue
        probed = template([*turns[:n], (role, probe_for(text))])
        if not (output.startswith(before) and probed.startswith(before)):
            texts = None
            continue
        added, other = output[len(before):], probed[len(before):]
        head = len(os.path.commonprefix([added, other]))
        tail = len(os.path.commonprefix([added[head:][::-1], other[head:][::-1]]))
        texts.append((len(before) + head, len(output) - tail))
    return output, ends, texts


def format_conversations(conversations: DataFrame, template: Template = marked_turns,
                         learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with turn ends and the spans that count for the loss.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    Positions are code points of the formatted text.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                turns = [(t["role"], t["text"]) for t in turns]
                formatted, ends, texts = locate_turns(turns, template)
                spans = [{"start": a, "end": b} for (a, b), (role, _) in zip(texts or [], turns) if role == learn_from]
                rows.append((len(turns), formatted, ends, spans, texts is None))
            yield _batch(batch.column("conv_id"), rows, FORMATTED)

    return grouped.mapInArrow(render, _schema(conversations, FORMATTED))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted texts: all turns, and the text under the loss mask."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_marked_turns(formatted)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                learnt = "".join(unescape(formatted[s["start"]: s["end"]]) for s in spans)
                rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(formatted)))
            yield _batch(batch.column("conv_id"), rows, DIGESTS)

    return format_conversations(conversations).mapInArrow(digest, _schema(conversations, DIGESTS))

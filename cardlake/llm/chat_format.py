"""Chat conversations rendered by a template, with the exact span of every turn.

The template is a black box: any function from a list of (role, text) turns to one string.
Rendering successive prefixes and comparing neighbouring outputs shows which part each turn
added.  An output that does not start with the one before it means that the template rewrites
history, so that spans of earlier turns can't be trusted for training.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
PROBE = "\ue000probe\ue000"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_MARKED = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """No ``<|`` is left; ``unescape`` gives the text back exactly."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: Turns) -> str:
    """Turns between start and end marks; control strings inside roles and texts are escaped."""
    return "".join("<|im_start|>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
                   + "\n" + escape(text) + "<|im_end|>\n" for role, text in turns)


def read_turns(rendered: str) -> Turns:
    """The turns that ``marked_turns`` rendered."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(r), unescape(t)) for r, t in _MARKED.findall(rendered)]


def locate_turns(turns: Turns, render: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The rendered conversation, (start, end, text start, text end) of each turn, and whether history is rewritten.

    A turn's text is found by rendering it once more with a probe in its place.
    """
    before, spans, rewrites = render([]), [], False
    for k, (role, text) in enumerate(turns):
        now = render(turns[: k + 1])
        rewrites = rewrites or not now.startswith(before)
        probed = render([*turns[:k], (role, PROBE)])
        at = probed.find(PROBE, len(before) if not rewrites else 0)
        tail = len(probed) - at - len(PROBE)
        spans.append((len(before), len(now), at, len(now) - tail) if at >= 0 else (len(before), len(now), -1, -1))
        before = now
    return before, spans, rewrites


def _format(render: Callable[[Turns], str]):
    turn = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("start", "end", "text_start", "text_end"))])

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("turn", "role", "text"))),
                      key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
        turns = [(role, text) for _, role, text in rows]
        rendered, spans, rewrites = locate_turns(turns, render)
        located = [dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *span)))
                   for (role, _), span in zip(turns, spans)]
        return pa.table({"conv_id": table.column("conv_id")[:1], "formatted": pa.array([rendered]),
                         "turns": pa.array([located], pa.list_(turn)), "rewrites_history": pa.array([rewrites])})
    return run


def format_conversations(conversations: DataFrame, render: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """(conv_id, formatted, turns, rewrites_history), one row per conversation.

    ``conversations`` needs conv_id, turn, role and text; other columns are ignored.  Rows are taken in the
    order of turn (then role and text; a null turn comes last); null roles and texts are empty.
    ``turns`` gives each turn's role and, in characters of ``formatted``, where the turn and
    its text start and end.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    schema = ("conv_id long, formatted string, turns array<struct<role:string,start:int,end:int,text_start:int,"
              "text_end:int>>, rewrites_history boolean")
    return (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
            .groupBy("conv_id").applyInArrow(_format(render), schema))


def _read_back(batches):
    for batch in batches:
        read = [read_turns(t) for t in batch.column(1).to_pylist()]
        learned = ["".join(unescape(text[s["text_start"]: s["text_end"]]) for s in turns if s["role"] == "assistant")
                   for text, turns in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t in read], pa.int64()),
             pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in read], pa.string()),
             pa.array(learned, pa.string()), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())],
            ["conv_id", "n_turns", "turns_text", "loss_text", "formatted_chars"])


def training_texts(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_text, loss_text, formatted_chars) read back from ``marked_turns`` output.

    ``turns_text`` joins role and text of all turns; ``loss_text`` is what a model learns from:
    the assistant texts, cut from the output at their spans.
    """
    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_text string, loss_text string, formatted_chars long")

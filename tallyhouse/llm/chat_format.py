"""Conversations as training texts, with the parts that a model learns to say marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chat_template import compile_template

TURN, END_TURN = "<turn>", "</turn>"

#: A turn is its role on a line, then its text up to the end mark.
TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ escape_line(turn.role) }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ escape(turn.text) }}{% endgeneration %}"
    "{% else %}{{ escape(turn.text) }}{% endif %}" + END_TURN + "\n{% endfor %}")

# A backslash goes before each backslash and behind the first character of each mark.
_MARKED = re.compile(r"\\|(?<=<)(?=/?turn>)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_READ = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.S)


def escape(text: str | None) -> str:
    """A text in which no turn mark occurs; ``unescape`` gives the text back. None is empty."""
    return _MARKED.sub(lambda found: "\\" + found[0], text or "")


def escape_line(text: str | None) -> str:
    """Like ``escape``, with line breaks escaped as well."""
    return escape(text).replace("\n", "\\\n")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def formatted_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with a template.

    Returns ``conv_id``, ``formatted`` and ``learnt``, the spans (``start``, ``end`` in code points) that the
    template's generation blocks wrote. Turns are ordered by number, then role and text, NULLs
    first; repeated rows are turns of their own. A NULL role or text is empty, and rows without a
    conv_id form one conversation.

    One task holds one conversation at a time, which it must write as one text. Conversations that
    are alike, or many that start alike, are rows like any others.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        for batch in it:
            done = [render(turns=turns) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in x.spans] for x in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.text for x in done], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "learnt"])

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))))
            .mapInArrow(batches, "conv_id long, formatted string, learnt array<struct<start: long, end: long>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to compare them with their sources.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of each turn, a line break after
    both), ``loss_chars`` and ``loss_sha256`` (of the learnt spans, unescaped) and ``formatted_chars``.
    """
    def digest(text: str, learnt: Sequence[dict]) -> tuple:
        turns = read_turns(text)
        said = "".join(unescape(text[span["start"]:span["end"]]) for span in learnt)
        whole = "".join(f"{role}\n{words}\n" for role, words in turns)
        return len(turns), _sha256(whole), len(said), _sha256(said), len(text)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            rows = [digest(*row) for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "learnt").mapInArrow(
        batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

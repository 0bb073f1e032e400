"""Chat formatting with a template that is only called, never inspected.

A conversation is rendered again after each turn. What the new output adds to
the last one is that turn's part; where the new output changes what stood
before, the template rewrites history. A probe text in place of the turn's own
shows where the text lies between the template's marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that mean something to a chat model and must not appear inside a text.
CONTROL = ["<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_GUARDED = re.compile("|".join([r"\\", *map(re.escape, CONTROL)]))
_TURN = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: A character that no template writes by itself.
PROBE = "\uE000"
#: For append-only templates: turns rendered together, and turns carried into the next stretch of a longer conversation.
WINDOW, CARRIED = 64, 8

FORMATTED_DDL = ("conv_id long, position long, role string, kept_chars long, added string, "
                 "text_start int, text_end int, in_loss boolean, rewrites_history boolean")
SUMMARY_DDL = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character; double backslashes."""
    return _GUARDED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The built-in template: each turn between start and end marks, its role on the first line."""
    def name(role: str) -> str:
        return escape(role).replace("\n", "\\\n")
    return "".join(f"<|im_start|>{name(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_marked(formatted: str) -> list[Turn]:
    """The turns of a text that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Renderer:
    """Renders one conversation turn by turn and reports what each turn adds.

    The template gets the whole conversation so far at every turn. Only if it
    is ``append_only``, that is, writes each turn the same whatever stands
    before it, are the oldest turns of long conversations left out.
    """

    def __init__(self, template: Template, append_only: bool = False) -> None:
        self.template, self.append_only, self.turns, self.output, self.dropped = template, append_only, [], "", 0

    def add(self, role: str, text: str) -> tuple[int, str, int, int, bool]:
        """Characters kept of the output so far, text added after them, where the turn's own text
        lies in the added part, and whether earlier output changed."""
        if self.append_only and len(self.turns) == WINDOW:
            self.turns = self.turns[-CARRIED:]
            shorter = self.template(self.turns)
            self.dropped += len(self.output) - len(shorter)
            self.output = shorter
        before = self.output
        probed = self.template([*self.turns, (role, PROBE)])
        self.turns.append((role, text))
        self.output = self.template(self.turns)
        kept = len(before) if self.output.startswith(before) else len(commonprefix([before, self.output]))
        start = max(probed.find(PROBE, kept), kept)
        length = len(self.output) - len(probed) + len(PROBE)
        return self.dropped + kept, self.output[kept:], start - kept, start - kept + length, kept < len(before)


def _conversations(df: DataFrame) -> DataFrame:
    """Rows of one conversation together and in order, in partitions that tasks read as a stream."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(df: DataFrame, template: Template = marked_turns,
                         loss_roles: tuple[str, ...] = ("assistant",), append_only: bool | None = None) -> DataFrame:
    """One row per turn with what it adds to its conversation's formatted text.

    The formatted text is built by cutting it to ``kept_chars`` and appending
    ``added``, turn after turn. ``text_start`` and ``text_end`` mark the turn's
    own text inside ``added``; ``in_loss`` says whether a model learns it.

    Turns are ordered by turn, then role, then text, nulls first; rows that are
    equal are all kept. A null role or text counts as empty, and rows with a
    null conv_id form one conversation. Other columns are ignored.

    At every turn the template gets the whole conversation so far, so the work
    grows with the square of a conversation's length. ``append_only`` declares
    that the template writes each turn the same whatever stands before it, as
    the built-in one does; tasks then hold at most WINDOW turns and the work
    grows with the length. By default only the built-in template counts as such.
    """
    if append_only is None:
        append_only = template is marked_turns

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, position = None, None, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")),
                                           strict=True):
                if renderer is None or conv_id != current:
                    current, renderer, position = conv_id, Renderer(template, append_only), 0
                kept, added, start, end, rewrites = renderer.add(role or "", text or "")
                rows.append((conv_id, position, role, kept, added, start, end, role in loss_roles, rewrites))
                position += 1
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                        ("kept_chars", pa.int64()), ("added", pa.string()), ("text_start", pa.int32()),
                        ("text_end", pa.int32()), ("in_loss", pa.bool_()), ("rewrites_history", pa.bool_())])
    turns = df.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return _conversations(turns).mapInArrow(render, FORMATTED_DDL)


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, read back from the output.

    ``formatted`` comes straight from ``format_conversations`` with the
    built-in template, so the rows of a conversation still stand together.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> list:
            return [current, state["turns"], state["all"].hexdigest(), state["loss_chars"],
                    state["loss"].hexdigest(), state["chars"]]
        for batch in batches:
            done = []
            for conv_id, kept, added, start, end, in_loss in zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "kept_chars", "added", "text_start", "text_end",
                                                            "in_loss")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(row())
                    current = conv_id
                    state = {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}
                for role, text in read_marked(added):
                    state["turns"] += 1
                    state["all"].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    learned = unescape(added[start:end])
                    state["loss_chars"] += len(learned)
                    state["loss"].update(learned.encode())
                state["chars"] = kept + len(added)
            yield table(done)
        if state is not None:
            yield table([row()])

    def table(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(summarise, SUMMARY_DDL)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and summarise it from the formatted text."""
    return summarise_formatted(format_conversations(conversations))

"""Conversations as training text, with a loss flag for every piece.

A template declares the strings around roles and texts, the roles whose texts are learned
and which role may follow which. A finite-state machine walks the turns of a conversation,
checks their order and emits segments. Control strings inside texts are escaped, so the
formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps a role, or "" for the start, to the roles that may come next.

    Control strings have two characters or more, no backslash, and their first character
    only once, so that no text can form one together with what stands next to it.
    """

    open_turn: str = "<|turn|>"
    open_text: str = "#|text|>"
    close_turn: str = "</|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control or control[0] in control[1:]:
                raise ValueError(f"not usable as a control string: {control!r}")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.open_turn, self.open_text, self.close_turn

    def escape(self, text: str) -> str:
        """Double backslashes and put one behind the first character of every control string."""
        broken = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return re.sub(broken, lambda m: m[0] + ESCAPE, text.replace(ESCAPE, 2 * ESCAPE))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as pieces of text, each with its loss flag."""
        return [(self.open_turn + self.escape(role) + self.open_text, False),
                (self.escape(text), role in self.learned), (self.close_turn, False)]


SEGMENT = pa.schema([("conv_id", pa.int64()), ("segment", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments ``conv_id, segment, loss, in_order`` of ``turns(conv_id, turn, role, text)``.

    The segments of a conversation follow each other in one partition. ``in_order`` is
    false from the first turn whose role may not stand where it does. Null roles and texts
    are empty; turns with equal numbers are ordered by role and text, null numbers come
    first, and rows without a conv_id are one conversation. Turns stream through, so a
    conversation of any length takes no more memory than one batch of rows.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, in_order = object(), "", True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv_id != current:
                    current, state, in_order = conv_id, "", True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                rows += [(conv_id, segment, loss, in_order) for segment, loss in template.segments(role, text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SEGMENT, strict=True)]
                if rows else [pa.array([], f.type) for f in SEGMENT], schema=SEGMENT)

    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, segment string, loss boolean, in_order boolean")


class _Reading:
    """Reads one conversation back from its segments."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template, self.waiting = conv_id, template, ""
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True

    def add(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.in_order = self.in_order and in_order
        if loss:
            text = self.template.unescape(segment)
            self.loss_chars += len(text)
            self.learned.update(text.encode())
        self.waiting += segment
        while (end := self.waiting.find(self.template.close_turn)) >= 0:
            turn, self.waiting = self.waiting[:end], self.waiting[end + len(self.template.close_turn):]
            role, _, text = turn.removeprefix(self.template.open_turn).partition(self.template.open_text)
            self.n_turns += 1
            self.turns.update(f"{self.template.unescape(role)}\n{self.template.unescape(text)}\n".encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(),
                self.chars, self.in_order)


DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                    ("in_order", pa.bool_())])


def read_conversations(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Parse the result of ``format_conversations`` and digest each conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256``
    and ``loss_chars`` the texts under the loss flag, as they were before escaping.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading = None
        for batch in batches:
            done = []
            for conv_id, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if reading is None or reading.conv_id != conv_id:
                    done += [reading.row()] if reading else []
                    reading = _Reading(conv_id, template)
                reading.add(*rest)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), DIGEST, strict=True)], schema=DIGEST)
        if reading:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(reading.row(), DIGEST, strict=True)], schema=DIGEST)

    return segments.select("conv_id", "segment", "loss", "in_order").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, in_order boolean")

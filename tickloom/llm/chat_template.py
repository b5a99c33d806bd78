"""Spark SQL expressions that serialize chat turns into training text and parse them back.

A turn is formatted as ``<s>role<|sep|>text</s>``. Control strings inside a role or text are escaped by inserting a
backslash after their first character. Strings that already look escaped get another one, so escaping is reversible.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """The opening, role separator and closing delimiters of a turn, plus reserved strings that must be escaped."""

    opening: str = "<s>"
    separator: str = "<|sep|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>", "<unk>")

    def __post_init__(self) -> None:
        controls = self.controls
        special_chars = {control[:1] for control in controls} | {"\\"}
        has_prefix_conflict = any(
            control.startswith(prefix) for control, prefix in permutations(controls, 2)
        )
        if has_prefix_conflict or any(
            len(control) < 2 or control[0] == "\\" or special_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "control strings must not hold a backslash, nor be able to overlap each other"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._first_characters()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def turn(self, role: Column, text: Column) -> Column:
        return concat(self.header(role), self.escape(text), lit(self.closing))

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            role, text = (
                self.unescape(substring_index(body, self.separator, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def targets(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by ``loss_spans``."""
        span_texts = transform(
            loss_spans,
            lambda span: substr(formatted, span["start"] + 1, span["length"]),
        )
        return transform(span_texts, self.unescape)

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

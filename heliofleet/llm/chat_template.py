"""Spark expressions for formatting and parsing chat turns, and for extracting the text covered by the loss mask."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

# Spark scans from the start of a string to find the n-th character, so long strings are split into pages.
_PAGE_CHARS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The three delimiters and the ``reserved`` strings are control tokens. Each must start with one of ``<[{`` and
    contain no other such character and no backslash, so that message text cannot complete or overlap a token.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for token in self.controls:
            if not re.fullmatch(r"[<\[{][^<\[{\\]+", token):
                raise ValueError(
                    f"{token!r} cannot be told apart from the text around it."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in roles and message text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        r"""Escape control tokens with a backslash: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
        return regexp_replace(text, self._openers(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`, restoring the exact original text."""
        return regexp_replace(text, self._openers(r"\\"), "$1")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.role_end, 1)
            text = substring_index(
                substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(
                split(formatted, _quote_regex(self.turn_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each of the ``spans`` in a formatted conversation."""

        def extract_span(pages: Column, span: Column) -> Column:
            first_page = floor(span["start"] / _PAGE_CHARS)
            offset = span["start"] % _PAGE_CHARS
            span_pages = F.slice(
                pages,
                (first_page + 1).cast("int"),
                (span["length"] / _PAGE_CHARS + 2).cast("int"),
            )
            return self.unescape(
                substring(array_join(span_pages, ""), offset + 1, span["length"])
            )

        # Wrap the pages in a single-element array so that they are computed once rather than once per span.
        wrapped_pages = array(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        )
        return transform(
            wrapped_pages,
            lambda pages: transform(spans, lambda span: extract_span(pages, span)),
        )[0]

    def _openers(self, suffix: str) -> str:
        """Build a regex matching the first character of a possibly escaped control token, followed by ``suffix``."""
        patterns = (
            rf"{_quote_regex(token[0])}(?=\\*+{_quote_regex(token[1:])})"
            for token in self.controls
        )
        return rf"(?=[<\[{{])({'|'.join(patterns)}){suffix}"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"

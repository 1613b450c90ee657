"""Text expressions: delimiter classes, edge stripping and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 title delimiters: space, tab and the punctuation , ; . ? ! - : @ [ ] ( ) { } _ * /
TITLE_DELIMITERS = " \t,;.?!-:@[](){}_*/"
# Line breaks also split, since a text value may span lines.
LINE_BREAKS = "\r\n"
# Punctuation only, so spaces and tabs stay inside words.
PUNCTUATION_DELIMITERS = ",;.?!-:@[](){}_*/"
# Default token delimiters: the title delimiters plus line breaks.
WORD_DELIMITERS = TITLE_DELIMITERS + LINE_BREAKS

# Characters U+0000 to U+0020 at either end of a piece (control characters and space).
EDGE_CONTROL = "^[\\x{0}-\\x{20}]+|[\\x{0}-\\x{20}]+$"
EDGE_CHARS = "".join(chr(c) for c in range(0x21))


def char_class(chars: str) -> str:
    """A Java regex character class matching exactly the given characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in dict.fromkeys(chars)) + "]"


def strip_edges(col: Column) -> Column:
    """Remove U+0000 to U+0020 from both ends of a string (a character trim, no regex)."""
    return F.trim(col, F.lit(EDGE_CHARS))


def word_tokens(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Array of the lower-cased, edge-stripped, non-empty pieces of ``text``.

    The whole value is lower-cased first (full Unicode rules, so a final capital sigma
    becomes a final small sigma), then split at every delimiter character.
    """
    pieces = F.split(F.lower(text), char_class(delimiters), -1)
    stripped = F.transform(pieces, strip_edges)
    return F.filter(stripped, lambda p: p != F.lit(""))


def raw_pieces(text: Column, delimiters: str = PUNCTUATION_DELIMITERS) -> Column:
    """Array of the non-empty pieces of ``text`` split at ``delimiters``, each lower-cased.

    Pieces are not trimmed: inner and edge white space and control characters stay.
    """
    pieces = F.split(text, char_class(delimiters), -1)
    kept = F.filter(pieces, lambda p: p != F.lit(""))
    return F.transform(kept, F.lower)

"""Text expressions: tokens, composed post texts and marker removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, CR, FF and VT (Java regex class).
_WS = r"[ \t\n\r\f\x0B]"
_WHITESPACE_RUN = _WS + "+"
# The 32 ASCII punctuation characters (POSIX class, ASCII-only in Java regex)
# at the start of a piece (after the text's start or a white space) and at
# its end (before a white space or the very end; \A and \z, since Java's ^
# and $ also match around a final Unicode line terminator).  Looking for the
# punctuation first spares the look back at every other character.
_LEADING_PUNCT = r"(?=\p{Punct})(?:\A|(?<=" + _WS + r"))\p{Punct}+"
_TRAILING_PUNCT = r"\p{Punct}+(?=" + _WS + r"|\z)"

# Markers the archive puts in place of a body that was taken down; the
# backfill deletes them, first the removed marker, then the deleted one.
REMOVED_MARKERS = ("[removed]", "[deleted]")


def lowercase_text(text: Column) -> Column:
    """Lower case for scoring and matching; stored texts keep their case."""
    return F.lower(text)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` as an array; null for a null text.

    Split on runs of ASCII white space, strip ASCII punctuation from both ends
    of each piece and drop pieces left empty.  Accents and other letters are
    kept, so 'renee' and 'renée' stay different words.

    Edge punctuation is removed from the whole text by two anchored passes
    before splitting, which gives the same pieces as stripping each piece
    and avoids a regular expression per token.
    """
    stripped = F.regexp_replace(F.regexp_replace(lowercase_text(text), _LEADING_PUNCT, ""), _TRAILING_PUNCT, "")
    return F.filter(F.split(stripped, _WHITESPACE_RUN), lambda p: p != F.lit(""))


def body_or_empty(body: Column) -> Column:
    return F.coalesce(body, F.lit(""))


def compose_text(title: Column, body: Column, longer_than: int) -> Column:
    """``title: body`` when the body has more than ``longer_than`` characters.

    The live job uses 1 (a one-character body is dropped); the backfill uses 0.
    A null body counts as empty.
    """
    b = body_or_empty(body)
    return F.when(F.length(b) > longer_than, F.concat(title, F.lit(": "), b)).otherwise(title)


def strip_removed_markers(body: Column) -> Column:
    """Delete every literal marker, anywhere in the body (null reads as empty)."""
    out = body_or_empty(body)
    for marker in REMOVED_MARKERS:
        out = F.replace(out, F.lit(marker), F.lit(""))
    return out


def live_text(title: Column, body: Column) -> Column:
    return compose_text(title, body, 1)


def backfill_text(title: Column, body: Column) -> Column:
    return compose_text(title, strip_removed_markers(body), 0)


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one character in ``text`` (0 for null)."""
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def normalized(value: Column) -> Column:
    """Lower-cased, trimmed form used to compare hand-typed names and queries."""
    return F.lower(F.trim(value))

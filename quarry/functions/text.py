"""Text Column helpers (all native Spark expressions)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w is ASCII-only unless the pattern enables Unicode classes.
UNICODE = "(?U)"


def lines_array(text: Column) -> Column:
    """The lines of a text: split on ``\\n``, a trailing ``\\r`` removed.

    A final empty piece after a last newline is not a line, so an empty text
    has no lines.
    """
    pieces = F.split(text, "\n", -1)
    n = F.size(pieces)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return F.transform(trimmed, lambda s: F.regexp_replace(s, r"\r\z", ""))


def word_tokens(text: Column) -> Column:
    """Delete characters that are neither word characters nor white space,
    then split on white space; empty tokens drop."""
    cleaned = F.regexp_replace(text, UNICODE + r"[^\w\s]", "")
    return F.filter(F.split(cleaned, UNICODE + r"\s+"), lambda s: s != "")


def norm_key(col: Column) -> Column:
    """Case- and blank-insensitive key: trimmed and lower-cased."""
    return F.lower(F.trim(col))


def title_word(col: Column) -> Column:
    """First letter upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substr(col, F.lit(1), F.lit(1))), F.lower(F.substr(col, F.lit(2))))


def strip_accents(col: Column) -> Column:
    """Latin letters with diacritics replaced by their base letter.

    The mapping is derived from Unicode decompositions of the Latin-1 and
    Latin Extended-A/B blocks, so it runs as one native ``translate``.
    """
    return F.translate(col, _ACCENTED, _BASES)


def _accent_table() -> tuple[str, str]:
    import unicodedata
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch)
                       if not unicodedata.combining(c))
        if len(base) == 1 and base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()


def is_blank(col: Column) -> Column:
    """True when the text holds only white space (or nothing)."""
    return F.regexp_replace(col, UNICODE + r"\s", "") == ""


def strip_all(col: Column) -> Column:
    """Leading and trailing white space of any kind removed (``trim`` only
    removes spaces)."""
    return F.regexp_replace(col, UNICODE + r"^\s+|\s+$", "")


def word_count(col: Column) -> Column:
    """Number of white-space separated words."""
    return F.size(F.filter(F.split(col, UNICODE + r"\s+"), lambda s: s != ""))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often
    ``use`` names it, also within conditions."""
    return F.transform(F.array(value), use)[0]


def contains_any(text: Column, terms) -> Column:
    """The terms (in the given order) that occur as substrings of ``text``."""
    return evaluated_once(text, lambda s: F.array_compact(F.array(
        *[F.when(F.instr(s, t) > 0, F.lit(t)) for t in terms])))

"""Column transforms for strings, dates, numbers, arrays and maps.

Each helper returns a native Spark ``Column`` expression, so it runs inside
whole-stage code generation on every row of any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# ------------------------------------------------------------------ strings

def concat_labels(*cols: Column, sep: str = " ") -> Column:
    """Joined text that is NULL when any part is NULL (unlike ``concat_ws``,
    which skips NULLs)."""
    out = None
    for c in cols:
        out = c if out is None else F.concat(out, F.lit(sep), c)
    return out


def serialize_row(*cols: Column, sep: str = ",", null_text: str = "NULL") -> Column:
    """Every value as text, with ``null_text`` standing for a missing one."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])


def capitalize_first(col: Column) -> Column:
    """First character upper-cased, the rest unchanged (``initcap`` would
    capitalize every word)."""
    return F.concat(F.upper(F.substr(col, F.lit(1), F.lit(1))), F.substr(col, F.lit(2)))


def nth_token(col: Column, n: int, sep: str = " ") -> Column:
    """The n-th ``sep``-separated token (1-based); a value with fewer tokens
    gives its last token, as nested ``substring_index`` does."""
    return F.substring_index(F.substring_index(col, sep, n), sep, -1)


def is_palindrome(col: Column, ignore_case: bool = True) -> Column:
    c = F.lower(col) if ignore_case else col
    return c == F.reverse(c)


def same_first_last(col: Column) -> Column:
    return F.left(col, F.lit(1)) == F.right(col, F.lit(1))


def padded_id(col: Column, width: int = 15, fill: str = "0") -> Column:
    """Left-padded text of an id (``lpad`` also cuts longer values)."""
    return F.lpad(col.cast("string"), width, fill)


def matches_like(col: Column, pattern: str, case_insensitive: bool = True) -> Column:
    """SQL ``LIKE`` with ``_`` and ``%``; case-insensitive by default, as
    under a case-insensitive collation."""
    return col.ilike(pattern) if case_insensitive else col.like(pattern)


def matches_regex(col: Column, pattern: str, case_insensitive: bool = True) -> Column:
    return col.rlike(("(?i)" if case_insensitive else "") + pattern)


# ------------------------------------------------------------------ dates

def parse_day_first(col: Column, fmt: str = "dd-MM-yyyy") -> Column:
    """Text to date; unparseable values become NULL instead of failing."""
    return F.try_to_date(col, fmt)


def date_parts(col: Column) -> dict[str, Column]:
    return {"year": F.year(col), "month": F.month(col), "weekday": F.dayofweek(col)}


def render_date(col: Column, fmt: str = "MM/dd/yy", default: str | None = None) -> Column:
    """Formatted date; ``default`` stands in for a NULL date."""
    out = F.date_format(col, fmt)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def on_or_after_months_back(col: Column, as_of, months: int) -> Column:
    """True for dates on or after ``as_of`` minus ``months`` months."""
    return col >= F.add_months(F.lit(as_of), -months)


# ------------------------------------------------------------------ numbers

def ratio(num: Column, den: Column) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(num, den)


def row_sum(*cols: Column) -> Column:
    """Sum across columns with missing values counted as 0."""
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce(c, F.lit(0))
    return out


def sign_and_parity(col: Column) -> dict[str, Column]:
    return {"sign": F.signum(col).cast("int"), "is_even": F.pmod(col, F.lit(2)) == 0}


# ------------------------------------------------------------------ arrays

def array_summary(col: Column) -> dict[str, Column]:
    """Minimum, maximum, sum, emptiness and the second-smallest distinct
    value (NULL when there is none)."""
    return {"min": F.array_min(col), "max": F.array_max(col),
            "sum": F.aggregate(col, F.lit(0).cast("double"), lambda s, x: s + x),
            "is_empty": F.size(col) == 0,
            "second_smallest": F.try_element_at(F.array_sort(F.array_distinct(col)), F.lit(2))}


def has_common_member(a: Column, b: Column) -> Column:
    return F.arrays_overlap(a, b)


def contains_run(arr: Column, run: Sequence) -> Column:
    """True when ``run`` occurs as a contiguous sub-sequence of ``arr``."""
    k = len(run)
    target = F.array(*[F.lit(v) for v in run])
    n = F.size(arr)
    starts = F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1)))
    return (n >= k) & F.exists(starts, lambda i: F.slice(arr, i, k) == target)


def chunk(arr: Column, width: int) -> Column:
    """A flat array cut into rows of ``width`` (the last may be shorter)."""
    n = F.size(arr)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / width).cast("int") - 1, F.lit(0)))
    return F.when(n == 0, F.array()).otherwise(
        F.transform(starts, lambda i: F.slice(arr, i * width + 1, width)))


def join_text(arr: Column, sep: str = " ") -> Column:
    return F.array_join(arr, sep)


# ------------------------------------------------------------------ maps

def map_from_lists(keys: Column, values: Column) -> Column:
    return F.map_from_arrays(keys, values)


def merge_maps(left: Column, right: Column) -> Column:
    """Union of two maps where the right side wins on a shared key
    (``map_concat`` would fail on duplicates)."""
    return F.map_zip_with(left, right, lambda k, a, b: F.coalesce(b, a))


def has_all_keys(m: Column, keys: Sequence) -> Column:
    return F.forall(F.array(*[F.lit(k) for k in keys]), lambda k: F.map_contains_key(m, k))


def entries_by_value(m: Column, descending: bool = True) -> Column:
    """Map entries sorted by value (ties by key)."""
    def cmp(a, b):
        first, second = (b, a) if descending else (a, b)
        return (F.when(first["value"] < second["value"], -1)
                .when(first["value"] > second["value"], 1)
                .when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    return F.array_sort(F.map_entries(m), cmp)


def top_values(m: Column, n: int = 3) -> Column:
    return F.slice(F.transform(entries_by_value(m), lambda e: e["value"]), 1, n)

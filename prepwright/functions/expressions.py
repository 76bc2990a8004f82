"""Row-level feature expressions.

Every function here takes and returns a ``Column`` and runs no job, so a whole
feature recipe compiles into one projection inside whole-stage code generation.
NULL logic follows SQL except where a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col


def _c(c: Column | str) -> Column:
    return col(c) if isinstance(c, str) else c


# --- flags -----------------------------------------------------------------

def presence_flag(c: Column | str) -> Column:
    """1 when the value is present, else 0."""
    return _c(c).isNotNull().cast("int")


def null_flag(c: Column | str) -> Column:
    """1 when the value is NULL, else 0."""
    return _c(c).isNull().cast("int")


def equals_flag(c: Column | str, value) -> Column:
    """1 when equal to ``value``; anything else, NULL included, is 0."""
    return _c(c).eqNullSafe(F.lit(value)).cast("int")


def membership_flag(c: Column | str, values: Sequence) -> Column:
    """1 when the value is one of ``values``; NULL gives 0."""
    return F.when(_c(c).isin(list(values)), 1).otherwise(0)


def rule_flag(tests: Sequence[tuple[Column | str, object, bool]], how: str = "any") -> Column:
    """1 when any (or all) of several equality tests hold.

    Each test is ``(column, value, equal)``; ``equal=False`` tests inequality,
    where a NULL counts as different from every value.
    """
    parts = []
    for c, value, equal in tests:
        eq = _c(c).eqNullSafe(F.lit(value))
        parts.append(eq if equal else ~eq)
    out = parts[0]
    for p in parts[1:]:
        out = (out | p) if how == "any" else (out & p)
    return out.cast("int")


def row_match_count(columns: Sequence[str], value) -> Column:
    """How many of ``columns`` equal ``value`` in this row (NULL never does)."""
    total = F.lit(0)
    for c in columns:
        total = total + col(c).eqNullSafe(F.lit(value)).cast("int")
    return total.cast("int")


def contains_flag(c: Column | str, text: str) -> Column:
    """1 when ``text`` occurs anywhere in the value (case-sensitive); NULL gives 0."""
    return F.when(_c(c).contains(text), 1).otherwise(0)



# --- text ------------------------------------------------------------------

def char_count(c: Column | str) -> Column:
    """Length in characters, spaces included."""
    return F.length(_c(c))


def word_count(c: Column | str) -> Column:
    """Pieces after splitting at every single space; empty pieces count."""
    c = _c(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(F.split(c, " ", -1)))


WHITESPACE_RUN = r"(?U)\s+"


def prefix_token_count(c: Column | str, prefix: str) -> Column:
    """Tokens (split at runs of white space) that start with ``prefix``, case-sensitive."""
    c = _c(c)
    tokens = F.split(c, WHITESPACE_RUN, -1)
    hits = F.filter(tokens, lambda t: (F.length(t) > 0) & t.startswith(prefix))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(hits))


def regex_feature(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match; NULL without a match."""
    c = _c(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


# Title pattern of a passenger name: a space, ASCII letters, then a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."


# --- dates -----------------------------------------------------------------

ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"


def parse_iso_timestamp(c: Column | str) -> Column:
    """Trimmed text as TIMESTAMP_NTZ.

    Accepts ``YYYY-MM-DD HH:MM:SS`` (space or ``T``) and ``YYYY-MM-DD``
    (midnight).  Any other text, impossible dates and NULL give NULL.  The
    parts are read with a pattern and assembled with ``try_make_timestamp_ntz``
    so no time zone or parser leniency is involved.
    """
    t = F.trim(_c(c))
    ok = t.rlike(ISO_DATETIME)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_DATETIME, i)

    def num(i: int, default: int = 0) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p.cast("int"))

    ts = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), num(6).cast("decimal(16,6)"))
    return F.when(ok, ts)



def year_diff(c: Column | str, as_of: Column) -> Column:
    """Calendar year of ``as_of`` minus the value's year."""
    return F.year(as_of) - F.year(_c(c))


def month_diff(c: Column | str, as_of: Column) -> Column:
    """Calendar months from the value to ``as_of``; days are ignored."""
    c = _c(c)
    return (F.year(as_of) - F.year(c)) * 12 + F.month(as_of) - F.month(c)


def day_name(c: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_c(c), "EEEE")


# --- arithmetic --------------------------------------------------------------

def product_feature(a: Column | str, b: Column | str) -> Column:
    return _c(a) * _c(b)


def sum_feature(columns: Sequence[Column | str], constant=0) -> Column:
    total = F.lit(constant)
    for c in columns:
        total = total + _c(c)
    return total


def ratio_feature(a: Column | str, b: Column | str, offset=0) -> Column:
    """``a / (b + offset)``; NULL on a NULL or zero divisor."""
    return F.try_divide(_c(a).cast("double"), (_c(b) + F.lit(offset)).cast("double"))


def plain_number(c: Column | str) -> Column:
    """Trimmed text that is a plain decimal number (digits, optional point) as double."""
    t = F.trim(_c(c))
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]*)?$"), t.cast("double"))


# --- labels and bins --------------------------------------------------------

def zero_sum_label(total: Column, positive: str, zero: str) -> Column:
    """``positive`` when the sum is above 0, ``zero`` when it is 0, else NULL."""
    return F.when(total > 0, F.lit(positive)).when(total == 0, F.lit(zero))


def in_range_label(c: Column | str, lo, hi, inside: str, outside: str) -> Column:
    """``inside`` for values in the closed range; anything else, NULL included, is ``outside``."""
    return F.when(_c(c).between(lo, hi), F.lit(inside)).otherwise(F.lit(outside))


def range_labels(c: Column | str, ranges: Sequence[tuple], default=None) -> Column:
    """Label values by ranges ``(lo, hi, label, lo_closed, hi_closed)``.

    ``lo`` or ``hi`` may be None for an open end.  The first matching range
    wins; values in no range (and NULL) get ``default``.
    """
    c = _c(c)
    expr = None
    for lo, hi, label, lo_closed, hi_closed in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_closed else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if hi_closed else (c < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def fixed_bins(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(e[i], e[i+1]]`` labelled ``labels[i]``; NULL outside."""
    ranges = [(edges[i], edges[i + 1], labels[i], False, True) for i in range(len(labels))]
    return range_labels(c, ranges)


def cross_segments(a: Column, b: Column, sep: str = "") -> Column:
    """Two labels crossed into one; NULL if either is NULL."""
    return F.concat(a, F.lit(sep), b)


def normalize_rows(columns: Sequence[str]) -> dict[str, Column]:
    """Each row scaled to unit Euclidean length; all-zero rows unchanged; NULL if any part is."""
    total = None
    for c in columns:
        sq = col(c).cast("double") * col(c).cast("double")
        total = sq if total is None else total + sq
    norm = F.sqrt(total)
    out = {}
    for c in columns:
        v = col(c).cast("double")
        out[c] = F.when(norm == 0, v).otherwise(v / norm)
    return out


# --- statistics ---------------------------------------------------------------

# Abramowitz and Stegun 7.1.26 coefficients (p, a1..a5) for erf, |error| <= 1.5e-7.
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_abs(x: Column) -> Column:
    """``erfc(|x|)`` by Abramowitz and Stegun 7.1.26 (Spark has no erf)."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERF_P) * ax)
    a1, a2, a3, a4, a5 = ERF_A
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    return poly * F.exp(-ax * ax)

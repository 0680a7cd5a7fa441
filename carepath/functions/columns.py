"""Column helpers: date parsing and arithmetic, labels, names and exact means."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def timestamp_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp that reads as ``moment`` does, whatever time zone
    the host or the session is in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is exactly YYYY-MM-DD naming a
    real calendar day (year 0001 or later). NULL input gives false."""
    return F.coalesce(parse_iso_date(c).isNotNull(), F.lit(False))


def parse_iso_date(c: Column | str) -> Column:
    """The staging date rule: trim leading and trailing spaces, accept only
    YYYY-MM-DD naming a real day; anything else becomes NULL."""
    t = F.trim(_col(c))
    ok = t.rlike(ISO_DATE_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(t, "yyyy-MM-dd"))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month to another."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed days from start to end; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from start to end (end year minus start year),
    which is how patient age is counted, not by birthdays."""
    return F.year(_col(end)) - F.year(_col(start))


# Upper bounds (exclusive) of the age groups and their labels; anything at or
# above the last bound, and an unknown age, falls in the final group.
AGE_BOUNDS: tuple[tuple[int, str], ...] = ((18, "0-17"), (45, "18-44"), (65, "45-64"))
AGE_LAST = "65+"


def age_group(
    age: Column | str,
    bounds: Sequence[tuple[int, str]] = AGE_BOUNDS,
    last: str = AGE_LAST,
    unknown_label: str | None = None,
) -> Column:
    """Bucket an age by ordered upper bounds; the first match wins. A NULL age
    lands in the last group unless an ``unknown_label`` is given."""
    a = _col(age)
    expr = None
    for bound, label in bounds:
        expr = F.when(a < bound, label) if expr is None else expr.when(a < bound, label)
    if unknown_label is not None:
        expr = expr.when(a.isNull(), unknown_label)
    return expr.otherwise(last)


# Length-of-stay buckets: inclusive day ranges after 'open' and 'negative'.
LOS_BUCKETS: tuple[tuple[int, int | None, str], ...] = (
    (0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 4, "3-4"), (5, 7, "5-7"),
    (8, 14, "8-14"), (15, 30, "15-30"), (31, None, "31+"),
)


def los_bucket(los: Column | str) -> Column:
    c = _col(los)
    expr = F.when(c.isNull(), "open").when(c < 0, "negative")
    for lo, hi, label in LOS_BUCKETS:
        expr = expr.when(c <= hi, label) if hi is not None else expr.otherwise(label)
    return expr


def concat_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part counts as empty."""
    return F.concat_ws("", F.coalesce(_col(first), F.lit("")), F.lit(" "),
                       F.coalesce(_col(last), F.lit("")))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def norm_key(c: Column | str) -> Column:
    """Lookup key of a code: white space stripped, upper case."""
    return F.upper(strip_ws(c))


def exact_mean(total: Column, n: Column, scale: int, precision: int) -> Column:
    """Exact mean rounded half away from zero: divide the exact decimal sum by
    the count once and round, instead of rounding an intermediate average.
    NULL when the count is zero."""
    quotient = total / n.cast("decimal(20,0)")
    return F.when(n > 0, F.round(quotient, scale)).cast(f"decimal({precision},{scale})")

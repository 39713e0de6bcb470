"""Column expressions shared by the loaders and the fact builder.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800
# The first Sunday 00:00:00 UTC after the epoch (1970-01-04), in epoch seconds.
FIRST_SUNDAY = 259200
# Half a week minus the distance from the epoch to that Sunday: shifts a time so
# that flooring to a week start rounds to the nearest Sunday, ties going later.
NEAREST_SHIFT = SECONDS_PER_WEEK // 2 - FIRST_SUNDAY
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC in epoch seconds.
TIMESTAMP_RANGE = (-62135596800, 253402300799)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """Release year read by position from a title such as ``Blue Harbor (1995)``.

    Takes the four characters before the last one (fewer for short titles),
    trims white space and reads them as an integer when they are an optional
    sign and digits; anything else, or a null title, gives null.
    """
    t = _col(title)
    n = F.char_length(t)
    start = F.greatest(n - 4, F.lit(1))
    piece = F.substring(t, start, n - start)
    piece = F.when(n >= 2, piece).otherwise(F.lit(""))
    piece = F.regexp_replace(piece, r"^\s+|\s+\z", "")
    return F.when(piece.rlike(INTEGER_TEXT), piece.try_cast("int")).cast("int")


def nearest_week(ts: Column | str) -> Column:
    """The Sunday 00:00:00 UTC nearest to an epoch-seconds time, in epoch seconds.

    Exactly Wednesday 12:00:00 goes to the later Sunday. Integer arithmetic
    only, so neither the session time zone nor double rounding matters. Within
    half a week of the 64-bit limits the nearest Sunday may not fit; the
    Sunday on the other side stands in for it.
    """
    week, ts = F.lit(SECONDS_PER_WEEK), _col(ts).cast("bigint")
    since = F.pmod(F.pmod(ts, week) + F.lit(NEAREST_SHIFT), week)
    to_sunday = F.lit(SECONDS_PER_WEEK // 2) - since
    other_side = F.when(to_sunday > 0, to_sunday - week).otherwise(to_sunday + week)
    return F.coalesce(F.try_add(ts, to_sunday), ts + other_side)


def epoch_to_timestamp(ts: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant, shown in the session time zone).

    Null outside the years 1 to 9999, the range of Spark's timestamps.
    """
    return F.when(_col(ts).between(*TIMESTAMP_RANGE), F.timestamp_seconds(_col(ts)))


def strip_line(line: Column | str) -> Column:
    """Drops one leading byte-order mark and any trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(_col(line), r"^\uFEFF", ""), r"\r+\z", "")


def is_blank(text: Column | str) -> Column:
    """True for an empty or white-space-only string."""
    return _col(text).rlike(r"^\s*\z")


def trim_spaces_tabs(text: Column | str) -> Column:
    """Trims spaces and tabs from both ends."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+\z", "")


def parse_bigint(text: Column | str) -> Column:
    """A decimal integer that fits in 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """A plain decimal number with an optional sign and dot fraction, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))

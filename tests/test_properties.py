"""Property checks of the column rules against plain Python versions of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratecraft.functions.columns import nearest_week, release_year
from ratecraft.operators.stats import bin_layout

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def week_by_calendar(ts: int) -> int:
    """Nearest Sunday 00:00 UTC found by walking the calendar (ties go later)."""
    t = EPOCH + dt.timedelta(seconds=ts)
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    back = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    ahead = back + dt.timedelta(days=7)
    nearest = back if (t - back) < (ahead - t) else ahead
    return int((nearest - EPOCH).total_seconds())


def year_by_position(title):
    if title is None:
        return None
    piece = title[max(len(title) - 5, 0): len(title) - 1] if len(title) >= 2 else ""
    piece = re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", piece)
    if re.fullmatch(r"[+-]?[0-9]+", piece, flags=re.ASCII):
        return int(piece)
    return None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000, max_value=4_000_000_000), min_size=200, max_size=200))
def test_nearest_week_matches_the_calendar(spark, stamps):
    stamps += [979127999, 979128000, 978825600, -43201, 0]
    df = spark.createDataFrame([(s,) for s in stamps], "ts bigint")
    got = [r[0] for r in df.select(nearest_week("ts")).collect()]
    assert got == [week_by_calendar(s) for s in stamps]


TITLE_CHARS = st.sampled_from(list("ab (19)-+ 0123456789\tœ:"))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(TITLE_CHARS, max_size=12), min_size=300, max_size=300))
def test_release_year_matches_position_rule(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    want = [year_by_position(t) for t in titles]
    want = [w if w is None or -(2**31) <= w < 2**31 else None for w in want]
    assert got == want


@given(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.floats(min_value=1e-3, max_value=1e6, allow_nan=False),
    st.integers(min_value=2, max_value=60),
)
def test_bins_cover_the_range(lo, span, bins):
    hi = lo + span
    width, origin = bin_layout(lo, hi, bins)
    assert origin <= lo + 1e-9 * max(1.0, abs(lo))
    assert origin + (bins + 1) * width >= hi

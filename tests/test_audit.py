"""The audit of delivered rating files on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

from ratecraft.operators.audit import audit_files
from ratecraft.plans.store import TableStore
from ratecraft.sources.tables import SCHEMAS

DAY = lambda n: dt.datetime(2004, 3, n)
# Made up for this test, with deliberately bad lines: blank, too short, not a number.
FIRST = ["1::2::4::10", "1::2::4::10", " ", "1::2", "x::2::3::4", "5::6::3.5::11"]
DELIVERY = (
    [("b.dat", i + 1, line, DAY(1)) for i, line in enumerate(FIRST)]
    + [("b.dat", 1, FIRST[0], DAY(2))]
    + [("a.dat", i + 1, line, DAY(2)) for i, line in enumerate(FIRST)]
    + [("c.dat", 2, "1::2::4.0::10", DAY(2)), ("c.dat", 5, "7::8::1::12", DAY(2)), ("c.dat", 6, "9::9::1::12", DAY(2))]
    + [("d.dat", 1, "\r", DAY(2))]
)


def audit(spark, folder, rows) -> dict:
    ratings = spark.createDataFrame([(7, 8, 1.0, 12), (9, 9, None, 12), (9, 9, 1.0, None)], SCHEMAS["ratings"])
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string, received_at timestamp")
    return {r["file"]: tuple(r)[2:] for r in audit_files(lines, ratings, TableStore(spark, str(folder))).collect()}


def test_counts_of_every_file(spark, tmp_path):
    # lines, blank, loaded, bad, missing, known, sent before as
    assert audit(spark, tmp_path, DELIVERY) == {
        "b.dat": (6, 1, 3, 2, 0, 0, None),
        "a.dat": (6, 1, 3, 2, 0, 3, "b.dat"),
        "c.dat": (3, 0, 3, 0, 3, 2, None),
        "d.dat": (1, 1, 0, 0, 0, 0, None),
    }


def test_later_files_change_no_earlier_row(spark, tmp_path):
    before = audit(spark, tmp_path / "before", DELIVERY)
    after = audit(spark, tmp_path / "after", DELIVERY + [("0.dat", r[1], r[2], DAY(3)) for r in DELIVERY if r[0] == "c.dat"])
    assert after.pop("0.dat") == (3, 0, 3, 0, 3, 3, "c.dat")
    assert after == before


def test_no_delivery(spark, tmp_path):
    assert audit(spark, tmp_path, []) == {}

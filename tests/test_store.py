"""The table store never replaces what is on disk."""

from __future__ import annotations

import pytest

from ratecraft.plans.store import TableStore


def test_write_after_a_failed_attempt_uses_a_new_folder(spark, tmp_path):
    left = tmp_path / "counts"
    left.mkdir()
    (left / "partial").write_text("left by a failed attempt")
    store = TableStore(spark, str(tmp_path))
    table = store.write(spark.range(4), "counts")
    assert table.count() == 4
    assert store.written["counts"].endswith("counts.attempt1")
    assert (left / "partial").read_text() == "left by a failed attempt"


def test_a_name_is_written_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(2), "t")
    with pytest.raises(ValueError):
        store.write(spark.range(2), "t")

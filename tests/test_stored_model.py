"""A stored model after deliveries in parts, delivered again, and after a run that stopped halfway."""

from __future__ import annotations

import pytest

from ratecraft.operators.effects import fit
from ratecraft.plans.stored_model import StoredModel

FACTS = "user_id bigint, movie_id bigint, rating double, release_year int, week bigint"


def test_updates_equal_a_full_fit(spark, tmp_path):
    facts = [(u, m, float(1 + (u * m) % 5), None if m == 3 else 1990 + m % 2, 259200 + 604800 * (u % 3)) for u in range(6) for m in range(u, 7)]
    lines = [("a", i, *r) for i, r in enumerate(facts[:5])] + [("b", i, 9, 8, 2.5 + i, None, None) for i in range(3)]
    delivery = lambda rows: spark.createDataFrame(rows, f"file string, line_no bigint, {FACTS}")
    model = StoredModel(spark, str(tmp_path / "model"), 2.0)
    model.start(spark.createDataFrame(facts, FACTS))
    model.update(delivery(lines[:5] + lines[:2]))
    # A version without complete effects, as a stopped run leaves it, is no version.
    delivery(lines).write.parquet(str(tmp_path / "model" / "000002-stopped" / "ratings"))
    model.update(delivery(lines))
    before = sorted(map(tuple, model.effects().collect()), key=str)
    model.update(delivery(lines))
    assert len(model.versions()) == 3 and sorted(map(tuple, model.effects().collect()), key=str) == before
    full = fit(spark.createDataFrame(facts + [r[2:] for r in lines], FACTS), lambdas=[2.0]).long_form(spark).collect()
    got = {r[:2]: r[2:] for r in before}
    assert len(got) == len(full)
    for r in full:
        assert got[r["term"], r["key"]][:2] == (pytest.approx(r["effect"], abs=1e-9), r["n"])
    assert got["movie", 8][2:] == (None, 0) and got["mu", None][3] == len(facts) + 5

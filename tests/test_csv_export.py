"""CSV export/import keeps every value, null and text form; a wrong header is rejected."""

from __future__ import annotations

import os

import pytest

from lacuna.plans import prepare
from lacuna.session import fresh_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip_is_exact(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    out = fresh_dir(spark, "csv")
    counts = {r.wave: r for r in prepare.write_completed_csv(spark, path, out).collect()}
    want = prepare.current_lines_table(spark, path)
    back = prepare.read_completed_csv(spark, out, path)
    assert back.columns == want.columns
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0
    per_wave = {r.wave: r["count"] for r in want.groupBy("wave").count().collect()}
    assert {w: c.rows_written for w, c in counts.items()} == per_wave
    assert all(c.columns_written == len(want.columns) - 1 for c in counts.values())

"""Jobs and functions that must not change their answer as data grows or text turns odd."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from lacuna.functions.distributions import t_quantile
from lacuna.functions.text import number_to_text
from lacuna.operators.associate import cramers_v
from lacuna.operators.regress import gvif
from lacuna.session import fresh_dir


def test_streams_take_every_part_of_a_sheet(spark, data_dir):
    from lacuna.plans import prepare

    source, parts = f"{data_dir}/sf0.001", fresh_dir(spark, "parts")
    for name, files in (("survey_fy22", 3), ("survey_fy23", 3), ("variable_roles", 1)):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(f"{parts}/{name}.parquet")
    got, want = prepare.stream_latest_submissions(spark, parts), prepare.current_lines_table(spark, source)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_text_is_plain_and_shortest(spark):
    want = {12345678.5: "12345678.5", 1e23: "1" + "0" * 23, -1.5e-7: "-0.00000015", 1234.0: "1234", 0.1: "0.1",
            12345678.0: "12345678", 1.7976931348623157e308: None, 5e-324: None, -0.25: "-0.25", 123456789012.345: "123456789012.345"}
    rows = spark.createDataFrame([(x,) for x in want], "x double").select("x", number_to_text("x").alias("t")).collect()
    for x, text in rows:
        assert float(text) == x and "E" not in text.upper()
        assert want[x] in (None, text)


def test_t_quantile_is_students_at_every_size():
    # P(T <= q) for 12 degrees of freedom at 2.1788 is 0.975; large df follow the series around 1.959964.
    assert t_quantile(0.975, 12) == pytest.approx(2.178812829663418, abs=1e-9)
    z = 1.959963984540054
    assert t_quantile(0.975, 1e8) - z == pytest.approx((z ** 3 + z) / 4e8, rel=1e-3)
    assert t_quantile(0.975, 99_999) == pytest.approx(t_quantile(0.975, 100_001), abs=1e-9)


def test_cramers_v_of_huge_cells(spark):
    big = 4_000_000_000
    cells = spark.createDataFrame([("a", "b", "x", "p", big), ("a", "b", "y", "q", big)],
                                  "var1 string, var2 string, level1 string, level2 string, n long")
    lines = spark.createDataFrame([(x, p) for x, p in [("x", "p"), ("y", "q")] * 4], "a string, b string")
    found = {(r.var1, r.var2): r.v for r in cramers_v(lines, cells, ["a", "b"]).collect()}
    assert found["a", "b"] == pytest.approx(1.0)


def test_variance_inflation_of_many_sound_terms(spark):
    rng = np.random.default_rng(1)
    shared = rng.normal(size=(4000, 1))
    x = shared + 0.3 * rng.normal(size=(4000, 40))  # det(R) is far below 1e-12
    cross = np.cov(np.column_stack([x, rng.normal(size=4000)]).T)
    names = [f"x{i}" for i in range(40)]
    mom = spark.createDataFrame([(cross.ravel().tolist(),)], "cross array<double>")
    got = {r.variable: r.gvif for r in gvif(mom, [], names, names, names).collect()}
    want = np.diag(np.linalg.inv(np.corrcoef(x.T)))
    assert len(got) == 40 and all(math.isclose(got[n], w, rel_tol=1e-6) for n, w in zip(names, want))
    cross[3] = cross[2]
    cross[:, 3] = cross[:, 2]
    aliased = spark.createDataFrame([(cross.ravel().tolist(),)], "cross array<double>")
    assert gvif(aliased, [], names, names, names).count() == 0

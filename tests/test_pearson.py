"""Correlations of all pairs of measures, summed up inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lacuna.operators.associate import pearson_matrix


def test_pairs_are_summed_inside_tasks_and_constant_measures_have_no_correlation(spark):
    # Made-up lines in several tasks: large amounts with gaps, a constant that no double holds exactly, and an unanswered measure.
    lines = spark.range(0, 5000, 1, 7).select(
        F.when(F.col("id") % 3 != 0, 1e9 + F.col("id") % 101).alias("cost"), F.when(F.col("id") % 5 != 0, (F.col("id") * 7 % 101).cast("double")).alias("beds"),
        F.when(F.col("id") % 2 == 0, 0.1).alias("fixed"), F.lit(None).cast("double").alias("unasked"))
    pearson = pearson_matrix(lines, lines.columns)
    assert "MapInArrow" in pearson._jdf.queryExecution().toString()
    got = {(r.var1, r.var2): (r.n_pairs, r.r) for r in pearson.collect()}
    both = lines.toPandas()[["cost", "beds"]].dropna()
    assert len(got) == 16 and got["cost", "beds"] == got["beds", "cost"] and got["cost", "beds"][0] == len(both)
    assert np.isclose(got["cost", "beds"][1], np.corrcoef(both.cost - 1e9, both.beds)[0, 1], rtol=1e-9)
    assert got["cost", "cost"][1] == 1 and got["fixed", "fixed"] == (2500, None) and got["cost", "fixed"][1] is None
    assert got["unasked", "cost"] == (0, None)
    assert {r.n_pairs for r in pearson_matrix(lines.limit(0), lines.columns).collect()} == {0}

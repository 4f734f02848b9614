"""Predicted expenses: variances against NumPy, and the report's rules on survey lines."""

from __future__ import annotations

import numpy as np
import pandas as pd

from lacuna.operators.regress import fit_models, moments, prediction_spread


def test_spread_of_new_responses(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"imp": np.repeat([1, 2], 40), "id": range(80), "x0": rng.normal(size=80) * 1e6, "x1": rng.normal(size=80)})
    rows["x2"] = 2 * rows.x1 + 1  # says nothing new, so the fit leaves it out
    rows["y"] = 3 + rows.x0 / 1e6 - rows.x1 + rng.normal(size=80)
    terms = ["a", "b", "c"]
    lines = spark.createDataFrame(rows)
    fits = fit_models(moments(lines, ["imp"], 3), ["imp"], terms, {"all": terms})
    got = prediction_spread(lines, fits, "imp", ["id"], terms).toPandas().set_index("id").sort_index()
    for _, part in rows.groupby("imp"):
        x = np.column_stack([np.ones(40), part.x0, part.x1])
        b, rss, *_ = np.linalg.lstsq(x, part.y, rcond=None)
        want = rss[0] / 37 * (1 + np.einsum("ia,ab,ib->i", x, np.linalg.inv(x.T @ x), x))
        assert np.allclose(got.fitted[part.id], x @ b) and np.allclose(got.spread[part.id], want)

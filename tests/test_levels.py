"""Counts and summaries by level come from sums inside tasks, not from lines repeated per categorical or pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lacuna.operators import associate


@pytest.fixture(scope="module")
def answers():
    """Made-up answers with gaps, ties and a measure that one group lacks."""
    rng = np.random.default_rng(4)
    lines = pd.DataFrame({"wave": rng.choice(["a", "b"], 3000), "kind": rng.choice(["x", "y", None], 3000),
                          "care": rng.choice(["0", "1", None], 3000, p=[0.7, 0.2, 0.1]), "size": rng.lognormal(5, 2, 3000),
                          "visits": rng.choice([0.0, 0.0, 3.0, np.nan], 3000)})
    lines.loc[lines.wave == "b", "visits"] = np.nan
    return lines.astype(object).where(lines.notna(), None)


def frame(spark, answers, tasks=3):
    return spark.createDataFrame(answers.values.tolist(), "wave string, kind string, care string, size double, visits double").repartition(tasks)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_contingency_cells_are_counted_without_repeating_lines(spark, answers):
    tables = associate.contingency_tables(frame(spark, answers), ["kind", "care", "wave"])
    assert "Generate" not in plan(tables) and "Expand" not in plan(tables)
    got = {tuple(r)[:4]: r.n for r in tables.collect()}
    want = {(a, b, *levels): n for a, b in (("kind", "care"), ("kind", "wave"), ("care", "wave"))
            for levels, n in answers.groupby([a, b]).size().items()}
    assert got == want

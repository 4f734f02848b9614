"""Little's test against a known answer, a likelihood check and odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from lacuna.functions.distributions import chi_square_upper_p
from lacuna.operators.mcar import fit_normal, mcar_test
from lacuna.plans import missing

SCHEMA = "a double, b double"


def test_known_answer(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, None), (6.0, None), (None, None)]
    got = mcar_test(spark.createDataFrame(rows, SCHEMA).repartition(3), ["a", "b"]).first()
    assert (got.n, got.n_patterns, got.df) == (6, 2, 1)
    assert got.statistic == pytest.approx(4.114286, abs=1e-6) and got.p_value == pytest.approx(0.042522, abs=1e-6)


@pytest.mark.parametrize("rows, want", [
    ([], (0, 0, None, 0, None)),
    ([(None, None)], (0, 0, None, 0, None)),
    ([(1.0, 2.0), (2.0, 1.0), (4.0, 4.0)], (3, 1, 0.0, 0, None)),  # no gaps
    ([(1.0, None), (2.0, None)], (2, 1, 0.0, 0, None)),  # b is never filled in
    ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], (4, 2, None, 1, None)),  # b is twice a
    ([(1.0, 5.0), (2.0, 5.0), (None, 5.0)], (3, 2, None, 1, None)),  # b never varies
])
def test_odd_tables(spark, rows, want):
    got = mcar_test(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).first()
    assert tuple(got) == pytest.approx(want, abs=1e-9)


def test_gaps_that_follow_a_value_are_told_from_random_ones(spark):
    rng = np.random.default_rng(5)
    x = rng.multivariate_normal([10, 1e6], [[4, 3e5], [3e5, 1e11]], 4000)
    for hidden, random in ((rng.random(4000) < 0.3, True), (x[:, 0] > 11, False)):
        rows = [(float(a), None if h else float(b)) for (a, b), h in zip(x, hidden)]
        got = mcar_test(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).first()
        assert (got.p_value > 0.001) == random


def test_the_fit_has_the_greatest_likelihood():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 3)) @ np.array([[1, 0.5, 0.3], [0, 1, 0.4], [0, 0, 1]])
    seen = np.array([[1, 1, 1], [1, 0, 1], [0, 1, 1], [1, 0, 0]], bool)
    parts = np.split(x, 4)
    means = np.array([np.where(s, p.mean(0), 0) for s, p in zip(seen, parts)])
    products = np.array([np.where(np.outer(s, s), np.cov(p.T, bias=True), 0) for s, p in zip(seen, parts)])
    mean, cov = fit_normal(np.full(4, 15.0), means, products, seen)

    def likelihood(mean, cov):
        total = 0.0
        for s, p in zip(seen, parts):
            own, gap = cov[np.ix_(s, s)], p[:, s] - mean[s]
            total -= len(p) * np.linalg.slogdet(own)[1] + np.einsum("ia,ab,ib->", gap, np.linalg.inv(own), gap)
        return total

    best = likelihood(mean, cov)
    for _ in range(200):
        nudge = rng.normal(size=(3, 3)) * 0.01
        assert likelihood(mean + rng.normal(size=3) * 0.01, cov + nudge + nudge.T) < best


def test_chi_square_tail():
    assert chi_square_upper_p(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_upper_p(18.307038, 10) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_upper_p(4.0, 2) == pytest.approx(np.exp(-2))
    assert chi_square_upper_p(5000.0, 5000) == pytest.approx(0.497, abs=1e-3)
    assert chi_square_upper_p(0.0, 3) == 1.0 and chi_square_upper_p(1e7, 50) == 0.0


def test_survey_measures(spark, data_dir):
    got = missing.mcar_test(spark, f"{data_dir}/sf0.001").first()
    assert got.n > 0 and got.n_patterns > 1 and got.df > 0 and 0 <= got.p_value <= 1

"""The log-cost model jobs against NumPy's least squares over the same lines."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lacuna.functions.distributions import t_quantile
from lacuna.operators.regress import moments
from lacuna.plans import regress
from lacuna.plans.common import survey


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def lines(spark, folder):
    """Kept lines, the design of the full model and its terms' variables, built with pandas."""
    roles, current = survey(spark, folder)
    rows = current.toPandas()
    names = roles.categoricals_with_wave
    levels = {c: sorted(rows[c].dropna().unique()) for c in names}
    kept = rows.dropna(subset=[*names, *roles.frame_measures, roles.response])
    kept = kept[kept[roles.response] > 0].reset_index(drop=True)
    columns, variables = {"(Intercept)": np.ones(len(kept))}, {}
    for c in names:
        for level in levels[c][1:]:
            columns[f"{c}{level}"], variables[f"{c}{level}"] = (kept[c] == level).astype(float), c
    for m in roles.frame_measures:
        columns[m], variables[m] = kept[m], m
    return kept, np.log(kept[roles.response].to_numpy()), pd.DataFrame(columns), variables


@pytest.fixture(scope="module")
def fitted(spark, folder, lines):
    """Per model: NumPy's estimates, covariance, fitted values and residuals over the terms that the job estimates."""
    _, y, design, _ = lines
    found = regress.ols_fit(spark, folder).toPandas()
    out = {}
    for model, part in found.groupby("model"):
        assert set(part.term) <= set(design)
        used = part.term[part.estimate.notna()].tolist()
        x = design[used].to_numpy(float)
        # Terms left out as aliases must add nothing to the fit.
        assert np.linalg.matrix_rank(x / np.abs(x).max(0)) == len(used)
        whole = design[part.term.tolist()].to_numpy(float)
        scale = np.where(np.abs(whole).max(0) > 0, np.abs(whole).max(0), 1)
        assert np.linalg.matrix_rank(whole / scale) == len(used)
        s = np.abs(x).max(0)
        beta = np.linalg.lstsq(x / s, y, rcond=None)[0] / s
        residual = y - x @ beta
        df = len(y) - len(used)
        cov = residual @ residual / df * np.linalg.inv((x / s).T @ (x / s)) / np.outer(s, s)
        out[model] = dict(terms=used, beta=beta, cov=cov, residual=residual, df=df, y=y)
        assert np.allclose(part.estimate.dropna(), beta, rtol=1e-5, atol=1e-9)
    assert set(out) == {"full", "reduced"}
    return out


def test_tests_intervals_and_covariance(spark, folder, fitted):
    tests = regress.ols_coefficient_tests(spark, folder).toPandas().set_index(["model", "term"])
    spans = regress.ols_confidence_intervals(spark, folder).toPandas().set_index(["model", "term"])
    covs = regress.ols_covariance(spark, folder).toPandas()
    for model, f in fitted.items():
        se = np.sqrt(np.diag(f["cov"]))
        mine = tests.loc[model].loc[f["terms"]]
        assert np.allclose(mine.std_error, se, rtol=1e-5)
        assert np.allclose(mine.t_value, f["beta"] / se, rtol=1e-4, atol=1e-6)
        assert mine.p_value.between(0, 1).all()
        assert (mine.p_value.sort_values().index == mine.t_value.abs().sort_values(ascending=False).index).all()
        half = t_quantile(0.975, f["df"]) * se
        assert np.allclose(spans.loc[model].loc[f["terms"]].upper, f["beta"] + half, rtol=1e-4, atol=1e-8)
        assert np.allclose(spans.loc[model].loc[f["terms"]].lower, f["beta"] - half, rtol=1e-4, atol=1e-8)
        table = covs[covs.model == model].pivot(index="term1", columns="term2", values="cov").loc[f["terms"], f["terms"]]
        assert np.allclose(table / np.outer(se, se), f["cov"] / np.outer(se, se), atol=1e-5)


def test_summary_metrics_and_residuals(spark, folder, fitted, lines):
    summary = regress.ols_fit_summary(spark, folder).toPandas().set_index("model")
    metrics = regress.regression_metrics(spark, folder).toPandas().set_index("model")
    residuals = regress.predict_residuals(spark, folder).toPandas()
    spread = regress.scale_location(spark, folder).toPandas()
    bars = regress.residual_histogram(spark, folder).toPandas()
    for model, f in fitted.items():
        r, y, s = f["residual"], f["y"], summary.loc[model]
        r2 = 1 - r @ r / ((y - y.mean()) @ (y - y.mean()))
        assert (s.n, s.df_residual) == (len(y), f["df"])
        assert np.allclose(s[["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"]].astype(float),
                           np.quantile(r, [0, .25, .5, .75, 1]), atol=1e-7)
        assert math.isclose(s.sigma, math.sqrt(r @ r / f["df"]), rel_tol=1e-6)
        assert math.isclose(s.r_squared, r2, rel_tol=1e-6) and math.isclose(metrics.loc[model].r_squared, r2, rel_tol=1e-6)
        assert math.isclose(s.f_statistic, r2 / (len(f["terms"]) - 1) / ((1 - r2) / f["df"]), rel_tol=1e-5)
        assert math.isclose(metrics.loc[model].mse, r @ r / len(y), rel_tol=1e-6)
        assert math.isclose(metrics.loc[model].mae, np.abs(r).mean(), rel_tol=1e-6)
        keyed = lines[0][["facility_id", "wave"]].assign(want=r)
        both = residuals[residuals.model == model].merge(keyed, on=["facility_id", "wave"])
        assert len(both) == len(y) and np.allclose(both.residual, both.want, atol=1e-7)
        roots = spread[spread.model == model].merge(keyed, on=["facility_id", "wave"])
        assert np.allclose(roots.sqrt_abs_residual ** 2, roots.want.abs(), atol=1e-7)
        assert bars[bars.model == model].n.sum() == len(y)


def test_normal_scores_follow_the_sorted_residuals(spark, folder, fitted):
    found = regress.residual_qq(spark, folder).toPandas()
    for model, f in fitted.items():
        mine = found[found.model == model].sort_values("i")
        assert mine.i.tolist() == list(range(1, len(f["y"]) + 1))
        assert np.allclose(mine.residual, np.sort(f["residual"]), atol=1e-7)
        assert mine.theoretical.is_monotonic_increasing and np.allclose(mine.theoretical, -mine.theoretical[::-1], atol=1e-8)


def test_inflation_from_determinants(spark, folder, fitted, lines):
    _, _, design, variables = lines
    found = regress.variance_inflation(spark, folder).toPandas()
    terms = [t for t in design if t != "(Intercept)"]
    if len(fitted["full"]["terms"]) <= len(terms):
        assert found.empty  # an aliased term leaves inflation undefined
        return
    whole = np.corrcoef(design[terms].to_numpy(float).T)
    logdet = lambda picked: np.linalg.slogdet(whole[np.ix_(picked, picked)])[1]
    for r in found.itertuples():
        own = [i for i, t in enumerate(terms) if variables[t] == r.variable]
        rest = [i for i in range(len(terms)) if i not in own]
        assert math.isclose(math.log(r.gvif), logdet(own) + logdet(rest) - np.linalg.slogdet(whole)[1], abs_tol=1e-5)


def test_moments_by_group_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1.0, (500, 3))
    x[:, 1] = 7.0  # constant
    rows = [(int(i % 3) if i % 3 else None, *map(float, r)) for i, r in enumerate(x)]
    wide = spark.createDataFrame(rows, "g int, x0 double, x1 double, y double").repartition(7)
    found = {r.g: r for r in moments(wide, ["g"], 2).collect()}
    assert set(found) == {None, 1, 2}
    for g, r in found.items():
        own = x[np.arange(500) % 3 == (g or 0)]
        z = np.where(own.std(0) > 0, (own - own.mean(0)) / np.where(own.std(0) > 0, own.std(0), 1), 0)
        assert r.n == len(own) and np.allclose(r.means, own.mean(0)) and np.allclose(r.sds, own.std(0))
        assert np.allclose(np.reshape(r.cross, (3, 3)), z.T @ z, atol=1e-6)
    assert moments(wide.where(F.lit(False)), [], 2).count() == 0

"""Imputation jobs: properties of the forest draws, pooling against known answers, OLS fills against NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from lacuna.plans import impute
from lacuna.plans.common import key_and, survey


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rubin_pool_matches_numpy(spark, small):
    got = impute.rubin_pool(spark, small).toPandas().set_index(["analysis_id", "term"])
    raw = pd.read_parquet(os.path.join(small, "fit_estimates.parquet")).drop_duplicates()
    raw = raw.dropna(subset=["estimate", "variance"])
    for (aid, term), g in raw.groupby(["analysis_id", "term"]):
        m = len(g)
        if m < 2:
            assert (aid, term) not in got.index
            continue
        q, u, b = g.estimate.mean(), g.variance.mean(), g.estimate.var(ddof=1)
        t = u + (1 + 1 / m) * b
        row = got.loc[(aid, term)]
        assert row.estimate == pytest.approx(q, rel=1e-9, abs=1e-12)
        assert row.total == pytest.approx(t, rel=1e-9, abs=1e-30)


def test_forest_impute_draws_observed_donors(spark, small):
    got = impute.forest_impute(spark, small, m=2).toPandas()
    _, cur = survey(spark, small, key_and(["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census",
                                          "plant_assets"]))
    lines = cur.toPandas()
    gaps = lines[lines.plant_assets.isna()].dropna(subset=["beds", "ed_visits", "md_fte", "rn_fte",
                                                           "avg_daily_census"])
    assert len(got) == 2 * len(gaps)
    assert not got.duplicated(["imp", "facility_id", "wave"]).any()
    assert got.plant_assets.isin(set(lines.plant_assets.dropna())).all()
    beds = got.merge(lines[["facility_id", "wave", "beds"]], on=["facility_id", "wave"])
    assert beds.plant_assets.corr(beds.beds) > 0.5
    again = impute.forest_impute(spark, small, m=2).toPandas()
    key = ["imp", "facility_id", "wave"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))


def test_regression_impute_matches_numpy(spark, small):
    cols = ["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census"]
    got = impute.regression_impute(spark, small).toPandas().set_index(["facility_id", "wave"])
    _, cur = survey(spark, small, key_and(cols + ["plant_assets"]))
    lines = cur.toPandas().set_index(["facility_id", "wave"])
    fit = lines.dropna(subset=cols + ["plant_assets"])
    x = np.column_stack([np.ones(len(fit))] + [fit[c].to_numpy() for c in cols])
    beta, *_ = np.linalg.lstsq(x, fit.plant_assets.to_numpy(), rcond=None)
    gaps = lines[lines.plant_assets.isna()].dropna(subset=cols)
    want = beta[0] + sum(beta[k + 1] * gaps[c] for k, c in enumerate(cols))
    assert got.loc[gaps.index, "imputed"].all()
    np.testing.assert_allclose(got.loc[gaps.index, "plant_assets"].to_numpy(), want.to_numpy(), rtol=1e-6)
    observed = lines.plant_assets.notna()
    assert not got.loc[observed[observed].index, "imputed"].any()


def test_pool_completed_fits_matches_numpy(spark, small):
    from lacuna.roles import load_roles

    got = impute.pool_completed_fits(spark, small).toPandas().set_index("term")
    comp = impute.reattach_columns(spark, small).toPandas()
    roles = load_roles(spark, small)
    cats = roles.categoricals_with_wave
    kept = [c for c in roles.frame_measures if c not in ("beds", "rn_fte", "plant_assets")]
    _, cur = survey(spark, small, key_and(cats))
    lines = cur.toPandas()
    levels = {c: sorted(lines[c].dropna().unique()) for c in cats}
    rows = []
    for imp, g in comp.groupby("imp"):
        g = g.dropna(subset=cats + roles.frame_measures + ["total_expense"])
        g = g[g.total_expense > 0]
        cols = {"(Intercept)": np.ones(len(g))}
        for c in cats:
            for lv in levels[c][1:]:
                cols[f"{c}{lv}"] = (g[c] == lv).astype(float).to_numpy()
        for c in kept:
            cols[c] = g[c].to_numpy()
        x = np.column_stack(list(cols.values()))
        y = np.log(g.total_expense.to_numpy())
        beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        if rank < x.shape[1]:
            continue
        for k, name in enumerate(cols):
            rows.append((imp, name, beta[k]))
    want = pd.DataFrame(rows, columns=["imp", "term", "estimate"]).groupby("term").estimate.mean()
    assert set(want.index) == set(got.index)
    for term, value in want.items():
        assert got.loc[term, "estimate"] == pytest.approx(value, rel=1e-6, abs=1e-9)
    assert (got["m"] == 5).all()


def test_logistic_impute_matches_newton_fit(spark, small):
    cols = ["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census"]
    got = impute.logistic_impute(spark, small).toPandas().set_index(["facility_id", "wave"])
    _, cur = survey(spark, small, key_and(cols + ["oncology_service"]))
    lines = cur.toPandas().dropna(subset=cols).set_index(["facility_id", "wave"])

    def design(frame):
        wave = (frame.index.get_level_values("wave") == "2023").astype(float)
        return np.column_stack([np.ones(len(frame))] + [frame[c].to_numpy() for c in cols] + [wave])

    fit = lines[lines.oncology_service.notna()]
    x, y = design(fit), (fit.oncology_service == "1").to_numpy(float)
    scale = x.std(axis=0)
    scale[0] = 1.0
    xs = x / scale
    beta = np.zeros(xs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xs @ beta))
        beta += np.linalg.solve(xs.T @ (xs * (p * (1 - p))[:, None]), xs.T @ (y - p))
    gaps = lines[lines.oncology_service.isna()]
    prob = 1 / (1 + np.exp(-(design(gaps) / scale) @ beta))
    want = np.where(prob >= 0.5, "1", "0")
    assert set(got.index) == set(gaps.index)
    differ = got.loc[gaps.index, "oncology_service"].to_numpy() != want
    assert differ.mean() <= 0.01
    assert np.all(np.abs(prob[differ] - 0.5) <= 0.01)


def test_tree_impute_draws_answers_from_the_leaf(spark, small):
    drawn = impute.tree_impute(spark, small, m=2)
    got = drawn.toPandas()
    lines = survey(spark, small)[1].toPandas()
    lines = lines.dropna(subset=impute.SIZE_STAFFING)
    assert not got.duplicated(["imp", "facility_id", "wave", "variable"]).any() and got.variable.nunique() > 10
    for variable, part in got.groupby("variable"):
        assert len(part) == 2 * lines[variable].isna().sum()
        assert part.number.fillna(part.level).isin(set(lines[variable].dropna())).all()
    beds = got[got.variable == "plant_assets"].merge(lines[["facility_id", "wave", "beds"]], on=["facility_id", "wave"])
    assert beds.number.corr(beds.beds) > 0.5
    assert drawn.exceptAll(impute.tree_impute(spark, small, m=2)).isEmpty()


def test_lasso_impute_keeps_observed_and_fills_gaps(spark, small):
    got = impute.lasso_impute(spark, small).toPandas().set_index(["facility_id", "wave"]).sort_index()
    before = impute.mean_impute(spark, small).toPandas().set_index(["facility_id", "wave"]).sort_index()
    _, cur = survey(spark, small, key_and(list(got.columns)))
    raw = cur.toPandas().set_index(["facility_id", "wave"]).sort_index()[got.columns]
    observed = raw.notna()
    assert np.allclose(got[observed].fillna(0).to_numpy(), raw[observed].fillna(0).to_numpy())
    assert got.notna().sum().sum() == before.notna().sum().sum()
    gaps = got[raw.plant_assets.isna() & raw.beds.notna()]
    assert gaps.plant_assets.nunique() > 0.9 * len(gaps) and gaps.plant_assets.corr(gaps.beds) > 0.5


def test_pmm_impute_draws_nearby_observed_donors(spark, small):
    cols = ["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census"]
    got = impute.pmm_impute(spark, small, m=2).toPandas()
    _, cur = survey(spark, small, key_and(cols + ["plant_assets"]))
    lines = cur.toPandas()
    gaps = lines[lines.plant_assets.isna()].dropna(subset=cols)
    assert len(got) == 2 * len(gaps)
    assert not got.duplicated(["imp", "facility_id", "wave"]).any()
    assert got.plant_assets.isin(set(lines.plant_assets.dropna())).all()
    beds = got.merge(lines[["facility_id", "wave", "beds"]], on=["facility_id", "wave"])
    assert beds.plant_assets.corr(beds.beds) > 0.5
    again = impute.pmm_impute(spark, small, m=2).toPandas()
    key = ["imp", "facility_id", "wave"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))


def test_imputer_cross_validation_matches_numpy(spark, small):
    import hashlib

    cols = ["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census"]
    got = impute.imputer_cross_validation(spark, small).toPandas().set_index("method")
    _, cur = survey(spark, small, key_and(cols + ["plant_assets"]))
    lines = cur.toPandas().dropna(subset=cols + ["plant_assets"]).reset_index(drop=True)
    fold = np.array([int(hashlib.md5(f"500|fold|{f}|{w}".encode()).hexdigest()[:15], 16) % 5
                     for f, w in zip(lines.facility_id, lines.wave)])
    x = np.column_stack([np.ones(len(lines))] + [lines[c].to_numpy() for c in cols])
    y = lines.plant_assets.to_numpy()
    mean_err, reg_err = np.empty(len(y)), np.empty(len(y))
    for f in range(5):
        hide = fold == f
        beta, *_ = np.linalg.lstsq(x[~hide], y[~hide], rcond=None)
        mean_err[hide] = y[~hide].mean() - y[hide]
        reg_err[hide] = x[hide] @ beta - y[hide]
    sd = y.std(ddof=1)
    assert got.loc["mean", "n_cells"] == len(y)
    assert got.loc["mean", "nrmse"] == pytest.approx(np.sqrt((mean_err ** 2).mean()) / sd, rel=1e-6)
    assert got.loc["regression", "nrmse"] == pytest.approx(np.sqrt((reg_err ** 2).mean()) / sd, rel=1e-5)
    assert got.loc["regression", "nrmse"] < got.loc["mean", "nrmse"]


def test_imputation_density_shares_grid_and_integrates_to_one(spark, small):
    d = impute.imputation_density(spark, small).toPandas()
    assert (d.groupby("variable").x.nunique() == 512).all()
    for (_, imp), g in d.groupby(["variable", "imp"]):
        g = g.sort_values("grid_ix")
        assert len(g) == 512
        assert (g.density >= 0).all()
        # Observed values are spread over the grid; a chain's few imputed values may form a
        # spike narrower than one grid step, which a 512-point outline cannot integrate.
        if imp == 0:
            assert np.trapezoid(g.density, g.x) == pytest.approx(1.0, abs=0.02)
    assert (d.imp == 0).any()

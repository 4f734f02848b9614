"""Test of whether gaps in measures are completely random.

Lines that lack the same variables form a pattern. One pass over the lines gives the size, means and
products of each pattern, and the likelihood needs nothing else. So the maximum-likelihood fit iterates over patterns, not over lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.distributions import chi_square_upper_p
from lacuna.operators.regress import moments

#: Patterns number at most 2 to the power of the variables, whatever the table's size; this bounds what reaches the driver.
MAX_VARIABLES = 14
#: A smaller eigenvalue of the fitted correlations makes the covariance singular.
SINGULAR = 1e-9


def fit_normal(n: np.ndarray, means: np.ndarray, products: np.ndarray, seen: np.ndarray,
               tolerance: float = 1e-10, steps: int = 50_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Mean and covariance that maximise the normal likelihood of all observed cells, by expectation-maximisation.

    Per pattern: its count of lines, means, centred products per line and which variables it has (``seen``); entries of
    other variables are 0. Returns None where the covariance is singular.
    """
    v = seen.shape[1]
    pair = seen[:, :, None] & seen[:, None, :]
    share = n / n.sum()
    mean, cov = np.zeros(v), np.eye(v)
    for _ in range(steps):
        # Regression of every variable on those the pattern has; a variable it has predicts itself.
        inverse = np.linalg.inv(np.where(pair, cov, np.eye(v)))
        onto = cov @ np.where(pair, inverse, 0.0)
        gap = np.where(seen, means - mean, 0.0)
        filled = np.einsum("jab,jb->ja", onto, gap)
        shift = share @ filled
        spread = cov - onto @ cov + onto @ products @ onto.transpose(0, 2, 1)
        new = np.einsum("j,jab->ab", share, spread) + (filled * share[:, None]).T @ filled - np.outer(shift, shift)
        new = (new + new.T) / 2
        moved = max(np.abs(shift).max(), np.abs(new - cov).max())
        mean, cov = mean + shift, new
        sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
        if not sd.all() or np.linalg.eigvalsh(cov / np.outer(sd, sd))[0] < SINGULAR:
            return None
        if moved < tolerance:
            break
    return mean, cov


def mcar_test(lines: DataFrame, variables: list[str]) -> DataFrame:
    """Little's test that gaps in ``variables`` do not depend on any of their values: one row (n, n_patterns, statistic, df, p_value).

    A small ``p_value`` means that lines with gaps differ from the others, so that an analysis of complete lines alone would
    mislead. Variables without values and lines without any value take no part. ``statistic`` and ``p_value`` are null where
    the covariance of the variables is singular, ``p_value`` also where all lines have the same gaps.
    """
    if len(variables) > MAX_VARIABLES:
        raise ValueError(f"at most {MAX_VARIABLES} variables can be tested together")
    spark = lines.sparkSession
    filled = lines.agg(*[F.count(v).alias(v) for v in variables]).first()
    known = [v for v in variables if filled[v]]
    result = "n long, n_patterns long, statistic double, df long, p_value double"
    if not known:
        return spark.createDataFrame([(0, 0, None, 0, None)], result)
    names = [f"x{i}" for i in range(len(known) - 1)] + ["y"]
    bits = sum((F.col(v).isNotNull().cast("int") * (1 << i) for i, v in enumerate(known)), F.lit(0))
    cells = lines.select(bits.alias("pattern"), *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(x) for v, x in zip(known, names)])
    patterns = moments(cells.where("pattern > 0"), ["pattern"], len(known) - 1).orderBy("pattern").collect()

    n = np.array([r.n for r in patterns], float)
    seen = np.array([[bool(r.pattern >> i & 1) for i in range(len(known))] for r in patterns])
    means, sds = np.array([r.means for r in patterns]), np.array([r.sds for r in patterns])
    products = np.array([r.cross for r in patterns]).reshape(len(n), len(known), len(known)) * sds[:, :, None] * sds[:, None, :] / n[:, None, None]
    df = int(seen.sum()) - len(known)

    # In units of each variable's own mean and SD, so that dollars and beds count alike.
    weight = n[:, None] * seen
    centre = (weight * means).sum(0) / weight.sum(0)
    unit = np.sqrt((weight * (np.where(seen, means - centre, 0.0) ** 2 + sds ** 2)).sum(0) / weight.sum(0))
    fit = None
    if unit.all():
        means = np.where(seen, (means - centre) / unit, 0.0)
        fit = fit_normal(n, means, products / np.outer(unit, unit), seen)
    statistic = p_value = None
    if fit:
        mean, cov = fit
        gap = np.where(seen, means - mean, 0.0)
        inverse = np.linalg.inv(np.where(seen[:, :, None] & seen[:, None, :], cov, np.eye(len(known))))
        statistic = float(n @ np.einsum("ja,jab,jb->j", gap, inverse, gap))
        p_value = chi_square_upper_p(statistic, df) if df else None
    return spark.createDataFrame([(int(n.sum()), len(n), statistic, df, p_value)], result)

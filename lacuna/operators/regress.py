"""Least squares for log-cost models, with tests, diagnostics and collinearity checks.

The data is touched once: every task reduces its lines to means and products
of the design columns, which are then merged per group. From these moments a grouped pandas step solves each model (a p x p problem, p being
the number of terms) and derives coefficients, covariances and fit
statistics. Several models over the same lines (full and reduced) share one
moment pass. Per-line work (fitted values, residuals) joins the small
coefficient table back to the lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from lacuna.functions.distributions import (f_pvalue_col, normal_quantile, normal_quantile_col,
                                            t_pvalue_col, t_quantile)
from lacuna.functions.levels import chunks
from lacuna.functions.ordering import row_index
from lacuna.functions.quantiles import wide_quantiles
from lacuna.functions.sqltext import ident, text
from lacuna.session import ship_package

INTERCEPT = "(Intercept)"
ALIAS_TOLERANCE = 1e-7


def factor_levels(df: DataFrame, categoricals: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each categorical (code-point order).

    Level lists are model metadata: their size is the number of dummy terms.
    """
    ship_package(df.sparkSession)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            for c, column in zip(categoricals, table.columns):
                found = column.unique()
                yield pa.RecordBatch.from_arrays([pa.array([c] * len(found), pa.string()), found], ["v", "l"])

    # Tasks reduce whole columns to their levels, so that lines are not repeated for each categorical.
    columns = df.select(*[F.col(ident(c)).cast("string").alias(f"c{i}") for i, c in enumerate(categoricals)])
    rows = columns.mapInArrow(distinct, "v string, l string").where("l IS NOT NULL").distinct().collect()
    out: dict[str, list[str]] = {c: [] for c in categoricals}
    for r in rows:
        out[r.v].append(r.l)
    return {c: sorted(v) for c, v in out.items()}


def design_terms(categoricals: list[str], measures: list[str],
                 levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """``(term, variable, SQL expression)`` for every non-intercept term, in model order.

    A factor contributes one 0/1 dummy per level except its first.
    """
    terms = []
    for c in categoricals:
        for lv in levels.get(c, [])[1:]:
            terms.append((f"{c}{lv}", c,
                          f"CASE WHEN CAST({ident(c)} AS STRING) = {text(lv)} THEN 1.0D ELSE 0.0D END"))
    for m in measures:
        terms.append((m, m, f"CAST({ident(m)} AS DOUBLE)"))
    return terms


def design_wide(df: DataFrame, keys: list[str], response: str, variables: list[str],
                terms: list[tuple[str, str, str]], log_response: bool = True) -> DataFrame:
    """Kept lines (every variable present, response usable) with ``y`` and ``x0..xk-1``."""
    present = " AND ".join(f"{ident(v)} IS NOT NULL" for v in variables) or "TRUE"
    if log_response:
        y = f"ln({ident(response)})"
        keep = f"{present} AND {ident(response)} > 0"
    else:
        y = f"CAST({ident(response)} AS DOUBLE)"
        keep = f"{present} AND {ident(response)} IS NOT NULL"
    return df.where(keep).selectExpr(*[ident(k) for k in keys], f"{y} AS y",
                                     *[f"{e} AS x{i}" for i, (_, _, e) in enumerate(terms)])


def design_long(wide: DataFrame, keys: list[str], terms: list[tuple[str, str, str]]) -> DataFrame:
    """``(keys..., y, term, x)`` with the intercept first."""
    cells = [f"named_struct('term', {text(INTERCEPT)}, 'x', 1.0D)"] + [
        f"named_struct('term', {text(t)}, 'x', x{i})" for i, (t, _, _) in enumerate(terms)]
    return wide.selectExpr(*[ident(k) for k in keys], "y", f"inline(array({', '.join(cells)}))")


def together(parts: Iterable[tuple]) -> tuple:
    """Count, means and centred products of several sets of lines taken as one."""
    n, mean, cross = 0, 0.0, 0.0
    for count, m, c in parts:
        gap, total = m - mean, n + count
        cross = cross + c + np.outer(gap, gap) * (n * count / total)
        mean, n = mean + gap * (count / total), total
    return n, mean, cross


def moments(wide: DataFrame, group: list[str], k: int) -> DataFrame:
    """Per group: n, means and SDs of x0..xk-1 and y, and sums of standardised products.

    Lines are read once. Every task turns its Arrow batches into one matrix per
    group; these meet in 64 slots and then in one row, so that no step holds more
    than a small share of the tasks' matrices.
    """
    ship_package(wide.sparkSession)
    cols, keys = [f"x{i}" for i in range(k)] + ["y"], group or ["_all"]
    lines = (wide if group else wide.withColumn("_all", F.lit(0))).select(*keys, *cols)
    schema = StructType([lines.schema[g] for g in keys] + [
        StructField("slot", IntegerType()), StructField("n", LongType()),
        StructField("means", ArrayType(DoubleType())), StructField("cross", ArrayType(DoubleType()))])

    def row(key: tuple, slot: int, n: int, mean: np.ndarray, cross: np.ndarray) -> tuple:
        return (*key, slot, n, mean, cross.ravel())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, slot = {}, TaskContext.get().partitionId() % 64
        for batch in batches:
            for key, part in batch.groupby(keys, dropna=False):
                x = part[cols].to_numpy(float)
                mean = x.mean(0)
                own = (len(x), mean, (x - mean).T @ (x - mean))
                held[key] = together([held[key], own]) if key in held else own
        yield pd.DataFrame([row(key, slot, *m) for key, m in held.items()], columns=schema.names)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = len(cols)
        parts = ((n, np.asarray(m), np.asarray(c).reshape(size, size)) for n, m, c in zip(rows["n"], rows["means"], rows["cross"]))
        return pd.DataFrame([row(key[:len(keys)], 0, *together(parts))], columns=schema.names)

    merged = (lines.mapInPandas(read, schema).groupBy(*keys, "slot").applyInPandas(merge, schema)
              .groupBy(*keys).applyInPandas(merge, schema))
    sds = F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: F.sqrt(F.get("cross", i * (k + 2)) / F.col("n")))
    scale = lambda i: F.get("sds", F.floor(i / (k + 1)).cast("int")) * F.get("sds", i % (k + 1))
    return merged.withColumn("sds", sds).select(
        *group, "n", "means", "sds",
        F.transform("cross", lambda c, i: F.when(scale(i) > 0, c / scale(i)).otherwise(0.0)).alias("cross"))


FIT_FIELDS = [
    StructField("model", StringType()), StructField("n", LongType()), StructField("p", IntegerType()),
    StructField("df_residual", LongType()), StructField("rss", DoubleType()),
    StructField("tss", DoubleType()), StructField("t975", DoubleType()),
    StructField("terms", ArrayType(StringType())), StructField("estimate", ArrayType(DoubleType())),
    StructField("std_error", ArrayType(DoubleType())), StructField("coef", ArrayType(DoubleType())),
    StructField("cov", ArrayType(ArrayType(DoubleType()))),
]


def _solve_one(n, means, sds, cross, term_names, model_terms, with_t975=True):
    k = len(term_names)
    size = k + 1
    cross = np.asarray(cross, dtype=float).reshape(size, size)
    means = np.asarray(means, dtype=float)
    sds = np.asarray(sds, dtype=float)
    C, cy, syy = cross[:k, :k], cross[:k, k], cross[k, k]
    chosen: list[int] = []
    for j in model_terms:
        cjj = C[j, j]
        if cjj <= 0 or sds[j] <= 0:
            continue
        if chosen:
            S = np.array(chosen)
            sol = np.linalg.solve(C[np.ix_(S, S)], C[S, j])
            resid = cjj - C[j, S] @ sol
        else:
            resid = cjj
        if resid / cjj > ALIAS_TOLERANCE:
            chosen.append(j)
    S = np.array(chosen, dtype=int)
    sy = sds[k]
    tss = syy * sy * sy
    if len(S):
        inv = np.linalg.inv(C[np.ix_(S, S)])
        bz = inv @ cy[S]
        rss = max((syy - cy[S] @ bz) * sy * sy, 0.0)
        beta = bz * sy / sds[S]
    else:
        inv = np.zeros((0, 0))
        rss = tss
        beta = np.zeros(0)
    p = len(S) + 1
    dfr = int(n) - p
    sigma2 = rss / dfr if dfr > 0 else float("nan")
    intercept = means[k] - (beta @ means[S] if len(S) else 0.0)
    cov_b = sigma2 * inv / np.outer(sds[S], sds[S]) if len(S) else inv
    mS = means[S]
    var_int = sigma2 / n + (mS @ cov_b @ mS if len(S) else 0.0)
    cov_int = -(cov_b @ mS) if len(S) else np.zeros(0)
    names = [INTERCEPT] + [term_names[j] for j in model_terms]
    pos = {j: i for i, j in enumerate(chosen)}
    est = [float(intercept)] + [float(beta[pos[j]]) if j in pos else None for j in model_terms]
    idx = [None] + [pos.get(j) for j in model_terms]
    cov = []
    for a in idx:
        row = []
        for b in idx:
            if a is None and b is None:
                row.append(float(var_int))
            elif a is None:
                row.append(float(cov_int[b]) if b is not None else None)
            elif b is None:
                row.append(float(cov_int[a]))
            else:
                row.append(float(cov_b[a, b]))
        cov.append(row)
    # Terms the model leaves out or aliases get no covariance entries.
    for i, e in enumerate(est):
        if e is None:
            cov[i] = None
            for r in cov:
                if r is not None:
                    r[i] = None
    se = [math.sqrt(cov[i][i]) if e is not None and cov[i][i] is not None and cov[i][i] >= 0 else None
          for i, e in enumerate(est)]
    coef = [0.0] * (k + 1)
    coef[0] = float(intercept)
    for j in chosen:
        coef[j + 1] = float(beta[pos[j]])
    t975 = t_quantile(0.975, dfr) if (with_t975 and dfr > 0) else None
    return dict(n=int(n), p=p, df_residual=dfr, rss=float(rss), tss=float(tss), t975=t975,
                terms=names, estimate=est, std_error=se, coef=coef, cov=cov)


def fit_models(mom: DataFrame, group: list[str], term_names: list[str],
               models: dict[str, list[str]]) -> DataFrame:
    """One row per group and model: coefficients (null when aliased), SEs, covariance, fit sums.

    ``coef`` is aligned with the intercept followed by every design term,
    with 0 for terms a model leaves out or aliases, for use in predictions.
    """
    ship_package(mom.sparkSession)
    constant = not group
    if constant:
        mom = mom.withColumn("_g", F.lit(0))
        group = ["_g"]
    index = {t: i for i, t in enumerate(term_names)}
    spec = {m: [index[t] for t in ts] for m, ts in models.items()}
    schema = StructType([mom.schema[g] for g in group] + FIT_FIELDS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.to_dict("records"):
            for name, mt in spec.items():
                out = _solve_one(rec["n"], rec["means"], rec["sds"], rec["cross"], term_names, mt)
                out["model"] = name
                for g in group:
                    out[g] = rec[g]
                rows.append(out)
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    out = mom.groupBy(*group).applyInPandas(solve, schema)
    return out.drop("_g") if constant else out


def coefficient_table(fits: DataFrame, group: list[str]) -> DataFrame:
    """``(group..., model, term, estimate, std_error, t_value, p_value)``; nulls for aliased terms."""
    rows = fits.select(*group, "model", "df_residual", "t975", F.posexplode("terms").alias("_i", "term"),
                       "estimate", "std_error")
    est = F.element_at("estimate", F.col("_i") + 1)
    se = F.element_at("std_error", F.col("_i") + 1)
    t = F.when(se > 0, est / se)
    return rows.select(*group, "model", "term", est.alias("estimate"), se.alias("std_error"),
                       t.alias("t_value"), t_pvalue_col(t, F.col("df_residual")).alias("p_value"),
                       "t975", "df_residual")


def covariance_table(fits: DataFrame, group: list[str]) -> DataFrame:
    """Long covariance matrix over non-aliased terms, both orders and the diagonal."""
    a = fits.select(*group, "model", "terms", "cov", F.posexplode("terms").alias("_i", "term1"))
    b = a.select(*group, "model", "term1", "_i", F.posexplode("terms").alias("_j", "term2"), "cov")
    c = b.select(*group, "model", "term1", "term2",
                 F.element_at(F.element_at("cov", F.col("_i") + 1), F.col("_j") + 1).alias("cov"))
    return c.where(F.col("cov").isNotNull())


def predict(wide: DataFrame, fits: DataFrame, group: list[str], k: int, models: Iterable[str]) -> DataFrame:
    """Lines of each of the ``models`` with ``fitted`` and ``residual``; the coefficient table is one row per fit."""
    lines = wide.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    coefs = F.broadcast(fits.select(*group, "model", "coef"))
    joined = lines.join(coefs, group + ["model"])
    xs = ", ".join(["1.0D"] + [f"x{i}" for i in range(k)])
    fitted = F.expr(f"aggregate(zip_with(array({xs}), coef, (a, b) -> a * b), 0.0D, (s, v) -> s + v)")
    return joined.withColumn("fitted", fitted).withColumn("residual", F.col("y") - F.col("fitted")).drop("coef")


def prediction_spread(wide: DataFrame, fits: DataFrame, group: str, keep: list[str], terms: list[str]) -> DataFrame:
    """``keep`` columns of each line with ``fitted`` and ``spread``, the variance of a new response around it.

    ``wide`` has x0, x1 and so on for the ``terms``, and ``fits`` one model per value of ``group``. A line's spread is the residual variance
    plus the quadratic form of its terms with the covariance of the coefficients.
    """
    ship_package(wide.sparkSession)
    k, models = len(terms), {}
    place = {t: i for i, t in enumerate([INTERCEPT, *terms])}
    # One row per fit.
    for r in fits.select(group, "df_residual", "rss", "coef", "terms", "cov").collect():
        cov = np.zeros((k + 1, k + 1))
        for a, row in zip(r.terms, r["cov"]):
            for b, c in zip(r.terms, row or []):
                cov[place[a], place[b]] = c or 0.0
        models[r[group]] = np.array(r.coef), cov, r.rss / r.df_residual if r.df_residual > 0 else float("nan")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[[f"x{i}" for i in range(k)]].to_numpy(float)])
            out = batch[keep].assign(fitted=np.nan, spread=np.nan)
            for value, (coef, cov, sigma2) in models.items():
                own = (batch[group] == value).to_numpy()
                out.loc[own, "fitted"] = x[own] @ coef
                out.loc[own, "spread"] = sigma2 + np.einsum("ij,ij->i", x[own] @ cov, x[own])
            yield out

    schema = StructType([*wide.select(*keep).schema, StructField("fitted", DoubleType()), StructField("spread", DoubleType())])
    return wide.mapInPandas(score, schema)


def fit_summary(fits: DataFrame, predictions: DataFrame, group: list[str]) -> DataFrame:
    q = wide_quantiles(predictions, group + ["model"], "residual",
                       {"resid_min": 0.0, "resid_q1": 0.25, "resid_median": 0.5, "resid_q3": 0.75,
                        "resid_max": 1.0})
    n, p, dfr = F.col("n"), F.col("p"), F.col("df_residual")
    r2 = 1 - F.col("rss") / F.col("tss")
    f = (F.col("r_squared") / (p - 1)) / ((1 - F.col("r_squared")) / dfr)
    base = fits.select(*group, "model", "n", "p", "df_residual", "rss", "tss").withColumn("r_squared", r2)
    base = base.withColumn("sigma", F.sqrt(F.col("rss") / dfr)).withColumn(
        "adj_r_squared", 1 - (1 - F.col("r_squared")) * (n - 1) / dfr).withColumn(
        "f_statistic", F.when(p > 1, f))
    base = base.withColumn("f_p_value", f_pvalue_col(F.col("f_statistic"), (p - 1).cast("double"),
                                                     dfr.cast("double")))
    return base.join(q, group + ["model"], "left")


def gvif(mom: DataFrame, group: list[str], term_names: list[str], term_vars: list[str],
         variables: list[str]) -> DataFrame:
    """Generalised VIF per variable from the predictor correlation matrix of the moments.

    gvif = det(R_jj) det(R_oo) / det(R) with j the variable's terms; no rows when
    a term is constant or aliased (the matrix is singular).
    """
    ship_package(mom.sparkSession)
    constant = not group
    if constant:
        mom = mom.withColumn("_g", F.lit(0))
        group = ["_g"]
    schema = StructType([mom.schema[g] for g in group] + [
        StructField("variable", StringType()), StructField("df", IntegerType()),
        StructField("gvif", DoubleType()), StructField("gvif_adj", DoubleType())])

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            k = len(term_names)
            cross = np.asarray(rec["cross"], dtype=float).reshape(k + 1, k + 1)[:k, :k]
            d = np.sqrt(np.diag(cross))
            if np.any(d <= 0):
                continue
            R = cross / np.outer(d, d)
            # Singular by numerical rank; a determinant also shrinks with every sound term.
            if np.linalg.matrix_rank(R, hermitian=True) < k:
                continue
            logdet = lambda terms: np.linalg.slogdet(R[np.ix_(terms, terms)])[1] if terms else 0.0
            whole = logdet(list(range(k)))
            for v in variables:
                j = [i for i, tv in enumerate(term_vars) if tv == v]
                if not j:
                    continue
                o = [i for i in range(k) if i not in j]
                g = float(np.exp(logdet(j) + logdet(o) - whole))
                row = {gname: rec[gname] for gname in group}
                row.update(variable=v, df=len(j), gvif=g, gvif_adj=g ** (1.0 / (2 * len(j))))
                out.append(row)
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    out = mom.groupBy(*group).applyInPandas(compute, schema)
    return out.drop("_g") if constant else out


def regression_metrics(predictions: DataFrame, group: list[str]) -> DataFrame:
    r = F.col("residual")
    return predictions.groupBy(*group, "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
        (1 - F.sum(r * r) / (F.var_pop("y") * F.count(F.lit(1)))).alias("r_squared"))


def residual_qq(predictions: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    """Normal scores of each model's sorted residuals and the quartile reference line."""
    part = group + ["model"]
    base = predictions.select(*part, *keys, "residual")
    numbered = row_index(base, part + ["residual"] + keys, "_gi")
    starts = numbered.groupBy(*part).agg(F.min("_gi").alias("_start"), F.count(F.lit(1)).alias("_n"))
    q = wide_quantiles(base, part, "residual", {"_q1": 0.25, "_q3": 0.75})
    z25, z75 = normal_quantile(0.25), normal_quantile(0.75)
    lines = starts.join(q, part).withColumn("line_slope", (F.col("_q3") - F.col("_q1")) / F.lit(z75 - z25))
    lines = lines.withColumn("line_intercept", F.col("_q1") - F.col("line_slope") * F.lit(z25))
    # One row per model fit.
    out = numbered.join(F.broadcast(lines), part)
    i = (F.col("_gi") - F.col("_start") + 1).cast("bigint")
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    prob = (i - a) / (F.col("_n") + 1 - 2 * a)
    return out.select(*part, *keys, i.alias("i"), "residual",
                      normal_quantile_col(prob).alias("theoretical"), "line_slope", "line_intercept")

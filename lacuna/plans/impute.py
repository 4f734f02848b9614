"""Imputation jobs: predictor choice, starting draws, forest, regression and mean fills, pooling.

The imputation frame is the categorical columns, the wave and the measures
other than the response, in role order. Targets are frame variables with a
gap on some current line.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.operators import impute as ops
from lacuna.operators.chained import GAP, VALUE, Equations, chain_forests
from lacuna.operators.regress import factor_levels
from lacuna.plans.common import key_and, survey, written
from lacuna.roles import WAVE, Roles, load_roles
from lacuna.session import fresh_dir, work_dir
from lacuna.sources.sheets import read_table

KEYS = ["facility_id", WAVE]
M = 5
SEED = 500
# Size and staffing measures that predict plant assets in the single-variable imputers.
SIZE_STAFFING = ["beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census"]
PLANT = "plant_assets"


def roles_frame(spark: SparkSession, folder: str) -> list[str]:
    return load_roles(spark, folder).frame_columns


def _frame_lines(spark: SparkSession, folder: str, *others: str) -> tuple[Roles, DataFrame]:
    """The current lines with the frame and ``others``, written once, as gaps, levels and fills each read them."""
    roles, cur = survey(spark, folder, key_and(roles_frame(spark, folder), list(others)))
    return roles, written(cur, "current-lines")


def _coded(roles, cur):
    cats = roles.categoricals_with_wave
    return ops.level_codes(cur, cats, factor_levels(cur, cats))


def mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing measure (response excluded) takes that measure's observed mean."""
    roles, cur = survey(spark, folder, key_and(roles_frame(spark, folder)))
    measures = roles.frame_measures
    return ops.mean_fill(cur.select(*KEYS, *measures), measures)


def predictor_choice(spark: SparkSession, folder: str) -> tuple[list[str], list[str], DataFrame]:
    """Frame, targets and the ``(target, predictor, selected)`` table."""
    roles, cur = _frame_lines(spark, folder)
    frame = roles.frame_columns
    targets = ops.incomplete_variables(cur, frame)
    return frame, targets, ops.select_predictors(_coded(roles, cur), frame, targets)


def select_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Which frame variables predict each incomplete one (|r| > 0.1 with values or observed flag)."""
    return predictor_choice(spark, folder)[2]


def imputation_summary(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """Per frame variable: gap count, method and chosen predictors (frame order), with ``m``."""
    roles, cur = _frame_lines(spark, folder)
    frame = roles.frame_columns
    targets = ops.incomplete_variables(cur, frame)
    chosen = ops.select_predictors(_coded(roles, cur), frame, targets)
    order = F.array(*[F.lit(v) for v in frame])
    preds = (chosen.where("selected").groupBy("target")
             .agg(F.collect_list("predictor").alias("_p"))
             .select(F.col("target").alias("variable"),
                     F.array_sort(F.transform("_p", lambda p: F.struct(F.array_position(order, p).alias("i"),
                                                                       p.alias("p")))).alias("_s")))
    gaps = cur.agg(*[F.count_if(F.col(v).isNull()).alias(v) for v in frame])
    gaps = gaps.select(F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("n_missing"))
                                           for v in frame])).alias("g")).select("g.*")
    targets_lit = F.array(*[F.lit(t) for t in targets]) if targets else F.array().cast("array<string>")
    out = gaps.join(preds, "variable", "left")
    predictors = F.coalesce(F.transform("_s", lambda s: s["p"]), F.array().cast("array<string>"))
    return out.select(
        "variable", F.col("n_missing").cast("bigint").alias("n_missing"),
        F.when(F.array_contains(targets_lit, F.col("variable")), F.lit("rf")).otherwise(F.lit("")).alias("method"),
        F.size(predictors).cast("int").alias("n_predictors"), predictors.alias("predictors"),
        F.lit(m).cast("int").alias("m"))


def initial_fill(spark: SparkSession, folder: str, m: int = M, seed: int = SEED) -> DataFrame:
    """Chain starts: every missing target cell drawn uniformly from that variable's observed cells."""
    roles, cur = _frame_lines(spark, folder)
    frame = roles.frame_columns
    targets = ops.incomplete_variables(cur, frame)
    return ops.initial_fill(cur, KEYS, targets, set(roles.frame_measures), m, seed)


def completed_datasets(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """One completed frame per imputation, with a fixed stand-in for the imputed cells.

    Chain ``i`` fills a gap with the variable's ``((i-1) mod d)+1``-th smallest
    distinct observed value; the stand-in shows how imputed cells merge with
    observed ones and feeds the pooled-model jobs.
    """
    roles, cur = _frame_lines(spark, folder)
    frame = roles.frame_columns
    measures = roles.frame_measures
    cats = [v for v in frame if v not in measures]
    targets = ops.incomplete_variables(cur, frame)
    return complete_frames(cur, frame, [t for t in targets if t in cats], [t for t in targets if t in measures], m)


def complete_frames(cur: DataFrame, frame: list[str], cat_targets: list[str], num_targets: list[str],
                    m: int, before: list[str] | None = None, after: list[str] | None = None,
                    flags: bool = False) -> DataFrame:
    """Replicate the lines per imputation and fill gaps from the stand-in table.

    ``before`` and ``after`` are columns of the same line carried unchanged
    around the frame; with ``flags`` each target gets ``_imputed_<name>``.
    """
    parts = []
    for group in (cat_targets, num_targets):
        if group:
            small = ops.smallest_distinct(cur, group, m)
            counts = small.groupBy("variable").agg(F.max("k").alias("d"))
            parts.append((small, counts))
    imps = cur.sparkSession.range(1, m + 1).select(F.col("id").cast("int").alias("imp"))
    stand = imps
    for small, counts in parts:
        pick = (counts.withColumn("imp", F.explode(F.sequence(F.lit(1), F.lit(m))))
                .withColumn("k", F.pmod(F.col("imp") - 1, F.col("d")) + 1)
                .join(small, ["variable", "k"]).groupBy("imp").pivot("variable").agg(F.first("value")))
        stand = stand.join(pick, "imp", "left")
    targets = set(cat_targets) | set(num_targets)
    renamed = stand.select("imp", *[F.col(t).alias(f"_fill_{t}") for t in targets if t in stand.columns])
    # One row per imputation: bounded by m.
    lines = (cur.withColumn("imp", F.explode(F.sequence(F.lit(1), F.lit(m))))
             .join(F.broadcast(renamed), "imp", "left"))
    cols = [F.col("imp"), F.col("facility_id")] + [F.col(c) for c in before or []]
    marks = []
    for v in frame:
        if v in targets and f"_fill_{v}" in renamed.columns:
            cols.append(F.coalesce(F.col(v), F.col(f"_fill_{v}")).alias(v))
            marks.append((F.col(v).isNull() & F.col(f"_fill_{v}").isNotNull()).alias(f"_imputed_{v}"))
        else:
            cols.append(F.col(v))
    cols += [F.col(c) for c in after or []]
    return lines.select(*cols, *(marks if flags else []))


def _completed(spark, folder, m, before=None, after=None, flags=False):
    roles, cur = _frame_lines(spark, folder, *before or [], *after or [])
    frame = roles.frame_columns
    measures = roles.frame_measures
    targets = ops.incomplete_variables(cur, frame)
    out = complete_frames(cur, frame, [t for t in targets if t not in measures],
                          [t for t in targets if t in measures], m, before, after, flags)
    return roles, [t for t in targets if t in measures], out, cur


def reattach_columns(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """Completed frames with identifiers and the observed response of the same line beside them."""
    _, _, out, _ = _completed(spark, folder, m, ["county_name", "area_name", "area_code"], ["total_expense"])
    return out


def imputation_strip(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """Every value of each incomplete measure per imputation, flagged observed or imputed."""
    _, measure_targets, out, _ = _completed(spark, folder, m, flags=True)
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"),
                               F.col(f"_imputed_{v}").alias("imputed")) for v in measure_targets])
    if not measure_targets:
        return out.select("imp", *KEYS, F.lit(None).cast("string").alias("variable"),
                          F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("boolean").alias("imputed")).limit(0)
    return out.select("imp", *KEYS, F.explode(cells).alias("c")).select("imp", *KEYS, "c.*")


def imputation_trace(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """Mean and SD of the imputed cells per incomplete measure and chain, by sweep."""
    strip = imputation_strip(spark, folder, m)
    imputed = strip.where("imputed")
    pairs = strip.select("variable", "imp").distinct()
    stats = imputed.groupBy("variable", "imp").agg(F.count(F.lit(1)).alias("n_imputed"),
                                                  F.avg("value").alias("mean"),
                                                  F.stddev_samp("value").alias("sd"))
    return (pairs.join(stats, ["variable", "imp"], "left")
            .select("variable", F.col("imp").cast("int").alias("imp"), F.lit(1).alias("iteration"),
                    F.coalesce("n_imputed", F.lit(0)).cast("bigint").alias("n_imputed"), "mean",
                    F.when(F.col("n_imputed") >= 2, F.col("sd")).alias("sd")))


def imputed_area_rollup(spark: SparkSession, folder: str, m: int = M) -> DataFrame:
    """Per imputation and area: lines, mean observed expense and mean completed plant assets."""
    _, _, out, _ = _completed(spark, folder, m, ["area_code"], ["total_expense"])
    return out.groupBy("imp", "area_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("total_expense").alias("mean_expense"),
        F.avg(PLANT).alias("mean_plant_assets"))


def _plant_lines(spark, folder):
    roles, cur = survey(spark, folder, key_and(SIZE_STAFFING, PLANT))
    return cur.withColumn("_wave_2023", (F.col(WAVE) == "2023").cast("double"))


def _leaf_draws(lines: DataFrame, targets: list[str], categoricals: list[str], predictors: list[str], trees: int,
                m: int, seed: int) -> DataFrame:
    """(imp, keys, variable, level, number) for each gap of ``targets``: an answer from a line that shares a leaf with it.

    ``predictors`` are complete. Targets nobody answered have no rows.
    """
    path = fresh_dir(lines.sparkSession, "lines")
    lines.write.parquet(path)
    lines = lines.sparkSession.read.parquet(path)
    answered = lines.agg(*[F.count(t).alias(t) for t in targets]).first()
    targets = [t for t in targets if answered[t]]
    categoricals = [t for t in categoricals if t in targets]
    levels = factor_levels(lines, categoricals) if categoricals else {}
    start = ops.level_codes(lines, categoricals, levels).select(
        F.explode(F.sequence(F.lit(1), F.lit(m))).alias("imp"), *KEYS, *[F.col(p).cast("double").alias(VALUE + p) for p in predictors],
        *[F.coalesce(F.col(t).cast("double"), F.lit(0.0)).alias(VALUE + t) for t in targets], *[F.col(t).isNull().alias(GAP + t) for t in targets])
    drawn, _ = chain_forests(start, KEYS, Equations({t: predictors for t in targets}, frozenset(categoricals)), 1, seed, trees=trees)

    def cell(t):
        level = F.get(F.array(*map(F.lit, levels[t])), F.col(VALUE + t).cast("int") - 1) if t in categoricals else F.lit(None)
        return F.struct(F.lit(t).alias("variable"), F.col(GAP + t).alias("gap"), level.cast("string").alias("level"),
                        (F.lit(None) if t in categoricals else F.col(VALUE + t)).cast("double").alias("number"))

    return (drawn.select("imp", *KEYS, F.explode(F.array(*map(cell, targets))).alias("c")).where("c.gap")
            .select("imp", *KEYS, "c.variable", "c.level", "c.number"))


def forest_impute(spark: SparkSession, folder: str, m: int = M, seed: int = SEED,
                  num_trees: int = 10) -> DataFrame:
    """Gaps in plant assets filled ``m`` times by forest donor draws from size, staffing and wave."""
    lines = _plant_lines(spark, folder).dropna(subset=SIZE_STAFFING)
    drawn = _leaf_draws(lines, [PLANT], [], [*SIZE_STAFFING, "_wave_2023"], num_trees, m, seed)
    return drawn.select("imp", *KEYS, F.col("number").alias(PLANT))


def tree_impute(spark: SparkSession, folder: str, m: int = M, seed: int = SEED) -> DataFrame:
    """Every incomplete variable filled from one tree per imputation: a gap takes an answer from its own leaf.

    Quicker to explain than a forest: the lines that share a leaf are alike in a few named ways.
    """
    roles = load_roles(spark, folder)
    targets = [r.variable for r in roles.rows if r.declared_incomplete]
    _, cur = survey(spark, folder, key_and(SIZE_STAFFING, targets))
    lines = cur.dropna(subset=SIZE_STAFFING).withColumn("_wave_2023", (F.col(WAVE) == "2023").cast("double"))
    return _leaf_draws(lines, targets, roles.categoricals, [*SIZE_STAFFING, "_wave_2023"], 1, m, seed)


def regression_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in plant assets filled by least-squares predictions from the size and staffing measures."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    lines = _plant_lines(spark, folder)
    assembler = VectorAssembler(inputCols=SIZE_STAFFING, outputCol="_x", handleInvalid="keep")
    train = assembler.transform(lines.dropna(subset=SIZE_STAFFING + [PLANT]))
    model = LinearRegression(featuresCol="_x", labelCol=PLANT, solver="normal", regParam=0.0,
                             standardization=False).fit(train)
    coef = model.coefficients.toArray().tolist()
    pred = F.lit(model.intercept)
    for c, b in zip(SIZE_STAFFING, coef):
        pred = pred + F.lit(b) * F.col(c)
    fill = F.col(PLANT).isNull() & pred.isNotNull()
    return lines.select(*KEYS, F.coalesce(F.col(PLANT), pred).alias(PLANT), fill.alias("imputed"))


def rubin_pool(spark: SparkSession, folder: str, dfcom: float = 1.0e7) -> DataFrame:
    """Rubin's rules over the per-imputation estimates of each analysis and term."""
    est = read_table(spark, folder, "fit_estimates").select(
        "analysis_id", "imp", "term", "estimate", "variance").distinct()
    return ops.rubin_pool(est, ["analysis_id", "term"], dfcom)


def pool_completed_fits(spark: SparkSession, folder: str, m: int = M, dfcom: float = 1.0e7,
                        out: str | None = None) -> DataFrame:
    """Reduced log-cost model fitted on every completed dataset, pooled by Rubin's rules.

    All chains share one level table (from the current lines), so their terms
    line up. The per-chain coefficients and covariances and the pooled table are
    written as parquet below ``out``, or else below a new shared folder.
    """
    roles, _, completed, cur = _completed(spark, folder, m, after=[roles_response(spark, folder)])
    return pool_reduced_fits(roles, completed, cur, dfcom, out).select(
        "term", "m", "estimate", "within", "between", "total", "se", "df", "p_value", "fmi")


def pool_reduced_fits(roles: Roles, completed: DataFrame, cur: DataFrame, dfcom: float = 1.0e7,
                      out: str | None = None) -> DataFrame:
    """Fit the reduced log-cost model per ``imp`` of ``completed``, write the fits and pool them.

    Factor levels come from ``cur``. ``n_obs`` is the number of lines of one fit.
    """
    from lacuna.operators import regress as rops
    from lacuna.plans.regress import fit_log_cost, model_specs

    spark = completed.sparkSession
    cats = roles.categoricals_with_wave
    terms = rops.design_terms(cats, roles.frame_measures, factor_levels(cur, cats))
    reduced = {"reduced": model_specs(terms)["reduced"]}
    out = out or fresh_dir(spark, "pooled-fits")
    # Written first, so that coefficients, covariances and the pooled table share one pass over the lines.
    fit_log_cost(roles, completed, cur, group=["imp"], models=reduced).fits.write.parquet(f"{out}/fits")
    fits = spark.read.parquet(f"{out}/fits")
    coefs = rops.coefficient_table(fits, ["imp"])
    per_chain = coefs.where(F.col("estimate").isNotNull() & F.col("std_error").isNotNull()).select(
        "imp", "term", "estimate", (F.col("std_error") * F.col("std_error")).alias("variance"))
    # One row: the number of lines with a response, which no chain changes.
    n_obs = fits.agg(F.max("n").cast("bigint").alias("n_obs"))
    coefs.write.parquet(f"{out}/chain_coefficients")
    rops.covariance_table(fits, ["imp"]).write.parquet(f"{out}/chain_covariance")
    ops.rubin_pool(per_chain, ["term"], dfcom).crossJoin(n_obs).write.parquet(f"{out}/pooled")
    return spark.read.parquet(f"{out}/pooled")


def roles_response(spark: SparkSession, folder: str) -> str:
    return load_roles(spark, folder).response


def logistic_impute(spark: SparkSession, folder: str, target: str = "oncology_service") -> DataFrame:
    """Missing yes/no answers classified by a maximum-likelihood logistic model on size, staffing and wave."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    _, cur = survey(spark, folder, key_and(SIZE_STAFFING, target))
    lines = cur.withColumn("_wave_2023", (F.col(WAVE) == "2023").cast("double")).dropna(subset=SIZE_STAFFING)
    features = SIZE_STAFFING + ["_wave_2023"]
    assembler = VectorAssembler(inputCols=features, outputCol="_x")
    train = assembler.transform(lines.where(F.col(target).isNotNull())
                                .withColumn("_y", (F.col(target) == "1").cast("double")))
    model = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.0, maxIter=500, tol=1e-12,
                               standardization=True).fit(train)
    gaps = model.transform(assembler.transform(lines.where(F.col(target).isNull())))
    from pyspark.ml.functions import vector_to_array

    p1 = vector_to_array("probability")[1]
    return gaps.select(*KEYS, F.when(p1 >= 0.5, F.lit("1")).otherwise(F.lit("0")).alias(target))


def lasso_impute(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """Each incomplete measure filled by an L1-penalised regression on the other frame variables.

    Predictor measures enter mean-filled, categoricals as 0/1 dummies against
    their first level (a missing answer is all zeros). Observed cells stay.
    ``reg`` is the penalty for a target of standard deviation 1, so it bites
    alike on dollars and on beds.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from lacuna.operators import regress as rops

    roles, cur = _frame_lines(spark, folder)
    measures = roles.frame_measures
    cats = roles.categoricals_with_wave
    targets = [t for t in ops.incomplete_variables(cur, measures)]
    means = cur.agg(*[F.avg(m).alias(m) for m in measures]).first()
    terms = rops.design_terms(cats, [], factor_levels(cur, cats))
    base = cur.select(*KEYS, *measures, *[F.coalesce(m, F.lit(means[m]).cast("double")).alias(f"_f_{m}") for m in measures],
                      *[F.expr(sql).alias(f"_d{i}") for i, (_, _, sql) in enumerate(terms)])
    out = base
    spread = cur.agg(*[F.stddev_samp(t).alias(t) for t in targets]).first().asDict() if targets else {}
    for t in targets:
        features = [f"_f_{m}" for m in measures if m != t] + [f"_d{i}" for i in range(len(terms))]
        assembler = VectorAssembler(inputCols=features, outputCol="_x")
        model = LinearRegression(featuresCol="_x", labelCol=t, regParam=reg * (spread[t] or 1.0), elasticNetParam=1.0,
                                 standardization=True).fit(assembler.transform(base.where(F.col(t).isNotNull())))
        pred = F.lit(model.intercept)
        for name, b in zip(features, model.coefficients.toArray().tolist()):
            if b != 0.0:
                pred = pred + F.lit(b) * F.col(name)
        out = out.withColumn(t, F.coalesce(F.col(t), pred))
    return out.select(*KEYS, *measures)


def _normal_draw(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, rng) -> tuple:
    """Least-squares fit from cross-products and one draw of (beta, sigma) from its posterior."""
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    df = max(1, n - xtx.shape[0])
    rss = max(0.0, yty - beta @ xty)
    sigma = np.sqrt(rss / rng.chisquare(df))
    chol = np.linalg.cholesky(inv + 1e-12 * np.eye(len(inv)) * np.trace(inv))
    return beta, beta + sigma * chol @ rng.standard_normal(len(beta))


def pmm_impute(spark: SparkSession, folder: str, m: int = M, seed: int = SEED, donors: int = 5) -> DataFrame:
    """Gaps in plant assets filled by predictive mean matching from size and staffing measures.

    Cross-products of the design come from one aggregate; the small normal
    equations are solved on the driver and the coefficients drawn from their
    posterior per chain. Observed lines are scored with the fitted
    coefficients, gaps with the drawn ones. Each gap looks up its position in
    the sorted donor scores (two distributed row indexes), takes the nearest
    ``donors`` of the surrounding candidates and picks one by hash.
    """
    from lacuna.functions.ordering import row_index

    work_dir(spark)
    xs = ["_one"] + SIZE_STAFFING
    lines = (_plant_lines(spark, folder).dropna(subset=SIZE_STAFFING)
             .withColumn("_one", F.lit(1.0)).select(*KEYS, *xs, PLANT).checkpoint())
    obs = lines.where(F.col(PLANT).isNotNull())
    sums = obs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(PLANT) * F.col(PLANT)).alias("yy"),
                   *[F.sum(F.col(a) * F.col(PLANT)).alias(f"xy_{i}") for i, a in enumerate(xs)],
                   *[F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(xs)
                     for j, b in enumerate(xs) if i <= j]).first()
    p = len(xs)
    xtx = np.array([[sums[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)], dtype=float)
    xty = np.array([sums[f"xy_{i}"] for i in range(p)], dtype=float)

    def score(beta) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(float(w)) * F.col(c) for w, c in zip(beta, xs)])

    fits = [_normal_draw(xtx, xty, float(sums["yy"]), int(sums["n"]), np.random.default_rng([seed, imp])) for imp in range(1, m + 1)]
    # The fit itself is the same for every imputation, so the donors are numbered once.
    d = row_index(obs.select(*KEYS, PLANT, score(fits[0][0]).alias("_s")), ["_s", *KEYS], "_di")
    scores = F.array(*[F.struct(F.lit(imp).alias("imp"), score(drawn).alias("_s")) for imp, (_, drawn) in enumerate(fits, 1)])
    gaps = lines.where(F.col(PLANT).isNull()).select(*KEYS, F.inline(scores))
    own = ["imp", *KEYS]
    both = d.select(F.lit(0).alias("imp"), *KEYS, "_s", F.lit(0).alias("_gap")).unionByName(gaps.withColumn("_gap", F.lit(1)))
    # A gap's place among donors and gaps, less its place among gaps, is the number of donors that score no higher.
    ordered = row_index(both, ["_s", "_gap", *own], "_pos").where("_gap = 1")
    rank = row_index(gaps, ["_s", *own], "_gi")
    below = ordered.join(rank.select(*own, "_gi"), own).withColumn("_below", F.col("_pos") - F.col("_gi"))
    cand = below.withColumn("_di", F.explode(F.sequence(F.greatest(F.lit(1), F.col("_below") - donors + 1),
                                                        F.col("_below") + donors)))
    cand = cand.join(d.select("_di", F.col("_s").alias("_ds"), PLANT), "_di")
    near = Window.partitionBy(*own).orderBy(F.abs(F.col("_ds") - F.col("_s")), "_di")
    cand = cand.withColumn("_r", F.row_number().over(near)).where(F.col("_r") <= donors)
    cand = cand.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(*own)))
    pick = ops.draw_hash(F.lit(seed), "imp", F.lit("pmm"), *KEYS)
    return cand.where(F.col("_r") == F.pmod(pick, F.col("_k")) + 1).select("imp", *KEYS, PLANT)


def imputer_cross_validation(spark: SparkSession, folder: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Five-fold error of the mean and least-squares imputers on observed plant assets.

    Cells are assigned to folds by hash. One grouped aggregate gives each
    fold's cross-products; a fold's "rest" is the total minus the fold, so
    every fit is a small solve on the driver. The fold coefficients (one row
    per fold) are joined back to score every hidden cell.
    """
    xs = ["_one"] + SIZE_STAFFING
    lines = (_plant_lines(spark, folder).dropna(subset=SIZE_STAFFING + [PLANT]).withColumn("_one", F.lit(1.0))
             .withColumn("_fold", F.pmod(ops.draw_hash(F.lit(seed), F.lit("fold"), *KEYS), F.lit(folds)).cast("int")))
    p = len(xs)
    per_fold = {r["_fold"]: r for r in lines.groupBy("_fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(PLANT).alias("sy"),
        *[F.sum(F.col(a) * F.col(PLANT)).alias(f"xy_{i}") for i, a in enumerate(xs)],
        *[F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(xs)
          for j, b in enumerate(xs) if i <= j]).collect()}

    def mats(r):
        xtx = np.array([[r[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)], dtype=float)
        xty = np.array([r[f"xy_{i}"] for i in range(p)], dtype=float)
        return float(r["n"]), float(r["sy"]), xtx, xty

    parts = {f: mats(r) for f, r in per_fold.items()}
    total = [sum(v[k] for v in parts.values()) for k in range(4)]
    rows = []
    for f, (n, sy, xtx, xty) in parts.items():
        rest_n, rest_sy = total[0] - n, total[1] - sy
        beta = np.linalg.pinv(total[2] - xtx) @ (total[3] - xty)
        rows.append((int(f), rest_sy / rest_n if rest_n else None, *[float(b) for b in beta]))
    coef = spark.createDataFrame(rows, "_fold int, _mean double, " + ", ".join(f"_b{i} double" for i in range(p)))
    # One row per fold: bounded by the fold count.
    scored = lines.join(F.broadcast(coef), "_fold")
    reg = reduce(lambda a, b: a + b, [F.col(f"_b{i}") * F.col(c) for i, c in enumerate(xs)])
    errors = scored.select(PLANT, F.explode(F.array(
        F.struct(F.lit("mean").alias("method"), (F.col("_mean") - F.col(PLANT)).alias("err")),
        F.struct(F.lit("regression").alias("method"), (reg - F.col(PLANT)).alias("err")))).alias("e"))
    out = errors.groupBy("e.method").agg(F.count(F.lit(1)).alias("n_cells"),
                                         F.avg(F.col("e.err") * F.col("e.err")).alias("_mse"),
                                         F.stddev_samp(PLANT).alias("_sd"))
    return out.select("method", F.col("n_cells").cast("bigint").alias("n_cells"),
                      (F.sqrt("_mse") / F.col("_sd")).alias("nrmse"))


def imputation_density(spark: SparkSession, folder: str, m: int = M, points: int = 512) -> DataFrame:
    """Density of observed values (``imp`` 0) and of each chain's imputed values per incomplete measure.

    All curves of one variable share a grid, so they can be drawn together.
    """
    from lacuna.operators.profile import kernel_density

    strip = imputation_strip(spark, folder, m)
    observed = strip.where((F.col("imp") == 1) & ~F.col("imputed")).select(
        "variable", F.lit(0).alias("imp"), "value")
    imputed = strip.where("imputed").select("variable", "imp", "value")
    long = observed.unionByName(imputed)
    return kernel_density(long, ["variable", "imp"], points=points, grid_keys=["variable"]).select(
        "variable", F.col("imp").cast("int").alias("imp"), "grid_ix", "x", "density")

"""Log-cost model jobs: design, least-squares fits, tests, diagnostics and metrics.

The model is ln(total_expense) on an intercept and the imputation frame
(categoricals as dummies against their first level, wave, and measures).
'full' uses every term; 'reduced' leaves out beds, rn_fte and plant_assets,
the collinear measures. Both are fitted on the same kept lines from one
pass of moments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import profile
from lacuna.operators import regress as ops
from lacuna.plans.common import key_and, survey
from lacuna.roles import WAVE, Roles, load_roles
from lacuna.session import compiled_projections, fresh_dir

REDUCED_DROPS = ["beds", "rn_fte", "plant_assets"]
KEYS = ["facility_id", WAVE]


@dataclass
class LogCostModel:
    roles: Roles
    terms: list
    wide: DataFrame
    moments: DataFrame
    fits: DataFrame
    group: list
    models: dict

    def predictions(self) -> DataFrame:
        """Fitted values and residuals of every model on its kept lines."""
        return ops.predict(self.wide, self.fits, self.group, len(self.terms), self.models)

    def inflation(self) -> DataFrame:
        """Generalised variance inflation of every frame variable."""
        variables = self.roles.categoricals_with_wave + self.roles.frame_measures
        return ops.gvif(self.moments, self.group, [t for t, _, _ in self.terms], [v for _, v, _ in self.terms], variables)


def model_specs(terms, drops=REDUCED_DROPS) -> dict[str, list[str]]:
    names = [t for t, _, _ in terms]
    reduced = [t for t, v, _ in terms if v not in drops]
    return {"full": names, "reduced": reduced}


def fit_log_cost(roles: Roles, lines: DataFrame, levels_from: DataFrame,
                 group: list[str] | None = None, keys: list[str] = KEYS,
                 models: dict[str, list[str]] | None = None) -> LogCostModel:
    """Fit the full and reduced log-cost models on ``lines`` (grouped by ``group``).

    The moments, one row per group, are written, so that fits and collinearity share one pass.
    """
    group = group or []
    cats = roles.categoricals_with_wave
    levels = ops.factor_levels(levels_from, cats)
    terms = ops.design_terms(cats, roles.frame_measures, levels)
    variables = cats + roles.frame_measures
    wide = ops.design_wide(lines, group + keys, roles.response, variables, terms)
    path = fresh_dir(lines.sparkSession, "moments")
    with compiled_projections(lines.sparkSession):
        ops.moments(wide, group, len(terms)).write.parquet(path)
    mom = lines.sparkSession.read.parquet(path)
    models = models or model_specs(terms)
    fits = ops.fit_models(mom, group, [t for t, _, _ in terms], models)
    return LogCostModel(roles, terms, wide, mom, fits, group, models)


def _survey_model(spark: SparkSession, folder: str) -> LogCostModel:
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.frame_columns, roles.response))
    # Levels, moments and predictions all read these lines: reduce the sheets once.
    path = fresh_dir(spark, "current-lines")
    cur.write.parquet(path)
    cur = spark.read.parquet(path)
    return fit_log_cost(roles, cur, cur)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long design of the log-cost model: one row per kept line and term."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.frame_columns, roles.response))
    cats = roles.categoricals_with_wave
    terms = ops.design_terms(cats, roles.frame_measures, ops.factor_levels(cur, cats))
    wide = ops.design_wide(cur, KEYS, roles.response, cats + roles.frame_measures, terms)
    return ops.design_long(wide, KEYS, terms)


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the full and reduced log-cost models (null when aliased)."""
    m = _survey_model(spark, folder)
    return ops.coefficient_table(m.fits, []).select("model", "term", "estimate")


def ols_coefficient_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, standard error, t statistic and two-sided p-value per model and term."""
    m = _survey_model(spark, folder)
    return ops.coefficient_table(m.fits, []).select(
        "model", "term", "estimate", "std_error", "t_value", "p_value")


def ols_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95% t intervals for each model's coefficients."""
    m = _survey_model(spark, folder)
    c = ops.coefficient_table(m.fits, [])
    return c.select("model", "term", (F.col("estimate") - F.col("t975") * F.col("std_error")).alias("lower"),
                    (F.col("estimate") + F.col("t975") * F.col("std_error")).alias("upper"))


def ols_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient covariance matrices in long form."""
    m = _survey_model(spark, folder)
    return ops.covariance_table(m.fits, []).select("model", "term1", "term2", "cov")


def predict_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values and residuals (log scale) of both models on their kept lines."""
    m = _survey_model(spark, folder)
    p = m.predictions()
    return p.select("model", *KEYS, "y", "fitted", "residual")


def ols_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Residual quartiles, residual SE, R², adjusted R² and the F test per model."""
    m = _survey_model(spark, folder)
    p = m.predictions()
    s = ops.fit_summary(m.fits, p, [])
    return s.select("model", "n", "resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max",
                    "df_residual", "sigma", "r_squared", "adj_r_squared", "f_statistic", "f_p_value")


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Generalised variance inflation per frame variable of the full model."""
    m = _survey_model(spark, folder)
    return m.inflation()


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample MSE, MAE and R² of each model over its kept lines."""
    m = _survey_model(spark, folder)
    return ops.regression_metrics(m.predictions(), []).select(
        "model", "n", "mse", "mae", "r_squared")


def residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q data of each model's residuals with the quartile line."""
    m = _survey_model(spark, folder)
    p = m.predictions()
    return ops.residual_qq(p, [WAVE, "facility_id"], []).select(
        "model", "facility_id", WAVE, "i", "residual", "theoretical", "line_slope", "line_intercept")


def scale_location(spark: SparkSession, folder: str) -> DataFrame:
    """Square root of absolute raw residual against fitted value, per model."""
    m = _survey_model(spark, folder)
    p = m.predictions()
    return p.select("model", *KEYS, "fitted", F.sqrt(F.abs("residual")).alias("sqrt_abs_residual"))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Residual histogram per model with about thirty bins at round widths."""
    m = _survey_model(spark, folder)
    p = m.predictions()
    return profile.histogram(p.select("model", F.col("residual").alias("value")), ["model"], bins=30)

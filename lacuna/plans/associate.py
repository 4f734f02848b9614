"""Association jobs over the current survey lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators import associate as ops
from lacuna.plans.common import key_and, survey
from lacuna.roles import load_roles


def _measures(spark, folder):
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.measures))
    return roles, cur


def _categoricals(spark, folder):
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.categoricals))
    return roles, cur


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of analysed measures."""
    roles, cur = _measures(spark, folder)
    return ops.pearson_matrix(cur, roles.measures)


def strong_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix with values below 0.7 in absolute value blanked."""
    return ops.strong_correlations(pearson_matrix(spark, folder))


def contingency_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way level counts for every pair of categoricals."""
    roles, cur = _categoricals(spark, folder)
    return ops.contingency_tables(cur, roles.categoricals_with_wave)


def pair_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each categorical pair has enough complete lines and levels for an association."""
    roles, cur = _categoricals(spark, folder)
    cats = roles.categoricals_with_wave
    return ops.pair_eligibility(cur, ops.contingency_tables(cur, cats), cats)


def cramers_v_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cramér's V for all ordered pairs of categoricals."""
    roles, cur = _categoricals(spark, folder)
    cats = roles.categoricals_with_wave
    return ops.cramers_v(cur, ops.contingency_tables(cur, cats), cats)


def correlation_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Eta between every categorical and every analysed measure, two ways."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.categoricals, roles.measures))
    return ops.correlation_ratio(cur, roles.categoricals_with_wave, roles.measures)


def association_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson pairs above the diagonal and V pairs on and above it, once each."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.categoricals, roles.measures))
    cats = roles.categoricals_with_wave
    pearson = ops.pearson_matrix(cur, roles.measures)
    v = ops.cramers_v(cur, ops.contingency_tables(cur, cats), cats)
    return ops.association_triangle(pearson, v, roles.measures, cats)


def rank_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical pairs ranked by rounded Cramér's V, strongest first."""
    roles, cur = _categoricals(spark, folder)
    cats = roles.categoricals_with_wave
    return ops.rank_associations(ops.cramers_v(cur, ops.contingency_tables(cur, cats), cats), cats)

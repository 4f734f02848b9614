"""Missing-data jobs: rates, rankings, patterns, complete cases and the cell map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators import mcar
from lacuna.operators import missing as ops
from lacuna.plans.common import key_and, survey
from lacuna.roles import WAVE, load_roles


def missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and rate of each analysed variable over the current lines."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.analysed))
    return ops.missing_rates(cur, roles.analysed)


def rank_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed variables from most to least missing."""
    return ops.rank_missing(missing_rates(spark, folder))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per missingness pattern of the numeric and the categorical set."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.analysed))
    return ops.missing_patterns(cur, {"numeric": roles.measures,
                                      "categorical": roles.categoricals_with_wave})


def complete_case_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current lines with every analysed variable present."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.analysed))
    return ops.complete_case_rate(cur, roles.analysed)


def missing_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and analysed variable: missing or not, with a percentage label."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.analysed))
    return ops.missing_map(cur, ["facility_id", WAVE], [WAVE, "facility_id"], roles.analysed)


def mcar_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the analysed measures' gaps are completely random, so that complete lines alone could be analysed."""
    measures = load_roles(spark, folder).measures
    _, cur = survey(spark, folder, key_and(measures))
    return mcar.mcar_test(cur, measures)

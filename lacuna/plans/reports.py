"""Whole reports over the survey: the profiling job, the screening of filed lines and resource gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import associate, missing, profile
from lacuna.operators.screen import screen_lines
from lacuna.plans.common import key_and, survey
from lacuna.roles import SHEET_WAVES, WAVE, load_roles
from lacuna.session import fresh_dir
from lacuna.sources.sheets import check_sheet, read_table


def survey_profile_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profile the merged survey: every table is written below ``out`` (or a new shared folder).

    The sheets are merged and reduced to current lines once; all tables read that
    copy. Returns (table, n_rows) for each table written.
    """
    out = out or fresh_dir(spark, "profile-report")
    roles, current = survey(spark, folder)
    cats = roles.categoricals_with_wave

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    lines = keep("current_lines", current)
    cells = keep("contingency_tables", associate.contingency_tables(lines, cats))
    frequencies = keep("frequencies", profile.frequency_table(lines, cats))
    rates = keep("missing_rates", missing.missing_rates(lines, roles.analysed))
    tables = {"current_lines": lines, "contingency_tables": cells, "frequencies": frequencies, "missing_rates": rates}
    for name, df in {
        "text_profile": profile.profile_text(lines, roles.text_columns),
        "numeric_profile": profile.profile_numeric(lines, roles.numeric),
        "relative_frequencies": profile.relative_frequency(frequencies),
        "grouped_summaries": profile.grouped_summary(lines, WAVE, roles.categoricals, roles.numeric),
        "missing_ranks": missing.rank_missing(rates),
        "missing_patterns": missing.missing_patterns(lines, {"numeric": roles.measures, "categorical": cats}),
        "complete_cases": missing.complete_case_rate(lines, roles.analysed),
        "pearson": associate.pearson_matrix(lines, roles.measures),
        "cramers_v": associate.cramers_v(lines, cells, cats),
        "correlation_ratios": associate.correlation_ratio(lines, cats, roles.measures),
    }.items():
        tables[name] = keep(name, df)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows") for name, df in tables.items()])


def screen_survey_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """List what is wrong with filed lines, resubmissions included; identical copies count once.

    Each sheet is written in one pass below ``out`` (or a new shared folder), split
    into ``verdict=accepted`` and ``verdict=quarantined``; the latter carry their problems.
    """
    out = out or fresh_dir(spark, "screened")
    roles, areas = load_roles(spark, folder), read_table(spark, folder, "area_shapes")
    found = []
    for sheet, wave in SHEET_WAVES.items():
        lines = read_table(spark, folder, sheet)
        check_sheet(lines, roles, sheet)
        verdict = F.when(F.size("problems") > 0, "quarantined").otherwise("accepted")
        screened = screen_lines(lines, roles, areas).withColumn("verdict", verdict)
        screened.write.partitionBy("verdict").parquet(f"{out}/{sheet}")
        found.append(spark.read.schema(screened.schema).parquet(f"{out}/{sheet}").where("verdict = 'quarantined'")
                     .select("facility_id", "submitted_at", F.lit(wave).alias("wave"), F.inline("problems")))
    return found[0].unionByName(found[1]).distinct()


def trauma_resource_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and staff per bed by wave, kind of area and trauma level; ratios of sums over lines with both figures."""
    _, current = survey(spark, folder, key_and("area_code", "trauma_level", "total_expense", "beds", "rn_fte", "md_fte"))
    # One row per metro area, whatever the number of lines.
    kinds = F.broadcast(read_table(spark, folder, "area_shapes").select("area_code", "area_kind"))
    setting = F.when(F.col("area_code") == "00000", "rural").otherwise(F.col("area_kind"))

    def per_bed(amount: str):
        both = F.col(amount).isNotNull() & F.col("beds").isNotNull()
        return F.try_divide(F.sum(F.when(both, F.col(amount))), F.sum(F.when(both, F.col("beds"))))

    return (current.join(kinds, "area_code", "left").groupBy(WAVE, setting.alias("setting"), "trauma_level")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("total_expense").alias("mean_expense"),
                 per_bed("total_expense").alias("expense_per_bed"), per_bed("rn_fte").alias("nurses_per_bed"),
                 per_bed("md_fte").alias("physicians_per_bed")))

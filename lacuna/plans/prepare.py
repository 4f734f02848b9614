"""Jobs that merge, clean and reshape the yearly survey sheets.

Most analyses start from the *current lines*: for every facility and wave,
the latest submission, with yes/no answers recoded from 2 to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.ordering import row_index as add_row_index
from lacuna.operators import prepare as ops
from lacuna.plans.common import key_and, survey
from lacuna.roles import SHEET_WAVES, WAVE, load_roles
from lacuna.session import fresh_dir
from lacuna.sources.sheets import check_sheet, merged_sheets, read_table, recode


def tag_wave(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier sheet as filed, with a constant ``wave`` of 2022."""
    return ops.tag_wave(read_table(spark, folder, "survey_fy22"), SHEET_WAVES["survey_fy22"])


def select_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """The later sheet without its dropped and system columns."""
    roles = load_roles(spark, folder)
    sheet = read_table(spark, folder, "survey_fy23")
    return ops.drop_columns(sheet, roles.of("dropped", "system"))


def cast_text(spark: SparkSession, folder: str) -> DataFrame:
    """The later sheet's numeric home_visits as text, whole numbers as integers."""
    sheet = read_table(spark, folder, "survey_fy23")
    return ops.to_text(sheet, "home_visits", "home_visits_text").select(
        "facility_id", "submitted_at", "home_visits_text")


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier sheet's typed-in home_visits read as a number, never failing."""
    sheet = read_table(spark, folder, "survey_fy22")
    return ops.to_number(sheet, "home_visits").select("facility_id", "submitted_at", "home_visits")


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """The four yes/no answers of both sheets with 'no' coded 0 instead of 2."""
    cols = ["community_health", "plan_basic", "plan_network", "plan_outreach"]
    frames = [ops.tag_wave(read_table(spark, folder, s).select("facility_id", "submitted_at", *cols), w)
              for s, w in SHEET_WAVES.items()]
    both = ops.union_waves(frames)
    return ops.recode_values(both, cols, "2", "0").select("facility_id", "submitted_at", WAVE, *cols)


def union_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Both sheets appended by column name, cast by role, nothing recoded."""
    roles = load_roles(spark, folder)
    merged = merged_sheets(spark, folder, roles, recode_yes_no=False)
    order = roles.merged_columns() + roles.dropped
    return merged.select(*[c for c in order if c in merged.columns])


def merged_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Both sheets typed by role, dropped columns removed, yes/no answers recoded."""
    roles = load_roles(spark, folder)
    for sheet in SHEET_WAVES:
        check_sheet(read_table(spark, folder, sheet), roles, sheet)
    return merged_sheets(spark, folder, roles, roles.merged_columns())


def merge_survey_waves(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the merged survey partitioned by wave and return the written table."""
    merged = merged_survey(spark, folder)
    out = out or fresh_dir(spark, "merged_survey")
    merged.write.mode("errorifexists").partitionBy(WAVE).parquet(out)
    back = spark.read.schema(merged.schema).option("basePath", out).parquet(out)
    return back.select(*merged.columns)


def current_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with all merged columns and the number of lines filed."""
    _, cur = survey(spark, folder, with_count=True)
    return cur


def dedupe_submissions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the current-lines table (one per facility and wave) and return it."""
    cur = current_survey(spark, folder)
    out = out or fresh_dir(spark, "current_lines")
    (cur.repartition(WAVE, "facility_id").sortWithinPartitions("facility_id")
        .write.mode("errorifexists").partitionBy(WAVE).parquet(out))
    back = spark.read.schema(cur.schema).option("basePath", out).parquet(out)
    return back.select(*cur.columns)


def encode_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered levels with 1-based codes for every categorical and the wave."""
    roles, cur = survey(spark, folder, key_and(load_roles(spark, folder).categoricals))
    return ops.encode_levels(cur, roles.categoricals_with_wave)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines on which every analysed measure is present."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.measures))
    return ops.drop_incomplete(cur, roles.measures).select(*key_and(roles.measures))


def exclude_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with a real metro-area code (not null, not '00000')."""
    _, cur = survey(spark, folder, key_and("area_code"))
    return ops.exclude_sentinel(cur, "area_code", "00000").select("facility_id", WAVE, "area_code")


def membership_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for facilities with trauma level 3 or 4, else 0 (missing level included)."""
    _, cur = survey(spark, folder, key_and("trauma_level"))
    return cur.select("facility_id", WAVE,
                      ops.membership_flag("trauma_level", ["3", "4"]).alias("trauma_flag"))


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The analysed measures in long form, one row per line and measure, nulls kept."""
    roles = load_roles(spark, folder)
    _, cur = survey(spark, folder, key_and(roles.measures))
    return ops.unpivot_long(cur, ["facility_id", WAVE], roles.measures)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines numbered 1..n by wave, then facility_id text."""
    _, cur = survey(spark, folder, key_and())
    return add_row_index(cur.select("facility_id", WAVE), [WAVE, "facility_id"]).select(
        "facility_id", WAVE, "row_index")


def current_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines in merged column order (the deduplicated survey without the filing count)."""
    return dedupe_submissions(spark, folder).drop("n_filed")


def write_completed_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the current lines as one header-bearing CSV folder per wave (missing values as NA)."""
    from lacuna.session import fresh_dir
    from lacuna.sources.csv_export import write_by_wave

    target = out or fresh_dir(spark, "survey-csv")
    return write_by_wave(current_lines_table(spark, folder), target)


def read_completed_csv(spark: SparkSession, csv_folder: str, roles_folder: str) -> DataFrame:
    """Read exported CSV folders back as typed current lines, codes kept as text and NA as null."""
    from lacuna.roles import load_roles
    from lacuna.sources.csv_export import read_by_wave

    roles = load_roles(spark, roles_folder)
    return read_by_wave(spark, csv_folder, roles, roles_columns(roles))


def roles_columns(roles) -> list[str]:
    """Merged column order without the columns the merge drops."""
    return [c for c in roles.merged_columns() if c not in roles.dropped]


def stream_latest_submissions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current lines maintained by a stream over both sheets, upserted per micro-batch."""
    from lacuna.streaming.latest import run_latest_submissions

    table = out or fresh_dir(spark, "current_lines_stream")
    return run_latest_submissions(spark, folder, f"{table}/table", f"{table}/checkpoint")

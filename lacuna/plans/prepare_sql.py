"""Reference SQL (DuckDB) stating what each preparation job returns."""

from lacuna.plans.common_sql import (CURRENT_LINES, MEASURES, MERGED_COLUMNS, UNION_SHEETS,
                                     long_number)

MERGED = ", ".join(MERGED_COLUMNS)

TAG_WAVE_SQL = "SELECT *, '2022' AS wave FROM survey_fy22"

SELECT_BY_ROLE_SQL = "SELECT * EXCLUDE (submitted_at, community_class) FROM survey_fy23"

CAST_TEXT_SQL = """
SELECT facility_id, submitted_at,
       CASE WHEN home_visits = floor(home_visits) THEN CAST(CAST(home_visits AS BIGINT) AS VARCHAR)
            ELSE CAST(home_visits AS VARCHAR) END AS home_visits_text
FROM survey_fy23"""

CAST_NUMERIC_SQL = """
SELECT facility_id, submitted_at,
       TRY_CAST(CASE WHEN regexp_full_match(trim(home_visits),
         '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trim(home_visits) END AS DOUBLE)
         AS home_visits
FROM survey_fy22"""

RECODE_VALUES_SQL = """
SELECT facility_id, submitted_at, wave,
  CASE WHEN community_health = '2' THEN '0' ELSE community_health END AS community_health,
  CASE WHEN plan_basic = '2' THEN '0' ELSE plan_basic END AS plan_basic,
  CASE WHEN plan_network = '2' THEN '0' ELSE plan_network END AS plan_network,
  CASE WHEN plan_outreach = '2' THEN '0' ELSE plan_outreach END AS plan_outreach
FROM (SELECT *, '2022' AS wave FROM survey_fy22 UNION ALL BY NAME SELECT *, '2023' AS wave FROM survey_fy23)"""

UNION_WAVES_SQL = f"WITH {UNION_SHEETS} SELECT {MERGED}, community_class, behav_support_old FROM unioned"

MERGE_SURVEY_WAVES_SQL = f"{CURRENT_LINES} SELECT {MERGED} FROM merged"

DEDUPE_SUBMISSIONS_SQL = f"{CURRENT_LINES} SELECT {MERGED}, n_filed FROM ranked WHERE _rn = 1"

ENCODE_LEVELS_SQL = CURRENT_LINES + """,
long AS (UNPIVOT (SELECT * EXCLUDE (facility_id, submitted_at, county_name, area_name, area_code,
    total_expense, beds, ed_visits, md_fte, rn_fte, avg_daily_census, plant_assets, gross_fees,
    capital_spend, video_visits, remote_patients, psych_beds, admissions, inpatient_days,
    medicare_days, medicaid_days, pharm_fte, home_visits, telehealth_note) FROM cur)
  ON COLUMNS(*) INTO NAME variable VALUE level)
SELECT variable, level, CAST(dense_rank() OVER (PARTITION BY variable ORDER BY level COLLATE "C") AS INTEGER) AS code
FROM (SELECT DISTINCT variable, level FROM long WHERE level IS NOT NULL)"""

DROP_INCOMPLETE_SQL = (f"{CURRENT_LINES} SELECT facility_id, wave, {', '.join(MEASURES)} FROM cur WHERE "
                       + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES))

EXCLUDE_SENTINEL_SQL = f"""{CURRENT_LINES}
SELECT facility_id, wave, area_code FROM cur WHERE area_code IS NOT NULL AND area_code <> '00000'"""

MEMBERSHIP_FLAG_SQL = f"""{CURRENT_LINES}
SELECT facility_id, wave, CAST(CASE WHEN trauma_level IN ('3', '4') THEN 1 ELSE 0 END AS INTEGER) AS trauma_flag
FROM cur"""

UNPIVOT_MEASURES_SQL = f"{CURRENT_LINES} {long_number(MEASURES)}"

ROW_INDEX_SQL = f"""{CURRENT_LINES}
SELECT facility_id, wave, row_number() OVER (ORDER BY wave, facility_id COLLATE "C") AS row_index FROM cur"""

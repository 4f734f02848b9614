"""Reference SQL (DuckDB dialect) shared by the jobs' SQL tests.

``CURRENT_LINES`` is a WITH clause that defines ``merged`` (both sheets,
typed, yes/no recoded) and ``cur`` (latest line per facility and wave).
Each job's SQL appends its own CTEs and final SELECT to it.
"""

DECIMAL_TEXT = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

HOME_VISITS_NUMBER = (
    "TRY_CAST(CASE WHEN regexp_full_match(trim(home_visits), " + DECIMAL_TEXT
    + ") THEN trim(home_visits) END AS DOUBLE)"
)

UNION_SHEETS = f"""
s22 AS (SELECT * REPLACE ({HOME_VISITS_NUMBER} AS home_visits), '2022' AS wave FROM survey_fy22),
s23 AS (SELECT *, '2023' AS wave FROM survey_fy23),
unioned AS (SELECT * FROM s22 UNION ALL BY NAME SELECT * FROM s23)"""

CURRENT_LINES = f"""WITH {UNION_SHEETS},
merged AS (
  SELECT * EXCLUDE (community_class, behav_support_old) REPLACE (
    CASE WHEN community_health = '2' THEN '0' ELSE community_health END AS community_health,
    CASE WHEN plan_basic = '2' THEN '0' ELSE plan_basic END AS plan_basic,
    CASE WHEN plan_network = '2' THEN '0' ELSE plan_network END AS plan_network,
    CASE WHEN plan_outreach = '2' THEN '0' ELSE plan_outreach END AS plan_outreach)
  FROM unioned),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, wave ORDER BY submitted_at DESC) AS _rn,
         count(*) OVER (PARTITION BY facility_id, wave) AS n_filed
  FROM merged),
cur AS (SELECT * EXCLUDE (_rn, n_filed) FROM ranked WHERE _rn = 1)"""

MEASURES = ["total_expense", "beds", "ed_visits", "md_fte", "rn_fte", "avg_daily_census",
            "plant_assets", "gross_fees", "capital_spend", "video_visits", "remote_patients"]
EXTRA_MEASURES = ["psych_beds", "admissions", "inpatient_days", "medicare_days",
                  "medicaid_days", "pharm_fte", "home_visits"]
YES_NO = ["community_health", "plan_basic", "plan_network", "plan_outreach"]
FLAGS = ["insurance_product", "payer_contract", "family_advisory", "outreach_service",
         "fitness_center", "health_screening", "health_research", "emergency_dept",
         "nutrition_service", "oncology_service", "palliative_care", "social_ehr"]
MULTILEVEL = ["trauma_level", "social_needs", "cluster"]
CATEGORICALS = YES_NO + FLAGS + MULTILEVEL
CATEGORICALS_WAVE = CATEGORICALS + ["wave"]
ANALYSED = MEASURES + CATEGORICALS_WAVE
MERGED_COLUMNS = (["facility_id", "submitted_at", "wave", "county_name", "area_name", "area_code"]
                  + MEASURES + EXTRA_MEASURES + CATEGORICALS + ["telehealth_note"])


def values_list(names: list[str]) -> str:
    """A VALUES list of (name, position) pairs, positions from 1."""
    return ", ".join(f"('{n}', {i})" for i, n in enumerate(names, 1))


def long_text(names: list[str], ids: str = "facility_id, wave") -> str:
    """UNION ALL of one (ids, variable, value-as-text) select per column over ``cur``."""
    return "\nUNION ALL ".join(
        f"SELECT {ids}, '{n}' AS variable, CAST({n} AS VARCHAR) AS value FROM cur" for n in names)


def long_number(names: list[str], ids: str = "facility_id, wave") -> str:
    return "\nUNION ALL ".join(
        f"SELECT {ids}, '{n}' AS variable, CAST({n} AS DOUBLE) AS value FROM cur" for n in names)

"""Reference SQL (DuckDB) stating what the reports return."""

from lacuna.plans.common_sql import (CURRENT_LINES, DECIMAL_TEXT, EXTRA_MEASURES, FLAGS, MEASURES, UNION_SHEETS, YES_NO)

_PER_BED = "sum({0}) FILTER (beds IS NOT NULL) / nullif(sum(beds) FILTER ({0} IS NOT NULL), 0)"

TRAUMA_RESOURCE_GAPS_SQL = f"""{CURRENT_LINES}
SELECT wave, CASE WHEN cur.area_code = '00000' THEN 'rural' ELSE area_kind END AS setting, trauma_level,
       count(*) AS n_lines, avg(total_expense) AS mean_expense, {_PER_BED.format('total_expense')} AS expense_per_bed,
       {_PER_BED.format('rn_fte')} AS nurses_per_bed, {_PER_BED.format('md_fte')} AS physicians_per_bed
FROM cur LEFT JOIN area_shapes USING (area_code) GROUP BY ALL"""

_CODES = ({v: "'1', '2'" for v in YES_NO} | {v: "'0', '1'" for v in FLAGS}
          | {"trauma_level": "'1', '2', '3', '4', '5'", "social_needs": "'1', '2', '3'",
             "cluster": "'1', '2', '3', '4', '5', '6', '7'"})
_LINE = "SELECT facility_id, submitted_at, wave,"

SCREEN_SURVEY_LINES_SQL = f"WITH {UNION_SHEETS}\n" + "\nUNION ".join(
    [f"{_LINE} '{v}' AS variable, 'negative' AS problem, CAST(NULL AS VARCHAR) AS text, CAST({v} AS DOUBLE) AS number "
     f"FROM unioned WHERE {v} < 0" for v in MEASURES + EXTRA_MEASURES]
    + [f"{_LINE} '{v}', 'unknown_code', {v}, NULL FROM unioned WHERE {v} NOT IN ({codes})" for v, codes in _CODES.items()]
    + [f"{_LINE} 'area_code', 'unknown_area', area_code, NULL FROM unioned "
       "WHERE area_code IS NOT NULL AND area_code NOT IN (SELECT area_code FROM area_shapes)",
       "SELECT facility_id, submitted_at, '2022', 'home_visits', 'unreadable', home_visits, NULL FROM survey_fy22 "
       f"WHERE NOT regexp_full_match(trim(home_visits), {DECIMAL_TEXT})"])

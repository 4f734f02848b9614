"""Reference SQL (DuckDB) stating what each missing-data job returns."""

from lacuna.plans.common_sql import ANALYSED, CATEGORICALS_WAVE, CURRENT_LINES, MEASURES, values_list

_LONG = "\nUNION ALL ".join(
    f"SELECT facility_id, wave, '{n}' AS variable, {n} IS NULL AS missing FROM cur" for n in ANALYSED)

_RATES = f"""{CURRENT_LINES},
long AS ({_LONG}),
pos(variable, position) AS (VALUES {values_list(ANALYSED)}),
rates AS (SELECT variable, CAST(position AS INTEGER) AS position, count_if(missing) AS n_missing,
                 count_if(missing) / count(*) AS rate
          FROM long JOIN pos USING (variable) GROUP BY variable, position)"""

MISSING_RATES_SQL = f"{_RATES} SELECT variable, position, n_missing, rate FROM rates"

RANK_MISSING_SQL = f"""{_RATES}
SELECT variable, rate, CAST(row_number() OVER (ORDER BY rate DESC, position) AS INTEGER) AS rank FROM rates"""


def _pattern(cols):
    return " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in cols)


MISSING_PATTERNS_SQL = f"""{CURRENT_LINES},
p AS (SELECT 'numeric' AS variable_set, {_pattern(MEASURES)} AS pattern FROM cur
      UNION ALL SELECT 'categorical', {_pattern(CATEGORICALS_WAVE)} FROM cur)
SELECT variable_set, pattern,
       CAST(length(pattern) - length(replace(pattern, '1', '')) AS INTEGER) AS n_missing_vars,
       count(*) AS n
FROM p GROUP BY variable_set, pattern"""

COMPLETE_CASE_RATE_SQL = f"""{CURRENT_LINES}
SELECT count(*) AS n_lines, count_if({' AND '.join(f'{c} IS NOT NULL' for c in ANALYSED)}) AS n_complete,
       count_if({' AND '.join(f'{c} IS NOT NULL' for c in ANALYSED)}) / count(*) AS rate
FROM cur"""

MISSING_MAP_SQL = f"""{_RATES},
idx AS (SELECT facility_id, wave, row_number() OVER (ORDER BY wave, facility_id COLLATE "C") AS row_index FROM cur)
SELECT l.facility_id, l.wave, i.row_index, l.variable, l.missing,
       l.variable || ' (' || regexp_replace(CAST(round_even(100 * r.rate, 1) AS VARCHAR), '\\.0$', '') || '%)' AS label
FROM long l JOIN idx i USING (facility_id, wave) JOIN rates r USING (variable)"""

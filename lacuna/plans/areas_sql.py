"""Reference SQL (DuckDB) stating what the area jobs return."""

from lacuna.plans.common_sql import CURRENT_LINES

AREA_MEAN_SQL = f"""{CURRENT_LINES}
SELECT area_code, count(*) AS n_lines, avg(total_expense) AS mean_expense FROM cur GROUP BY area_code"""

AREA_ROLLUP_SQL = f"""{CURRENT_LINES},
f AS (SELECT *, CASE WHEN community_health = '1' THEN 1 WHEN community_health IN ('2', '0') THEN 0 END AS ch,
             CASE WHEN trauma_level IN ('3', '4') THEN 1 ELSE 0 END AS tf,
             CASE WHEN oncology_service = '1' THEN 1 WHEN oncology_service = '0' THEN 0 END AS onc,
             CASE WHEN health_research = '1' THEN 1 WHEN health_research = '0' THEN 0 END AS hr FROM cur)
SELECT area_code, avg(total_expense) AS total_expense_mean, avg(avg_daily_census) AS avg_daily_census_mean,
       avg(gross_fees) AS gross_fees_mean, avg(ed_visits) AS ed_visits_mean, avg(plant_assets) AS plant_assets_mean,
       avg(video_visits) AS video_visits_mean, avg(md_fte) AS md_fte_mean, avg(rn_fte) AS rn_fte_mean,
       avg(ch) AS community_health_rate, avg(tf) AS trauma_flag_rate, avg(onc) AS oncology_rate,
       avg(hr) AS health_research_rate, CAST(coalesce(sum(ch), 0) AS BIGINT) AS community_health_total,
       CAST(coalesce(sum(tf), 0) AS BIGINT) AS trauma_flag_total, CAST(coalesce(sum(onc), 0) AS BIGINT) AS oncology_total
FROM f GROUP BY area_code"""

ATTACH_BOUNDARIES_SQL = f"""{CURRENT_LINES}
SELECT c.facility_id, c.wave, c.area_code, s.area_name AS shape_name, s.area_kind, s.area_code IS NOT NULL AS has_shape
FROM cur c LEFT JOIN area_shapes s ON c.area_code = s.area_code"""

_CLASSED = f"""{CURRENT_LINES},
summ AS (SELECT area_code, count(*) AS n_lines, avg(total_expense) AS mean_expense, avg(rn_fte) AS mean_rn_fte
         FROM cur GROUP BY area_code),
over AS (SELECT s.area_code, s.area_name, CAST(coalesce(m.n_lines, 0) AS BIGINT) AS n_lines, m.mean_expense, m.mean_rn_fte
         FROM area_shapes s LEFT JOIN summ m USING (area_code)),
br AS (SELECT quantile_cont(mean_expense, 0.25) AS e1, quantile_cont(mean_expense, 0.5) AS e2,
              quantile_cont(mean_expense, 0.75) AS e3, quantile_cont(mean_rn_fte, 0.25) AS r1,
              quantile_cont(mean_rn_fte, 0.5) AS r2, quantile_cont(mean_rn_fte, 0.75) AS r3 FROM over),
classed AS (
  SELECT over.*,
    CAST(CASE WHEN mean_expense IS NOT NULL THEN 1 + (mean_expense > e1)::INT + (mean_expense > e2)::INT + (mean_expense > e3)::INT END AS INTEGER) AS expense_class,
    CAST(CASE WHEN mean_rn_fte IS NOT NULL THEN 1 + (mean_rn_fte > r1)::INT + (mean_rn_fte > r2)::INT + (mean_rn_fte > r3)::INT END AS INTEGER) AS rn_class
  FROM over, br),
combos AS (SELECT *, CAST(expense_class AS VARCHAR) || '-' || CAST(rn_class AS VARCHAR) AS combo FROM classed),
palette(combo, fill_color) AS (VALUES ('1-1', '#f0f0f0'), ('2-1', '#d9d9d9'), ('3-1', '#bdbdbd'), ('4-1', '#969696'),
  ('1-2', '#c6dbef'), ('2-2', '#9ecae1'), ('3-2', '#6baed6'), ('4-2', '#3182bd'), ('1-3', '#bae4b3'),
  ('2-3', '#74c476'), ('3-3', '#31a354'), ('4-3', '#006d2c'), ('1-4', '#fdd0a2'), ('2-4', '#fdae6b'),
  ('3-4', '#fd8d3c'), ('4-4', '#e6550d'))"""

AREA_OVERLAY_SQL = f"{_CLASSED} SELECT area_code, area_name, n_lines, mean_expense FROM over"

QUANTILE_CLASSES_SQL = f"{_CLASSED} SELECT area_code, mean_expense, expense_class FROM classed"

BIVARIATE_CLASSES_SQL = f"{_CLASSED} SELECT area_code, expense_class, rn_class, combo FROM combos"

CLASS_LOOKUP_SQL = f"""{_CLASSED}
SELECT c.area_code, c.combo, coalesce(p.fill_color, '#d9d9d9') AS fill_color FROM combos c LEFT JOIN palette p USING (combo)"""

CLASS_GRID_SQL = f"""{_CLASSED},
grid AS (SELECT CAST(i AS INTEGER) AS expense_class, CAST(j AS INTEGER) AS rn_class FROM range(1, 5) a(i), range(1, 5) b(j))
SELECT g.expense_class, g.rn_class, CAST(g.expense_class AS VARCHAR) || '-' || CAST(g.rn_class AS VARCHAR) AS combo,
       p.fill_color, CAST(count(c.area_code) AS BIGINT) AS n_areas
FROM grid g JOIN palette p ON p.combo = CAST(g.expense_class AS VARCHAR) || '-' || CAST(g.rn_class AS VARCHAR)
LEFT JOIN classed c ON c.expense_class = g.expense_class AND c.rn_class = g.rn_class
GROUP BY g.expense_class, g.rn_class, p.fill_color"""

AREA_MAP_TABLES_SQL = f"""{_CLASSED}
SELECT area_code, area_name, mean_expense, mean_rn_fte, expense_class, rn_class, combo FROM combos"""

"""Reference SQL (DuckDB) stating what the imputation jobs with a fixed answer return."""

from lacuna.plans.common_sql import CATEGORICALS_WAVE, CURRENT_LINES, MEASURES, values_list

FRAME_MEASURES = MEASURES[1:]
FRAME = CATEGORICALS_WAVE + FRAME_MEASURES
SEED = 500
M = 5


def _number_text(col: str) -> str:
    return (f"CASE WHEN {col} = floor({col}) AND abs({col}) < 9.0e18 THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({col} AS VARCHAR) END")


_LONG_TEXT = "\nUNION ALL ".join(
    [f"SELECT facility_id, wave, '{v}' AS variable, CAST({v} AS VARCHAR) AS value FROM cur" for v in CATEGORICALS_WAVE]
    + [f"SELECT facility_id, wave, '{v}' AS variable, {_number_text(v)} AS value FROM cur" for v in FRAME_MEASURES])

_TARGETS = f"""
cells AS ({_LONG_TEXT}),
pos(variable, position) AS (VALUES {values_list(FRAME)}),
gapcount AS (SELECT variable, count_if(value IS NULL) AS n_missing FROM cells GROUP BY variable),
targets AS (SELECT variable FROM gapcount WHERE n_missing > 0)"""

MEAN_IMPUTE_SQL = f"""{CURRENT_LINES}
SELECT facility_id, wave, {', '.join(f'coalesce({m}, avg({m}) OVER ()) AS {m}' for m in FRAME_MEASURES)}
FROM cur"""

_CODED = "\nUNION ALL ".join(
    [f"SELECT facility_id, wave, '{v}' AS variable, "
     f"CAST(CASE WHEN {v} IS NOT NULL THEN dense_rank() OVER (PARTITION BY {v} IS NULL ORDER BY {v}) END AS DOUBLE)"
     f" AS value FROM cur" for v in CATEGORICALS_WAVE]
    + [f"SELECT facility_id, wave, '{v}' AS variable, {v} AS value FROM cur" for v in FRAME_MEASURES])

_SELECTED = f"""{CURRENT_LINES}, {_TARGETS[1:]},
coded AS ({_CODED}),
corrs AS (
  SELECT t.variable AS target, p.variable AS predictor,
         corr(t.value, p.value) AS cv,
         corr(CASE WHEN t.value IS NULL THEN 0.0 ELSE 1.0 END, p.value) AS cf
  FROM coded t JOIN coded p ON t.facility_id = p.facility_id AND t.wave = p.wave AND t.variable <> p.variable
  GROUP BY t.variable, p.variable),
chosen AS (
  SELECT target, predictor,
         target IN (SELECT variable FROM targets)
         AND (abs(CASE WHEN isnan(coalesce(cv, 0)) THEN 0 ELSE coalesce(cv, 0) END) > 0.1
              OR abs(CASE WHEN isnan(coalesce(cf, 0)) THEN 0 ELSE coalesce(cf, 0) END) > 0.1) AS selected
  FROM corrs)"""

SELECT_PREDICTORS_SQL = f"{_SELECTED} SELECT target, predictor, selected FROM chosen"

IMPUTATION_SUMMARY_SQL = f"""{_SELECTED},
lists AS (
  SELECT c.target AS variable, list(c.predictor ORDER BY p.position) AS predictors
  FROM chosen c JOIN pos p ON p.variable = c.predictor WHERE c.selected GROUP BY c.target)
SELECT g.variable, CAST(g.n_missing AS BIGINT) AS n_missing,
       CASE WHEN g.n_missing > 0 THEN 'rf' ELSE '' END AS method,
       CAST(len(coalesce(l.predictors, [])) AS INTEGER) AS n_predictors,
       coalesce(l.predictors, CAST([] AS VARCHAR[])) AS predictors, CAST({M} AS INTEGER) AS m
FROM gapcount g LEFT JOIN lists l USING (variable)"""

INITIAL_FILL_SQL = f"""{CURRENT_LINES}, {_TARGETS[1:]},
observed AS (
  SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY CASE WHEN variable NOT IN (SELECT variable FROM variable_roles WHERE role = 'measure') THEN value END,
                                         facility_id, wave) - 1 AS k,
         count(*) OVER (PARTITION BY variable) AS n_obs
  FROM cells WHERE value IS NOT NULL AND variable IN (SELECT variable FROM targets)),
sizes AS (SELECT DISTINCT variable, n_obs FROM observed),
gaps AS (
  SELECT CAST(i.imp AS INTEGER) AS imp, c.facility_id, c.wave, c.variable, s.n_obs
  FROM cells c JOIN sizes s USING (variable) CROSS JOIN range(1, {M + 1}) AS i(imp)
  WHERE c.value IS NULL),
drawn AS (
  SELECT *, CAST(('0x' || substr(md5(concat_ws('|', {SEED}, imp, variable, facility_id, wave)), 1, 15)) AS BIGINT)
            % n_obs AS k
  FROM gaps)
SELECT d.imp, d.facility_id, d.wave, d.variable, o.value
FROM drawn d JOIN observed o ON o.variable = d.variable AND o.k = d.k"""


def _stand_in(v: str, numeric: bool) -> str:
    return f"""
sv_{v} AS (
  SELECT value, row_number() OVER (ORDER BY value) AS k, count(*) OVER () AS d
  FROM (SELECT DISTINCT {v} AS value FROM cur WHERE {v} IS NOT NULL)),
si_{v} AS (
  SELECT i.imp, s.value FROM range(1, {M + 1}) AS i(imp) JOIN sv_{v} s ON s.k = ((i.imp - 1) % s.d) + 1)"""


COMPLETED_DATASETS_SQL = (
    f"{CURRENT_LINES}," + ",".join(_stand_in(v, v in FRAME_MEASURES) for v in FRAME) + f"""
SELECT CAST(i.imp AS INTEGER) AS imp, c.facility_id,
       {', '.join(f'coalesce(c.{v}, (SELECT value FROM si_{v} WHERE si_{v}.imp = i.imp)) AS {v}' for v in FRAME)}
FROM cur c CROSS JOIN range(1, {M + 1}) AS i(imp)""")

_STAND_INS = f"{CURRENT_LINES}," + ",".join(_stand_in(v, v in FRAME_MEASURES) for v in FRAME)
_COMPLETED = f"""{_STAND_INS},
completed AS (
  SELECT CAST(i.imp AS INTEGER) AS imp, c.facility_id, c.county_name, c.area_name, c.area_code,
         {', '.join(f'coalesce(c.{v}, (SELECT value FROM si_{v} WHERE si_{v}.imp = i.imp)) AS {v}' for v in FRAME)},
         c.total_expense,
         {', '.join(f'c.{v} IS NULL AS _gap_{v}' for v in FRAME_MEASURES)}
  FROM cur c CROSS JOIN range(1, {M + 1}) AS i(imp))"""

REATTACH_COLUMNS_SQL = (f"{_COMPLETED} SELECT imp, facility_id, county_name, area_name, area_code, "
                        f"{', '.join(FRAME)}, total_expense FROM completed")

_STRIP = f"""{_COMPLETED},
gapcount AS (SELECT {', '.join(f'count_if({v} IS NULL) AS g_{v}' for v in FRAME_MEASURES)} FROM cur),
strip AS ({' UNION ALL '.join(
    f"SELECT imp, facility_id, wave, '{v}' AS variable, CAST({v} AS DOUBLE) AS value, "
    f"_gap_{v} AND {v} IS NOT NULL AS imputed FROM completed WHERE (SELECT g_{v} FROM gapcount) > 0"
    for v in FRAME_MEASURES)})"""

IMPUTATION_STRIP_SQL = f"{_STRIP} SELECT imp, facility_id, wave, variable, value, imputed FROM strip"

IMPUTATION_TRACE_SQL = f"""{_STRIP}
SELECT variable, imp, 1 AS iteration, CAST(count_if(imputed) AS BIGINT) AS n_imputed,
       avg(value) FILTER (WHERE imputed) AS mean,
       CASE WHEN count_if(imputed) >= 2 THEN stddev_samp(value) FILTER (WHERE imputed) END AS sd
FROM strip GROUP BY variable, imp"""

IMPUTED_AREA_ROLLUP_SQL = f"""{_COMPLETED}
SELECT imp, area_code, count(*) AS n_lines, avg(total_expense) AS mean_expense,
       avg(plant_assets) AS mean_plant_assets
FROM completed GROUP BY imp, area_code"""

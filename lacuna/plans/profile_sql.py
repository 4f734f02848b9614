"""Reference SQL (DuckDB) stating what each profiling job returns."""

from lacuna.plans.common_sql import (CATEGORICALS, CATEGORICALS_WAVE, CURRENT_LINES, EXTRA_MEASURES,
                                     MEASURES, long_number, long_text)

TEXT = ["facility_id", "county_name", "area_name", "area_code"] + CATEGORICALS_WAVE
NUMERIC = MEASURES + EXTRA_MEASURES

PROFILE_TEXT_COLUMNS_SQL = f"""{CURRENT_LINES},
long AS ({long_text(TEXT)})
SELECT variable, count_if(value IS NULL) AS n_missing,
       1 - count_if(value IS NULL) / count(*) AS complete_rate,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       count_if(value = '') AS n_empty,
       count_if(value <> '' AND regexp_full_match(value, '\\s+')) AS n_whitespace,
       count(DISTINCT value) AS n_unique
FROM long GROUP BY variable"""

PROFILE_NUMERIC_COLUMNS_SQL = f"""{CURRENT_LINES},
long AS ({long_number(NUMERIC)})
SELECT variable, count_if(value IS NULL) AS n_missing,
       1 - count_if(value IS NULL) / count(*) AS complete_rate,
       avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.0) AS p0, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 1.0) AS p100
FROM long GROUP BY variable"""

FREQUENCY_TABLE_SQL = f"""{CURRENT_LINES},
long AS ({long_text(CATEGORICALS_WAVE)})
SELECT variable, value AS level, count(*) AS n FROM long GROUP BY variable, value"""

RELATIVE_FREQUENCY_SQL = f"""{CURRENT_LINES},
long AS ({long_text(CATEGORICALS_WAVE)}),
f AS (SELECT variable, value AS level, count(*) AS n FROM long GROUP BY variable, value)
SELECT variable, level, n, n / sum(n) OVER (PARTITION BY variable) AS share FROM f"""

_CAT_NUM = "\nUNION ALL ".join(
    f"SELECT wave, '{c}' AS variable, CAST({c} AS VARCHAR) AS level, '{m}' AS measure, {m} AS value FROM cur"
    for c in CATEGORICALS for m in NUMERIC)

GROUPED_SUMMARY_SQL = f"""{CURRENT_LINES},
long AS ({_CAT_NUM})
SELECT wave, variable, level, measure, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.5) AS median, min(value) AS min, max(value) AS max, count(*) AS n
FROM long GROUP BY wave, variable, level, measure"""

_PROBS = "(VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) AS p(prob)"

QUANTILE_BREAKS_SQL = f"""{CURRENT_LINES},
long AS ({long_number(MEASURES)}),
q AS ({" UNION ALL ".join(f"SELECT variable, {p} AS prob, quantile_cont(value, {p}) AS value FROM long GROUP BY variable" for p in ("0.0", "0.25", "0.5", "0.75", "1.0"))})
SELECT variable, CAST(prob AS DOUBLE) AS prob, value FROM q"""

HISTOGRAM_SQL = f"""{CURRENT_LINES},
long AS ({long_number(MEASURES)}),
s AS (SELECT variable, count(value) AS m, min(value) AS lo, max(value) AS hi FROM long
      WHERE value IS NOT NULL GROUP BY variable),
r AS (SELECT *, (hi - lo) / ceil(log2(m) + 1) AS raw, floor(log10((hi - lo) / ceil(log2(m) + 1))) AS e FROM s),
c AS (SELECT *, CASE WHEN e >= 0 THEN pow(10, e) ELSE 1 / pow(10, -e) END AS unit FROM r),
w AS (SELECT *, CASE WHEN hi = lo THEN 0.0
         WHEN (CASE WHEN e >= 0 THEN 1 * pow(10, e) ELSE 1 / pow(10, -e) END) >= raw THEN (CASE WHEN e >= 0 THEN 1 * pow(10, e) ELSE 1 / pow(10, -e) END)
         WHEN (CASE WHEN e >= 0 THEN 2 * pow(10, e) ELSE 2 / pow(10, -e) END) >= raw THEN (CASE WHEN e >= 0 THEN 2 * pow(10, e) ELSE 2 / pow(10, -e) END)
         WHEN (CASE WHEN e >= 0 THEN 5 * pow(10, e) ELSE 5 / pow(10, -e) END) >= raw THEN (CASE WHEN e >= 0 THEN 5 * pow(10, e) ELSE 5 / pow(10, -e) END)
         ELSE (CASE WHEN e >= 0 THEN 10 * pow(10, e) ELSE 10 / pow(10, -e) END) END AS width FROM c),
g AS (SELECT variable, lo, width,
         CASE WHEN width = 0 THEN lo ELSE floor(lo / width) * width END AS start,
         CASE WHEN width = 0 THEN 1 ELSE greatest(1, CAST(ceil(hi / width) - floor(lo / width) AS INTEGER)) END AS k
      FROM w),
bins AS (SELECT variable, lo, width, start, k, CAST(b AS INTEGER) AS bin FROM g, range(1, k + 1) t(b)),
edges AS (SELECT *, CASE WHEN width = 0 THEN lo ELSE start + (bin - 1) * width END AS lower,
                    CASE WHEN width = 0 THEN lo ELSE start + bin * width END AS upper FROM bins),
counted AS (SELECT e.variable, e.bin, count(l.value) AS n FROM edges e LEFT JOIN long l
              ON l.variable = e.variable AND l.value IS NOT NULL
             AND ((e.bin = 1 AND l.value >= e.lower OR l.value > e.lower) AND l.value <= e.upper
                  OR e.bin = e.k AND l.value > e.upper OR e.width = 0)
            GROUP BY e.variable, e.bin)
SELECT e.variable, e.bin, e.lower, e.upper, c.n FROM edges e JOIN counted c USING (variable, bin)"""

_RAW_LOG = (f"SELECT variable, 'raw' AS scale, value FROM long WHERE value IS NOT NULL "
            f"UNION ALL SELECT variable, 'log' AS scale, ln(value) FROM long WHERE value > 0")

BOX_STATS_SQL = f"""{CURRENT_LINES},
long AS ({long_number(MEASURES)}),
v AS ({_RAW_LOG}),
q AS (SELECT variable, scale, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY variable, scale),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
grid AS (SELECT DISTINCT variable, s.scale FROM long, (VALUES ('raw'), ('log')) s(scale))
SELECT g.variable, g.scale, count(v.value) AS n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lf) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.uf) AS upper_whisker,
       CASE WHEN count(v.value) > 0 THEN count_if(v.value < f.lf OR v.value > f.uf) END AS n_outliers
FROM grid g LEFT JOIN f USING (variable, scale) LEFT JOIN v USING (variable, scale)
GROUP BY g.variable, g.scale, f.q1, f.median, f.q3"""

KERNEL_DENSITY_SQL = f"""{CURRENT_LINES},
v AS (SELECT 'raw' AS scale, total_expense AS value FROM cur WHERE total_expense IS NOT NULL
      UNION ALL SELECT 'log', ln(total_expense) FROM cur WHERE total_expense > 0),
s AS (SELECT scale, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
             any_value(value) AS anyv,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v GROUP BY scale),
b AS (SELECT *, 0.9 * (CASE WHEN least(coalesce(sd, 0), iqr / 1.34) > 0 THEN least(coalesce(sd, 0), iqr / 1.34)
                  WHEN coalesce(sd, 0) > 0 THEN sd WHEN abs(anyv) > 0 THEN abs(anyv) ELSE 1 END)
                 * pow(n, -0.2) AS h FROM s),
g AS (SELECT scale, n, h, CAST(i AS INTEGER) AS grid_ix,
             (lo - 3 * h) + (i - 1) * (((hi + 3 * h) - (lo - 3 * h)) / 511) AS x
      FROM b, range(1, 513) t(i))
SELECT g.scale, g.grid_ix, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (scale) GROUP BY g.scale, g.grid_ix, g.x, g.n, g.h"""

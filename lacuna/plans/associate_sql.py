"""Reference SQL (DuckDB) stating what each association job returns."""

from lacuna.plans.common_sql import CATEGORICALS_WAVE, CURRENT_LINES, MEASURES, values_list


def _pearson_rows():
    parts = []
    for i, a in enumerate(MEASURES):
        for j, b in enumerate(MEASURES):
            r = ("1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))")
            parts.append(
                f"SELECT '{a}' AS var1, '{b}' AS var2, regr_count({b}, {a}) AS n_pairs, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN {r} END AS r FROM cur")
    return "\nUNION ALL ".join(parts)


_PEARSON = f"{CURRENT_LINES}, pearson AS ({_pearson_rows()})"

PEARSON_MATRIX_SQL = f"{_PEARSON} SELECT var1, var2, CAST(n_pairs AS BIGINT) AS n_pairs, r FROM pearson"

STRONG_CORRELATIONS_SQL = f"""{_PEARSON}
SELECT var1, var2, r, CASE WHEN abs(r) >= 0.7 THEN r END AS r_strong FROM pearson"""


def _pairs():
    return [(a, b) for i, a in enumerate(CATEGORICALS_WAVE) for b in CATEGORICALS_WAVE[i + 1:]]


_CONT = "\nUNION ALL ".join(
    f"SELECT '{a}' AS var1, '{b}' AS var2, CAST({a} AS VARCHAR) AS level1, CAST({b} AS VARCHAR) AS level2, "
    f"count(*) AS n FROM cur WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
    for a, b in _pairs())

_PAIRS = ", ".join(f"('{a}', '{b}')" for a, b in _pairs())

_TABLES = f"""{CURRENT_LINES},
ct AS ({_CONT}),
pairs(var1, var2) AS (VALUES {_PAIRS}),
elig AS (
  SELECT p.var1, p.var2, coalesce(sum(ct.n), 0) AS n_complete,
         CAST(count(DISTINCT ct.level1) AS INTEGER) AS levels1,
         CAST(count(DISTINCT ct.level2) AS INTEGER) AS levels2
  FROM pairs p LEFT JOIN ct USING (var1, var2) GROUP BY p.var1, p.var2),
margins AS (
  SELECT *, sum(n) OVER (PARTITION BY var1, var2, level1) AS rt,
            sum(n) OVER (PARTITION BY var1, var2, level2) AS ctot,
            sum(n) OVER (PARTITION BY var1, var2) AS tot FROM ct),
chi AS (SELECT var1, var2, greatest(max(tot) * (sum(n * n / (rt * ctot)) - 1), 0) AS chi2,
               max(tot) AS n, count(DISTINCT level1) AS r, count(DISTINCT level2) AS c
        FROM margins GROUP BY var1, var2),
upper_v AS (
  SELECT e.var1, e.var2,
         CASE WHEN e.n_complete > 5 AND e.levels1 >= 2 AND e.levels2 >= 2
              THEN sqrt(chi.chi2 / (chi.n * (least(chi.r, chi.c) - 1))) END AS v
  FROM elig e LEFT JOIN chi USING (var1, var2)),
cats(variable, position) AS (VALUES {values_list(CATEGORICALS_WAVE)}),
cramers AS (
  SELECT var1, var2, v FROM upper_v
  UNION ALL SELECT var2, var1, v FROM upper_v
  UNION ALL SELECT variable, variable, 1.0 FROM cats)"""

CONTINGENCY_TABLES_SQL = f"{CURRENT_LINES}, ct AS ({_CONT}) SELECT var1, var2, level1, level2, n FROM ct"

PAIR_ELIGIBILITY_SQL = f"""{_TABLES}
SELECT var1, var2, CAST(n_complete AS BIGINT) AS n_complete, levels1, levels2,
       n_complete > 5 AND levels1 >= 2 AND levels2 >= 2 AS eligible FROM elig"""

CRAMERS_V_MATRIX_SQL = f"{_TABLES} SELECT var1, var2, v FROM cramers"

RANK_ASSOCIATIONS_SQL = f"""{_TABLES}
SELECT u.var1, u.var2, round_even(u.v, 2) AS v_rounded,
       CAST(row_number() OVER (ORDER BY round_even(u.v, 2) DESC NULLS LAST, a.position, b.position) AS INTEGER) AS rank
FROM upper_v u JOIN cats a ON a.variable = u.var1 JOIN cats b ON b.variable = u.var2"""

_MPOS = values_list(MEASURES)

ASSOCIATION_TRIANGLE_SQL = _TABLES + ", " + _PEARSON[len(CURRENT_LINES) + 2:] + f""",
mpos(variable, position) AS (VALUES {_MPOS})
SELECT 'pearson' AS kind, p.var1, p.var2, p.r AS value FROM pearson p
  JOIN mpos a ON a.variable = p.var1 JOIN mpos b ON b.variable = p.var2 WHERE a.position < b.position
UNION ALL
SELECT 'cramers_v', c.var1, c.var2, c.v FROM cramers c
  JOIN cats a ON a.variable = c.var1 JOIN cats b ON b.variable = c.var2 WHERE a.position <= b.position"""

_ETA_LONG = "\nUNION ALL ".join(
    f"SELECT '{c}' AS categorical, CAST({c} AS VARCHAR) AS level, '{m}' AS measure, {m} AS x FROM cur"
    for c in CATEGORICALS_WAVE for m in MEASURES)

CORRELATION_RATIO_SQL = f"""{CURRENT_LINES},
long AS ({_ETA_LONG}),
cc AS (SELECT * FROM long WHERE level IS NOT NULL AND x IS NOT NULL),
gm AS (SELECT categorical, measure, avg(x) AS mu FROM cc GROUP BY categorical, measure),
g AS (SELECT categorical, measure, level, count(*) AS n, avg(x) AS mg FROM cc GROUP BY ALL),
eta_c AS (
  SELECT g.categorical, g.measure,
         CASE WHEN t.ss > 0 THEN sqrt(sum(g.n * (g.mg - gm.mu) * (g.mg - gm.mu)) / t.ss) END AS eta
  FROM g JOIN gm USING (categorical, measure)
  JOIN (SELECT cc.categorical, cc.measure, sum((x - mu) * (x - mu)) AS ss FROM cc JOIN gm USING (categorical, measure)
        GROUP BY ALL) t USING (categorical, measure)
  GROUP BY g.categorical, g.measure, t.ss),
am AS (SELECT categorical, measure, avg(x) AS mu, sum(x * 0) AS z FROM long WHERE x IS NOT NULL GROUP BY ALL),
ass AS (SELECT l.categorical, l.measure, sum((x - mu) * (x - mu)) AS ss FROM long l JOIN am USING (categorical, measure)
        WHERE x IS NOT NULL GROUP BY ALL),
ag AS (SELECT categorical, measure, level, count(*) AS n_all, count(x) AS n, avg(x) AS mg
       FROM long WHERE level IS NOT NULL GROUP BY ALL),
eta_a AS (
  SELECT ag.categorical, ag.measure,
         CASE WHEN max(ass.ss) > 0 AND min(ag.n) > 0
              THEN sqrt(sum(ag.n_all * (ag.mg - am.mu) * (ag.mg - am.mu)) / max(ass.ss)) END AS eta_all_rows
  FROM ag JOIN am USING (categorical, measure) JOIN ass USING (categorical, measure)
  GROUP BY ag.categorical, ag.measure),
grid AS (SELECT DISTINCT categorical, measure FROM long)
SELECT grid.categorical, grid.measure, eta_c.eta, eta_a.eta_all_rows
FROM grid LEFT JOIN eta_c USING (categorical, measure) LEFT JOIN eta_a USING (categorical, measure)"""

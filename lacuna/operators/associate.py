"""Association measures: pairwise Pearson, contingency tables, Cramér's V and eta.

Every measure is computed from one aggregate over the lines, so the number of scans does not grow with the
number of variable pairs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.levels import chunks, pair_counts
from lacuna.functions.moments import pair_moments
from lacuna.functions.sqltext import ident, named_struct, text
from lacuna.session import ship_package


def _pairs(names: list[str], diagonal: bool) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(names)) for j in range(len(names))
            if i < j or (diagonal and i == j)]


def _name_table(df: DataFrame, names: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names, 1)],
                                           "variable string, position int")


def pearson_matrix(df: DataFrame, measures: list[str]) -> DataFrame:
    """``(var1, var2, n_pairs, r)`` for all ordered pairs, each over its complete rows.

    A constant column or fewer than two complete rows give a null r, never an error.
    Tasks sum up whole chunks of lines, and Spark adds those sums by pair.
    """
    spark = df.sparkSession
    ship_package(spark)
    pairs = _pairs(measures, diagonal=True)

    def add_up(batches):
        for table in chunks(batches):
            yield pa.RecordBatch.from_pylist([{"i": i, "j": j} | pair_moments(table[i], table[j]) for i, j in pairs])

    parts = (df.select(*[F.col(ident(m)).cast("double").alias(f"x{i}") for i, m in enumerate(measures)])
             .mapInArrow(add_up, "i long, j long, n long, x double, y double, sxx double, syy double, sxy double").where("n > 0"))
    # Means count from the least of them, so that a constant measure has no spread at all, not even by rounding.
    pair = Window.partitionBy("i", "j")
    parts = parts.withColumn("x", F.col("x") - F.min("x").over(pair)).withColumn("y", F.col("y") - F.min("y").over(pair))

    def whole(within: str, a: str, b: str):
        return F.sum(F.col(within) + F.col("n") * F.col(a) * F.col(b)) - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / F.sum("n")

    sums = parts.groupBy("i", "j").agg(F.sum("n").alias("n"), whole("sxx", "x", "x").alias("sxx"), whole("syy", "y", "y").alias("syy"),
                                       whole("sxy", "x", "y").alias("sxy"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))))
    # One row per ordered pair of measures, also where no line has both.
    every = spark.createDataFrame([(i, j, measures[a], measures[b]) for i, j in pairs for a, b in {(i, j), (j, i)}], "i long, j long, var1 string, var2 string")
    return every.join(F.broadcast(sums), ["i", "j"], "left").select("var1", "var2", F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs"), r.alias("r"))


def strong_correlations(pearson: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Keeps r where |r| is at least the threshold; weaker values become null."""
    return pearson.select("var1", "var2", "r",
                          F.when(F.abs("r") >= threshold, F.col("r")).alias("r_strong"))


def contingency_tables(df: DataFrame, categoricals: list[str]) -> DataFrame:
    """``(var1, var2, level1, level2, n)`` for var1 before var2, over lines with both present.

    Tasks count the cells of whole chunks of lines, so that neither lines nor their pairs are shuffled.
    """
    ship_package(df.sparkSession)
    pairs = _pairs(categoricals, diagonal=False)

    def count(batches):
        for table in chunks(batches):
            for i, j, first, second, n in pair_counts(table, pairs):
                yield pa.RecordBatch.from_arrays([pa.array([categoricals[i]] * len(n)), pa.array([categoricals[j]] * len(n)),
                                                  first, second, pa.array(n, pa.int64())], ["var1", "var2", "level1", "level2", "n"])

    levels = df.select(*[F.col(ident(c)).cast("string").alias(f"c{i}") for i, c in enumerate(categoricals)])
    cells = levels.mapInArrow(count, "var1 string, var2 string, level1 string, level2 string, n long")
    return (cells.where("level1 IS NOT NULL AND level2 IS NOT NULL")
            .groupBy("var1", "var2", "level1", "level2").agg(F.sum("n").alias("n")))


def pair_eligibility(df: DataFrame, tables: DataFrame, categoricals: list[str],
                     min_lines: int = 5, min_levels: int = 2) -> DataFrame:
    """Whether a pair has more than ``min_lines`` complete lines and enough levels on each side."""
    per_pair = tables.groupBy("var1", "var2").agg(
        F.sum("n").alias("n_complete"), F.countDistinct("level1").cast("int").alias("levels1"),
        F.countDistinct("level2").cast("int").alias("levels2"))
    spark = df.sparkSession
    pairs = spark.createDataFrame([(categoricals[i], categoricals[j])
                                   for i, j in _pairs(categoricals, diagonal=False)],
                                  "var1 string, var2 string")
    out = pairs.join(per_pair, ["var1", "var2"], "left").select(
        "var1", "var2", F.coalesce("n_complete", F.lit(0)).cast("bigint").alias("n_complete"),
        F.coalesce("levels1", F.lit(0)).cast("int").alias("levels1"),
        F.coalesce("levels2", F.lit(0)).cast("int").alias("levels2"))
    return out.withColumn("eligible", (F.col("n_complete") > min_lines)
                          & (F.col("levels1") >= min_levels) & (F.col("levels2") >= min_levels))


def cramers_v(df: DataFrame, tables: DataFrame, categoricals: list[str]) -> DataFrame:
    """``(var1, var2, v)`` for all ordered pairs; 1 on the diagonal, null when ineligible.

    chi-squared over all r x c cells equals n (sum O^2 / (row * col) - 1), which
    needs only the non-zero cells.
    """
    pair = ["var1", "var2"]
    row_tot = F.sum("n").over(Window.partitionBy(*pair, "level1"))
    col_tot = F.sum("n").over(Window.partitionBy(*pair, "level2"))
    n = F.col("n").cast("double")  # products of counts outgrow a bigint
    cells = tables.withColumn("_t", n * n / (row_tot.cast("double") * col_tot))
    stats = cells.groupBy(*pair).agg(
        F.sum("n").alias("_n"), F.sum("_t").alias("_s"),
        F.countDistinct("level1").alias("_r"), F.countDistinct("level2").alias("_c"))
    chi2 = F.greatest(F.col("_n") * (F.col("_s") - 1), F.lit(0.0))
    k = F.least("_r", "_c") - 1
    v = F.when((F.col("_n") > 5) & (F.col("_r") >= 2) & (F.col("_c") >= 2),
               F.sqrt(chi2 / (F.col("_n") * k)))
    pairs = df.sparkSession.createDataFrame([(categoricals[i], categoricals[j])
                                             for i, j in _pairs(categoricals, diagonal=True)],
                                            "var1 string, var2 string")
    upper = pairs.join(stats.select(*pair, v.alias("v")), pair, "left")
    same = F.col("var1") == F.col("var2")
    # Both orders come from one row, so that the lines are counted once.
    given = F.struct("var1", "var2", F.when(same, 1.0).otherwise(F.col("v")).alias("v"))
    turned = F.struct(F.col("var2").alias("var1"), F.col("var1").alias("var2"), "v")
    return upper.select(F.inline(F.when(same, F.array(given)).otherwise(F.array(given, turned))))


def correlation_ratio(df: DataFrame, categoricals: list[str], measures: list[str]) -> DataFrame:
    """Eta for each categorical and measure: on complete pairs (``eta``) and with group
    sizes that count lines whose measure is missing (``eta_all_rows``)."""
    cats = ", ".join(named_struct({"categorical": text(c), "level": f"CAST({ident(c)} AS STRING)"})
                     for c in categoricals)
    stacked = df.selectExpr(*[ident(m) for m in measures], f"explode(array({cats})) AS _g").select(
        "_g.*", *measures)
    aggs = ["count(1) AS _all"]
    for i, m in enumerate(measures):
        aggs += [f"count({ident(m)}) AS n_{i}", f"avg({ident(m)}) AS mean_{i}",
                 f"var_pop({ident(m)}) * count({ident(m)}) AS m2_{i}"]
    groups = stacked.groupBy("categorical", "level").agg(*[F.expr(a) for a in aggs])
    stats = ", ".join(named_struct({"measure": text(m), "n": f"n_{i}", "mean": f"mean_{i}",
                                    "m2": f"m2_{i}"}) for i, m in enumerate(measures))
    long = groups.selectExpr("categorical", "level", "_all", f"inline(array({stats}))")
    key = ["categorical", "measure"]
    has_level = F.col("level").isNotNull()
    w = Window.partitionBy(*key)
    long = long.withColumn(
        "_mean_c", F.sum(F.when(has_level, F.col("n") * F.col("mean"))).over(w)
        / F.sum(F.when(has_level, F.col("n"))).over(w))
    long = long.withColumn(
        "_mean_a", F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w))
    dev_c = F.col("mean") - F.col("_mean_c")
    dev_a = F.col("mean") - F.col("_mean_a")
    out = long.groupBy(*key).agg(
        F.sum(F.when(has_level & (F.col("n") > 0), F.col("n") * dev_c * dev_c)).alias("_bc"),
        F.sum(F.when(has_level & (F.col("n") > 0), F.col("m2") + F.col("n") * dev_c * dev_c)).alias("_tc"),
        F.sum(F.when(has_level, F.col("_all") * dev_a * dev_a)).alias("_ba"),
        F.sum(F.when(F.col("n") > 0, F.col("m2") + F.col("n") * dev_a * dev_a)).alias("_ta"),
        F.max(F.when(has_level & (F.col("n") == 0), F.lit(1))).alias("_empty"))
    eta = F.when(F.col("_tc") > 0, F.sqrt(F.col("_bc") / F.col("_tc")))
    eta_all = F.when((F.col("_ta") > 0) & F.col("_empty").isNull(), F.sqrt(F.col("_ba") / F.col("_ta")))
    return out.select("categorical", "measure", eta.alias("eta"), eta_all.alias("eta_all_rows"))


def association_triangle(pearson: DataFrame, cramers: DataFrame, measures: list[str],
                         categoricals: list[str]) -> DataFrame:
    """Each pair once in analysis order: Pearson strictly above, V on and above the diagonal."""
    spark = pearson.sparkSession
    mpos = spark.createDataFrame([(n, i) for i, n in enumerate(measures)], "n string, p int")
    cpos = spark.createDataFrame([(n, i) for i, n in enumerate(categoricals)], "n string, p int")

    def ordered(df, pos, strict):
        a = df.join(pos.withColumnRenamed("n", "var1").withColumnRenamed("p", "_p1"), "var1")
        a = a.join(pos.withColumnRenamed("n", "var2").withColumnRenamed("p", "_p2"), "var2")
        return a.where(F.col("_p1") < F.col("_p2") if strict else F.col("_p1") <= F.col("_p2"))

    p = ordered(pearson, mpos, True).select(F.lit("pearson").alias("kind"), "var1", "var2",
                                             F.col("r").alias("value"))
    v = ordered(cramers, cpos, False).select(F.lit("cramers_v").alias("kind"), "var1", "var2",
                                              F.col("v").alias("value"))
    return p.unionByName(v)


def rank_associations(cramers: DataFrame, categoricals: list[str]) -> DataFrame:
    """Pairs var1 before var2 ranked by V rounded to 2 places, nulls last, ties in pair order.

    The input has one row per pair, so the ordering window is as small as the pair list.
    """
    spark = cramers.sparkSession
    pos = spark.createDataFrame([(n, i) for i, n in enumerate(categoricals)], "n string, p int")
    a = cramers.join(pos.withColumnRenamed("n", "var1").withColumnRenamed("p", "_p1"), "var1")
    a = a.join(pos.withColumnRenamed("n", "var2").withColumnRenamed("p", "_p2"), "var2")
    a = a.where(F.col("_p1") < F.col("_p2")).withColumn("v_rounded", F.bround("v", 2))
    w = Window.orderBy(F.col("v_rounded").desc_nulls_last(), "_p1", "_p2")
    return a.select("var1", "var2", "v_rounded", F.row_number().over(w).cast("int").alias("rank"))

"""Missing-value counts, rankings, patterns and per-cell maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.ordering import row_index


def missing_rates(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(variable, position, n_missing, rate)`` from one pass over the lines."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = row.select("_n", F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("n_missing")) for c in columns]))
        .alias("_i", "_v"))
    return long.select(
        "_v.variable", (F.col("_i") + 1).cast("int").alias("position"),
        F.col("_v.n_missing").cast("bigint").alias("n_missing"),
        (F.col("_v.n_missing") / F.col("_n")).alias("rate"))


def rank_missing(rates: DataFrame) -> DataFrame:
    """Rank variables from most to least missing; ties keep their position order.

    The input has one row per variable, so the global ordering window is small.
    """
    w = Window.orderBy(F.col("rate").desc(), F.col("position"))
    return rates.select("variable", "rate", F.row_number().over(w).cast("int").alias("rank"))


def missing_pattern(columns: list[str]) -> F.Column:
    """One character per column: '1' where the value is null, else '0'."""
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])


def missing_patterns(df: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """Line counts per missingness pattern, for each named set of columns."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("variable_set"), missing_pattern(cols).alias("pattern"))
        for name, cols in sets.items()])).alias("_p")).select("_p.*")
    counts = tagged.groupBy("variable_set", "pattern").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "variable_set", "pattern",
        (F.length("pattern") - F.length(F.regexp_replace("pattern", "1", ""))).cast("int")
        .alias("n_missing_vars"), "n")


def complete_case_rate(df: DataFrame, columns: list[str]) -> DataFrame:
    all_present = F.lit(True)
    for c in columns:
        all_present = all_present & F.col(c).isNotNull()
    row = df.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(all_present).alias("n_complete"))
    return row.select("n_lines", "n_complete", (F.col("n_complete") / F.col("n_lines")).alias("rate"))


def percent_label(name: F.Column, rate: F.Column) -> F.Column:
    """'name (12.4%)': percentage to one decimal, halves to even, no trailing '.0'."""
    pct = F.bround(rate * 100.0, 1).cast("string")
    return F.concat(name, F.lit(" ("), F.regexp_replace(pct, r"\.0$", ""), F.lit("%)"))


def missing_map(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One record per line and variable: is the cell missing, with a labelled variable."""
    rates = missing_rates(df, columns)
    numbered = row_index(df.select(*dict.fromkeys([*keys, *columns])), order)
    long = numbered.select(*keys, "row_index", F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).isNull().alias("missing"))
        for c in columns])).alias("_f")).select(*keys, "row_index", "_f.variable", "_f.missing")
    # One row per variable: bounded by the schema.
    labels = F.broadcast(rates.select("variable", percent_label(F.col("variable"), F.col("rate"))
                                      .alias("label")))
    return long.join(labels, "variable").select(*keys, "row_index", "variable", "missing", "label")

"""Projections, casts, recodes and reshaping of survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.text import number_to_text, parse_decimal


def tag_wave(df: DataFrame, wave: str, name: str = "wave") -> DataFrame:
    """Add the survey year as a constant text column."""
    return df.withColumn(name, F.lit(wave))


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; names the frame lacks are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def to_text(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Numbers as text, whole values written as integers."""
    return df.withColumn(out or column, number_to_text(column))


def to_number(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Typed-in text read as a decimal number; unreadable text becomes null."""
    return df.withColumn(out or column, parse_decimal(column))


def recode_values(df: DataFrame, columns: list[str], old: str, new: str) -> DataFrame:
    """Replace exact text ``old`` by ``new``; every other value, null included, stays."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c))
                           for c in columns})


def union_waves(frames: list[DataFrame]) -> DataFrame:
    """Append by column name; columns absent from a frame are null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def encode_levels(df: DataFrame, variables: list[str]) -> DataFrame:
    """``(variable, level, code)``: non-null levels in code-point order, coded from 1.

    Distinct values are found per variable with map-side combining first,
    so only the distinct levels reach the ranking window.
    """
    long = df.select(*[F.col(v).cast("string").alias(v) for v in variables]).unpivot(
        [], variables, "variable", "level")
    levels = long.where(F.col("level").isNotNull()).distinct()
    w = F.dense_rank().over(Window.partitionBy("variable").orderBy("level"))
    return levels.withColumn("code", w.cast("int"))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose named columns are all non-null."""
    return df.dropna(how="any", subset=columns)


def exclude_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Remove rows whose code is null or exactly the placeholder."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(sentinel)))


def membership_flag(column: str, values: list[str]):
    """1 when the value is in the set, 0 otherwise (null included)."""
    return F.when(F.col(column).isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def unpivot_long(df: DataFrame, ids: list[str], columns: list[str],
                 name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, one row per id and column, keeping nulls."""
    return df.unpivot(ids, columns, name, value)

"""Reading the yearly survey sheets and casting their columns by role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lacuna.functions.text import null_nan, number_to_text, parse_decimal
from lacuna.roles import SHEET_WAVES, WAVE, Roles


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def check_sheet(df: DataFrame, roles: Roles, sheet: str) -> None:
    """Fail when the sheet lacks a column that the role table says it has."""
    missing = [c for c in roles.present_in(sheet) if c not in df.columns]
    if missing:
        raise ValueError(f"{sheet} lacks columns listed for it: {missing}")


def cast_by_role(df: DataFrame, roles: Roles) -> DataFrame:
    """Numeric roles become doubles (text is parsed leniently); other columns become text."""
    numeric = set(roles.numeric)
    types = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        kind = types[name]
        if name in numeric:
            if kind == "string":
                e = parse_decimal(name)
            else:
                e = null_nan(F.col(name).cast("double"))
        elif kind in ("string", "timestamp", "timestamp_ntz"):
            e = F.col(name)
        elif kind in ("double", "float"):
            e = number_to_text(name)
        else:
            e = F.col(name).cast(StringType())
        exprs.append(e.alias(name))
    return df.select(*exprs)


def recode(df: DataFrame, columns: list[str], old: str = "2", new: str = "0") -> DataFrame:
    """Replace the exact text ``old`` by ``new`` in the columns; nulls and other values stay."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c))
                           for c in present})


def read_sheet(spark: SparkSession, folder: str, sheet: str, roles: Roles,
               columns: list[str] | None = None) -> DataFrame:
    """One sheet, checked against the role table, cast by role and tagged with its wave.

    ``columns`` limits the scan to the named columns (others are never read).
    """
    raw = read_table(spark, folder, sheet)
    check_sheet(raw, roles, sheet)
    if columns is not None:
        raw = raw.select(*[c for c in columns if c in raw.columns])
    return cast_by_role(raw, roles).withColumn(WAVE, F.lit(SHEET_WAVES[sheet]))


def merged_sheets(spark: SparkSession, folder: str, roles: Roles,
                  columns: list[str] | None = None, recode_yes_no: bool = True) -> DataFrame:
    """Both sheets cast by role and appended by column name, in merged column order."""
    parts = [read_sheet(spark, folder, s, roles, columns) for s in SHEET_WAVES]
    merged = parts[0].unionByName(parts[1], allowMissingColumns=True)
    if recode_yes_no:
        merged = recode(merged, roles.yes_no)
    order = [c for c in roles.merged_columns() if c in merged.columns]
    rest = [c for c in merged.columns if c not in order]
    return merged.select(*order, *rest)


def current_lines(spark: SparkSession, folder: str, roles: Roles,
                  columns: list[str] | None = None, with_count: bool = False) -> DataFrame:
    """One line per (facility_id, wave): the latest submission, yes/no answers recoded.

    Lines that tie on ``submitted_at`` are identical copies, so taking the
    greatest ``(submitted_at, ...)`` struct picks the latest line. The
    aggregate is combined map-side before the shuffle, so a facility that
    files very often costs one partial row per input partition.
    ``columns`` names the columns to carry (besides the key); all merged
    columns by default.
    """
    keep = roles.merged_columns() if columns is None else list(columns)
    key = ["facility_id", WAVE]
    carried = [c for c in keep if c not in key and c != "submitted_at"]
    scan = sorted(set(carried) | {"facility_id", "submitted_at"})
    merged = merged_sheets(spark, folder, roles, scan)
    carried = [c for c in carried if c in merged.columns]
    aggs = [F.max(F.struct("submitted_at", *carried)).alias("_latest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_filed"))
    out = merged.groupBy(*key).agg(*aggs)
    cols = [F.col("facility_id"), F.col(WAVE)]
    if columns is None or "submitted_at" in keep:
        cols.append(F.col("_latest.submitted_at").alias("submitted_at"))
    cols += [F.col(f"_latest.{c}").alias(c) for c in carried]
    if with_count:
        cols.append(F.col("n_filed"))
    result = out.select(*cols)
    order = [c for c in roles.merged_columns() if c in result.columns]
    return result.select(*order, *[c for c in result.columns if c not in order])

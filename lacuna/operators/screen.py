"""Checks of filed survey lines: unreadable numbers, negative amounts, unknown codes and areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.text import null_nan, parse_decimal
from lacuna.roles import Roles

YES_NO_CODES = ["1", "2"]
FLAG_CODES = ["0", "1"]
#: Highest level of each multilevel answer; levels count from 1.
HIGHEST_LEVEL = {"trauma_level": 5, "social_needs": 3, "cluster": 7}


def known_codes(roles: Roles) -> dict[str, list[str]]:
    """The codes that each coded answer may have, as text."""
    return ({v: YES_NO_CODES for v in roles.yes_no} | {v: FLAG_CODES for v in roles.of("flag")}
            | {v: [str(i) for i in range(1, n + 1)] for v, n in HIGHEST_LEVEL.items()})


def _problem(found: Column, variable: str, kind: str, text: Column | None = None, number: Column | None = None) -> Column:
    return F.when(found, F.struct(
        F.lit(variable).alias("variable"), F.lit(kind).alias("problem"),
        (F.lit(None) if text is None else text).cast("string").alias("text"),
        (F.lit(None) if number is None else number).cast("double").alias("number")))


def screen_lines(lines: DataFrame, roles: Roles, areas: DataFrame) -> DataFrame:
    """Add ``problems``, an array of (variable, problem, text, number); it is empty for sound lines.

    Nulls are no problem, and text is compared exactly. ``areas`` lists the known
    ``area_code`` values; there are as many as there are metro areas, hence the broadcast.
    """
    types, checks = dict(lines.dtypes), []
    for v in roles.numeric:
        if types.get(v) == "string":
            number = parse_decimal(v)
            checks.append(_problem(F.col(v).isNotNull() & number.isNull(), v, "unreadable", text=F.col(v)))
        elif v in types:
            number = null_nan(F.col(v).cast("double"))
        else:
            continue
        checks.append(_problem(number < 0, v, "negative", number=number))
    for v, codes in known_codes(roles).items():
        if v in types:
            checks.append(_problem(~F.col(v).isin(codes), v, "unknown_code", text=F.col(v)))
    checks.append(_problem(F.col("area_code").isNotNull() & F.col("_known").isNull(), "area_code", "unknown_area",
                           text=F.col("area_code")))
    known = areas.select("area_code").distinct().withColumn("_known", F.lit(True))
    return (lines.join(F.broadcast(known), "area_code", "left")
            .select(*[F.col(c) for c in lines.columns], F.filter(F.array(*checks), lambda p: p.isNotNull()).alias("problems")))

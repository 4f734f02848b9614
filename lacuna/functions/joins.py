"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   extra=None) -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]) if keys else F.lit(True)
    if extra is not None:
        cond = cond & extra(left, renamed)
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])

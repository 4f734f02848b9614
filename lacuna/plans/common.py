"""Inputs shared by the jobs: roles and the current survey lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.roles import Roles, load_roles
from lacuna.session import fresh_dir
from lacuna.sources.sheets import current_lines


def survey(spark: SparkSession, folder: str, columns: list[str] | None = None,
           with_count: bool = False) -> tuple[Roles, DataFrame]:
    """The role lists and the current lines (latest line per facility and wave)."""
    roles = load_roles(spark, folder)
    return roles, current_lines(spark, folder, roles, columns, with_count)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once below the shared folder, for jobs that read them many times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_and(*names: list[str] | str) -> list[str]:
    """``facility_id``, ``wave`` followed by the given names, without repeats."""
    out = ["facility_id", "wave"]
    for n in names:
        for c in ([n] if isinstance(n, str) else n):
            if c not in out:
                out.append(c)
    return out

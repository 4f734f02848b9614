"""Metro-area jobs: roll-ups, boundary joins, projection, classes and legend tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import areas as ops
from lacuna.operators.prepare import membership_flag
from lacuna.plans.common import key_and, survey
from lacuna.roles import WAVE
from lacuna.session import fresh_dir
from lacuna.sources.sheets import read_table

ROLLUP_MEANS = ["total_expense", "avg_daily_census", "gross_fees", "ed_visits", "plant_assets",
                "video_visits", "md_fte", "rn_fte"]


def _flags() -> dict:
    return {
        "community_health": ops.yes_flag("community_health", "1", ("2", "0")),
        "trauma_flag": membership_flag("trauma_level", ["3", "4"]),
        "oncology": ops.yes_flag("oncology_service"),
        "health_research": ops.yes_flag("health_research"),
    }


def _shapes(spark, folder):
    return read_table(spark, folder, "area_shapes")


def area_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and mean total expense per exact area code (null is a group)."""
    _, cur = survey(spark, folder, key_and("area_code", "total_expense"))
    return ops.area_mean(cur, "area_code", "total_expense")


def rollup_of(lines: DataFrame, group: list[str] | None = None) -> DataFrame:
    keys = (group or []) + ["area_code"]
    flags = _flags()
    aggs = [F.avg(m).alias(f"{m}_mean") for m in ROLLUP_MEANS]
    aggs += [F.avg(e).alias(f"{name}_rate") for name, e in flags.items()]
    aggs += [F.coalesce(F.sum(flags[t]), F.lit(0)).cast("bigint").alias(f"{t}_total")
             for t in ("community_health", "trauma_flag", "oncology")]
    return lines.groupBy(*keys).agg(*aggs)


def area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: eight measure means, four service-flag rates and three flag totals."""
    cols = ROLLUP_MEANS + ["community_health", "trauma_level", "oncology_service", "health_research"]
    _, cur = survey(spark, folder, key_and("area_code", cols))
    return rollup_of(cur)


def attach_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every current line with its boundary's name and kind, when one matches."""
    _, cur = survey(spark, folder, key_and("area_code"))
    out = ops.attach_boundaries(cur.select("facility_id", WAVE, "area_code"), _shapes(spark, folder), "area_code")
    return out.select("facility_id", WAVE, "area_code", "shape_name", "area_kind", "has_shape")


def _area_summary(spark, folder):
    _, cur = survey(spark, folder, key_and("area_code", "total_expense", "rn_fte"))
    return cur.groupBy("area_code").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.avg("total_expense").alias("mean_expense"),
                                        F.avg("rn_fte").alias("mean_rn_fte"))


def area_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """All boundary areas with their line count and mean expense."""
    out = ops.area_overlay(_shapes(spark, folder), _area_summary(spark, folder))
    return out.select("area_code", "area_name", "n_lines", "mean_expense")


def classed_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary areas with mean expense and nurse staffing and their quartile classes."""
    over = ops.area_overlay(_shapes(spark, folder), _area_summary(spark, folder))
    c = ops.with_classes(over, {"expense_class": "mean_expense", "rn_class": "mean_rn_fte"})
    return c.withColumn("combo", ops.combo("expense_class", "rn_class"))


def project_albers(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries with every vertex in Albers equal-area metres (srid 5070)."""
    return ops.projected(_shapes(spark, folder))


def polygon_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Projected area and area-weighted centroid of each boundary."""
    return ops.centroids(_shapes(spark, folder))


def quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile class of each area's mean expense."""
    return classed_areas(spark, folder).select("area_code", "mean_expense", "expense_class")


def bivariate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Expense and nurse-staffing classes joined as 'i-j'."""
    return classed_areas(spark, folder).select("area_code", "expense_class", "rn_class", "combo")


def class_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Fill colour of each area's bivariate class, default grey without a class."""
    c = classed_areas(spark, folder)
    return c.select("area_code", "combo", ops.palette_color(F.col("combo")).alias("fill_color"))


def class_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 legend cells with colour and number of areas."""
    return ops.class_grid(classed_areas(spark, folder))


def class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Legend labels with the value range of each class, for expense and nurse staffing."""
    over = ops.area_overlay(_shapes(spark, folder), _area_summary(spark, folder))
    e = ops.class_labels(ops.quartile_breaks(over, "mean_expense", "e"), "e", ops.thousands_label)
    r = ops.class_labels(ops.quartile_breaks(over, "mean_rn_fte", "r"), "r", ops.comma_label)
    return (e.select(F.lit("expense").alias("variable"), F.col("class").cast("int"), "label")
            .unionByName(r.select(F.lit("rn_fte").alias("variable"), F.col("class").cast("int"), "label")))


def centroid_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Projected centroids labelled with the area's oncology-service rate when above zero."""
    _, cur = survey(spark, folder, key_and("area_code", "oncology_service"))
    rate = cur.groupBy("area_code").agg(F.avg(ops.yes_flag("oncology_service")).alias("oncology_rate"))
    shapes = _shapes(spark, folder).where(F.col("geometry").isNotNull())
    cent = ops.centroids(shapes).join(rate, "area_code", "left")
    r = F.bround("oncology_rate", 1)
    return cent.select("area_code", "cx", "cy", F.when(r > 0, r).alias("label"))


def viewport_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose projected bounding box meets the main, atlantic or hawaii window."""
    return ops.viewport_filter(_shapes(spark, folder))


def area_map_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the classed area table, mapped centroids, class labels and viewports; return the classes."""
    out = out or fresh_dir(spark, "area_map")
    classed = classed_areas(spark, folder).select(
        "area_code", "area_name", "mean_expense", "mean_rn_fte", "expense_class", "rn_class", "combo")
    classed.write.parquet(f"{out}/classed_areas")
    back = spark.read.parquet(f"{out}/classed_areas")
    shapes = _shapes(spark, folder).where(F.col("area_code") != "00000")
    ops.centroids(shapes).join(back.select("area_code", "combo"), "area_code").write.parquet(f"{out}/centroids")
    class_labels(spark, folder).write.parquet(f"{out}/class_labels")
    ops.viewport_filter(_shapes(spark, folder)).write.parquet(f"{out}/viewports")
    return back


def stream_area_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-area rollup over the current lines that a stream maintains.

    A call takes in all lines that arrived since the last one with the same ``out``, then rebuilds the rollup once
    from the latest line per facility and wave. So a superseded line's values (and its old area) drop out.
    """
    from lacuna.streaming.latest import run_latest_submissions

    base = out or fresh_dir(spark, "area_rollup_stream")
    current = run_latest_submissions(spark, folder, f"{base}/table", f"{base}/checkpoint")
    path = f"{base}/rollup-{uuid.uuid4().hex[:12]}"
    rollup_of(current).write.parquet(path)
    return spark.read.parquet(path)

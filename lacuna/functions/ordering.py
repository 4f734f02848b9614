"""Consecutive row numbers over a total order without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.session import fresh_dir

#: monotonically_increasing_id holds the partition above this bit and the row within it below.
PARTITION_SHIFT = 33


def row_index(df: DataFrame, order: list[str], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 1..n in ``order`` (ascending; the order must be a key).

    Rows are dealt into contiguous key ranges, sorted and numbered within each, and
    written once, so that the count of each range and the numbering see the same
    split. A range's rows are then shifted by the sizes of the ranges before it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "ranged")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    ranged = (spark.read.parquet(path)
              .withColumn("_part", F.shiftright("_place", PARTITION_SHIFT))
              .withColumn("_place", F.col("_place").bitwiseAND((1 << PARTITION_SHIFT) - 1)))
    # One row per range: bounded by the number of shuffle partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_place") + 1)
            .drop("_part", "_place", "_offset"))

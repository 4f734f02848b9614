"""Current-lines table kept up to date from a stream of survey sheet lines.

Both sheets are read as file streams, typed exactly as the batch merge does.
Each micro-batch adds a run: its own latest line per (facility_id, wave). Readers
take the latest line over all runs, and every eighth batch merges the last
eight runs into one, every 64th the last eight of those, and so on. A batch thus
costs what it brings, and a line is rewritten a few times only, however large the table.
Taking the latest line is idempotent and order-free, so late lines never win over
later submissions, and replayed batches change nothing.
Progress is kept in the stream checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.roles import SHEET_WAVES, WAVE, Roles, load_roles
from lacuna.sources.sheets import cast_by_role, check_sheet, recode

KEY = ["facility_id", WAVE]
#: Runs merged into one.
FAN = 8


def sheet_stream(spark: SparkSession, folder: str, sheet: str, roles: Roles,
                 files_per_batch: int = 1) -> DataFrame:
    """One sheet's parquet files, one or many, as a stream, typed by role and tagged with its wave."""
    schema = spark.read.parquet(f"{folder}/{sheet}.parquet").schema
    # As a pattern, the path may be one file or a folder of part files; a plain path has to be a folder.
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
           .parquet(f"{folder}/{sheet}.parque[t]"))
    check_sheet(raw, roles, sheet)
    return cast_by_role(raw, roles).withColumn(WAVE, F.lit(SHEET_WAVES[sheet]))


def latest_per_key(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The line with the greatest ``submitted_at`` per key (ties are identical copies)."""
    carried = [c for c in columns if c not in KEY and c != "submitted_at"]
    best = lines.groupBy(*KEY).agg(F.max(F.struct("submitted_at", *carried)).alias("_l"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"_l.{c}").alias(c) for c in columns])


def _runs(spark: SparkSession, table: str, first: int = 0, last: float = float("inf")) -> list[str]:
    """The fewest finished runs that hold every batch from ``first`` to ``last``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batches-*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    spans: dict[int, tuple[int, str]] = {}
    for path in sorted(f.getPath().getParent().toString() for f in done):
        low, high = map(int, path.rsplit("/", 1)[1].split("-")[1:3])
        if first <= low and high <= last and high >= spans.get(low, (low, ""))[0]:
            spans[low] = high, path
    chosen, covered = [], first - 1
    for low in sorted(spans):
        if low > covered:
            covered, path = spans[low]
            chosen.append(path)
    return chosen


def read_current(spark: SparkSession, table: str, schema) -> DataFrame | None:
    """The latest line per key over all finished batches, or None before the first."""
    runs = _runs(spark, table)
    return latest_per_key(spark.read.schema(schema).parquet(*runs), schema.names) if runs else None


def upsert_latest(spark: SparkSession, table: str, columns: list[str]):
    """A ``foreachBatch`` function that adds a batch to the current-lines table and merges runs when they are due.

    A run is written to a folder of its own and never changed. Merged runs stay until the table's owner deletes them.
    """

    def write(lines: DataFrame, first: int, last: int) -> None:
        latest_per_key(lines, columns).write.parquet(f"{table}/batches-{first}-{last}-{uuid.uuid4().hex[:12]}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id, batch_id)
        span = FAN
        while (batch_id + 1) % span == 0:
            first = batch_id + 1 - span
            write(spark.read.schema(batch.select(*columns).schema).parquet(*_runs(spark, table, first, batch_id)), first, batch_id)
            span *= FAN

    return merge


def run_latest_submissions(spark: SparkSession, folder: str, table: str, checkpoint: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Stream both sheets into the current-lines table until all present files are processed."""
    roles = load_roles(spark, folder)
    parts = [sheet_stream(spark, folder, s, roles, files_per_batch) for s in SHEET_WAVES]
    lines = recode(parts[0].unionByName(parts[1], allowMissingColumns=True), roles.yes_no)
    columns = [c for c in roles.merged_columns() if c in lines.columns]
    query = (lines.writeStream.foreachBatch(upsert_latest(spark, table, columns))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    current = read_current(spark, table, lines.select(*columns).schema)
    if current is None:
        return spark.createDataFrame([], lines.select(*columns).schema)
    return current.select(*columns)

"""The streamed current-lines table equals the batch one; late and replayed batches change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from lacuna.plans import prepare
from lacuna.session import fresh_dir
from lacuna.streaming import latest
from lacuna.streaming.latest import read_current, upsert_latest


def test_stream_matches_batch(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = prepare.stream_latest_submissions(spark, path)
    want = prepare.current_lines_table(spark, path)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_ignores_late_lines_and_replays(spark):
    table = fresh_dir(spark, "upsert")
    columns = ["facility_id", "submitted_at", "wave", "beds"]
    schema = "facility_id string, submitted_at timestamp, wave string, beds double"
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    merge = upsert_latest(spark, table, columns)
    merge(spark.createDataFrame([("a", t[2], "2023", 3.0), ("b", t[0], "2023", None)], schema), 0)
    # The older line for 'a' arrives later and must not replace the newer one.
    merge(spark.createDataFrame([("a", t[0], "2023", 1.0), ("b", t[1], "2023", 2.0)], schema), 1)
    # Replaying batch 1 after a restart adds nothing new.
    merge(spark.createDataFrame([("a", t[0], "2023", 1.0), ("b", t[1], "2023", 2.0)], schema), 1)
    rows = sorted(read_current(spark, table, spark.createDataFrame([], schema).schema).collect())
    assert [(r.facility_id, r.beds) for r in rows] == [("a", 3.0), ("b", 2.0)]


def test_streamed_area_rollup_matches_batch(spark, data_dir):
    from lacuna.plans import areas
    from compare import compare_frames

    path = os.path.join(data_dir, "sf0.001")
    got = areas.stream_area_rollup(spark, path).toPandas()
    want = areas.area_rollup(spark, path).toPandas()
    assert not compare_frames(got, want)


def test_runs_are_merged_in_growing_spans(spark, monkeypatch):
    monkeypatch.setattr(latest, "FAN", 2)
    table, schema = fresh_dir(spark, "runs"), "facility_id string, submitted_at timestamp, wave string, beds double"
    merge = upsert_latest(spark, table, ["facility_id", "submitted_at", "wave", "beds"])
    for i in range(7):
        rows = [("all", dt.datetime(2024, 1, 9 - i), "2023", float(i)), (f"own {i}", dt.datetime(2024, 1, 1), "2023", float(i))]
        merge(spark.createDataFrame(rows, schema), i)
    names = [r.rsplit("/", 1)[1].rsplit("-", 1)[0] for r in latest._runs(spark, table)]
    assert names == ["batches-0-3", "batches-4-5", "batches-6-6"]
    rows = read_current(spark, table, spark.createDataFrame([], schema).schema).collect()
    assert {r.facility_id: r.beds for r in rows} == {"all": 0.0} | {f"own {i}": float(i) for i in range(7)}


def test_a_stopped_stream_resumes(spark, data_dir, tmp_path, monkeypatch):
    folder, sheets = str(tmp_path / "sheets"), f"{data_dir}/sf0.001"
    for name in ("survey_fy22", "survey_fy23", "variable_roles"):
        spark.read.parquet(f"{sheets}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    real = latest.upsert_latest

    def failing(*args):
        merge = real(*args)

        def once(batch, batch_id):
            merge(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after its lines were written, before the stream noted it")

        return once

    monkeypatch.setattr(latest, "upsert_latest", failing)
    with pytest.raises(StreamingQueryException):
        prepare.stream_latest_submissions(spark, folder, str(tmp_path / "out"))
    monkeypatch.setattr(latest, "upsert_latest", real)
    prepare.stream_latest_submissions(spark, folder, str(tmp_path / "out"))
    # Lines that arrive later are taken in by the next run.
    spark.read.parquet(f"{sheets}/survey_fy22.parquet").limit(5).selectExpr(
        "* except (facility_id)", "concat('new', facility_id) facility_id").write.mode("append").parquet(f"{folder}/survey_fy22.parquet")
    got = prepare.stream_latest_submissions(spark, folder, str(tmp_path / "out"))
    want = prepare.current_lines_table(spark, folder)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

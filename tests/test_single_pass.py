"""Jobs that read the current lines several times reduce the survey sheets to them only once."""

from __future__ import annotations

import pytest

from lacuna.functions import ordering
from lacuna.plans import impute


@pytest.mark.parametrize("job", [impute.lasso_impute, impute.reattach_columns])
def test_results_come_from_the_written_lines(spark, data_dir, job):
    files = job(spark, f"{data_dir}/sf0.001").inputFiles()
    assert any("current-lines" in f for f in files) and not any("survey_fy" in f for f in files)


def test_all_fits_share_the_lines_and_leave_the_session_as_it_was(spark, data_dir, monkeypatch):
    calls, survey, limit = [], impute.survey, spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    monkeypatch.setattr(impute, "survey", lambda *a, **k: calls.append(a) or survey(*a, **k))
    assert impute.pool_completed_fits(spark, f"{data_dir}/sf0.001", m=2).count() > 1
    assert len(calls) == 1 and spark.conf.get("spark.sql.codegen.hugeMethodLimit") == limit


def test_donors_are_sorted_once_for_all_imputations(spark, data_dir, monkeypatch):
    calls, number = [], ordering.row_index
    monkeypatch.setattr(ordering, "row_index", lambda *a, **k: calls.append(a) or number(*a, **k))
    got = impute.pmm_impute(spark, f"{data_dir}/sf0.001", m=4).toPandas()
    assert len(calls) == 3 and set(got.imp) == {1, 2, 3, 4} and got.groupby("imp").size().nunique() == 1

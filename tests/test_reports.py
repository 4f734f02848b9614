"""Reports: what they write must add up to what was filed."""

from __future__ import annotations

from lacuna.plans import missing, reports


def test_every_filed_line_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/odd", str(tmp_path / "screened")
    found = reports.screen_survey_lines(spark, folder, out)
    for sheet, wave in (("survey_fy22", "2022"), ("survey_fy23", "2023")):
        filed, kept = spark.read.parquet(f"{folder}/{sheet}.parquet"), spark.read.parquet(f"{out}/{sheet}")
        assert kept.count() == filed.count()
        assert kept.where("(verdict = 'accepted') != (size(problems) = 0)").isEmpty()
        bad = kept.where("verdict = 'quarantined'").select("facility_id", "submitted_at").distinct()
        named = found.where(found.wave == wave).select("facility_id", "submitted_at").distinct()
        assert bad.exceptAll(named).isEmpty() and named.exceptAll(bad).isEmpty()


def test_profile_report_writes_the_tables_it_lists(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/odd", str(tmp_path / "report")
    listed = {r.table: r.n_rows for r in reports.survey_profile_report(spark, folder, out).collect()}
    assert len(listed) == 14
    for name, n in listed.items():
        assert spark.read.parquet(f"{out}/{name}").count() == n
    want = missing.missing_rates(spark, folder)
    assert spark.read.parquet(f"{out}/missing_rates").exceptAll(want).isEmpty()

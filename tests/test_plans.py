"""Physical plans: no Python UDFs, no cartesian products, filters reach the scans,
and results do not depend on how the input is partitioned."""

import inspect

import pytest
from helpers import rows_of

from wardflow import jobs
from wardflow.plans import medication, readmissions
from wardflow.sources.feeds import Feeds

LAZY = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == "wardflow.jobs" and not n.startswith("_")
        and n not in {"bronze_ingest", "warehouse_refresh", "csv_export", "deduplicate_feeds",
                      "admissions_upsert_stream", "ward_census_stream", "patient_current_stream",
                      "dose_stream_ward_adherence", "vitals_stream_alerts",
                      "patient_identity_clusters", "readmission_risk_scores"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_time_window_reaches_the_dose_scan(spark, sf0001):
    plan = jobs.dose_status_by_ward(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(scheduled_datetime), GreaterThanOrEqual(scheduled_datetime" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    f = Feeds(spark, sf001)
    spread_doses = f.doses.repartition(37)
    spread_adm = f.admissions.repartition(5, "patient_id")
    a = medication.adherence_by_ward(f.doses, f.admissions, f.wards).collect()
    b = medication.adherence_by_ward(spread_doses, spread_adm, f.wards).collect()
    assert rows_of(a) == rows_of(b)
    c = readmissions.readmission_episodes(f.admissions).collect()
    d = readmissions.readmission_episodes(spread_adm).collect()
    assert rows_of(c) == rows_of(d)


TIME_SENSITIVE = ["dose_status_by_ward", "late_arrivals", "stay_medications",
                  "admission_time_pattern", "nurse_workload", "clean_doses", "gold_doses",
                  "dose_timing_by_hour", "top_procedures"]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = {n: rows_of(getattr(jobs, n)(spark, sf001).collect()) for n in TIME_SENSITIVE}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = {n: rows_of(getattr(jobs, n)(spark, sf001).collect()) for n in TIME_SENSITIVE}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [n for n in TIME_SENSITIVE if before[n] != after[n]] == []


@pytest.mark.parametrize("name", ["executive_kpis", "quality_recommendations", "monthly_outcomes"])
def test_combined_reports_read_the_stays_once(spark, sf0001, name):
    assert _plan(getattr(jobs, name)(spark, sf0001)).count("/admissions.parquet") == 1

"""Runnable jobs: each reads the raw feeds of a data folder and returns a result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults used by the hospital's reports (report date 2025-12-31).  Results
are lazy DataFrames; the caller decides whether to show, collect or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, DEFAULT_RUN_TS, ts_lit
from wardflow.plans import (
    alerts, care, clinical, contacts, exchange, finance, flow, gold, loading, matching, medication, monitoring, pathways, patients, prepare,
    quality,
    readmissions, records, research, risk, safety, silver, warehouse, wards,
)
from wardflow.sources.feeds import Feeds, feed_path
from wardflow.sources.schemas import GROWING
from wardflow.sources.store import TableStore, fresh_dir
from wardflow.streaming import alarms
from wardflow.streaming import queries as streams


def _f(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


# --- census and ward operations -------------------------------------------

def overview_counts(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.overview_counts(f.patients, f.admissions, f.staff, f.wards)


def current_occupancy(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.current_occupancy(f.admissions, f.wards, as_of)


def hospital_status(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.hospital_status(f.admissions, f.wards, as_of)


def bed_status(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.bed_status(f.wards, f.admissions, as_of)


def ward_type_occupancy(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.ward_type_occupancy(f.wards, f.admissions, as_of)


def ward_scorecard(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.ward_scorecard(f.wards, f.admissions, as_of)


def discharge_forecast(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.discharge_forecast(f.admissions, f.patients, f.wards, f.diagnoses, as_of)


def nurse_workload(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.nurse_workload(f.staff, f.activities, f.doses, f.vitals, f.wards, as_of)


def staff_patient_ratio(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.staff_patient_ratio(f.staff, f.admissions, f.wards, as_of)


def daily_ward_census(spark, data_dir, start="2021-01-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.daily_ward_census(f.admissions, f.wards, start, as_of)


def bed_turnaround(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.bed_turnaround(f.admissions, f.wards)


def census_forecast(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.census_forecast(f.admissions, f.wards, as_of)


def monthly_outcomes(spark, data_dir, start="2021-01-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return wards.monthly_outcomes(f.admissions, f.wards, start, as_of)


# --- patient flow -----------------------------------------------------------

def latest_day_admissions(spark, data_dir) -> DataFrame:
    return flow.latest_day_admissions(_f(spark, data_dir).admissions)


def admission_trend(spark, data_dir, last_n: int = 12) -> DataFrame:
    return flow.admission_trend(_f(spark, data_dir).admissions, last_n)


def top_diagnoses(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return flow.top_diagnoses(f.admissions, f.diagnoses)


def admission_sources(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.admission_sources(_f(spark, data_dir).admissions, as_of)


def patient_flow(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.patient_flow(_f(spark, data_dir).admissions, as_of)


def disposition_outcomes(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.disposition_outcomes(_f(spark, data_dir).admissions, as_of)


def disposition_breakdown(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.disposition_breakdown(_f(spark, data_dir).admissions, as_of)


def admission_time_pattern(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.admission_time_pattern(_f(spark, data_dir).admissions, as_of)


def average_los(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.average_los(_f(spark, data_dir).admissions, as_of)


def monthly_los(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flow.monthly_los(_f(spark, data_dir).admissions, as_of)


def los_by_ward(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return flow.los_by_ward(f.admissions, f.wards)


def los_quantiles_by_ward(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return flow.los_quantiles_by_ward(f.admissions, f.wards)


def distinct_patients_by_month(spark, data_dir) -> DataFrame:
    return flow.distinct_patients_by_month(_f(spark, data_dir).admissions)


# --- readmissions and cohorts ---------------------------------------------

def readmission_rate(spark, data_dir) -> DataFrame:
    return readmissions.readmission_rate(_f(spark, data_dir).admissions)


def readmission_pairs(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return readmissions.readmission_pairs(f.admissions, f.patients, f.diagnoses, as_of)


def readmission_by_diagnosis(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return readmissions.readmission_by_diagnosis(f.admissions, f.diagnoses)


def high_risk_diagnoses(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return readmissions.high_risk_diagnoses(_f(spark, data_dir).admissions, as_of)


def readmission_trend(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return readmissions.readmission_trend(_f(spark, data_dir).admissions, as_of)


def frequent_patients(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return readmissions.frequent_patients(f.patients, f.admissions, f.diagnoses, as_of)


def outcomes_by_age(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return readmissions.outcomes_by_age(f.patients, f.admissions, as_of)


def diagnosis_pathways(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return readmissions.diagnosis_pathways(f.admissions, f.diagnoses, as_of)


def readmission_episodes(spark, data_dir) -> DataFrame:
    return readmissions.readmission_episodes(_f(spark, data_dir).admissions)


# --- medication and finance -------------------------------------------------

def adherence_by_ward(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return medication.adherence_by_ward(f.doses, f.admissions, f.wards)


def dose_status_by_ward(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return medication.dose_status_by_ward(f.doses, f.admissions, f.wards, as_of)


def dose_errors(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return medication.dose_errors(f.doses, f.admissions, f.wards)


def top_medications(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return medication.top_medications(f.doses, f.medications)


def dose_timing_by_hour(spark, data_dir) -> DataFrame:
    return medication.dose_timing_by_hour(_f(spark, data_dir).doses)


def drug_class_cost(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return medication.drug_class_cost(f.doses, f.medications, as_of)


def adherence_summary(spark, data_dir) -> DataFrame:
    return medication.adherence_summary(adherence_by_ward(spark, data_dir))


def dose_error_mix(spark, data_dir) -> DataFrame:
    return medication.dose_error_mix(dose_errors(spark, data_dir))


def medication_cost_drivers(spark, data_dir) -> DataFrame:
    return medication.medication_cost_drivers(top_medications(spark, data_dir))


def drug_class_volume(spark, data_dir) -> DataFrame:
    return medication.drug_class_volume(top_medications(spark, data_dir))


def peak_dose_hour(spark, data_dir) -> DataFrame:
    return medication.peak_dose_hour(dose_timing_by_hour(spark, data_dir))


def medication_alerts(spark, data_dir) -> DataFrame:
    return medication.medication_alerts(adherence_by_ward(spark, data_dir),
                                        dose_errors(spark, data_dir))


def department_revenue(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return finance.department_revenue(f.admissions, f.wards)


def department_yield(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return finance.department_yield(f.admissions, f.wards, as_of)


def top_procedures(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return finance.top_procedures(f.procedures, f.procedure_catalog, as_of)


# --- clinical -----------------------------------------------------------------

def abnormal_vitals(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return clinical.abnormal_vitals(f.vitals, f.admissions, f.patients, f.wards, as_of)


def mobility_progress(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return clinical.mobility_progress(f.activities, f.patients, f.admissions, as_of)


def vitals_range_report(spark, data_dir) -> DataFrame:
    return clinical.vitals_range_report(_f(spark, data_dir).vitals)


# --- patient record ---------------------------------------------------------

def search_patients(spark, data_dir, term: str = "", as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return records.search_patients(f.patients, f.admissions, f.wards, f.diagnoses, f.staff,
                                   term, as_of)


def patient_details(spark, data_dir, as_of=DEFAULT_AS_OF, keys=None) -> DataFrame:
    f = _f(spark, data_dir)
    return records.patient_details(f.patients, f.admissions, f.wards, f.diagnoses, f.staff,
                                   as_of, keys)


def stay_medications(spark, data_dir, as_of=DEFAULT_AS_OF, keys=None) -> DataFrame:
    f = _f(spark, data_dir)
    return records.stay_medications(f.doses, f.medications, f.staff, as_of, keys)


def stay_vitals(spark, data_dir, as_of=DEFAULT_AS_OF, keys=None) -> DataFrame:
    return records.stay_vitals(_f(spark, data_dir).vitals, as_of, keys)


def stay_activities(spark, data_dir, keys=None) -> DataFrame:
    f = _f(spark, data_dir)
    return records.stay_activities(f.activities, f.staff, keys)


def stay_procedures(spark, data_dir, keys=None) -> DataFrame:
    f = _f(spark, data_dir)
    return records.stay_procedures(f.procedures, f.procedure_catalog, f.staff, keys)


def patient_history(spark, data_dir, as_of=DEFAULT_AS_OF, keys=None) -> DataFrame:
    f = _f(spark, data_dir)
    return records.patient_history(f.admissions, f.wards, f.diagnoses, as_of, keys)


# --- roll-ups and alerts ------------------------------------------------------

def executive_kpis(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _f(spark, data_dir)
    return alerts.executive_kpis(f.admissions, f.wards, as_of)


def executive_alerts(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return alerts.executive_alerts(current_occupancy(spark, data_dir, as_of),
                                   readmission_rate(spark, data_dir))


def bed_totals(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return alerts.bed_totals(bed_status(spark, data_dir, as_of))


def occupancy_bands(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return alerts.occupancy_bands(bed_status(spark, data_dir, as_of))


def discharge_counts(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return alerts.discharge_counts(discharge_forecast(spark, data_dir, as_of))


def readmission_vs_average(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return alerts.readmission_vs_average(readmission_trend(spark, data_dir, as_of))


def quality_recommendations(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return alerts.quality_recommendations(f.admissions, f.wards)


# --- reference tables and profiles -----------------------------------------

def bed_inventory(spark, data_dir) -> DataFrame:
    return prepare.bed_inventory(_f(spark, data_dir).wards)


def stay_schedule(spark, data_dir) -> DataFrame:
    return prepare.stay_schedule(_f(spark, data_dir).admissions)


def dataset_summary(spark, data_dir) -> DataFrame:
    f = _f(spark, data_dir)
    return prepare.dataset_summary(f.patients, f.staff, f.admissions, f.doses, f.vitals,
                                   f.activities, f.procedures)


# --- silver, gold and checks: each job stores its table and returns the stored rows ---

def _stored(spark, name: str, df: DataFrame, out_root: str | None) -> DataFrame:
    return TableStore(spark, out_root or fresh_dir(spark, name)).stored(name, df)


def _silver(spark, data_dir, name: str, run_ts) -> DataFrame:
    return getattr(silver, f"clean_{name}")(_f(spark, data_dir).table(name), run_ts)


def _gold(spark, data_dir, name: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return getattr(gold, f"gold_{name}")(_silver(spark, data_dir, name, run_ts), run_ts)


def clean_admissions(spark, data_dir, run_ts=DEFAULT_RUN_TS, keep_open_stays: bool = False,
                     out_root: str | None = None) -> DataFrame:
    return _stored(spark, "clean_admissions", silver.clean_admissions(
        _f(spark, data_dir).admissions, run_ts, keep_open_stays), out_root)


def clean_doses(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "clean_doses", _silver(spark, data_dir, "doses", run_ts), out_root)


def clean_vitals(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "clean_vitals", _silver(spark, data_dir, "vitals", run_ts), out_root)


def clean_activities(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "clean_activities", _silver(spark, data_dir, "activities", run_ts), out_root)


def quarantine_rejects(spark, data_dir, out_root: str | None = None) -> DataFrame:
    f = _f(spark, data_dir)
    return _stored(spark, "quarantine_rejects", silver.quarantine_rejects(
        f.admissions, f.doses, f.vitals, f.activities), out_root)


def gold_admissions(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "gold_admissions", _gold(spark, data_dir, "admissions", run_ts), out_root)


def gold_doses(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "gold_doses", _gold(spark, data_dir, "doses", run_ts), out_root)


def gold_vitals(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "gold_vitals", _gold(spark, data_dir, "vitals", run_ts), out_root)


def gold_activities(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "gold_activities", _gold(spark, data_dir, "activities", run_ts), out_root)


def daily_ward_metrics(spark, data_dir, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                       out_root: str | None = None) -> DataFrame:
    return _stored(spark, "daily_ward_metrics", gold.daily_ward_metrics(
        _gold(spark, data_dir, "admissions", run_ts), _gold(spark, data_dir, "doses", run_ts),
        _f(spark, data_dir).wards, as_of), out_root)


def monthly_kpis(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    return _stored(spark, "monthly_kpis", gold.monthly_kpis(
        _gold(spark, data_dir, "admissions", run_ts)), out_root)


def check_duplicate_ids(spark, data_dir) -> DataFrame:
    return quality.check_duplicate_ids(_gold(spark, data_dir, "admissions"))


def check_date_ranges(spark, data_dir) -> DataFrame:
    return quality.check_date_ranges(_gold(spark, data_dir, "admissions"))


def check_orphans(spark, data_dir) -> DataFrame:
    return quality.check_orphans(_gold(spark, data_dir, "admissions"), _f(spark, data_dir).patients)


def check_adherence(spark, data_dir) -> DataFrame:
    return quality.check_adherence(_gold(spark, data_dir, "doses"))


def check_constraints(spark, data_dir, out_root: str | None = None) -> DataFrame:
    f = _f(spark, data_dir)
    tables = {name: f.table(name) for name in (
        "wards", "diagnoses", "medications", "procedure_catalog", "staff", "patients",
        "admissions", "doses", "vitals", "activities", "procedures")}
    tables["bed_inventory"] = prepare.bed_inventory(f.wards)
    return _stored(spark, "check_constraints", quality.check_constraints(tables), out_root)


# --- loading, refresh, export ---------------------------------------------

def bronze_ingest(spark, data_dir, run_ts=DEFAULT_RUN_TS, out_root: str | None = None,
                  resume: str | None = None):
    """Bronze load of all twelve feeds into a new folder under the work root."""
    out = out_root or fresh_dir(spark, "bronze")
    return warehouse.bronze_ingest(spark, data_dir, out, run_ts, resume=resume)


def warehouse_refresh(spark, data_dir, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                      out_root: str | None = None, resume: str | None = None):
    f = _f(spark, data_dir)
    raw = {n: f.table(n) for n in ("admissions", "doses", "vitals", "activities", "patients",
                                   "wards")}
    out = out_root or fresh_dir(spark, "warehouse")
    return warehouse.warehouse_refresh(spark, raw, out, as_of, run_ts, resume)


EXPORTED = ("wards", "diagnoses", "medications", "procedure_catalog", "staff", "patients",
            "admissions", "doses", "vitals", "activities", "procedures")


def csv_export(spark, data_dir, out_root: str | None = None, resume: str | None = None):
    f = _f(spark, data_dir)
    out = out_root or fresh_dir(spark, "csv")
    return warehouse.csv_export(spark, {n: f.table(n) for n in EXPORTED}, out, resume)


def incremental_stay_load(spark, data_dir, cut="2025-07-01", out_root: str | None = None):
    """Loads the stay records written before ``cut``, then the others, and reports what these changed."""
    out = out_root or fresh_dir(spark, "stays")
    records = _f(spark, data_dir).admissions
    arrived = F.col("created_at") >= ts_lit(cut)
    loading.load_stays(spark, records.where(~arrived), out)
    return loading.load_stays(spark, records.where(arrived), out)


def deduplicate_admissions(spark, data_dir):
    return warehouse.deduplicate_admissions(_f(spark, data_dir).admissions)


def deduplicate_feeds(spark, data_dir, out_root: str | None = None, resume: str | None = None):
    f = _f(spark, data_dir)
    out = out_root or fresh_dir(spark, "dedup")
    return warehouse.deduplicate_feeds(spark, {n: f.table(n) for n in GROWING}, out, resume)


def late_arrivals(spark, data_dir):
    f = _f(spark, data_dir)
    return warehouse.late_arrivals({n: f.table(n) for n in warehouse.EVENT_TIME})


# --- care plans and laboratory --------------------------------------------------

def goal_achievement(spark, data_dir, as_of=DEFAULT_AS_OF):
    return care.goal_achievement(_f(spark, data_dir).care_plan_goals, as_of)


def stay_open_goals(spark, data_dir, keys=None):
    return care.stay_open_goals(_f(spark, data_dir).care_plan_goals, keys)


def stay_labs(spark, data_dir, keys=None):
    return care.stay_labs(_f(spark, data_dir).lab_results, keys)


def clean_labs(spark, data_dir, out_root: str | None = None):
    return _stored(spark, "clean_labs", care.clean_labs(_f(spark, data_dir).lab_results), out_root)


def stay_bills(spark, data_dir):
    f = _f(spark, data_dir)
    return finance.stay_bills(f.admissions, f.procedures, f.doses, f.medications)


def reporting_triangle(spark, data_dir, start="2021-01-01", as_of=DEFAULT_AS_OF):
    return finance.reporting_triangle(_f(spark, data_dir).admissions, start, as_of)


# --- patient safety -------------------------------------------------------------

def early_warning_scores(spark, data_dir):
    return safety.early_warning_scores(_f(spark, data_dir).vitals)


def duplicate_therapy(spark, data_dir):
    f = _f(spark, data_dir)
    return safety.duplicate_therapy(f.doses, f.medications)


def infection_exposure(spark, data_dir):
    f = _f(spark, data_dir)
    return contacts.infection_exposure(f.admissions, f.wards, f.diagnoses)


def drug_lab_signals(spark, data_dir):
    f = _f(spark, data_dir)
    return safety.drug_lab_signals(f.doses, f.medications, f.lab_results)


# --- monitoring -----------------------------------------------------------------

def discharge_curves(spark, data_dir, as_of=DEFAULT_AS_OF):
    f = _f(spark, data_dir)
    return monitoring.discharge_curves(f.admissions, f.diagnoses, as_of)


def patients_per_span(spark, data_dir, spans=None, out_root: str | None = None):
    """Different patients per span of days (default: of whole months), from stored daily summaries."""
    summaries = _stored(spark, "daily_patients", monitoring.daily_patients(_f(spark, data_dir).admissions), out_root)
    return monitoring.patients_per_span(spark, summaries, spans or monitoring.month_spans())


def ward_drift_alarms(spark, data_dir):
    f = _f(spark, data_dir)
    return monitoring.ward_drift_alarms(f.doses, f.admissions, f.wards)


def care_pathways(spark, data_dir):
    f = _f(spark, data_dir)
    return pathways.care_pathways(f.admissions, f.diagnoses)


def rehab_matched_returns(spark, data_dir, as_of=DEFAULT_AS_OF):
    f = _f(spark, data_dir)
    return matching.rehab_matched_returns(f.admissions, f.patients, as_of)


# --- patient master data ------------------------------------------------------

def patient_scd2(spark, data_dir, out_root: str | None = None):
    f = _f(spark, data_dir)
    return _stored(spark, "patient_scd2", patients.patient_scd2(f.patients, f.patient_changes), out_root)


def patient_identity_clusters(spark, data_dir):
    return patients.patient_identity_clusters(_f(spark, data_dir).patients)


def merge_patients(spark, data_dir, out_root: str | None = None):
    f = _f(spark, data_dir)
    feeds = {n: f.table(n) for n in ("patient_changes", "admissions", "doses", "vitals", "activities", "procedures",
                                     "care_plan_goals", "lab_results")}
    return warehouse.merge_patients(spark, f.patients, feeds, out_root or fresh_dir(spark, "merged-patients"))


def research_extract(spark, data_dir, secret: str = "open", out_root: str | None = None):
    """De-identified stays; set a secret of your own before an extract leaves the hospital."""
    f = _f(spark, data_dir)
    feeds = {n: f.table(n) for n in ("patients", "admissions", "wards", "diagnoses", "doses", "vitals", "lab_results")}
    return research.research_extract(spark, feeds, out_root or fresh_dir(spark, "research"), secret)


def fhir_export(spark, data_dir, out_root: str | None = None):
    f = _f(spark, data_dir)
    feeds = {n: f.table(n) for n in ("patients", "admissions", "doses", "procedures", "vitals", "lab_results")}
    return exchange.fhir_export(spark, feeds, out_root or fresh_dir(spark, "fhir"))


# --- streams --------------------------------------------------------------------

def admissions_upsert_stream(spark, data_dir, out_root: str | None = None):
    out = out_root or fresh_dir(spark, "stays-stream")
    return streams.admissions_upsert_stream(spark, feed_path(data_dir, "admissions"), out)


def ward_census_stream(spark, data_dir, out_root: str | None = None):
    out = out_root or fresh_dir(spark, "census-stream")
    return streams.ward_census_stream(spark, feed_path(data_dir, "admissions"),
                                      _f(spark, data_dir).wards, out)


def patient_current_stream(spark, data_dir, out_root: str | None = None):
    out = out_root or fresh_dir(spark, "patients-stream")
    return streams.patient_current_stream(spark, feed_path(data_dir, "patient_changes"),
                                          _f(spark, data_dir).patients, out)


def dose_stream_ward_adherence(spark, data_dir, out_root: str | None = None):
    f = _f(spark, data_dir)
    out = out_root or fresh_dir(spark, "doses-stream")
    return streams.dose_stream_ward_adherence(spark, feed_path(data_dir, "doses"),
                                              f.admissions, f.wards, out)


def vitals_stream_alerts(spark, data_dir, out_root: str | None = None):
    out = out_root or fresh_dir(spark, "vitals-stream")
    return streams.vitals_stream_alerts(spark, feed_path(data_dir, "vitals"), out)


def overdue_dose_stream(spark, data_dir, out_root: str | None = None):
    return alarms.overdue_dose_stream(spark, feed_path(data_dir, "doses"), out_root or fresh_dir(spark, "overdue-stream"))


# --- readmission risk model ---------------------------------------------------

def readmission_risk_scores(spark, data_dir, as_of=DEFAULT_AS_OF):
    f = _f(spark, data_dir)
    return risk.readmission_risk_scores(f.admissions, f.patients, f.wards, f.diagnoses, as_of)


def readmission_risk_evaluation(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly held-out return rate, mean predicted risk and AUC of the risk model."""
    return risk.risk_evaluation(readmission_risk_scores(spark, data_dir, as_of))

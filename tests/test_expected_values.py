"""Reports on hand-made rows with ties, nulls, re-sent rows and boundary dates (all invented for the tests)."""

from decimal import Decimal

import pytest
from helpers import d, make, ts

from wardflow.plans import medication, prepare, quality, readmissions, records, wards

OLD, NEW = ts("2025-01-01 00:00:00"), ts("2025-02-01 00:00:00")


def stays_of(spark, rows):
    """Stays from (id, patient, ward, admitted, discharged, more columns); each is also sent twice."""
    made = [{"admission_id": i, "patient_id": p, "ward_id": w, "admission_date": a and d(a), "discharge_date": z and d(z),
             "created_at": OLD, **more} for i, p, w, a, z, more in rows]
    return make(spark, "admissions", made * 2)


@pytest.fixture(scope="module")
def two_wards(spark):
    return make(spark, "wards", [{"ward_id": 1, "ward_name": "North", "bed_capacity": 2}, {"ward_id": 2, "ward_name": "South", "bed_capacity": 6}])


def test_occupancy_counts_patients_of_latest_versions(spark, two_wards):
    rows = stays_of(spark, [
        (1, 10, 1, "2025-12-31", None, {}), (2, 10, 2, "2025-12-31", "2025-12-31", {}),  # one patient, two active stays
        (3, 11, 1, "2025-12-01", "2025-12-30", {}), (4, None, 1, "2025-12-01", None, {}),
        (5, 12, 1, "2025-12-01", None, {}), (5, 12, 1, "2025-12-01", "2025-12-05", {"created_at": NEW}),  # closed by a correction
        (6, 13, 9, "2026-02-01", None, {})])
    assert [tuple(r) for r in wards.current_occupancy(rows, two_wards).collect()] == [(2, 8, 25.0)]
    assert [tuple(r) for r in wards.hospital_status(rows, two_wards).collect()] == [(d("2025-12-31"), 2, 8, 25.0, 2, 1)]


def test_daily_census_at_midnight(spark, two_wards):
    rows = stays_of(spark, [
        (1, 10, 1, "2025-12-29", "2025-12-31", {}), (2, 11, 1, "2025-12-30", "2025-12-30", {}), (3, 12, 1, "2025-01-01", None, {}),
        (4, 13, 1, "2025-12-31", "2025-12-30", {}), (5, 14, 1, None, None, {}), (6, 15, 9, "2025-12-30", None, {})])
    got = wards.daily_ward_census(rows, two_wards, d("2025-12-29"), d("2025-12-31")).orderBy("ward_id", "day").collect()
    assert [tuple(r) for r in got] == [
        (1, d("2025-12-29"), 1, 0, 2, 100.0), (1, d("2025-12-30"), 1, 1, 2, 100.0), (1, d("2025-12-31"), 0, 1, 1, 50.0),
        *[(2, d(f"2025-12-{day}"), 0, 0, 0, 0.0) for day in (29, 30, 31)]]


def test_readmission_rates_need_ten_stays(spark):
    names = make(spark, "diagnoses", [{"diagnosis_id": i, "diagnosis_name": n, "category": "c"} for i, n in ((1, "b"), (2, "a"), (3, "few"))])

    def group(first, diagnosis, n, back, day="2025-12-31"):
        return [(first + i, 1, 1, "2025-01-01", day, {"primary_diagnosis_id": diagnosis, "is_readmission": i < back or None}) for i in range(n)]

    rows = stays_of(spark, [*group(100, 1, 10, 3), *group(200, 2, 9, 2), *group(300, 2, 1, 1, "2025-07-04"),  # exactly 180 days before
                            *group(400, 3, 9, 9), *group(500, 3, 1, 1, "2025-07-03"), *group(600, 99, 12, 12)])
    assert [tuple(r) for r in readmissions.readmission_by_diagnosis(rows, names).orderBy("diagnosis_name").collect()] == [
        ("a", "c", 10, 3, 30.0), ("b", "c", 10, 3, 30.0)]


def test_frequent_patients_sum_exact_charges(spark):
    people = make(spark, "patients", [{"patient_id": 1, "mrn": "m", "first_name": "Ada", "last_name": "Invented"}, {"patient_id": 2}] * 2)
    names = make(spark, "diagnoses", [{"diagnosis_id": 1, "diagnosis_name": "b"}, {"diagnosis_id": 2, "diagnosis_name": "B"}])
    rows = stays_of(spark, [
        (1, 1, 1, "2024-12-31", None, {"length_of_stay": 1, "total_charges": 0.1, "primary_diagnosis_id": 1}),
        (2, 1, 1, "2025-05-01", None, {"length_of_stay": 2, "total_charges": 0.2, "primary_diagnosis_id": 2}),
        (3, 1, 1, "2025-06-01", None, {"primary_diagnosis_id": 99}),
        *[(10 + i, 2, 1, day, None, {}) for i, day in enumerate(("2024-12-30", "2025-05-01", "2025-06-01"))],
        *[(20 + i, 404, 1, "2025-05-01", None, {}) for i in range(3)]])
    assert [tuple(r) for r in readmissions.frequent_patients(people, rows, names).collect()] == [
        (1, "m", "Ada Invented", 3, d("2024-12-31"), d("2025-06-01"), 1.5, Decimal("0.30"), "B; b")]


def test_dose_reports_keep_the_time_of_day_of_their_window(spark, two_wards):
    drugs = make(spark, "medications", [{"medication_id": i, "drug_name": f"d{i}", "cost_per_unit": 1.25} for i in range(1, 18)])
    rows = stays_of(spark, [(1, 10, 1, "2025-01-01", None, {})])
    doses = make(spark, "doses", [
        {"mar_id": m, "admission_id": a, "medication_id": drug, "status": s, "scheduled_datetime": t and ts(t)} for m, a, drug, s, t in (
            (1, 1, 1, " GIVEN", "2025-12-31 12:00:00"), (1, 1, 1, " GIVEN", "2025-12-31 12:00:00"), (2, 1, 1, None, "2025-12-01 12:00:00"),
            (3, 1, 1, "Given", "2025-12-01 11:59:59"), (4, 404, 99, "Given", "2025-12-31 11:00:00"), (5, 1, 2, "Given", None),
            *[(100 + i, 404, i, "Held", "2025-12-30 00:00:00") for i in range(2, 18)])])
    assert [tuple(r) for r in medication.adherence_by_ward(doses, rows, two_wards).collect()] == [("North", 2, 1, 50.0)]
    top = medication.top_medications(doses, drugs).orderBy("medication_id").collect()
    assert [(r.medication_id, r.doses, r.total_cost) for r in top] == [
        (1, 3, Decimal("3.75")), *[(i, 1, Decimal("1.25")) for i in range(2, 16)]]


def test_history_ranks_the_ten_latest_stays(spark, two_wards):
    names = make(spark, "diagnoses", [{"diagnosis_id": 1, "diagnosis_name": "x"}])
    known = {"primary_diagnosis_id": 1}
    rows = stays_of(spark, [*[(i, 1, 1, "2025-03-01", "2025-03-02", known) for i in range(1, 12)], (20, 1, 1, "2025-04-01", "2025-12-31", known),
                            (21, 1, 1, "2025-04-01", "2025-12-30", known), (22, 1, 1, "2025-05-01", "2025-05-02", {}), (23, None, 1, "2025-05-01", "2025-05-02", known)])
    got = records.patient_history(rows, two_wards, names).orderBy("rank").collect()
    assert [(r["rank"], r.admission_id) for r in got] == [(1, 21), *[(k, 13 - k) for k in range(2, 11)]]


def test_constraints_count_repeats_nulls_and_unknown_values(spark, two_wards):
    tables = {t: make(spark, t, []) for t in ("diagnoses", "medications", "procedure_catalog", "staff", "vitals", "activities", "procedures")}
    tables |= {"wards": two_wards, "bed_inventory": prepare.bed_inventory(two_wards),
               "patients": make(spark, "patients", [{"patient_id": 1, "mrn": "a"}, {"patient_id": 2, "mrn": "a"}, {"patient_id": 2}, {"mrn": "b"}]),
               "admissions": make(spark, "admissions", [{"admission_id": 5, "patient_id": 404, "ward_id": 2, "bed_id": 9}] * 2 + [
                   {"patient_id": None, "bed_id": 8}]),
               "doses": make(spark, "doses", [{"mar_id": 1, "admission_id": 5}, {"mar_id": 2, "admission_id": 6}, {"mar_id": 3}])}
    got = {(r.constraint_name, r.kind): r.violations for r in quality.check_constraints(tables).collect()}
    assert len(got) == 32 and {k: v for k, v in got.items() if v} == {
        ("patients.patient_id", "primary_key"): 2, ("patients.mrn", "unique"): 1, ("admissions.admission_id", "primary_key"): 2,
        ("admissions.patient_id", "foreign_key"): 2, ("admissions.bed_id", "foreign_key"): 2, ("doses.admission_id", "foreign_key"): 1}

"""Reports on hand-made rows with ties, nulls, re-sent rows and boundary dates (people and prices invented for the tests)."""

from decimal import Decimal

import pytest
from helpers import d, make, ts
from test_expected_values import NEW, stays_of

from wardflow.plans import alerts, finance, gold, medication, readmissions, records, wards


@pytest.fixture(scope="module")
def house(spark):
    """Two wards, three diagnoses, two patients and a doctor."""
    return {
        "wards": make(spark, "wards", [{"ward_id": 1, "ward_name": "North", "department": "Heart", "bed_capacity": 4},
                                       {"ward_id": 2, "ward_name": "South", "department": "Heart", "bed_capacity": 6}]),
        "diagnoses": make(spark, "diagnoses", [{"diagnosis_id": i, "diagnosis_name": n, "severity_level": "Low"} for i, n in enumerate("abc", 1)]),
        "patients": make(spark, "patients", [
            {"patient_id": 1, "mrn": "M_1", "first_name": "Ada", "last_name": "Made", "date_of_birth": d("2000-12-31")},
            {"patient_id": 2, "mrn": None, "first_name": "Bo", "last_name": None}] * 2),
        "staff": make(spark, "staff", [{"staff_id": 9, "first_name": "Cy", "last_name": "Up"}] * 2)}


def test_discharges_due_within_two_days(spark, house):
    known = {"primary_diagnosis_id": 1, "length_of_stay": 3}
    rows = stays_of(spark, [
        (1, 1, 1, "2025-12-29", "2025-12-31", known), (2, 2, 2, "2025-12-30", "2026-01-02", known), (3, 1, 1, "2025-12-30", "2026-01-03", known),
        (4, 1, 1, "2025-12-28", "2025-12-30", known), (5, 1, 1, "2025-12-28", None, known), (6, 404, 1, "2025-12-28", "2026-01-01", known),
        (7, 1, 1, "2025-12-28", "2026-01-01", {}), (8, 1, 1, "2025-12-28", "2026-01-01", known),
        (8, 1, 1, "2025-12-28", "2026-01-09", known | {"created_at": NEW})])  # put off by a correction
    got = wards.discharge_forecast(rows, house["patients"], house["wards"], house["diagnoses"]).orderBy("admission_id").collect()
    assert [tuple(r) for r in got] == [(1, "M_1", "Ada Made", "North", d("2025-12-29"), d("2025-12-31"), 3, "a"),
                                       (2, None, None, "South", d("2025-12-30"), d("2026-01-02"), 3, "a")]


def test_pathways_follow_the_next_stay_of_each_patient(spark, house):
    rows = []
    for p in range(3):  # a then b after 10 days, in each of three patients; c, on the same day as b, has the larger id
        for i, (day, diagnosis) in enumerate((("2023-12-31", 1), ("2024-01-10", 2), ("2024-01-10", 3), ("2023-12-30", 3))):
            rows.append((10 * p + i, p, 1, day, None, {"primary_diagnosis_id": diagnosis}))
    rows += [(90, None, 1, "2025-01-01", None, {"primary_diagnosis_id": 1}), (91, 0, 1, "2025-01-01", None, {"primary_diagnosis_id": 404})]
    got = readmissions.diagnosis_pathways(stays_of(spark, rows), house["diagnoses"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", 3, 10.0), ("b", "c", 3, 0.0)]


def test_drug_class_cost_counts_given_doses_once(spark):
    drugs = make(spark, "medications", [{"medication_id": 1, "drug_class": "x", "cost_per_unit": 0.125}, {"medication_id": 2, "drug_class": "x", "cost_per_unit": 1.0},
                                        {"medication_id": 3, "drug_class": None, "cost_per_unit": None}])
    doses = make(spark, "doses", [
        {"mar_id": i, "patient_id": p, "medication_id": m, "status": s, "scheduled_datetime": ts(t)} for i, p, m, s, t in (
            (1, 1, 1, " given", "2025-12-01 00:00:00"), (1, 1, 1, " given", "2025-12-01 00:00:00"), (2, 1, 2, "Given", "2025-12-31 09:00:00"),
            (3, None, 2, "Given", "2025-12-31 09:00:00"), (4, 2, 2, "Held", "2025-12-31 09:00:00"), (5, 2, 2, "Given", "2025-11-30 23:59:59"),
            (6, 2, 3, "Given", "2025-12-31 09:00:00"), (7, 2, 404, "Given", "2025-12-31 09:00:00"))])
    got = {r.drug_class: tuple(r)[1:] for r in medication.drug_class_cost(doses, drugs).collect()}
    # 0.125 is rounded to 0.13 a dose
    assert got == {"x": (3, 1, Decimal("2.13"), Decimal("0.71"), Decimal("2.13")), None: (1, 1, None, None, None)}


def test_department_yield_over_ninety_days(spark, house):
    rows = stays_of(spark, [
        (1, 1, 1, "2025-10-01", "2025-10-02", {"total_charges": 100.0, "length_of_stay": 3}), (2, 1, 2, "2025-12-01", "2025-12-02", {"total_charges": 0.05}),
        (3, 1, 2, "2025-12-01", "2025-12-02", {"length_of_stay": 0}), (4, 1, 1, "2025-09-01", "2025-10-01", {"total_charges": 9.0}),
        (5, 1, 1, "2025-12-01", None, {"total_charges": 9.0}), (6, 1, 404, "2025-12-01", "2025-12-02", {"total_charges": 9.0})])
    assert [tuple(r) for r in finance.department_yield(rows, house["wards"]).collect()] == [
        ("Heart", 3, Decimal("100.05"), Decimal("33.35"), Decimal("33.35"))]


def test_search_and_card_of_a_patient(spark, house):
    full = {"primary_diagnosis_id": 1, "attending_doctor_id": 9}
    rows = stays_of(spark, [
        (1, 1, 1, "2025-12-01", "2025-12-05", full), (2, 1, 2, "2025-12-01", None, full), (3, 1, 1, None, None, full), (4, 2, 1, "2025-12-20", None, full),
        (5, 1, 1, "2025-12-30", None, {"primary_diagnosis_id": 1})])
    tables = (house["patients"], rows, house["wards"], house["diagnoses"], house["staff"])

    def found(term):
        return [r.admission_id for r in sorted(records.search_patients(*tables, term=term).collect(), key=lambda r: r.admission_id)]
    assert [found(t) for t in ("ADA m", "M_1", "m_1", "south", "", "\\", "nobody")] == [[1, 2, 3], [1, 2, 3], [], [2], [1, 2, 3, 4], [], []]
    cards = {r.patient_id: r for r in records.patient_details(*tables).collect()}
    # of two stays begun on one day the larger id is shown; a year counts 365 days
    assert {p: (r.admission_id, r.age, r.los_days, r.doctor_name) for p, r in cards.items()} == {1: (2, 25, 30, "Cy Up"), 2: (4, None, 11, "Cy Up")}


def test_daily_metrics_match_doses_of_the_admission_day(spark, house):
    day = d("2025-12-31")
    stays = spark.createDataFrame([(1, 1, 1, day, day, 2), (1, 1, 1, day, day, 2), (2, 1, 1, day, None, None), (3, 2, 1, d("2025-12-30"), day, 5), (4, 2, 404, day, None, 1)],
                                  "admission_id long, patient_id long, ward_id long, admission_date date, discharge_date date, length_of_stay int")
    doses = spark.createDataFrame([(1, ts("2025-12-31 23:59:59"), "given"), (1, ts("2025-12-31 00:00:00"), None), (1, ts("2026-01-01 00:00:00"), "Held"), (3, None, "Held")],
                                  "admission_id long, scheduled_datetime timestamp_ntz, status string")
    got = gold.daily_ward_metrics(stays, doses, house["wards"]).orderBy("date").collect()
    assert [tuple(r) for r in got] == [(d("2025-12-30"), 1, 1, 0, 1, 25.0, 5.0, 0, 0), (day, 1, 1, 3, 2, 25.0, 2.0, 4, 2)]


def test_executive_figures_and_findings(spark, house):
    def stay(i, patient, ward, start, end, los, back):
        return (i, patient, ward, start, end, {"length_of_stay": los, "is_readmission": back})
    rows = stays_of(spark, [
        stay(1, 1, 1, "2025-11-30", "2025-12-30", 30, True), stay(2, 2, 2, "2025-10-30", "2025-10-31", 1, None),  # sixty days before the latest discharge
        stay(3, 2, 2, "2025-10-29", "2025-10-30", 9, True), stay(4, 3, 404, "2025-12-31", None, None, True), stay(5, 3, 1, "2025-12-31", None, None, None)])
    assert [tuple(r) for r in alerts.executive_kpis(rows, house["wards"]).collect()] == [(1, 10.0, -75.0, 15.5, 50.0, 38.0, 2)]
    assert [tuple(r) for r in alerts.quality_recommendations(rows, house["wards"]).collect()] == [("readmission_above_target", None, 50.0)]
    none = rows.limit(0)
    assert [tuple(r) for r in alerts.executive_kpis(none, house["wards"]).collect()] == [(0, 0.0, -85.0, None, None, None, 0)]
    assert alerts.quality_recommendations(none, house["wards"]).collect() == []


def test_monthly_outcomes_from_a_day_within_a_month(spark, house):
    rows = stays_of(spark, [(1, 1, 1, "2025-11-01", "2025-12-31", {"discharge_disposition": "Expired"}), (2, 1, 404, "2025-11-01", "2025-11-02", {}),
                            (3, 1, 2, "2025-12-01", "2025-11-20", {"discharge_disposition": "expired"}), (4, 1, 1, "2025-12-31", None, {})])
    got = wards.monthly_outcomes(rows, house["wards"], "2025-11-29", "2025-12-31").orderBy("year_month").collect()
    assert [tuple(r) for r in got] == [("2025-11", 2, 0, 0.0, 10.0), ("2025-12", 1, 1, 100.0, 10.0)]

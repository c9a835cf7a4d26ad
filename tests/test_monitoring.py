"""Patients per span against exact counts, curves and charts on made-up rows."""

import datetime as dt

from helpers import d, make, ts

from wardflow import jobs
from wardflow.plans import monitoring
from wardflow.plans.common import stays
from wardflow.sources.feeds import Feeds


def test_every_month_span_is_within_five_percent(spark, sf001):
    rows = stays(Feeds(spark, sf001).admissions, ["patient_id", "admission_date"]).where(
        "patient_id IS NOT NULL AND admission_date IS NOT NULL").collect()
    got = jobs.patients_per_span(spark, sf001).collect()
    assert len(got) == 1830
    for r in got:
        inside = [s.patient_id for s in rows if r.first_day <= s.admission_date <= r.last_day]
        assert r.stays == len(inside) and abs(r.patients - len(set(inside))) <= 0.05 * len(set(inside)), r


def test_spans_of_any_days_are_covered_once(spark):
    start = d("2024-02-27")
    stays_made = [{"admission_id": i, "patient_id": i % 7, "admission_date": start + dt.timedelta(days=i % 40), "created_at": ts("2025-01-01 00:00:00")}
                  for i in range(200)]
    days = monitoring.daily_patients(make(spark, "admissions", stays_made))
    spans = [(start + dt.timedelta(days=a), start + dt.timedelta(days=b)) for a in range(-2, 42, 3) for b in range(a, 43, 4)]
    spans.append((d("1960-01-01"), d("2060-01-01")))
    for r in monitoring.patients_per_span(spark, days, spans).collect():
        inside = [s["patient_id"] for s in stays_made if r.first_day <= s["admission_date"] <= r.last_day]
        assert (r.stays, r.patients) == (len(inside), len(set(inside))), r


def test_open_stays_are_at_risk_but_never_discharged(spark):
    rows = [("2025-12-01", "2025-12-03"), ("2025-12-01", "2025-12-05"), ("2025-12-28", None), ("2025-12-30", "2026-01-09"), ("2025-12-01", "2025-12-05")]
    made = [{"admission_id": i, "admission_date": d(a), "discharge_date": b and d(b), "primary_diagnosis_id": 1, "created_at": ts("2026-01-01 00:00:00")}
            for i, (a, b) in enumerate(rows)]
    got = monitoring.discharge_curves(make(spark, "admissions", made), make(spark, "diagnoses", [{"diagnosis_id": 1}])).collect()
    assert sorted((r.day, r.at_risk, r.discharges, round(r.still_in, 9)) for r in got) == [(2, 4, 1, 0.75), (4, 2, 2, 0.0)]


def test_drift_starts_again_after_the_excess_is_gone(spark):
    def given(day, doses, missed):
        return [{"admission_id": 1, "scheduled_datetime": ts(f"{day} 08:00:00"), "status": "Missed" if i < missed else " given"} for i in range(doses)]
    plan = [("2021-05-01", 100, 10), ("2022-01-01", 50, 30), ("2022-01-02", 100, 0), ("2022-01-03", 100, 0), ("2022-01-04", 25, 4), ("2022-01-06", 10, 2)]
    doses = [{"mar_id": i, **row} for i, row in enumerate(r for p in plan for r in given(*p))]
    stay = make(spark, "admissions", [{"admission_id": 1, "ward_id": 3, "created_at": ts("2022-01-01 00:00:00")}])
    got = monitoring.ward_drift_alarms(make(spark, "doses", doses), stay, make(spark, "wards", [{"ward_id": 3}])).orderBy("day").collect()
    assert [(r.day.day, float(r.excess), r.alarm, r.drifting_since and r.drifting_since.day) for r in got] == [
        (1, 24.0, True, 1), (2, 12.0, False, 1), (3, 0.0, False, None), (4, 1.0, False, 4), (6, 1.8, False, 4)]

"""Matched pairs are one to one, alike on both sides, and blind to what came after discharge."""

from pyspark.sql import functions as F

from helpers import d, data_root, make, ts

from wardflow.plans import matching
from wardflow.plans.common import patients_once, stays
from wardflow.sources.feeds import Feeds


def test_pairs_are_alike(spark):
    f = Feeds(spark, f"{data_root()}/sf0.1")
    pairs = matching.rehab_matched_returns(f.admissions, f.patients).cache()
    assert pairs.count() == pairs.select("rehab_admission_id").distinct().count() == pairs.select("home_admission_id").distinct().count()
    known = stays(f.admissions, ["patient_id", "admission_date", "discharge_date", "discharge_disposition"]).where("patient_id IS NOT NULL AND admission_date IS NOT NULL")
    rows = matching.with_earlier_stays(known).join(patients_once(f.patients, ["date_of_birth"]).where("date_of_birth IS NOT NULL"), "patient_id").select(
        "admission_id", "patient_id", "discharge_disposition", "discharge_date", "admission_date", "earlier",
        F.datediff("admission_date", "date_of_birth").alias("age"), F.datediff("discharge_date", "admission_date").alias("days")).cache()
    rehab = rows.where("discharge_disposition = 'Rehab Facility' AND days >= 0 AND discharge_date <= '2025-12-01'").count()
    assert rehab >= 500 and pairs.count() >= 0.95 * rehab
    sides = [pairs.join(rows, pairs[c] == rows.admission_id) for c in ("rehab_admission_id", "home_admission_id")]
    for trait in ("age", "days", "earlier"):
        (mean, deviation), (other, _) = (s.agg(F.avg(trait), F.stddev(trait)).first() for s in sides)
        assert abs(mean - other) <= 0.1 * deviation, trait


def test_returns_count_open_stays_and_pairs_ignore_them(spark):
    def stay(number, patient, came, went, to):
        return {"admission_id": number, "patient_id": patient, "admission_date": d(came), "discharge_date": went and d(went),
                "discharge_disposition": to, "created_at": ts("2025-06-01 00:00:00")}
    rows = [stay(1, 1, "2025-01-01", "2025-01-05", "Rehab Facility"), stay(2, 1, "2025-01-01", "2025-01-05", "Home"),
            stay(3, 2, "2025-01-01", "2025-01-06", "Home"), stay(4, 3, "2025-12-20", "2025-12-22", "Rehab Facility")]
    people = make(spark, "patients", [{"patient_id": i, "date_of_birth": d("1950-01-01")} for i in (1, 2, 3)])
    for later, returned in (([], False), ([stay(5, 2, "2025-02-05", None, None)], True), ([stay(5, 2, "2025-02-06", None, None)], False)):
        got = matching.rehab_matched_returns(make(spark, "admissions", rows + later), people).collect()
        assert [tuple(r) for r in got] == [(1, 3, False, returned)]

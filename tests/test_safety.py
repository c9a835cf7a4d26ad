"""Safety checks, lab results and the census forecast on hand-made rows (invented for the tests)."""

from helpers import make, ts
from pyspark.sql import functions as F

from wardflow.plans import care, safety, wards
from wardflow.sources.feeds import Feeds


def test_doses_a_day_apart_clash_once(spark):
    drugs = make(spark, "medications", [{"medication_id": i, "drug_class": c, "generic_name": g}
                                        for i, c, g in ((1, "A", "x"), (2, "A", "y"), (3, "A", "x"), (4, "B", "z"))])
    given = [(1, 10, 1, "2025-01-01 08:00:00"), (2, 10, 2, "2025-01-02 08:00:00"), (2, 10, 2, "2025-01-02 08:00:00"),
             (3, 10, 1, "2025-01-05 08:00:00"), (4, 10, 4, "2025-01-01 08:00:00"),  # alone in time, alone in class
             (5, 11, 1, "2025-01-01 08:00:00"), (6, 11, 2, "2025-01-02 08:00:01"),  # a second too late
             (7, 12, 1, "2025-01-01 08:00:00"), (8, 12, 3, "2025-01-01 09:00:00")]  # one generic drug
    doses = make(spark, "doses", [{"mar_id": m, "admission_id": a, "medication_id": d, "status": " given",
                                   "administered_datetime": ts(t)} for m, a, d, t in given])
    assert [tuple(r) for r in safety.duplicate_therapy(doses, drugs).collect()] == [(10, "A", 2, 2, ts("2025-01-02 08:00:00"))]


def test_warning_score_fills_gaps_and_grades_risk(spark):
    well = {"admission_id": 1, "respiratory_rate": 16, "oxygen_saturation": 98, "blood_pressure_systolic": 120,
            "heart_rate": 70, "temperature": 37.0, "consciousness_level": " alert "}
    rows = [{**well, "heart_rate": None}, well, {"admission_id": 1, "respiratory_rate": 25}, {"admission_id": 1, "heart_rate": 999},
            {**well, "respiratory_rate": 25, "heart_rate": 131}, {**well, "respiratory_rate": 25, "heart_rate": 131, "temperature": 38.04,
                                                                  "consciousness_level": "Voice"}, {"admission_id": 2, "heart_rate": 70}]
    vitals = make(spark, "vitals", [{"vital_id": i, "recorded_datetime": ts(f"2025-01-01 0{i}:00:00"), **r} for i, r in enumerate(rows)])
    got = {r.vital_id: (r.score, r.risk) for r in safety.early_warning_scores(vitals.union(vitals)).collect()}
    assert got == {0: (None, None), 1: (0, "low"), 2: (3, "low-medium"), 3: (3, "low-medium"), 4: (6, "medium"), 5: (9, "high"),
                   6: (None, None)}


def test_lab_values_are_read_and_checked(spark):
    tests = [(" 5,5 ", "3.5-5.1 mmol/L", "high"), ("-2.5", "-2.0-3.0 mmol/L", "CRITICAL "), ("5.2", "<5.2 mmol/L", "Normal"),
             ("1", ">1.0", None), ("<0.1", "0-1", "Low"), ("trace", "no growth", "Normal"), (None, None, None)]
    labs = make(spark, "lab_results", [{"lab_id": i, "test_value": v, "reference_range": r, "abnormal_flag": f}
                                       for i, (v, r, f) in enumerate(tests)])
    got = {r.lab_id: (r.comparator, r.value, r.range_low, r.range_high, r.flag, r.agrees) for r in care.clean_labs(labs).collect()}
    assert got == {0: (None, 5.5, 3.5, 5.1, "High", True), 1: (None, -2.5, -2.0, 3.0, "Low", True),
                   2: (None, 5.2, None, 5.2, "High", False), 3: (None, 1.0, 1.0, None, "Low", None),
                   4: ("<", 0.1, 0.0, 1.0, None, None), 5: (None,) * 6, 6: (None,) * 6}


def test_forecast_beats_last_week_and_sees_no_later_record(spark, sf001):
    f = Feeds(spark, sf001)
    got = wards.census_forecast(f.admissions, f.wards).cache()
    assert got.count() == f.wards.count() * 91 and got.where("forecast IS NULL OR forecast < 0").count() == 0
    assert got.where("census IS NULL").select("day").distinct().count() == 7
    week = got.select("ward_id", F.date_add("day", 7).alias("day"), F.col("census").alias("before"))
    ours, plain = got.where("census IS NOT NULL").join(week, ["ward_id", "day"]).agg(
        F.avg((F.col("forecast") - F.col("census")) ** 2), F.avg((F.col("before") - F.col("census")) ** 2)).first()
    assert ours < plain
    known = f.admissions.where("admission_date <= '2025-11-30'").withColumn(
        "discharge_date", F.when(F.col("discharge_date") <= "2025-11-30", F.col("discharge_date")))
    day = F.col("day") == "2025-12-07"
    assert sorted(wards.census_forecast(known, f.wards).where(day).select("ward_id", "forecast").collect()) == sorted(
        got.where(day).select("ward_id", "forecast").collect())

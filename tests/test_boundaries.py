"""Hand-made rows at every threshold of the cleaning, gold and analytics rules."""

from helpers import d, make, ts
from pyspark.sql import functions as F

from wardflow.plans import alerts, flow, gold, quality, readmissions, silver, wards

T = d("2025-12-31")
CREATED = ts("2025-01-01 00:00:00")


def stay(i, patient, adm, dis=None, **kw):
    row = {"admission_id": i, "patient_id": patient, "ward_id": kw.pop("ward_id", 1),
           "admission_date": d(adm), "admission_datetime": ts(adm + " 10:00:00"),
           "discharge_date": d(dis) if dis else None,
           "discharge_datetime": ts(dis + " 10:00:00") if dis else None,
           "length_of_stay": (d(dis) - d(adm)).days if dis else None,
           "created_at": CREATED, "primary_diagnosis_id": 1}
    row.update(kw)
    return row


WARDS = [{"ward_id": 1, "ward_name": "ICU North", "department": "Critical Care",
          "bed_capacity": 20, "ward_type": "Intensive Care", "floor_number": 1,
          "nurse_station_contact": "x1"},
         {"ward_id": 2, "ward_name": "Empty Ward", "department": "Critical Care",
          "bed_capacity": 10, "ward_type": "General", "floor_number": 2,
          "nurse_station_contact": "x2"}]


def test_clean_admissions_discharge_rules(spark):
    raw = make(spark, "admissions", [
        stay(1, 1, "2025-01-01", "2025-01-01"),
        {**stay(2, 1, "2025-01-05", "2025-01-06"), "discharge_datetime": ts("2025-01-04 09:00:00")},
        stay(3, 1, "2025-01-07"),
        {**stay(4, 1, "2025-01-08", "2025-01-09"), "admission_type": "  emergency "},
    ])
    kept = silver.clean_admissions(raw).collect()
    assert sorted(r.admission_id for r in kept) == [1, 4]
    assert [r.admission_type for r in kept if r.admission_id == 4] == ["EMERGENCY"]
    with_open = silver.clean_admissions(raw, keep_open_stays=True).collect()
    assert sorted(r.admission_id for r in with_open) == [1, 3, 4]
    reasons = {r.record_id: r.reason for r in silver.quarantine_rejects(
        raw, make(spark, "doses", []), make(spark, "vitals", []),
        make(spark, "activities", [])).collect()}
    assert reasons == {2: "discharge_before_admission", 3: "no_discharge_time"}


def test_clean_doses_on_time_and_status(spark):
    base = {"scheduled_datetime": ts("2025-01-01 10:00:00"), "created_at": CREATED,
            "admission_id": 1, "patient_id": 1, "medication_id": 1, "dosage": " 5 mg "}
    raw = make(spark, "doses", [
        {**base, "mar_id": 1, "status": "Given", "administered_datetime": ts("2025-01-01 11:00:00")},
        {**base, "mar_id": 2, "status": "Given", "administered_datetime": ts("2025-01-01 11:01:00")},
        {**base, "mar_id": 3, "status": "Given"},
        {**base, "mar_id": 4, "status": " given"},
        {**base, "mar_id": 5, "status": None},
    ])
    out = {r.mar_id: r for r in silver.clean_doses(raw).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].given_on_time, out[2].given_on_time, out[3].given_on_time) == (True, False, False)
    assert out[1].status == "GIVEN" and out[1].dosage == "5 mg"


def test_clean_vitals_ranges(spark):
    rows = [{"vital_id": i, "patient_id": 1, "admission_id": 1, "created_at": CREATED,
             "recorded_datetime": ts("2025-01-01 00:00:00"), "blood_pressure_systolic": v,
             "temperature": 36.55}
            for i, v in enumerate([69, 70, 250, 251])]
    out = sorted(silver.clean_vitals(make(spark, "vitals", rows)).collect(), key=lambda r: r.vital_id)
    assert [r.blood_pressure_systolic for r in out] == [None, 70, 250, None]
    assert str(out[0].temperature) == "36.6"


def _gold_gaps(spark, rows):
    silver_rows = silver.clean_admissions(make(spark, "admissions", rows))
    return {r.admission_id: (r.is_readmission, r.readmission_days_since_discharge)
            for r in gold.gold_admissions(silver_rows).collect()}


def test_gold_readmission_gap_thresholds(spark):
    rows = []
    for i, gap in enumerate([0, 1, 30, 31]):
        p = 10 + i
        rows += [stay(100 + i, p, "2024-12-01", "2024-12-10"),
                 stay(200 + i, p, str(d("2024-12-10").fromordinal(d("2024-12-10").toordinal() + gap)),
                      "2025-02-01")]
    got = _gold_gaps(spark, rows)
    assert [got[200 + i] for i in range(4)] == [(False, None), (True, 1), (True, 30), (False, 31)]


def test_gold_readmission_overlapping_stays(spark):
    got = _gold_gaps(spark, [stay(1, 7, "2025-01-01", "2025-01-20"),
                             stay(2, 7, "2025-01-05", "2025-01-07"),
                             stay(3, 7, "2025-02-15", "2025-02-20")])
    assert got[3] == (True, 26)
    assert got[2] == (False, None)


def test_gold_dose_timeliness(spark):
    base = {"admission_id": 1, "patient_id": 1, "medication_id": 1, "dosage": "x",
            "created_at": CREATED, "status": "Given"}
    due = ts("2025-01-01 10:00:00")
    rows = [{**base, "mar_id": i, "scheduled_datetime": due,
             "administered_datetime": due.replace(hour=10) + __import__("datetime").timedelta(minutes=m)}
            for i, m in enumerate([-31, -30, 30, 31])]
    rows.append({**base, "mar_id": 9, "scheduled_datetime": ts("2025-01-01 10:00:59"),
                 "administered_datetime": ts("2025-01-01 10:31:00")})
    rows.append({**base, "mar_id": 10, "scheduled_datetime": due})
    rows.append({**base, "mar_id": 11, "scheduled_datetime": due, "status": "Held"})
    g = gold.gold_doses(silver.clean_doses(make(spark, "doses", rows)))
    out = {r.mar_id: (r.administration_delay_minutes, r.timeliness_category) for r in g.collect()}
    assert [out[i][1] for i in range(4)] == ["Early", "On Time", "On Time", "Late"]
    assert out[9] == (31, "Late")
    assert out[10] == (None, "Unknown")
    assert out[11] == (None, "Not Administered")


def test_gold_vital_crisis_flag(spark):
    base = {"patient_id": 1, "admission_id": 1, "created_at": CREATED,
            "recorded_datetime": ts("2025-01-01 00:00:00")}
    rows = [{**base, "vital_id": 1, "blood_pressure_systolic": 180, "blood_pressure_diastolic": 120},
            {**base, "vital_id": 2, "blood_pressure_systolic": 181},
            {**base, "vital_id": 3}]
    g = gold.gold_vitals(silver.clean_vitals(make(spark, "vitals", rows)))
    out = {r.vital_id: r.hypertensive_crisis for r in g.collect()}
    assert out == {1: False, 2: True, 3: False}


def test_duplicate_id_check(spark):
    dup = spark.createDataFrame([(1,), (1,), (None,)], "admission_id bigint")
    clean = spark.createDataFrame([(1,), (2,)], "admission_id bigint")
    assert [tuple(r) for r in quality.check_duplicate_ids(dup).collect()] == [
        ("Duplicate Admission IDs", 2)]
    assert quality.check_duplicate_ids(clean).count() == 0


def test_ward_without_stays_and_fanout(spark):
    w = make(spark, "wards", WARDS)
    adm = make(spark, "admissions", [stay(i, i, "2025-12-20", ward_id=1) for i in (1, 2, 3)])
    status = {r.ward_id: r for r in wards.bed_status(w, adm, T).collect()}
    assert (status[2].occupied, status[2].occupancy_pct) == (0, 0.0)
    assert (status[1].occupied, status[1].available, status[1].occupancy_pct) == (3, 17, 15.0)
    types = {r.ward_type: r for r in wards.ward_type_occupancy(w, adm, T).collect()}
    icu = types["Intensive Care"]
    assert (icu.total_beds, icu.occupancy_rate, icu.actual_beds, icu.actual_occupancy_rate) == (
        60, 5.0, 20, 15.0)
    card = {r.ward_id: r for r in wards.ward_scorecard(w, adm, T).collect()}
    assert (card[2].current_patients, card[2].readmission_rate, card[2].avg_los) == (0, 0.0, None)


def test_nurse_repeated_per_ward_of_department(spark):
    staff = make(spark, "staff", [{"staff_id": 5, "first_name": "A", "last_name": "B",
                                   "role": "Registered Nurse", "department": "Critical Care",
                                   "hire_date": d("2020-01-01"), "is_active": True}])
    acts = make(spark, "activities", [
        {"activity_id": 1, "admission_id": 1, "patient_id": 1, "activity_date": d("2025-12-20"),
         "recorded_by_staff_id": 5, "recorded_datetime": ts("2025-12-20 08:00:00"),
         "created_at": CREATED}] * 2)
    out = wards.nurse_workload(staff, acts, make(spark, "doses", []), make(spark, "vitals", []),
                               make(spark, "wards", WARDS), T).collect()
    assert sorted((r.ward_name, r.assessments, r.assessment_days, r.doses) for r in out) == [
        ("Empty Ward", 1, 1, 0), ("ICU North", 1, 1, 0)]


def test_pairs_one_discharge_two_returns(spark):
    adm = make(spark, "admissions", [stay(1, 3, "2025-11-01", "2025-11-05"),
                                     stay(2, 3, "2025-11-10", "2025-11-12"),
                                     stay(3, 3, "2025-11-30", "2025-12-02"),
                                     stay(4, 3, "2025-12-06", "2025-12-07")])
    pats = make(spark, "patients", [{"patient_id": 3, "mrn": "M3", "first_name": "A",
                                     "last_name": "B"}])
    dx = spark.createDataFrame([(1, "I21", "Infarct", "Cardiac", "Serious")],
                               "diagnosis_id bigint, icd10_code string, diagnosis_name string, "
                               "category string, severity_level string")
    out = readmissions.readmission_pairs(adm, pats, dx, T).collect()
    pairs = sorted((r.first_admission_id, r.return_admission_id, r.days_between) for r in out)
    assert pairs == [(1, 2, 5), (1, 3, 25), (2, 3, 18), (2, 4, 24), (3, 4, 4)]


def test_age_bands(spark):
    pats = make(spark, "patients", [{"patient_id": 1, "date_of_birth": d("1990-12-31")},
                                    {"patient_id": 2, "date_of_birth": None}])
    adm = make(spark, "admissions", [stay(1, 1, "2019-12-01", "2019-12-20"),
                                     stay(2, 2, "2019-12-01", "2019-12-20")])
    out = {r.age_band: r.stays for r in readmissions.outcomes_by_age(pats, adm, "2020-01-01").collect()}
    assert out == {"30-44": 1, "65+": 1}


def test_single_discharge_month_has_no_deviation(spark):
    adm = make(spark, "admissions", [stay(1, 1, "2025-06-01", "2025-06-04")])
    (row,) = flow.monthly_los(adm, T).collect()
    assert (row.discharges, row.stddev_los, row.avg_los) == (1, None, 3.0)


def test_alerts_do_not_fire_on_equality(spark):
    occ = spark.createDataFrame([(90.0,)], "occupancy_rate double")
    readm = spark.createDataFrame([(15.0,)], "readmission_rate double")
    assert alerts.executive_alerts(occ, readm).count() == 0
    occ2 = spark.createDataFrame([(90.1,)], "occupancy_rate double")
    assert [r.alert for r in alerts.executive_alerts(occ2, readm).collect()] == ["high_occupancy"]
    from wardflow.plans import medication
    by_ward = spark.createDataFrame([("A", 100, 95, 95.0)],
                                    "ward_name string, total_doses bigint, given_doses bigint, "
                                    "adherence_rate double")
    errors = spark.createDataFrame([("A", "Missed", 20)],
                                   "ward_name string, status string, error_count bigint")
    assert medication.medication_alerts(by_ward, errors).count() == 0


def test_rounding_is_half_up_on_exact_values(spark):
    from wardflow.functions.exprs import ratio
    df = spark.createDataFrame([(1, 8), (3, 8), (-1, 8), (1, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [12.5, 37.5, -12.5, 33.3]
    got2 = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 1, factor=1)).collect()]
    assert got2 == [0.1, 0.4, -0.1, 0.3]


def test_ratio_equals_decimal_half_up_on_random_integers(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from wardflow.functions.exprs import ratio
    rng = random.Random(5)
    rows = [(rng.randint(-10**9, 10**9), rng.choice([-1, 1]) * rng.randint(1, 10**6))
            for _ in range(2000)]
    rows += [(1, 8), (3, 8), (5, 8), (-5, 8), (0, 7), (1, 2000), (7, 0)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    for scale, factor in ((1, 100), (2, 100), (0, 1), (1, 1), (2, 1)):
        got_col = df.select(ratio(F.col("n"), F.col("d"), scale, factor)).collect()
        got_sql = df.select(ratio("n", "d", scale, factor)).collect()
        for (n, d), a, b in zip(rows, got_col, got_sql):
            if d == 0:
                assert a[0] is None and b[0] is None
                continue
            exact = (Decimal(factor) * Decimal(n) / Decimal(d)).quantize(
                Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
            assert a[0] == float(exact) == b[0], (n, d, scale, factor)

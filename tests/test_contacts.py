"""Contact tracing against all pairs of stays, on crowded made-up wards."""

import datetime as dt
import random

from helpers import make

from wardflow.plans.contacts import infection_exposure

FOREVER = dt.datetime(9999, 12, 31)


def naive(stays):
    out = set()
    for s in stays:
        met = [max(s["admission_datetime"], i["admission_datetime"]) for i in stays
               if i["primary_diagnosis_id"] == 1 and i["ward_id"] == s["ward_id"] and i["patient_id"] != s["patient_id"]
               and i["admission_datetime"] < (s["discharge_datetime"] or FOREVER) and (i["discharge_datetime"] or FOREVER) > s["admission_datetime"]]
        if met:
            out.add((s["admission_id"], s["patient_id"], s["ward_id"], len(met), min(met)))
    return out


def test_counts_equal_all_pairs(spark):
    draw = random.Random(2)
    start = dt.datetime(2025, 1, 1)
    stays = []
    for n in range(400):
        came = start + dt.timedelta(hours=3 * draw.randint(0, 150))
        went = came + dt.timedelta(hours=3 * draw.randint(1, 30)) if draw.random() < 0.97 else None
        stays.append({"admission_id": n, "patient_id": draw.randint(0, 4), "ward_id": draw.randint(1, 3), "admission_datetime": came,
                      "discharge_datetime": went, "primary_diagnosis_id": draw.choice([1, 2, 2, 2, 2, 2]), "created_at": start})
    odd = [{**stays[0], "admission_id": 900 + i, **change} for i, change in enumerate([
        {"patient_id": None}, {"admission_datetime": None}, {"ward_id": 9}, {"discharge_datetime": stays[0]["admission_datetime"]}])]
    resent = {**stays[5], "created_at": start - dt.timedelta(days=1), "ward_id": 2, "primary_diagnosis_id": 1}
    wards = make(spark, "wards", [{"ward_id": i} for i in (1, 2, 3)])
    diagnoses = make(spark, "diagnoses", [{"diagnosis_id": 1, "category": "Infectious"}, {"diagnosis_id": 2, "category": "Other"}])
    got = infection_exposure(make(spark, "admissions", [*stays, *odd, resent, stays[7]]), wards, diagnoses)
    assert {tuple(r) for r in got.collect()} == naive(stays)


def test_nobody_is_exposed_to_themselves_or_after_discharge(spark):
    at = dt.datetime(2025, 3, 1, 12)
    rows = [{"admission_id": i, "patient_id": p, "ward_id": 1, "admission_datetime": at + dt.timedelta(hours=a),
             "discharge_datetime": at + dt.timedelta(hours=b), "primary_diagnosis_id": d, "created_at": at}
            for i, p, a, b, d in ((1, 1, 0, 9, 1), (2, 1, 1, 5, 1), (3, 2, 9, 12, 2), (4, 3, -5, 0, 2), (5, 4, -5, 1, 2))]
    wards, ill = make(spark, "wards", [{"ward_id": 1}]), make(spark, "diagnoses", [{"diagnosis_id": 1, "category": "Infectious"}])
    got = infection_exposure(make(spark, "admissions", rows), wards, ill).collect()
    assert [tuple(r) for r in got] == [(5, 4, 1, 1, at)]

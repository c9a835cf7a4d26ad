"""Care pathways against an enumeration of every patient's sequences (made-up stays)."""

import datetime as dt
import random
from collections import Counter

from helpers import make, ts

from wardflow.plans.pathways import care_pathways


def followed(stays, gap):
    """All name sequences of two or more steps within one patient's ordered stays."""
    paths = set()

    def extend(path, last, i):
        for j in range(i, len(stays)):
            if last is None or (stays[j][0] - last).days <= gap:
                longer = (*path, stays[j][2])
                if len(longer) > 1:
                    paths.add(longer)
                extend(longer, stays[j][0], j + 1)
    extend((), None, 0)
    return paths


def test_matches_enumeration(spark):
    draw = random.Random(8)
    names = {1: "asthma", 2: "fracture", 3: "sepsis", 4: "asthma"}
    stays = {p: sorted((dt.date(2021, 1, 1) + dt.timedelta(days=90 * draw.randint(0, 14)), 1000 * p + i, names[draw.choice([1, 1, 2, 3, 4])])
                       for i in range(draw.randint(1, 8))) for p in range(40)}
    ids = {"asthma": [1, 4], "fracture": [2], "sepsis": [3]}
    rows = [{"admission_id": n, "patient_id": p, "admission_date": day, "primary_diagnosis_id": draw.choice(ids[name]),
             "created_at": ts("2025-01-01 00:00:00")} for p, own in stays.items() for day, n, name in own]
    rows += [{**rows[0], "admission_id": 90001, "patient_id": None}, {**rows[0], "admission_id": 90002, "admission_date": None},
             {**rows[0], "admission_id": 90003, "primary_diagnosis_id": 99}, rows[5]]
    counts = Counter(path for own in stays.values() for path in followed(own, 365))
    diagnoses = make(spark, "diagnoses", [{"diagnosis_id": i, "diagnosis_name": n} for i, n in names.items()])
    got = care_pathways(make(spark, "admissions", rows), diagnoses).collect()
    assert {(tuple(r.pathway), r.steps, r.patients) for r in got} == {(p, len(p), n) for p, n in counts.items() if n >= 5}
    assert len(got) == len({tuple(r.pathway) for r in got}) and max(r.steps for r in got) > 3


def test_no_stays_no_pathways(spark):
    assert care_pathways(make(spark, "admissions", []), make(spark, "diagnoses", [])).count() == 0

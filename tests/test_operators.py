"""Sequence operators, SCD2 and identity clusters against brute-force Python versions."""

import datetime as dt
import random

from helpers import make

from wardflow.operators.sequence import (
    count_in_prior_days, earliest_next_date, episode_numbers, latest_prior_date, next_in_sequence,
)
from wardflow.plans import patients as patient_plans

BASE = dt.date(2024, 1, 1)


def random_stays(seed: int, n: int = 300):
    """Overlapping, same-day and open stays over a few patients; some keys null."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        patient = rng.choice([1, 2, 3, 4, 5, None]) if rng.random() > 0.02 else None
        start = BASE + dt.timedelta(days=rng.randint(0, 120))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randint(0, 25))
        rows.append((i, patient, start if rng.random() > 0.02 else None, end))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, patient bigint, start date, stop date")


def test_latest_prior_date_equals_naive_scan(spark):
    rows = random_stays(1)
    got = {r.id: r.prior for r in latest_prior_date(
        frame(spark, rows), "patient", "start", "stop", "prior").collect()}
    for i, p, s, _ in rows:
        cands = [e for _, q, _, e in rows if p is not None and s is not None and q == p
                 and e is not None and e < s]
        assert got[i] == (max(cands) if cands else None), i


def test_earliest_next_date_equals_naive_scan(spark):
    rows = random_stays(2)
    got = {r.id: r.nxt for r in earliest_next_date(
        frame(spark, rows), "patient", "stop", "start", "nxt").collect()}
    for i, p, _, e in rows:
        cands = [s for _, q, s, _ in rows if p is not None and e is not None and q == p
                 and s is not None and s > e]
        assert got[i] == (min(cands) if cands else None), i


def test_episodes_equal_sequential_rule(spark):
    rows = [r for r in random_stays(3) if r[1] is not None and r[2] is not None]
    got = {r.id: r.episode_no for r in episode_numbers(
        frame(spark, rows), "patient", "start", "stop", 30).collect()}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (r[2], r[0]))
        episode, latest = 0, None
        for i, _, s, e in mine:
            if latest is None or (latest != "open" and (s - latest).days > 30):
                episode += 1
                latest = None
            end = "open" if e is None else e
            if latest != "open":
                latest = end if latest is None or end == "open" else max(latest, end)
            assert got[i] == episode, (p, i)


def test_next_in_sequence_equals_sorted_neighbour(spark):
    rows = [r for r in random_stays(4) if r[1] is not None and r[2] is not None]
    got = {r.id: r.next_id for r in next_in_sequence(
        frame(spark, rows), "patient", "start", "id", []).collect()}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (r[2], r[0]))
        for a, b in zip(mine, mine[1:] + [None]):
            assert got[a[0]] == (b[0] if b else None)


def test_count_in_prior_days_equals_naive_count(spark):
    rows = random_stays(5)
    got = {r.id: r.c for r in count_in_prior_days(
        frame(spark, rows), "patient", "start", 30, "c").collect()}
    for i, p, s, _ in rows:
        if p is None or s is None:
            assert got[i] is None
            continue
        want = sum(1 for _, q, t, _ in rows if q == p and t is not None and 1 <= (s - t).days <= 30)
        assert got[i] == want


def _scd2_naive(patients, changes):
    tracked = patient_plans.TRACKED
    out = {}
    regs = {p["patient_id"]: p for p in patients}
    seen = set()
    for pid, reg in regs.items():
        start = dt.datetime.combine(reg["effective_date"], dt.time())
        versions = [(start, tuple(reg[c] for c in tracked))]
        mine = []
        for c in changes:
            if c["patient_id"] == pid and c["change_id"] not in seen and c["changed_at"] >= start:
                mine.append(c)
        for c in sorted({c["change_id"]: c for c in mine}.values(),
                        key=lambda c: (c["changed_at"], c["change_id"])):
            values = tuple(c[k] for k in tracked)
            if values != versions[-1][1]:
                versions.append((c["changed_at"], values))
        out[pid] = versions
    return out


def test_scd2_equals_sequential_application(spark):
    rng = random.Random(7)
    pats, changes = [], []
    for pid in range(1, 6):
        pats.append({"patient_id": pid, "mrn": f"M{pid}", "effective_date": dt.date(2024, 1, pid),
                     "address": "a", "city": "c", "state": "s", "zip_code": "z",
                     "phone": None, "insurance_provider": "i"})
    pats.append(dict(pats[0]))  # a re-sent registration
    for cid in range(60):
        pid = rng.choice([1, 2, 3, 4, 5, 99])
        changes.append({"change_id": cid, "patient_id": pid,
                        "changed_at": dt.datetime(2024, 1, 1) + dt.timedelta(
                            days=rng.randint(0, 20), hours=rng.choice([0, 5])),
                        "received_at": dt.datetime(2024, 3, 1), "source_system": "x",
                        "address": rng.choice(["a", "b"]), "city": "c", "state": "s",
                        "zip_code": "z", "phone": rng.choice([None, "p"]),
                        "insurance_provider": "i"})
    changes.append(dict(changes[3]))
    got = patient_plans.patient_scd2(make(spark, "patients", pats),
                                     make(spark, "patient_changes", changes)).collect()
    want = _scd2_naive(pats, changes)
    by_patient = {}
    for r in got:
        by_patient.setdefault(r.patient_id, []).append(r)
    assert set(by_patient) == set(want)
    for pid, versions in want.items():
        mine = sorted(by_patient[pid], key=lambda r: r.version)
        assert [r.version for r in mine] == list(range(1, len(versions) + 1))
        assert [r.valid_from for r in mine] == [v[0] for v in versions]
        assert [tuple(getattr(r, c) for c in patient_plans.TRACKED) for r in mine] == [
            v[1] for v in versions]
        assert [r.valid_to for r in mine] == [v[0] for v in versions[1:]] + [None]
        assert [r.is_current for r in mine] == [False] * (len(versions) - 1) + [True]


def test_identity_clusters_equal_union_find(spark):
    rng = random.Random(11)
    pats = [{"patient_id": i, "mrn": f"M{rng.randint(0, 40)}",
             "phone": rng.choice([None, f"P{rng.randint(0, 40)}"]),
             "email": rng.choice([None, f" E{rng.randint(0, 40)}@x.org ", f"e{rng.randint(0, 40)}@X.org"]),
             "first_name": "a", "last_name": "b"} for i in range(1, 120)]
    parent = {p["patient_id"]: p["patient_id"] for p in pats}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for p in pats:
        keys = [("m", p["mrn"]), ("p", p["phone"]),
                ("e", p["email"].strip().lower() if p["email"] else None)]
        for k in keys:
            if k[1] is None:
                continue
            if k in owners:
                parent[find(p["patient_id"])] = find(owners[k])
            else:
                owners[k] = p["patient_id"]
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    want = {pid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for pid in g}
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in
           patient_plans.patient_identity_clusters(make(spark, "patients", pats)).collect()}
    assert got == want


def test_bed_turnaround_equals_naive_pairs(spark):
    from helpers import ts
    from wardflow.plans import wards as ward_plans
    w = make(spark, "wards", [{"ward_id": 1, "ward_name": "ICU A", "department": "C",
                               "bed_capacity": 3, "ward_type": "ICU", "floor_number": 1,
                               "nurse_station_contact": "x"}])
    created = ts("2025-01-01 00:00:00")
    stays_ = [  # bed 1: two turnovers; bed 2: one double booking; bed 9 is not a known bed
        (1, 1, "2025-03-01 08:00:00", "2025-03-03 10:00:00"),
        (2, 1, "2025-03-03 16:30:00", "2025-03-05 09:00:00"),
        (3, 1, "2025-03-06 09:00:00", None),
        (4, 2, "2025-03-01 08:00:00", "2025-03-04 08:00:00"),
        (5, 2, "2025-03-02 08:00:00", "2025-03-02 20:00:00"),
        (6, 9, "2025-03-01 08:00:00", "2025-03-02 08:00:00"),
        (7, 9, "2025-03-03 08:00:00", None),
    ]
    adm = make(spark, "admissions", [
        {"admission_id": i, "patient_id": i, "ward_id": 1, "bed_id": b,
         "admission_datetime": ts(a), "discharge_datetime": ts(d) if d else None,
         "created_at": created} for i, b, a, d in stays_])
    (row,) = ward_plans.bed_turnaround(adm, w).collect()
    # bed 1: 6.5 h and 24 h; bed 2: stay 5 starts before stay 4 leaves
    assert (row.beds_used, row.turnovers, row.conflicts) == (2, 2, 1)
    assert row.avg_turnaround_hours == 15.3


def test_identity_clusters_on_a_long_chain(spark):
    # records linked in a chain: each shares a phone with the next
    pats = [{"patient_id": i, "mrn": f"M{i}", "phone": f"P{i // 2}" if i % 2 == 0 else f"P{(i - 1) // 2}",
             "email": f"e{(i + 1) // 2}@x.org", "first_name": "a", "last_name": "b"}
            for i in range(0, 64)]
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in
           patient_plans.patient_identity_clusters(make(spark, "patients", pats)).collect()}
    assert got == {i: (0, 64) for i in range(64)}

"""Loading stay records in pieces ends with the gold stays of a full rebuild."""

import datetime as dt

import pytest
from helpers import make, same_rows, ts
from pyspark.sql import functions as F

from wardflow.plans.loading import gold_of, load_stays
from wardflow.sources.feeds import Feeds
from wardflow.sources.store import TableStore, fresh_dir


def stored(spark, out):
    return TableStore(spark, out).read("gold").collect()


@pytest.mark.parametrize("order", [(0,), (1, 0), (2, 0, 1)])
def test_any_split_ends_like_a_full_rebuild(spark, sf0001, order):
    records, out = Feeds(spark, sf0001).admissions, fresh_dir(spark, "pieces")
    for piece in order:
        batch = records.where(F.pmod(F.xxhash64("admission_id", "created_at"), F.lit(len(order))) == piece)
        load_stays(spark, batch, out)
    assert same_rows(stored(spark, out), gold_of(records).collect())
    assert load_stays(spark, batch, out).count() == 0
    assert same_rows(stored(spark, out), gold_of(records).collect())


def stay(number, patient, came, went, created="2025-02-01 00:00:00", **more):
    a, b = dt.date.fromisoformat(came), dt.date.fromisoformat(went)
    return {"admission_id": number, "patient_id": patient, "admission_date": a, "discharge_date": b, "admission_datetime": ts(came + " 08:00:00"),
            "discharge_datetime": ts(went + " 08:00:00"), "length_of_stay": (b - a).days, "created_at": ts(created), **more}


def test_records_change_other_stays_of_their_patients(spark):
    out = fresh_dir(spark, "corrections")
    first = [stay(1, 7, "2025-01-20", "2025-01-22"), stay(2, 8, "2025-01-20", "2025-01-22"), stay(3, 8, "2025-01-01", "2025-01-05"),
             stay(4, 9, "2025-01-01", "2025-01-02"), stay(5, None, "2025-01-01", "2025-01-02")]
    assert {r.change for r in load_stays(spark, make(spark, "admissions", first), out).collect()} == {"new"}
    late = "2025-03-01 00:00:00"
    batch = [stay(6, 7, "2025-01-02", "2025-01-10", late), stay(3, 9, "2024-12-01", "2024-12-05", late),  # stay 3 moves to patient 9
             stay(5, None, "2025-01-01", "2025-01-02", late, length_of_stay=-1), stay(1, 7, "2025-01-20", "2025-01-25", "2025-01-25 00:00:00")]
    got = {tuple(r)[:4] for r in load_stays(spark, make(spark, "admissions", batch), out).collect()}
    assert got == {(6, "new", False, None), (1, "changed", True, 10), (2, "changed", False, None), (3, "changed", False, None),
                   (4, "changed", True, 27), (5, "removed", None, None)}


def test_first_load_may_be_empty(spark):
    out = fresh_dir(spark, "empty")
    assert load_stays(spark, make(spark, "admissions", []), out).count() == 0
    assert load_stays(spark, make(spark, "admissions", [stay(1, 7, "2025-01-20", "2025-01-22")]), out).count() == 1

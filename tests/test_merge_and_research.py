"""Merged registrations and the de-identified extract on hand-made rows (people invented for the tests)."""

from helpers import d, make, ts

from wardflow.plans import research, warehouse
from wardflow.sources.store import TableStore


def test_merge_keeps_smallest_id_and_is_stable(spark, tmp_path):
    patients = make(spark, "patients", [{"patient_id": i, "mrn": m} for i, m in (
        (3, "A"), (1, "A"), (1, "A"), (7, "a"), (5, None), (6, None), (9, "A"))])
    stays = make(spark, "admissions", [{"admission_id": i, "patient_id": p} for i, p in enumerate((3, 1, 9, 9, None, 404, 5))])
    first = warehouse.merge_patients(spark, patients, {"admissions": stays.union(stays.limit(1))}, f"{tmp_path}/a")
    assert sorted(map(tuple, first.collect())) == [("admissions", 8, 8, 4), ("patients", 7, 4, 0)]
    store = TableStore(spark, f"{tmp_path}/a")
    merged, moved = store.read("patients"), store.read("admissions")
    assert sorted(r.patient_id for r in merged.collect()) == [1, 5, 6, 7]
    assert sorted((r.admission_id, r.patient_id) for r in moved.where("patient_id IS NOT NULL").collect()) == [
        (0, 1), (0, 1), (1, 1), (2, 1), (3, 1), (5, 404), (6, 5)]
    again = warehouse.merge_patients(spark, merged, {"admissions": moved}, f"{tmp_path}/b")
    assert sorted(map(tuple, again.collect())) == [("admissions", 8, 8, 0), ("patients", 4, 4, 0)]


def test_extract_links_tables_and_hides_people(spark, tmp_path):
    feeds = {
        "patients": make(spark, "patients", [{"patient_id": 777001, "mrn": "MRN-SECRET", "first_name": "Invented",
                                              "date_of_birth": d("1930-06-02"), "zip_code": "98765"}]),
        "admissions": make(spark, "admissions", [
            {"admission_id": 888001, "patient_id": 777001, "ward_id": 1, "admission_date": d("2020-06-01"),
             "discharge_date": d("2020-06-04"), "created_at": ts("2020-06-04 00:00:00")},
            {"admission_id": 888002, "patient_id": 777001, "ward_id": 99, "admission_date": d("2024-06-02"),
             "created_at": ts("2024-06-02 00:00:00")},
            {"admission_id": 888003, "patient_id": 404, "created_at": ts("2024-06-02 00:00:00")}]),
        "wards": make(spark, "wards", [{"ward_id": 1, "ward_type": "ICU"}]),
        "diagnoses": make(spark, "diagnoses", []),
        "doses": make(spark, "doses", [{"mar_id": 1, "admission_id": 888001, "medication_id": 17, "status": " given",
                                        "scheduled_datetime": ts("2020-06-02 08:30:00"), "reason_if_not_given": "free words"}] * 2),
        "vitals": make(spark, "vitals", [{"vital_id": 2, "admission_id": 888003, "heart_rate": 70}]),
        "lab_results": make(spark, "lab_results", [
            {"lab_id": i, "admission_id": 888001, "test_value": v} for i, v in enumerate((" 5,5 ", "free words", None))]),
    }
    got = {r.age: r for r in research.research_extract(spark, feeds, str(tmp_path), "own secret").collect()}
    assert set(got) == {89, 90}  # a day short of ninety, then ninety-four
    early, late = got[89], got[90]
    back = (d("2020-06-01") - early.admission_date).days
    assert 1 <= back <= 365 and (d("2024-06-02") - late.admission_date).days == back
    assert (early.discharge_date - early.admission_date).days == 3 and late.discharge_date is None
    assert (early.zip3, early.ward_type, late.ward_type, early.patient_key) == ("987", "ICU", None, late.patient_key)
    store = TableStore(spark, str(tmp_path))
    [dose] = store.read("doses").collect()
    assert (dose.stay_key, dose.status) == (early.stay_key, "GIVEN")
    assert (ts("2020-06-02 08:30:00") - dose.scheduled_datetime).days == back and dose.scheduled_datetime.hour == 8
    assert sorted(r.value or 0 for r in store.read("lab_results").collect()) == [0, 0, 5.5]
    assert store.read("vitals").count() == 0
    written = " ".join(str(r) for t in ("stays", "doses", "lab_results") for r in store.read(t).collect())
    assert not any(w in written for w in ("777001", "888001", "MRN", "Invented", "free words", "98765"))
    other = research.research_extract(spark, feeds, f"{tmp_path}/other", "another").first()
    assert other.patient_key != early.patient_key

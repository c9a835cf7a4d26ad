"""FHIR resources of hand-made rows (people invented for the tests) and of whole tables."""

import json
from pathlib import Path

from helpers import make, ts
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.plans import exchange
from wardflow.sources.feeds import Feeds
from wardflow.sources.store import TableStore


def test_resources_carry_status_and_references(spark):
    link = {"patient_id": 1, "admission_id": 404}
    feeds = {
        "patients": make(spark, "patients", [{"patient_id": 1, "first_name": 'In"vented\n', "gender": " f"}] * 2),
        "admissions": make(spark, "admissions", [{"admission_id": 5, "created_at": ts("2025-01-01 00:00:00"),
                                                  "admission_datetime": ts("2025-01-01 08:00:00")}]),
        "doses": make(spark, "doses", [{"mar_id": i, "status": s, **link} for i, s in enumerate((" given", "HELD", "Refused", "Pending", None))]),
        "procedures": make(spark, "procedures", [{"procedure_event_id": i, "outcome": s} for i, s in enumerate(("aborted ", "Rescheduled", None))]),
        "vitals": make(spark, "vitals", [{"vital_id": 1, "heart_rate": 70, **link}]),
        "lab_results": make(spark, "lab_results", [{"lab_id": 1, **link}, {"lab_id": 2, "test_value": "5"}]),
    }
    rows = exchange.hospital_resources(feeds).collect()
    refs = ("Patient/1", "Encounter/404")
    assert {(r.resource_type, r.resource_id): r[2:5] for r in rows} == {
        ("Patient", "1"): (None, None, None), ("Encounter", "5"): (None, None, "in-progress"),
        **{("MedicationAdministration", str(i)): (*refs, s) for i, s in enumerate(("completed", "on-hold", "not-done", "unknown", "unknown"))},
        **{("Procedure", str(i)): (None, None, s) for i, s in enumerate(("stopped", "not-done", "unknown"))},
        ("Observation", "vital-1"): (*refs, "final"), ("Observation", "lab-1"): (*refs, "registered"), ("Observation", "lab-2"): (None, None, "final")}
    for r in rows:
        found = json.loads(r.json)
        assert "\n" not in r.json and (found["resourceType"], found["id"], found.get("status")) == (r.resource_type, r.resource_id, r.status)
        stay = found.get("context" if r.resource_type == "MedicationAdministration" else "encounter", {})
        assert (found.get("subject", {}).get("reference"), stay.get("reference")) == (r.patient_ref, r.encounter_ref)


def test_files_hold_every_resource_once(spark, sf0001, tmp_path):
    got = jobs.fhir_export(spark, sf0001, str(tmp_path))
    counts = dict(got.groupBy("resource_type").agg(F.count("*")).collect())
    f, store = Feeds(spark, sf0001), TableStore(spark, str(tmp_path))
    assert counts["MedicationAdministration"] == f.doses.select("mar_id").distinct().count()
    assert counts["Observation"] == f.vitals.select("vital_id").distinct().count() + f.lab_results.select("lab_id").distinct().count()
    assert {k: store.read(k, fmt="text").count() for k in counts} == counts


def test_files_take_a_fraction_of_their_text(spark, sf0001, tmp_path):
    jobs.fhir_export(spark, sf0001, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    text = store.read("MedicationAdministration", fmt="text").agg(F.sum(F.length("value"))).first()[0]
    files = Path(store.current_path("MedicationAdministration")).glob("part-*")
    assert sum(f.stat().st_size for f in files) < text / 5

"""Loading FHIR resources from hand-made lines (people and readings invented for the tests)."""

import json

from helpers import ts

from wardflow.plans import intake
from wardflow.sources.store import TableStore

DOSE = {"resourceType": "MedicationAdministration", "id": "7", "status": "completed", "subject": {"reference": "https://other.example/Patient/1"},
        "context": {"reference": "Encounter/5"}, "effectiveDateTime": "2025-03-30T02:30:00.123456+02:00"}
READING = {"resourceType": "Observation", "id": "vital-3", "effectiveDateTime": "2025-01-02", "component": [
    {"code": {"text": "heart_rate"}, "valueQuantity": {"value": 70, "unit": "bpm"}}]}
BROKEN = ['{"resourceType":"Enc', "  not JSON\t", '{"resourceType":"Device","id":"1"}', '{"resourceType":"Patient","id":"x1"}',
          '{"resourceType":"Patient"}', '{"id":"1"}', '{"resourceType":"Patient","id":"1","name":"text"}', "[]", "null"]


def loaded(spark, folder, lines):
    (folder / "in").mkdir(parents=True)
    (folder / "in" / "part.ndjson").write_text("\n".join(lines) + "\n")
    rows = intake.fhir_import(spark, str(folder / "in"), str(folder / "out")).collect()
    return sorted(tuple(r) for r in rows), TableStore(spark, str(folder / "out"))


def test_resends_field_order_and_broken_lines(spark, tmp_path):
    turned = dict(reversed(DOSE.items())) | {"extension": [{"url": "u"}]}
    older = DOSE | {"status": "on-hold", "meta": {"lastUpdated": "2025-01-01T00:00:00+05:00"}}
    newer = DOSE | {"status": "not-done", "meta": {"lastUpdated": "2024-12-31T23:00:00Z"}}
    got, store = loaded(spark, tmp_path, [*map(json.dumps, (DOSE, turned, newer, older, READING)), *BROKEN, "", " "])
    assert got == [("doses", 7, 1, 5, ts("2025-03-30 00:30:00.123456")), ("vitals", 3, None, None, ts("2025-01-02 00:00:00"))]
    assert [r.status for r in store.read("doses").collect()] == ["not-done"]
    assert [(r.heart_rate, r.temperature) for r in store.read("vitals").collect()] == [(70.0, None)]
    assert sorted(r.line for r in store.read("quarantine").collect()) == sorted(BROKEN)


def test_no_lines_give_empty_tables(spark, tmp_path):
    got, store = loaded(spark, tmp_path, [])
    assert got == [] and store.read("patients").columns[0] == "patient_id" and store.read("quarantine").count() == 0


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("{}",)], "value string")
    plan = intake.sorted_lines(lines, intake.feed_tables())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_tables_are_stored_compactly(spark, tmp_path):
    _, store = loaded(spark, tmp_path, [json.dumps(DOSE)])
    for name in ("received", "doses"):
        assert all(f.endswith(".zstd.parquet") for f in store.read(name).inputFiles()), name

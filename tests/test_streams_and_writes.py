"""Laws of the streams and of the jobs that write tables."""

import datetime as dt

import pytest
from helpers import make, rows_of, ts
from pyspark.sql import functions as F

from wardflow.sources.store import TableStore
from wardflow.plans import patients as patient_plans
from wardflow.plans import warehouse
from wardflow.sources.feeds import Feeds
from wardflow.streaming import queries as streams


def _land(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files into ``folder``, in ``order_col`` order."""
    ordered = df.orderBy(order_col).collect()
    size = -(-len(ordered) // pieces)
    for k in range(pieces):
        chunk = ordered[k * size:(k + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                f"{folder}/part-{k:03d}")
    return folder


def _land_files(spark, df, folder, pieces, order_col):
    """Files straight in ``folder`` (the stream source), one per piece."""
    staging = _land(df, folder + "_staging", pieces, order_col)
    names = []
    for k in range(pieces):
        files = [f for f in spark.read.parquet(f"{staging}/part-{k:03d}").inputFiles()]
        names.extend(files)
    return names


def _copy_into(spark, paths, folder):
    for i, p in enumerate(paths):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_stream_independent_of_batches_and_restart(spark, sf0001, tmp_path):
    adm = Feeds(spark, sf0001).admissions
    expected = warehouse.deduplicate_admissions(adm).select(
        "admission_id", "patient_id", "ward_id", "discharge_date", "length_of_stay",
        "total_charges", "created_at").collect()
    one_shot = streams.admissions_upsert_stream(
        spark, f"{sf0001}/admissions.parquet", str(tmp_path / "one")).collect()
    assert rows_of(one_shot) == rows_of(expected)

    pieces = _land_files(spark, adm, str(tmp_path / "parts"), 4, "created_at")
    landing = str(tmp_path / "landing")
    _copy_into(spark, pieces[:2], landing)
    out_root = str(tmp_path / "restarted")
    streams.admissions_upsert_stream(spark, landing, out_root, max_files_per_trigger=1)
    _copy_into(spark, pieces[2:], landing)
    final = streams.admissions_upsert_stream(spark, landing, out_root, max_files_per_trigger=1)
    assert rows_of(final.collect()) == rows_of(expected)


def test_late_older_version_never_overwrites(spark, tmp_path):
    new = {"admission_id": 1, "patient_id": 1, "ward_id": 2, "created_at": ts("2025-02-01 00:00:00")}
    old = {"admission_id": 1, "patient_id": 1, "ward_id": 1, "created_at": ts("2025-01-01 00:00:00")}
    landing = str(tmp_path / "landing")
    make(spark, "admissions", [new]).write.mode("append").parquet(landing)
    out_root = str(tmp_path / "out")
    streams.admissions_upsert_stream(spark, landing, out_root)
    make(spark, "admissions", [old, new]).write.mode("append").parquet(landing)
    (row,) = streams.admissions_upsert_stream(spark, landing, out_root).collect()
    assert (row.ward_id, row.created_at) == (2, new["created_at"])


def test_dose_stream_drops_late_records_and_resends(spark, tmp_path):
    wards = make(spark, "wards", [{"ward_id": 1, "ward_name": "A", "department": "D",
                                   "bed_capacity": 10, "ward_type": "G", "floor_number": 1,
                                   "nurse_station_contact": "x"}])
    adm = make(spark, "admissions", [{"admission_id": 1, "patient_id": 1, "ward_id": 1,
                                      "created_at": ts("2025-01-01 00:00:00")}])
    due = ts("2025-01-01 08:00:00")
    base = {"patient_id": 1, "admission_id": 1, "medication_id": 1, "dosage": "x",
            "scheduled_datetime": due}
    on_time = {**base, "mar_id": 1, "status": "Given", "created_at": due + dt.timedelta(days=30)}
    too_late = {**base, "mar_id": 2, "status": "Given",
                "created_at": due + dt.timedelta(days=30, seconds=1)}
    missed = {**base, "mar_id": 3, "status": " missed", "created_at": due}
    landing = str(tmp_path / "landing")
    out_root = str(tmp_path / "out")
    make(spark, "doses", [missed, on_time]).write.mode("append").parquet(landing)
    streams.dose_stream_ward_adherence(spark, landing, adm, wards, out_root)
    make(spark, "doses", [on_time, too_late]).write.mode("append").parquet(landing)
    (row,) = streams.dose_stream_ward_adherence(spark, landing, adm, wards, out_root).collect()
    assert (row.scheduled, row.given, row.adherence_rate) == (2, 1, 50.0)


def test_current_patient_stream_equals_scd2_current_rows(spark, sf001, tmp_path):
    f = Feeds(spark, sf001)
    current = streams.patient_current_stream(
        spark, f"{sf001}/patient_changes.parquet", f.patients, str(tmp_path / "s"))
    scd2 = patient_plans.patient_scd2(f.patients, f.patient_changes).where("is_current")
    cols = ["patient_id", *patient_plans.TRACKED]
    assert rows_of(current.select(cols).collect()) == rows_of(scd2.select(cols).collect())


# Text made up for the test: separators, quotes, line breaks, empty and null values.
TRICKY = ["plain", "comma, inside", 'quote " inside', "line\nbreak", "", None, '"', "tab\there"]


def test_csv_export_round_trips(spark, sf0001, tmp_path):
    f = Feeds(spark, sf0001)
    tricky = make(spark, "activities", [
        {"activity_id": i, "patient_id": 1, "admission_id": 1, "comments": text,
         "sleep_hours": 7.25, "recorded_datetime": ts("2025-01-01 10:00:00.123456"),
         "created_at": ts("2025-01-01 00:00:00")} for i, text in enumerate(TRICKY)])
    tables = {"activities": tricky, "doses": f.doses, "patients": f.patients}
    out = str(tmp_path / "csv")
    report = {r.table_name: r.row_count for r in warehouse.csv_export(spark, tables, out).collect()}
    for name, df in tables.items():
        back = warehouse.read_csv_export(spark, out, name, df.schema)
        assert report[name] == df.count()
        assert rows_of(back.collect()) == rows_of(df.collect()), name


def test_refresh_is_idempotent_and_resumable(spark, sf0001, tmp_path):
    f = Feeds(spark, sf0001)
    raw = {n: f.table(n) for n in ("admissions", "doses", "vitals", "activities", "patients",
                                   "wards")}
    run = dt.datetime(2026, 1, 1)
    full = str(tmp_path / "full")
    first = warehouse.warehouse_refresh(spark, raw, full, run_ts=run).collect()
    again = warehouse.warehouse_refresh(spark, raw, full, run_ts=run).collect()
    assert first == again
    # an interrupted run: only the first table was published before the stop
    from wardflow.plans import silver
    partial = str(tmp_path / "partial")
    TableStore(spark, partial).write(
        "clean_admissions", silver.clean_admissions(raw["admissions"], run), "night-1")
    resumed = warehouse.warehouse_refresh(spark, raw, partial, run_ts=run, resume="night-1").collect()
    assert resumed == first
    a, b = TableStore(spark, full), TableStore(spark, partial)
    for name in warehouse.REFRESH_ORDER:
        assert rows_of(a.read(name).collect()) == rows_of(b.read(name).collect()), name


def test_bronze_ingest_fails_on_missing_or_empty_source(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.bronze_ingest(spark, str(tmp_path / "nowhere"), str(tmp_path / "b1"))
    empty_dir = tmp_path / "empty"
    make(spark, "wards", []).write.parquet(str(empty_dir / "wards.parquet"))
    with pytest.raises(ValueError):
        warehouse.bronze_ingest(spark, str(empty_dir), str(tmp_path / "b2"), feeds=["wards"])
    report = warehouse.bronze_ingest(spark, sf0001, str(tmp_path / "b3"),
                                     feeds=["admissions"]).collect()
    assert report[0].rows_read == report[0].rows_written == Feeds(spark, sf0001).admissions.count()


def test_feed_dedup_is_idempotent(spark, sf0001, tmp_path):
    f = Feeds(spark, sf0001)
    feeds = {"admissions": f.admissions, "vitals": f.vitals}
    out = str(tmp_path / "d1")
    warehouse.deduplicate_feeds(spark, feeds, out)
    store = TableStore(spark, out)
    again = warehouse.deduplicate_feeds(
        spark, {n: store.read(n) for n in feeds}, str(tmp_path / "d2")).collect()
    assert all(r.copies_removed == 0 for r in again)


def test_dedup_admissions_laws(spark, sf001):
    adm = Feeds(spark, sf001).admissions
    once = warehouse.deduplicate_admissions(adm)
    assert once.count() == adm.select("admission_id").where("admission_id is not null").distinct().count()
    assert once.groupBy("admission_id").count().where(F.col("count") > 1).count() == 0
    assert rows_of(warehouse.deduplicate_admissions(once).collect()) == rows_of(once.collect())


def test_ingest_csv_folder(spark, sf0001, tmp_path):
    f = Feeds(spark, sf0001)
    folder = tmp_path / "csvs"
    folder.mkdir()
    wards_pd = f.wards.toPandas()
    wards_pd[list(reversed(wards_pd.columns))].to_csv(folder / "wards.csv", index=False)
    f.staff.toPandas().to_csv(folder / "staff.csv", index=False)
    (folder / "notes.csv").write_text("a,b\n1,x\n2,y\n")
    report = {r.table_name: r.row_count for r in warehouse.ingest_csv(spark, str(folder), str(tmp_path / "out")).collect()}
    assert report == {"wards": 14, "staff": f.staff.count(), "notes": 2}
    assert rows_of(spark.table("wards").collect()) == rows_of(f.wards.collect())
    assert spark.table("notes").schema["a"].dataType.typeName() == "integer"
    with pytest.raises(FileNotFoundError):
        warehouse.ingest_csv(spark, str(tmp_path / "missing"), str(tmp_path / "out"))
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(ValueError):
        warehouse.ingest_csv(spark, str(empty), str(tmp_path / "out"))


def test_restarted_dose_stream_sees_new_stays(spark, tmp_path):
    wards = make(spark, "wards", [{"ward_id": w, "ward_name": f"W{w}", "department": "D",
                                   "bed_capacity": 10, "ward_type": "G", "floor_number": 1,
                                   "nurse_station_contact": "x"} for w in (1, 2)])
    first = make(spark, "admissions", [{"admission_id": 1, "patient_id": 1, "ward_id": 1,
                                        "created_at": ts("2025-01-01 00:00:00")}])
    both = make(spark, "admissions", [{"admission_id": 1, "patient_id": 1, "ward_id": 1,
                                       "created_at": ts("2025-01-01 00:00:00")},
                                      {"admission_id": 2, "patient_id": 2, "ward_id": 2,
                                       "created_at": ts("2025-01-02 00:00:00")}])
    due = ts("2025-01-03 08:00:00")
    dose = {"patient_id": 1, "medication_id": 1, "dosage": "x", "scheduled_datetime": due,
            "status": "Given", "created_at": due}
    landing, out_root = str(tmp_path / "landing"), str(tmp_path / "out")
    make(spark, "doses", [{**dose, "mar_id": 1, "admission_id": 1}]).write.parquet(landing)
    streams.dose_stream_ward_adherence(spark, landing, first, wards, out_root)
    make(spark, "doses", [{**dose, "mar_id": 2, "admission_id": 2}]).write.mode(
        "append").parquet(landing)
    got = streams.dose_stream_ward_adherence(spark, landing, both, wards, out_root).collect()
    assert sorted((r.ward_id, r.scheduled) for r in got) == [(1, 1), (2, 1)]


def _stay(i: int, **values) -> dict:
    return {"admission_id": i, "patient_id": i, "ward_id": 1, "admission_type": "Emergency",
            "created_at": ts("2025-01-01 00:00:00"), **values}


def test_reused_folder_reports_its_own_run(spark, tmp_path):
    out = str(tmp_path / "dedup")
    small = make(spark, "admissions", [_stay(1), _stay(1), _stay(2)])
    large = make(spark, "admissions", [_stay(i) for i in range(9)])
    for feed, counts in ((large, (9, 9, 0)), (small, (3, 2, 1)), (large, (9, 9, 0))):
        row = warehouse.deduplicate_feeds(spark, {"admissions": feed}, out).first()
        assert (row.rows_in, row.rows_out, row.copies_removed) == counts
    assert TableStore(spark, out).read("admissions").count() == 9


def test_resume_token_skips_published_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    first = store.write("t", spark.range(3), "z-run")
    assert store.write("t", spark.range(5), "z-run") == first
    later = store.write("t", spark.range(4), "a-run")
    assert store.current_path("t") == later and store.current_run("t") == "a-run"


def test_ingest_csv_keeps_columns_by_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "wards.csv").write_text("ward_id,extra,ward_name,bed_capacity\n7,surplus,North,12\n")
    warehouse.ingest_csv(spark, str(folder), str(tmp_path / "out"))
    row = spark.table("wards").first()
    assert (row.ward_id, row.ward_name, row.bed_capacity, row.extra, row.department) == (7, "North", 12, "surplus", None)


def test_jobs_store_what_they_return(spark, sf0001, tmp_path):
    from wardflow import jobs
    for name in ("clean_vitals", "gold_doses", "monthly_kpis", "check_constraints", "quarantine_rejects", "patient_scd2"):
        out = str(tmp_path / name)
        rows = getattr(jobs, name)(spark, sf0001, out_root=out).collect()
        assert rows_of(TableStore(spark, out).read(name).collect()) == rows_of(rows), name


def test_thirty_second_overlap_is_a_double_booking(spark):
    from wardflow.plans.wards import bed_turnaround
    wards = make(spark, "wards", [{"ward_id": 1, "bed_capacity": 2}])
    stays = make(spark, "admissions", [
        _stay(1, bed_id=1, admission_datetime=ts("2025-01-01 08:00:00"), discharge_datetime=ts("2025-01-02 08:00:30")),
        _stay(2, bed_id=1, admission_datetime=ts("2025-01-02 08:00:00"))])
    row = bed_turnaround(stays, wards).first()
    assert (row.turnovers, row.conflicts) == (0, 1)


def test_overdue_alarms_are_raised_closed_and_withdrawn(spark, tmp_path):
    from wardflow.streaming.alarms import overdue_dose_stream

    def dose(number, status, at, written, given=None):
        return {"mar_id": number, "admission_id": 1, "medication_id": 5, "status": status, "scheduled_datetime": ts(f"2025-01-{at}"),
                "administered_datetime": given and ts(f"2025-01-{given}"), "created_at": ts(f"2025-01-{written}")}
    parts = [[dose(1, " missed", "02 08:00:00", "02 09:00:00"), dose(2, "Held", "03 08:00:00", "03 09:00:00")],
             [dose(3, "GIVEN", "02 08:00:00", "03 10:00:00", "02 09:00:00"),  # the late record shows that dose 1 was in time
              dose(4, "Given", "03 12:00:00", "03 12:00:00", "03 12:30:00")],
             [dose(5, "Given", "03 09:00:00", "04 12:00:00", "03 09:00:01"), dose(2, "Held", "03 08:00:00", "03 09:00:00")]]
    landing, out_root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    seen = []
    for k, part in enumerate(parts):
        _copy_into(spark, _land_files(spark, make(spark, "doses", part), str(tmp_path / f"part{k}"), 1, "created_at"), str(landing))
        seen.append(sorted((r.mar_id, r.given_at) for r in overdue_dose_stream(spark, str(landing), out_root).collect()))
    assert seen == [[(1, None), (2, None)], [(2, ts("2025-01-03 12:30:00"))], [(2, ts("2025-01-03 09:00:01"))]]


def test_overdue_alarms_meet_doses_of_the_next_span_after_a_far_future_record(spark, tmp_path):
    from wardflow.streaming import alarms

    def dose(number, status, at, written, given=None):
        return {"mar_id": number, "admission_id": 1, "medication_id": 5, "status": status, "scheduled_datetime": ts(at),
                "administered_datetime": given and ts(given), "created_at": ts(written)}
    parts = [[dose(1, "Missed", "2025-01-11 23:30:00", "2025-01-12 00:00:00"), dose(2, "Held", "2099-01-01 00:00:00", "2025-01-12 00:00:00")],
             [dose(3, "Held", "2025-01-13 08:00:00", "2025-01-13 09:00:00")],
             [dose(4, "Given", "2025-01-12 01:00:00", "2025-01-20 00:00:00", "2025-01-12 01:00:00")]]
    landing, out_root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for k, part in enumerate(parts):
        _copy_into(spark, _land_files(spark, make(spark, "doses", part), str(tmp_path / f"part{k}"), 1, "created_at"), str(landing))
        got = alarms.overdue_dose_stream(spark, str(landing), out_root)
    assert {r.mar_id: r.given_at for r in got.collect()} == {1: ts("2025-01-12 01:00:00"), 2: None, 3: None}


def test_overdue_alarms_need_no_python_call_per_stay(spark):
    from wardflow.streaming.alarms import DAY, MINUTE, _alarms

    stays = spark.createDataFrame([(1, [(7, 5, DAY), (8, 6, DAY)], [(5, DAY + 90 * MINUTE), (6, DAY - 60 * MINUTE)])],
                                  "admission_id long, missed array<struct<mar_id: long, medication_id: long, at: long>>, "
                                  "given array<struct<medication_id: long, at: long>>")
    found = _alarms(stays)
    assert "Pandas" not in (plan := found._jdf.queryExecution().toString()) and "Python" not in plan
    assert {r.mar_id: (r.given_at, r.overdue) for r in found.collect()} == {7: (DAY + 90 * MINUTE, True), 8: (None, False)}


def test_csv_export_splits_a_large_table(spark, tmp_path):
    rows = spark.range(450_000).coalesce(1)
    got = warehouse.csv_export(spark, {"numbers": rows}, str(tmp_path)).first()
    assert got.row_count == 450_000
    assert len(warehouse.read_csv_export(spark, str(tmp_path), "numbers", rows.schema).inputFiles()) == 3


def test_identity_clusters_pass_no_labels_through_the_driver(spark):
    same = make(spark, "patients", [{"patient_id": i, "mrn": "invented"} for i in (1, 2, 3)])
    got = patient_plans.patient_identity_clusters(same)
    assert {tuple(r) for r in got.collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_ingest_csv_shares_a_large_table_among_tasks(spark, tmp_path):
    spark.range(450_000).coalesce(1).write.options(**warehouse.CSV_OPTIONS).csv(f"{tmp_path}/in/numbers.csv")
    got = warehouse.ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").first()
    assert (got.row_count, got.filled) == (450_000, 450_000)
    # every reading task writes a file of its own
    assert len(TableStore(spark, f"{tmp_path}/out").read("numbers").inputFiles()) == 3


def test_tasks_share_one_large_csv_file(spark, tmp_path):
    rows = spark.range(0, 30_000, 1, 1).select("id", F.expr(
        "CASE id % 5 WHEN 0 THEN 'a, \"b\"' WHEN 1 THEN '' WHEN 2 THEN ' c ' WHEN 3 THEN '\"' END").alias("note"))
    broken = rows.withColumn("note", F.when(F.col("id") % 7 == 0, "one\n\"two\",\n").otherwise(F.col("note")))
    for name, table in (("plain", rows), ("broken", broken)):
        table.write.options(**warehouse.CSV_OPTIONS).csv(f"{tmp_path}/in/{name}.csv")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        warehouse.ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    store = TableStore(spark, f"{tmp_path}/out")
    for name, table in (("plain", rows), ("broken", broken)):
        assert rows_of(store.read(name).collect()) == rows_of(table.collect()), name
    # every reading task writes a file of its own
    assert len(store.read("plain").inputFiles()) > 3

"""Streaming versions of the stay, census, patient, adherence and alert feeds.

Each function starts a stream over a feed folder, runs it until the data
available now is consumed (a restart later continues from the checkpoint)
and returns the maintained table as a DataFrame.  Per-key state lives in
Spark's state store; each micro-batch appends the keys it changed to a
change log through an exactly-once sink, and the current table is the
newest row per key of that log (merge on read).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform, is_given, nz, ratio
from wardflow.functions.rules import plausible
from wardflow.plans.common import patients_once, stays
from wardflow.plans.patients import TRACKED
from wardflow.sources.store import TableStore
from wardflow.streaming.feeds import (
    append_sink, read_appended, read_feed_stream, read_upserted, run_to_end, upsert_sink,
)

def _materialise(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write the static side of a stream-static join once per start and read it back.

    Otherwise each micro-batch would re-run the plan that builds it (for
    stays, a de-duplication of the whole admissions feed).  Every start of
    the stream writes a fresh copy, so a restart sees the current input.
    """
    path = store.write(f"_static/{name}", df, uuid.uuid4().hex)
    return store.spark.read.parquet(path)


STAY_COLUMNS = ("patient_id", "ward_id", "discharge_date", "length_of_stay", "total_charges")


def admissions_upsert_stream(spark: SparkSession, source: str, out_root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert stay records into a table keyed by admission_id as they arrive.

    The state store keeps, per stay, the version with the greatest
    ``created_at``; a late older version never replaces a newer one and an
    identical copy changes nothing.
    """
    store = TableStore(spark, out_root)
    raw = read_feed_stream(spark, source, "admissions", max_files_per_trigger)
    latest = (raw.where(F.col("admission_id").isNotNull())
              .groupBy("admission_id")
              .agg(F.max_by(F.struct("created_at", *STAY_COLUMNS), F.col("created_at"))
                   .alias("_v"))
              .select("admission_id", "_v.*"))
    run_to_end(latest.writeStream.outputMode("update")
               .foreachBatch(upsert_sink(store, "stays")),
               f"{out_root}/_checkpoints/stays")
    return conform(read_upserted(store, "stays", ["admission_id"]),
                   "admission_id bigint, patient_id bigint, ward_id bigint, discharge_date date, "
                   "length_of_stay int, total_charges double, created_at timestamp_ntz")


def ward_census_stream(spark: SparkSession, source: str, wards: DataFrame, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Open stays per ward, from the latest version of every stay."""
    held = admissions_upsert_stream(spark, source, out_root, max_files_per_trigger)
    per_ward = (held.where(F.col("discharge_date").isNull())
                .groupBy("ward_id").agg(F.count("*").alias("open_stays")))
    out = (wards.select("ward_id", "bed_capacity").join(per_ward, "ward_id", "left")
           .withColumn("open_stays", nz("open_stays"))
           .withColumn("occupancy_pct", ratio("open_stays", "bed_capacity")))
    return conform(out, "ward_id bigint, open_stays bigint, bed_capacity int, "
                        "occupancy_pct double")


def patient_current_stream(spark: SparkSession, source: str, patients: DataFrame,
                           out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current contact and insurance details per registered patient from the change feed.

    Changes of unregistered patients, and changes dated before the
    registration, are dropped by a stream-static join.  The state keeps the
    change with the greatest (changed_at, change_id) per patient.
    """
    store = TableStore(spark, out_root)
    reg = _materialise(store, "registrations",
                       patients_once(patients, ["effective_date", *TRACKED]))
    changes = read_feed_stream(spark, source, "patient_changes", max_files_per_trigger)
    applicable = (changes.join(reg.select("patient_id", "effective_date"), "patient_id")
                  .where(F.col("changed_at") >= F.col("effective_date").cast("timestamp_ntz")))
    latest = (applicable.groupBy("patient_id")
              .agg(F.max_by(F.struct("changed_at", *TRACKED),
                            F.struct("changed_at", "change_id")).alias("_v"))
              .select("patient_id", "_v.*"))
    run_to_end(latest.writeStream.outputMode("update")
               .foreachBatch(upsert_sink(store, "current")),
               f"{out_root}/_checkpoints/current")
    current = read_upserted(store, "current", ["patient_id"])
    if current is not None:
        current = current.select("patient_id", F.col("changed_at").alias("last_changed_at"),
                                 *[F.col(c).alias(f"_c_{c}") for c in TRACKED])
    out = reg
    if current is not None:
        out = out.join(current, "patient_id", "left")
        for c in TRACKED:
            out = out.withColumn(c, F.when(F.col("last_changed_at").isNotNull(),
                                           F.col(f"_c_{c}")).otherwise(F.col(c)))
    else:
        out = out.withColumn("last_changed_at", F.lit(None).cast("timestamp_ntz"))
    return conform(out, "patient_id bigint, address string, city string, state string, "
                        "zip_code string, phone string, insurance_provider string, "
                        "last_changed_at timestamp_ntz")


def dose_stream_ward_adherence(spark: SparkSession, source: str, admissions: DataFrame,
                               wards: DataFrame, out_root: str, late_days: int = 30,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Adherence per ward and day, updated as dose records arrive.

    Records written more than ``late_days`` after their scheduled time are
    dropped.  The stream logs ward, day and outcome of each dose and keeps no
    state, so files may arrive in any order; re-sent copies are identical and
    counted once when the log is read.  The ward comes from a stream-static
    join with the latest version of each stay.
    """
    store = TableStore(spark, out_root)
    doses = read_feed_stream(spark, source, "doses", max_files_per_trigger)
    on_time = (doses.where(F.col("scheduled_datetime").isNotNull())
               .where(F.col("created_at")
                      <= F.timestamp_add("DAY", F.lit(late_days), F.col("scheduled_datetime"))))
    stay_ward = _materialise(store, "stay_wards", stays(admissions, ["ward_id"])
                             .join(wards.select("ward_id"), "ward_id")
                             .select("admission_id", "ward_id"))
    logged = on_time.join(stay_ward, "admission_id").select(
        "mar_id", "ward_id", F.to_date("scheduled_datetime").alias("day"), is_given().alias("given"))
    run_to_end(logged.writeStream.outputMode("append")
               .foreachBatch(append_sink(store, "ward_doses")),
               f"{out_root}/_checkpoints/ward_doses")
    spec = "ward_id bigint, day date, scheduled bigint, given bigint, adherence_rate double"
    held = read_appended(store, "ward_doses")
    if held is None:
        return conform(spark.createDataFrame([], spec), spec)
    per_day = (held.dropDuplicates(["mar_id"]).groupBy("ward_id", "day")
               .agg(F.count("*").alias("scheduled"), F.count_if("given").alias("given")))
    return conform(per_day.withColumn("adherence_rate", ratio("given", "scheduled")),
                   spec)


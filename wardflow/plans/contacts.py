"""Contact tracing: who shared a ward with an infectious patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.operators.intervals import count_overlaps, next_of_another
from wardflow.plans.common import stays
from wardflow.sources.store import work_root


def infection_exposure(admissions: DataFrame, wards: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per stay with any, the infectious stays of other patients in its ward at the same time, and since when.

    A patient's own stays may overlap too; they are counted apart and taken off.
    """
    infectious = F.max(F.when(F.col("category") == "Infectious", F.col("diagnosis_id")).isNotNull())
    ill = diagnoses.groupBy(F.col("diagnosis_id").alias("primary_diagnosis_id")).agg(infectious.alias("infectious"))
    timed = stays(admissions, ["patient_id", "ward_id", "admission_datetime", "discharge_datetime", "primary_diagnosis_id"]).where(
        "patient_id IS NOT NULL AND admission_datetime IS NOT NULL"
        " AND (discharge_datetime IS NULL OR discharge_datetime > admission_datetime)").join(
        wards.select("ward_id"), "ward_id", "left_semi").join(ill, "primary_diagnosis_id", "left").drop("primary_diagnosis_id", "created_at")
    work_root(admissions.sparkSession)
    timed = timed.checkpoint()
    spread = timed.where("infectious")
    span = ("admission_id", "admission_datetime", "discharge_datetime")
    everyone = count_overlaps(timed, spread, ["ward_id"], *span)
    own = count_overlaps(timed.join(spread.select("patient_id"), "patient_id", "left_semi"), spread, ["ward_id", "patient_id"], *span)
    met = everyone.join(own.withColumnsRenamed({"overlaps": "own", "running": "own_running"}), "admission_id", "left").select(
        "admission_id", (F.col("overlaps") - F.coalesce("own", F.lit(0))).alias("contacts"),
        (F.col("running") - F.coalesce("own_running", F.lit(0))).alias("present")).where("contacts > 0")
    exposed = timed.join(met, "admission_id").checkpoint()
    first = next_of_another(exposed.where("present = 0"), spread, "ward_id", "patient_id", "admission_id", "admission_datetime", "later")
    out = exposed.join(first, "admission_id", "left").withColumn(
        "first_contact", F.when(F.col("present") > 0, F.col("admission_datetime")).otherwise(F.col("later")))
    return conform(out, "admission_id bigint, patient_id bigint, ward_id bigint, contacts bigint, first_contact timestamp_ntz")

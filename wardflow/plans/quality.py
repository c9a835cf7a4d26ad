"""Data-quality checks on the gold tables and declared-key checks on the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardflow.functions.exprs import conform, ratio


def check_duplicate_ids(gold_adm: DataFrame) -> DataFrame:
    """Rows minus distinct non-null admission ids; no row when clean."""
    out = (gold_adm.agg((F.count("*") - F.count_distinct("admission_id")).alias("error_count"))
           .where(F.col("error_count") > 0)
           .withColumn("check_name", F.lit("Duplicate Admission IDs")))
    return conform(out, "check_name string, error_count bigint")


def check_date_ranges(gold_adm: DataFrame) -> DataFrame:
    """Stays discharged before they were admitted; always one row."""
    out = gold_adm.agg(
        F.count_if(F.col("discharge_datetime") < F.col("admission_datetime")).alias("error_count")
    ).withColumn("check_name", F.lit("Invalid Date Ranges"))
    return conform(out, "check_name string, error_count bigint")


def check_orphans(gold_adm: DataFrame, patients: DataFrame) -> DataFrame:
    """Stays whose patient is null or unknown; always one row.

    Patient ids are reduced to distinct values before the anti-join, so
    repeated registrations neither multiply rows nor widen the shuffle.
    """
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    orphans = gold_adm.select("patient_id").join(known, "patient_id", "left_anti")
    out = orphans.agg(F.count("*").alias("error_count")).withColumn(
        "check_name", F.lit("Orphaned Admissions"))
    return conform(out, "check_name string, error_count bigint")


def check_adherence(gold_dose: DataFrame) -> DataFrame:
    """All-time share of gold doses that were given (2 decimals)."""
    given = F.count_if(F.coalesce(F.upper(F.col("status")) == "GIVEN", F.lit(False)))
    out = gold_dose.agg(ratio(given, F.count("*"), 2).alias("value")).withColumn(
        "metric_name", F.lit("Overall Medication Adherence"))
    return conform(out, "metric_name string, value double")


# Declared foreign keys of the raw feeds: (table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("admissions", "patient_id", "patients", "patient_id"),
    ("admissions", "ward_id", "wards", "ward_id"),
    ("admissions", "bed_id", "bed_inventory", "bed_id"),
    ("admissions", "primary_diagnosis_id", "diagnoses", "diagnosis_id"),
    ("admissions", "attending_doctor_id", "staff", "staff_id"),
    ("doses", "patient_id", "patients", "patient_id"),
    ("doses", "admission_id", "admissions", "admission_id"),
    ("doses", "medication_id", "medications", "medication_id"),
    ("doses", "prescribed_by_staff_id", "staff", "staff_id"),
    ("doses", "administered_by_staff_id", "staff", "staff_id"),
    ("vitals", "patient_id", "patients", "patient_id"),
    ("vitals", "admission_id", "admissions", "admission_id"),
    ("vitals", "recorded_by_staff_id", "staff", "staff_id"),
    ("activities", "patient_id", "patients", "patient_id"),
    ("activities", "admission_id", "admissions", "admission_id"),
    ("activities", "recorded_by_staff_id", "staff", "staff_id"),
    ("procedures", "patient_id", "patients", "patient_id"),
    ("procedures", "admission_id", "admissions", "admission_id"),
    ("procedures", "procedure_id", "procedure_catalog", "procedure_id"),
    ("procedures", "performed_by_staff_id", "staff", "staff_id"),
)

# Declared primary keys: the first column of each table.
PRIMARY_KEYS = (
    ("wards", "ward_id"), ("diagnoses", "diagnosis_id"), ("medications", "medication_id"),
    ("procedure_catalog", "procedure_id"), ("staff", "staff_id"), ("patients", "patient_id"),
    ("admissions", "admission_id"), ("doses", "mar_id"), ("vitals", "vital_id"),
    ("activities", "activity_id"), ("procedures", "procedure_event_id"),
)

UNIQUE_KEYS = (("patients", "mrn"),)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared primary, unique and foreign key, zeros included.

    Each table is scanned once, and its key columns become rows.  The values of a foreign
    key are counted beside those of the key that they refer to, in one column per use, so
    a single grouping by value finds repeats as well as values that the parent lacks.
    """
    uses = {(t, c): [(t, c, kind)] for kind, keys in (("primary_key", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)) for t, c in keys}
    for t, c, parent, key in FOREIGN_KEYS:
        uses.setdefault((parent, key), [(parent, key, None)]).append((t, c, "foreign_key"))
    places = [(k, i, *use) for k, same in enumerate(uses.values()) for i, use in enumerate(same)]
    parts = []
    for table in dict.fromkeys(t for _, _, t, _, _ in places):
        text = {f.name for f in tables[table].schema if f.dataType == StringType()}
        parts.append(tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("key"), F.lit(i).alias("use"), F.lit(None if c in text else F.col(c)).cast("bigint").alias("id"),
                     F.lit(F.col(c) if c in text else None).cast("string").alias("text"))
            for k, i, t, c, _ in places if t == table]))))
    slots = range(max(map(len, uses.values())))
    counted = reduce(DataFrame.union, parts).groupBy("key", "id", "text").agg(*[F.count_if(F.col("use") == i).alias(f"n{i}") for i in slots])

    known = F.col("id").isNotNull() | F.col("text").isNotNull()
    repeats = F.greatest(F.col("n0") - 1, F.lit(0))
    found = counted.groupBy("key").agg(
        F.sum(F.when(known, repeats).otherwise(F.col("n0"))).alias("primary_key"), F.sum(F.when(known, repeats)).alias("unique"),
        F.array(*[F.sum(F.when(known & (F.col("n0") == 0), F.col(f"n{i}"))) for i in slots]).alias("missing"))
    declared = counted.sparkSession.createDataFrame(
        [(k, i, t, f"{t}.{c}", kind) for k, i, t, c, kind in places if kind],
        "key int, use int, table_name string, constraint_name string, kind string")
    out = declared.join(found, "key", "left").withColumn("violations", F.coalesce(
        F.when(F.col("kind") == "foreign_key", F.get("missing", "use")).when(F.col("kind") == "unique", F.col("unique"))
        .otherwise(F.col("primary_key")), F.lit(0)))
    return conform(out, "table_name string, constraint_name string, kind string, violations bigint")

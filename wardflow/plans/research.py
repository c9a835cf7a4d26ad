"""De-identified copies of the hospital record for research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.plans.common import patients_once, stays
from wardflow.plans.warehouse import in_parallel
from wardflow.sources.store import TableStore

MAX_SHIFT_DAYS = 365
OLDEST_AGE = 90


def pseudonym(kind: str, key: Column, secret: str) -> Column:
    """A key that stands for an id of one kind; it can't be computed without the secret."""
    return F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), key.cast("string")), 256)


def shift_days(patient: Column, secret: str) -> Column:
    """Days, from 1 to 365, by which all dates of a patient move back."""
    return (F.conv(F.substring(pseudonym("shift", patient, secret), 1, 12), 16, 10).cast("long") % MAX_SHIFT_DAYS + 1).cast("int")


def age_at(day: Column, birth: Column) -> Column:
    """Full years; ages above 90 are given as 90, impossible ones as null."""
    early = F.month(day) * 100 + F.dayofmonth(day) < F.month(birth) * 100 + F.dayofmonth(birth)
    years = F.year(day) - F.year(birth) - early.cast("int")
    return F.when(years >= 0, F.least(years, F.lit(OLDEST_AGE)))


def linked_stays(admissions: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Stays of registered patients with their pseudonyms and day shift beside the true values."""
    known = patients_once(patients, ["date_of_birth", "zip_code"])
    wanted = stays(admissions, ["patient_id", "ward_id", "primary_diagnosis_id", "admission_date", "discharge_date",
                                "length_of_stay", "discharge_disposition"])
    return wanted.join(known, "patient_id").select(
        "*", pseudonym("patient", F.col("patient_id"), secret).alias("patient_key"),
        pseudonym("stay", F.col("admission_id"), secret).alias("stay_key"),
        shift_days(F.col("patient_id"), secret).alias("shift"))


def stay_extract(linked: DataFrame, wards: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One row per stay with shifted dates and coarse details."""
    out = (linked.join(wards.select("ward_id", "ward_type"), "ward_id", "left")
           .join(diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"), "icd10_code"), "primary_diagnosis_id", "left")
           .withColumn("age", age_at(F.col("admission_date"), F.col("date_of_birth")))
           .withColumn("zip3", F.substring("zip_code", 1, 3)))
    for day in ("admission_date", "discharge_date"):
        out = out.withColumn(day, F.date_sub(day, F.col("shift")))
    return conform(out, "patient_key string, stay_key string, admission_date date, discharge_date date, age int, zip3 string, "
                        "icd10_code string, ward_type string, length_of_stay int, discharge_disposition string")


def event_extract(events: DataFrame, key: str, linked: DataFrame, times: list[str], details: dict[str, Column]) -> DataFrame:
    """Events of the linked stays: pseudonyms, times moved like the patient's dates, and the given details."""
    rows = events.where(F.col(key).isNotNull()).dropDuplicates([key]).select("admission_id", *times, *[c.alias(n) for n, c in details.items()])
    return rows.join(linked.select("admission_id", "patient_key", "stay_key", "shift"), "admission_id").select(
        "patient_key", "stay_key", *[F.timestamp_add("DAY", -F.col("shift"), F.col(t)).alias(t) for t in times], *details)


def research_extract(spark: SparkSession, feeds: dict[str, DataFrame], out_root: str, secret: str) -> DataFrame:
    """Write de-identified stays, doses, vital signs and lab results; return the stays.

    A patient keeps one pseudonym and one day shift in every table. Drugs get a pseudonym
    too. Names, contacts, original ids, notes and results in words stay behind.  Each table
    derives the links anew, since a stored table of links would hold true ids.
    """
    store = TableStore(spark, out_root)
    linked = linked_stays(feeds["admissions"], feeds["patients"], secret)
    code = {n: F.upper(F.trim(n)) for n in ("status", "route", "consciousness_level")}
    measures = ("blood_pressure_systolic", "blood_pressure_diastolic", "heart_rate", "temperature", "respiratory_rate",
                "oxygen_saturation", "pain_level")
    tables = {
        "stays": stay_extract(linked, feeds["wards"], feeds["diagnoses"]),
        "doses": event_extract(feeds["doses"], "mar_id", linked, ["scheduled_datetime", "administered_datetime"], {
            "drug_key": pseudonym("drug", F.col("medication_id"), secret), "status": code["status"], "route": code["route"]}),
        "vitals": event_extract(feeds["vitals"], "vital_id", linked, ["recorded_datetime"], {
            **{m: F.col(m) for m in measures}, "consciousness_level": code["consciousness_level"]}),
        "lab_results": event_extract(feeds["lab_results"], "lab_id", linked, ["collected_datetime", "resulted_datetime"], {
            "test_name": F.col("test_name"), "unit_of_measure": F.col("unit_of_measure"),
            "value": F.replace(F.trim("test_value"), F.lit(","), F.lit(".")).try_cast("double")}),
    }
    return in_parallel({n: (lambda n=n, df=df: store.stored(n, df)) for n, df in tables.items()})["stays"]

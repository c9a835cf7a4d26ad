"""The hospital record as HL7 FHIR R4 resources, for exchange with other systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.plans.common import once_by, patients_once, stays
from wardflow.plans.warehouse import in_parallel
from wardflow.sources.store import TableStore

DOSE_STATUS = {"GIVEN": "completed", "HELD": "on-hold", "MISSED": "not-done", "REFUSED": "not-done"}
PROCEDURE_STATUS = {"SUCCESSFUL": "completed", "COMPLICATED": "completed", "ABORTED": "stopped", "RESCHEDULED": "not-done"}
#: Resources repeat their field names, so compressed files take about a tenth of the room; many files let many tasks read them.
FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}
VITAL_SIGNS = ("blood_pressure_systolic", "blood_pressure_diastolic", "heart_rate", "temperature", "respiratory_rate", "oxygen_saturation")


def mapped(text: str, names: dict[str, str]) -> Column:
    """Status code of a source text, whatever its case and outer blanks."""
    plain = F.upper(F.trim(text))
    return F.coalesce(*[F.when(plain == source, code) for source, code in names.items()], F.lit("unknown"))


def instant(time: str) -> Column:
    """A time as FHIR writes it; source times are taken as UTC."""
    return F.concat(F.translate(F.col(time).cast("string"), " ", "T"), F.lit("Z"))


def concept(text: Column | str) -> Column:
    return F.struct((F.col(text) if isinstance(text, str) else text).cast("string").alias("text"))


def resources(rows: DataFrame, kind: str, key: Column, status: Column | None = None, encounter: str | None = "encounter",
              **content: Column) -> DataFrame:
    """Resources of one kind. ``encounter`` names the JSON field that refers to the stay; None leaves out that reference."""
    def reference(to: str, column: str) -> Column:
        return F.concat(F.lit(f"{to}/"), F.col(column).cast("string"))

    nothing = F.lit(None).cast("string")
    found = rows.select(
        F.lit(kind).alias("resource_type"), key.alias("resource_id"),
        (nothing if kind == "Patient" else reference("Patient", "patient_id")).alias("patient_ref"),
        (reference("Encounter", "admission_id") if encounter else nothing).alias("encounter_ref"),
        (nothing if status is None else status).alias("status"), *[c.alias(f"_{n}") for n, c in content.items()])
    fields = [F.col("resource_type").alias("resourceType"), F.col("resource_id").alias("id"), F.col("status")]
    for name, ref in (("subject", "patient_ref"), (encounter, "encounter_ref")):
        if name:
            fields.append(F.when(F.col(ref).isNotNull(), F.struct(F.col(ref).alias("reference"))).alias(name))
    return found.withColumn("json", F.to_json(F.struct(*fields, *[F.col(f"_{n}").alias(n) for n in content])))


def hospital_resources(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per patient, stay, dose, procedure, vital-signs reading and lab result."""
    def once(feed: str, key: str, *columns: str) -> DataFrame:
        return once_by(feeds[feed], key, ["patient_id", "admission_id", *columns])

    def text(key: str, prefix: str = "") -> Column:
        return F.concat(F.lit(prefix), F.col(key).cast("string"))

    sex = F.upper(F.substring(F.trim("gender"), 1, 1))
    measures = F.array(*[F.when(F.col(m).isNotNull(), F.struct(
        concept(F.lit(m)).alias("code"), F.struct(F.col(m).cast("double").alias("value")).alias("valueQuantity"))) for m in VITAL_SIGNS])
    parts = [
        resources(patients_once(feeds["patients"], ["mrn", "first_name", "last_name", "gender", "date_of_birth"]), "Patient",
                  text("patient_id"), encounter=None, identifier=F.array(F.struct(F.col("mrn").alias("value"))),
                  name=F.array(F.struct(F.col("last_name").alias("family"), F.array("first_name").alias("given"))),
                  gender=F.when(sex == "M", "male").when(sex == "F", "female").when(sex.isNotNull(), "other"),
                  birthDate=F.col("date_of_birth").cast("string")),
        resources(stays(feeds["admissions"], ["patient_id", "discharge_date", "admission_datetime", "discharge_datetime"]), "Encounter",
                  text("admission_id"), F.when(F.col("discharge_date").isNull(), "in-progress").otherwise("finished"), encounter=None,
                  **{"class": F.struct(F.lit("http://terminology.hl7.org/CodeSystem/v3-ActCode").alias("system"), F.lit("IMP").alias("code"))},
                  period=F.struct(instant("admission_datetime").alias("start"), instant("discharge_datetime").alias("end"))),
        resources(once("doses", "mar_id", "medication_id", "status", "scheduled_datetime", "administered_datetime"), "MedicationAdministration",
                  text("mar_id"), mapped("status", DOSE_STATUS), encounter="context", medicationCodeableConcept=concept("medication_id"),
                  effectiveDateTime=instant("administered_datetime"),
                  # a dose not given has no moment of its own, only the time from which it was due
                  effectivePeriod=F.when(F.col("administered_datetime").isNull() & F.col("scheduled_datetime").isNotNull(),
                                         F.struct(instant("scheduled_datetime").alias("start")))),
        resources(once("procedures", "procedure_event_id", "procedure_id", "outcome", "actual_datetime"), "Procedure",
                  text("procedure_event_id"), mapped("outcome", PROCEDURE_STATUS), code=concept("procedure_id"),
                  performedDateTime=instant("actual_datetime")),
        resources(once("vitals", "vital_id", "recorded_datetime", *VITAL_SIGNS), "Observation", text("vital_id", "vital-"), F.lit("final"),
                  code=concept(F.lit("Vital signs")), effectiveDateTime=instant("recorded_datetime"), component=F.array_compact(measures)),
        resources(once("lab_results", "lab_id", "test_name", "test_value", "collected_datetime"), "Observation", text("lab_id", "lab-"),
                  F.when(F.col("test_value").isNull(), "registered").otherwise("final"), code=concept("test_name"),
                  effectiveDateTime=instant("collected_datetime"), valueString=F.col("test_value")),
    ]
    spec = "resource_type string, resource_id string, patient_ref string, encounter_ref string, status string, json string"
    return reduce(DataFrame.union, [conform(p, spec) for p in parts])


def fhir_export(spark: SparkSession, feeds: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write all resources as gzipped newline-delimited JSON, one folder per resource type, and return them."""
    store = TableStore(spark, out_root)
    found = store.stored("resources", hospital_resources(feeds))
    kinds = ("Patient", "Encounter", "MedicationAdministration", "Procedure", "Observation")
    in_parallel({k: (lambda k=k: store.write(k, found.where(F.col("resource_type") == k).select("json"), fmt="text", **FILE_OPTIONS)) for k in kinds})
    return found

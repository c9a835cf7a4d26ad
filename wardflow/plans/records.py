"""Patient record views, for one patient or stay or a whole cohort.

Each view takes an optional ``keys`` frame (patient or admission ids) and
answers for all of them at once with a semi-join; per-key limits are
``row_number`` windows, which Spark pre-limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, conform, date_lit, full_name, mean, midnight_days_before,
)
from wardflow.operators.ranking import restrict_to, top_n, top_n_per_key
from wardflow.plans.common import once_by, patients_once, stays
from wardflow.plans.prepare import bed_inventory


def _age(as_of) -> F.Column:
    """Whole years as the patient page computes them: days / 365, floored."""
    return F.floor(F.datediff(date_lit(as_of), F.col("date_of_birth")) / 365)


def _stay_card(admissions, wards, diagnoses, staff, cols) -> DataFrame:
    """Stays joined to ward, diagnosis, attending doctor (inner) and bed (left)."""
    s = stays(admissions, ["patient_id", "ward_id", "bed_id", "primary_diagnosis_id",
                           "attending_doctor_id", "admission_date", "discharge_date", *cols])
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name", "severity_level")
    doctors = once_by(staff, "staff_id", ["first_name", "last_name"]).select(
        F.col("staff_id").alias("attending_doctor_id"),
        full_name("first_name", "last_name").alias("doctor_name"))
    beds = bed_inventory(wards).select("bed_id", "bed_number")
    return (s.join(wards.select("ward_id", "ward_name"), "ward_id")
            .join(dx, "primary_diagnosis_id")
            .join(doctors, "attending_doctor_id")
            .join(beds, "bed_id", "left"))


def _like_term(term: str) -> str:
    """``%term%``; % and _ in the term stay wildcards, a backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def search_patients(patients: DataFrame, admissions: DataFrame, wards: DataFrame,
                    diagnoses: DataFrame, staff: DataFrame, term: str = "",
                    as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Latest stays whose MRN, patient name or ward matches ``term``."""
    pattern = _like_term(term)
    people = patients_once(patients, ["mrn", "first_name", "last_name", "date_of_birth"])
    card = _stay_card(admissions, wards, diagnoses, staff, []).join(people, "patient_id")
    name = full_name("first_name", "last_name")
    hit = (F.coalesce(F.col("mrn").like(pattern), F.lit(False))
           | F.coalesce(F.lower(name).like(pattern.lower()), F.lit(False))
           | F.coalesce(F.lower(F.col("ward_name")).like(pattern.lower()), F.lit(False)))
    found = (card.where(hit)
             .withColumn("patient_name", name)
             .withColumn("age", _age(as_of)))
    out = top_n(found, [F.col("admission_date").desc_nulls_last(),
                        F.col("admission_id").desc()], n)
    return conform(out, "admission_id bigint, patient_id bigint, mrn string, patient_name string, "
                        "age int, admission_date date, discharge_date date, ward_name string, "
                        "bed_number string, diagnosis_name string, doctor_name string")


def patient_details(patients: DataFrame, admissions: DataFrame, wards: DataFrame,
                    diagnoses: DataFrame, staff: DataFrame, as_of=DEFAULT_AS_OF,
                    keys: DataFrame | None = None) -> DataFrame:
    """Patient card: demographics and the latest stay that has ward, diagnosis and doctor."""
    card = restrict_to(_stay_card(admissions, wards, diagnoses, staff, []), keys, "patient_id")
    latest = top_n_per_key(card.where(F.col("patient_id").isNotNull()), "patient_id",
                           [F.col("admission_date").desc_nulls_last(),
                            F.col("admission_id").desc()], 1).drop("rank")
    people = patients_once(patients, ["mrn", "first_name", "last_name", "date_of_birth",
                                      "gender", "blood_type", "insurance_provider"])
    t = date_lit(as_of)
    out = (latest.join(people, "patient_id")
           .withColumn("age", _age(as_of))
           .withColumn("los_days", F.datediff(F.coalesce(F.col("discharge_date"), t),
                                              F.col("admission_date"))))
    return conform(out, "patient_id bigint, mrn string, first_name string, last_name string, "
                        "date_of_birth date, gender string, blood_type string, "
                        "insurance_provider string, age int, admission_id bigint, "
                        "admission_date date, discharge_date date, ward_name string, "
                        "bed_number string, diagnosis_name string, severity_level string, "
                        "doctor_name string, los_days int")


def _staff_names(staff: DataFrame, key: str, name: str) -> DataFrame:
    return once_by(staff, "staff_id", ["first_name", "last_name"]).select(
        F.col("staff_id").alias(key), full_name("first_name", "last_name").alias(name))


def stay_medications(doses: DataFrame, medications: DataFrame, staff: DataFrame,
                     as_of=DEFAULT_AS_OF, keys: DataFrame | None = None) -> DataFrame:
    """Medication chart of each stay for the last three days, newest first."""
    recent = doses.where(F.col("scheduled_datetime") >= midnight_days_before(as_of, 3))
    d = once_by(recent, "mar_id", ["admission_id", "medication_id", "administered_by_staff_id",
                                   "scheduled_datetime", "administered_datetime", "dosage",
                                   "route", "status", "reason_if_not_given"])
    d = restrict_to(d, keys, "admission_id")
    meds = medications.select("medication_id", "drug_name", "dosage_form")
    out = (d.join(meds, "medication_id")
           .join(_staff_names(staff, "administered_by_staff_id", "given_by"),
                 "administered_by_staff_id", "left")
           .withColumn("scheduled_day", F.date_format("scheduled_datetime", "yyyy-MM-dd"))
           .withColumn("scheduled_time", F.date_format("scheduled_datetime", "HH:mm"))
           .orderBy(F.col("scheduled_datetime").desc(), F.col("mar_id").desc()))
    return conform(out, "admission_id bigint, mar_id bigint, drug_name string, "
                        "dosage_form string, dosage string, route string, status string, "
                        "scheduled_datetime timestamp_ntz, administered_datetime timestamp_ntz, "
                        "reason_if_not_given string, given_by string, scheduled_day string, "
                        "scheduled_time string")


VITAL_MEASURES = ("blood_pressure_systolic", "blood_pressure_diastolic", "heart_rate",
                  "temperature", "respiratory_rate", "oxygen_saturation", "pain_level",
                  "consciousness_level")


def stay_vitals(vitals: DataFrame, as_of=DEFAULT_AS_OF,
                keys: DataFrame | None = None) -> DataFrame:
    """Vital-sign chart of each stay for the last three days, values as recorded."""
    recent = vitals.where(F.col("recorded_datetime") >= midnight_days_before(as_of, 3))
    v = once_by(recent, "vital_id", ["admission_id", "recorded_datetime", *VITAL_MEASURES])
    out = (restrict_to(v, keys, "admission_id")
           .orderBy(F.col("recorded_datetime").desc(), F.col("vital_id").desc()))
    return conform(out, "admission_id bigint, vital_id bigint, recorded_datetime timestamp_ntz, "
                        "blood_pressure_systolic int, blood_pressure_diastolic int, "
                        "heart_rate int, temperature double, respiratory_rate int, "
                        "oxygen_saturation int, pain_level int, consciousness_level string")


def stay_activities(activities: DataFrame, staff: DataFrame, keys: DataFrame | None = None,
                    n: int = 7) -> DataFrame:
    """Latest seven daily assessments of each stay with recorder and mean meal intake."""
    meals = ["breakfast_percent_consumed", "lunch_percent_consumed", "dinner_percent_consumed"]
    a = once_by(activities.where(F.col("activity_date").isNotNull()), "activity_id",
                ["admission_id", "activity_date", "mobility_score", "self_care_score",
                 "pain_level", "mood", "mental_status", "comments", "recorded_by_staff_id",
                 *meals])
    a = restrict_to(a, keys, "admission_id")
    ranked = top_n_per_key(a, "admission_id", [F.col("activity_date").desc(),
                                               F.col("activity_id").desc()], n)
    meal_sum = sum(F.coalesce(F.col(m), F.lit(0)) for m in meals)
    meal_n = sum(F.when(F.col(m).isNotNull(), 1).otherwise(0) for m in meals)
    out = (ranked.join(_staff_names(staff, "recorded_by_staff_id", "recorded_by"),
                       "recorded_by_staff_id", "left")
           .withColumn("avg_meal_percent", mean(meal_sum, meal_n, 0)))
    return conform(out, "admission_id bigint, rank int, activity_id bigint, activity_date date, "
                        "mobility_score int, self_care_score int, pain_level int, mood string, "
                        "mental_status string, comments string, recorded_by string, "
                        "avg_meal_percent double")


def stay_procedures(procedures: DataFrame, procedure_catalog: DataFrame, staff: DataFrame,
                    keys: DataFrame | None = None) -> DataFrame:
    """All procedures of each stay with name, type, times, outcome and performer."""
    p = once_by(procedures, "procedure_event_id",
                ["admission_id", "procedure_id", "performed_by_staff_id", "scheduled_datetime",
                 "actual_datetime", "duration_minutes", "outcome", "notes"])
    p = restrict_to(p, keys, "admission_id")
    cat = procedure_catalog.select("procedure_id", "procedure_name", "procedure_type")
    out = (p.join(cat, "procedure_id")
           .join(_staff_names(staff, "performed_by_staff_id", "performed_by"),
                 "performed_by_staff_id", "left")
           .orderBy(F.col("actual_datetime").desc_nulls_last(),
                    F.col("procedure_event_id").desc()))
    return conform(out, "admission_id bigint, procedure_event_id bigint, procedure_name string, "
                        "procedure_type string, scheduled_datetime timestamp_ntz, "
                        "actual_datetime timestamp_ntz, duration_minutes int, outcome string, "
                        "notes string, performed_by string")


def patient_history(admissions: DataFrame, wards: DataFrame, diagnoses: DataFrame,
                    as_of=DEFAULT_AS_OF, keys: DataFrame | None = None,
                    n: int = 10) -> DataFrame:
    """Ten latest earlier stays of each patient discharged before the report date."""
    s = stays(admissions, ["patient_id", "ward_id", "primary_diagnosis_id", "admission_date",
                           "discharge_date", "length_of_stay", "admission_type",
                           "discharge_disposition"]).where(
        F.col("patient_id").isNotNull() & (F.col("discharge_date") < date_lit(as_of)))
    s = restrict_to(s, keys, "patient_id")
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name")
    joined = (s.join(wards.select("ward_id", "ward_name"), "ward_id")
              .join(dx, "primary_diagnosis_id"))
    out = top_n_per_key(joined, "patient_id", [F.col("admission_date").desc_nulls_last(),
                                               F.col("admission_id").desc()], n)
    return conform(out, "patient_id bigint, rank int, admission_id bigint, admission_date date, "
                        "discharge_date date, length_of_stay int, admission_type string, "
                        "ward_name string, diagnosis_name string, discharge_disposition string")

"""Declared schemas of the raw hospital feeds.

Every feed is read with one fixed schema, columns matched by name, so a
column missing from a file reads as null instead of shifting the others.
Keys are ``bigint`` so ids can grow; event times are timestamps without a
zone (``timestamp_ntz``), as the source systems record local wall-clock
time.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

# Fixed reference catalogs: small, change rarely, first column unique.
CATALOGS = ("wards", "diagnoses", "medications", "procedure_catalog")

# Feeds that grow with the hospital's activity.
GROWING = (
    "staff",
    "patients",
    "patient_changes",
    "admissions",
    "doses",
    "vitals",
    "activities",
    "procedures",
)

FEEDS = CATALOGS + GROWING

# Feeds that the nightly load leaves out: they are read where they lie.
CARE = ("care_plan_goals", "lab_results")

DDL = {
    "wards": (
        "ward_id bigint, ward_name string, department string, bed_capacity int, "
        "ward_type string, floor_number int, nurse_station_contact string"
    ),
    "diagnoses": (
        "diagnosis_id bigint, icd10_code string, diagnosis_name string, "
        "category string, severity_level string"
    ),
    "medications": (
        "medication_id bigint, drug_name string, generic_name string, drug_class string, "
        "dosage_form string, manufacturer string, cost_per_unit double, "
        "contraindications string"
    ),
    "procedure_catalog": (
        "procedure_id bigint, procedure_name string, procedure_type string, "
        "department string, avg_duration_minutes int, base_cost double, "
        "requires_anesthesia boolean"
    ),
    "staff": (
        "staff_id bigint, first_name string, last_name string, role string, "
        "department string, shift_pattern string, qualifications string, "
        "hire_date date, is_active boolean"
    ),
    "patients": (
        "patient_id bigint, mrn string, first_name string, last_name string, "
        "date_of_birth date, gender string, blood_type string, address string, "
        "city string, state string, zip_code string, phone string, email string, "
        "insurance_provider string, emergency_contact_name string, "
        "emergency_contact_phone string, effective_date date, end_date date, "
        "is_current boolean"
    ),
    "patient_changes": (
        "change_id bigint, patient_id bigint, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, address string, city string, state string, "
        "zip_code string, phone string, insurance_provider string, source_system string"
    ),
    "admissions": (
        "admission_id bigint, patient_id bigint, ward_id bigint, bed_id bigint, "
        "admission_date date, admission_datetime timestamp_ntz, discharge_date date, "
        "discharge_datetime timestamp_ntz, admission_type string, chief_complaint string, "
        "primary_diagnosis_id bigint, secondary_diagnosis_ids string, "
        "attending_doctor_id bigint, length_of_stay int, is_readmission boolean, "
        "readmission_days_since_discharge int, discharge_disposition string, "
        "total_charges double, created_at timestamp_ntz"
    ),
    "doses": (
        "mar_id bigint, patient_id bigint, admission_id bigint, medication_id bigint, "
        "prescribed_by_staff_id bigint, administered_by_staff_id bigint, "
        "scheduled_datetime timestamp_ntz, administered_datetime timestamp_ntz, "
        "dosage string, route string, status string, reason_if_not_given string, "
        "vital_signs_before string, vital_signs_after string, created_at timestamp_ntz"
    ),
    "vitals": (
        "vital_id bigint, patient_id bigint, admission_id bigint, "
        "recorded_datetime timestamp_ntz, recorded_by_staff_id bigint, "
        "blood_pressure_systolic int, blood_pressure_diastolic int, heart_rate int, "
        "temperature double, respiratory_rate int, oxygen_saturation int, "
        "pain_level int, consciousness_level string, created_at timestamp_ntz"
    ),
    "activities": (
        "activity_id bigint, patient_id bigint, admission_id bigint, activity_date date, "
        "recorded_by_staff_id bigint, recorded_datetime timestamp_ntz, "
        "mobility_score int, mobility_notes string, self_care_score int, "
        "breakfast_percent_consumed int, lunch_percent_consumed int, "
        "dinner_percent_consumed int, feeding_assistance_needed boolean, "
        "bathroom_independence boolean, continent_bladder boolean, "
        "continent_bowel boolean, output_notes string, mental_status string, "
        "mood string, pain_level int, pain_location string, "
        "pain_management_effectiveness int, sleep_quality int, sleep_hours double, "
        "comments string, created_at timestamp_ntz"
    ),
    "procedures": (
        "procedure_event_id bigint, patient_id bigint, admission_id bigint, "
        "procedure_id bigint, performed_by_staff_id bigint, "
        "scheduled_datetime timestamp_ntz, actual_datetime timestamp_ntz, "
        "duration_minutes int, outcome string, complications string, notes string, "
        "procedure_charges double, created_at timestamp_ntz"
    ),
    "care_plan_goals": (
        "goal_id bigint, patient_id bigint, admission_id bigint, goal_type string, "
        "goal_description string, target_date date, status string, progress_pct int, "
        "created_by_staff_id bigint, created_datetime timestamp_ntz, "
        "last_updated_datetime timestamp_ntz"
    ),
    "lab_results": (
        "lab_id bigint, patient_id bigint, admission_id bigint, test_type string, "
        "test_name string, ordered_by_staff_id bigint, collected_datetime timestamp_ntz, "
        "resulted_datetime timestamp_ntz, test_value string, unit_of_measure string, "
        "reference_range string, abnormal_flag string, lab_department string"
    ),
}

# The first column of every feed is its record id.
ID_COLUMN = {name: ddl.split(" ", 1)[0] for name, ddl in DDL.items()}


@lru_cache(maxsize=None)
def schema(name: str) -> StructType:
    """The declared ``StructType`` of a feed (parsed once per process)."""
    return StructType.fromDDL(DDL[name])

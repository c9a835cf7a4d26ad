"""Bronze to silver: typing, normalising and rejecting raw rows.

Every build is a single narrow pass (filter and project, no shuffle).  The
same rules, in the same order, name the reason of every rejected row in
``quarantine_rejects``, so each raw row ends in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_RUN_TS, conform, ts_lit
from wardflow.functions.rules import DOSE_STATUSES, SILVER_ON_TIME_MINUTES, VITAL_RANGES


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, each first truncated to the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


# --- admissions -----------------------------------------------------------

def _admission_reason(keep_open_stays: bool) -> Column:
    """First broken rule of a raw stay, or null when the row is kept."""
    adm, dis = F.col("admission_datetime"), F.col("discharge_datetime")
    los = F.col("length_of_stay")
    open_ok = F.lit(keep_open_stays) & dis.isNull() & los.isNull()
    return (F.when(F.col("admission_date").isNull(), "no_admission_date")
            .when(adm.isNull(), "no_admission_time")
            .when(open_ok, F.lit(None))
            .when(dis.isNull(), "no_discharge_time")
            .when(dis < adm, "discharge_before_admission")
            .when(los.isNull() | (los < 0), "bad_length_of_stay"))


SILVER_ADMISSIONS = (
    "admission_id bigint, patient_id bigint, ward_id bigint, bed_id bigint, "
    "admission_date date, admission_datetime timestamp_ntz, discharge_date date, "
    "discharge_datetime timestamp_ntz, admission_type string, chief_complaint string, "
    "primary_diagnosis_id bigint, secondary_diagnosis_ids string, attending_doctor_id bigint, "
    "length_of_stay int, is_readmission boolean, readmission_days_since_discharge int, "
    "discharge_disposition string, total_charges decimal(12,2), "
    "processed_timestamp timestamp_ntz")


def clean_admissions(raw: DataFrame, run_ts=DEFAULT_RUN_TS,
                     keep_open_stays: bool = False) -> DataFrame:
    """Silver stays: typed, admission type normalised, charges in cents.

    Keeps rows with an admission date and time, a discharge time not before
    admission and a non-negative length of stay.  With ``keep_open_stays``
    stays with neither discharge time nor length are kept as well.
    Repeated rows are kept; de-duplication is a separate step.
    """
    out = (raw.where(_admission_reason(keep_open_stays).isNull())
           .withColumn("admission_type", F.upper(F.trim("admission_type")))
           .withColumn("total_charges", F.col("total_charges").cast("decimal(12,2)"))
           .withColumn("processed_timestamp", ts_lit(run_ts)))
    return conform(out, SILVER_ADMISSIONS)


# --- doses ----------------------------------------------------------------

def _dose_reason() -> Column:
    return (F.when(F.col("scheduled_datetime").isNull(), "no_scheduled_time")
            .when(~F.coalesce(F.col("status").isin(*DOSE_STATUSES), F.lit(False)),
                  "unknown_status"))


SILVER_DOSES = (
    "mar_id bigint, patient_id bigint, admission_id bigint, medication_id bigint, "
    "prescribed_by_staff_id bigint, administered_by_staff_id bigint, "
    "scheduled_datetime timestamp_ntz, administered_datetime timestamp_ntz, dosage string, "
    "route string, status string, reason_if_not_given string, given_on_time boolean, "
    "processed_timestamp timestamp_ntz")


def clean_doses(raw: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver doses: only scheduled doses with a known status; one-hour on-time flag.

    The status must be spelled exactly as the source defines it; variants in
    case or with blanks are rejected rather than guessed.
    """
    delay = minutes_between(F.col("scheduled_datetime"), F.col("administered_datetime"))
    on_time = ((F.col("status") == "Given") & F.col("administered_datetime").isNotNull()
               & (F.abs(delay) <= SILVER_ON_TIME_MINUTES))
    out = (raw.where(_dose_reason().isNull())
           .withColumn("given_on_time", F.coalesce(on_time, F.lit(False)))
           .withColumn("dosage", F.trim("dosage"))
           .withColumn("route", F.upper(F.trim("route")))
           .withColumn("status", F.upper(F.trim("status")))
           .withColumn("processed_timestamp", ts_lit(run_ts)))
    return conform(out, SILVER_DOSES)


# --- vitals ---------------------------------------------------------------

SILVER_VITALS = (
    "vital_id bigint, patient_id bigint, admission_id bigint, recorded_datetime timestamp_ntz, "
    "recorded_by_staff_id bigint, blood_pressure_systolic int, blood_pressure_diastolic int, "
    "heart_rate int, temperature decimal(4,1), respiratory_rate int, oxygen_saturation int, "
    "pain_level int, consciousness_level string, processed_timestamp timestamp_ntz")


def clean_vitals(raw: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver vital signs: rows without a time dropped; implausible measures nulled."""
    out = raw.where(F.col("recorded_datetime").isNotNull())
    for name, (lo, hi) in VITAL_RANGES.items():
        out = out.withColumn(name, F.when(F.col(name).between(lo, hi), F.col(name)))
    out = (out.withColumn("temperature", F.col("temperature").cast("decimal(4,1)"))
           .withColumn("processed_timestamp", ts_lit(run_ts)))
    return conform(out, SILVER_VITALS)


# --- activities -----------------------------------------------------------

SILVER_ACTIVITIES = (
    "activity_id bigint, patient_id bigint, admission_id bigint, activity_date date, "
    "recorded_by_staff_id bigint, recorded_datetime timestamp_ntz, mobility_score int, "
    "mobility_notes string, self_care_score int, breakfast_percent_consumed int, "
    "lunch_percent_consumed int, dinner_percent_consumed int, "
    "feeding_assistance_needed boolean, bathroom_independence boolean, "
    "continent_bladder boolean, continent_bowel boolean, output_notes string, "
    "mental_status string, mood string, pain_level int, pain_location string, "
    "pain_management_effectiveness int, sleep_quality int, sleep_hours decimal(4,1), "
    "comments string, processed_timestamp timestamp_ntz")


def clean_activities(raw: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver daily assessments: rows without a date dropped; free text untouched."""
    out = (raw.where(F.col("activity_date").isNotNull())
           .withColumn("sleep_hours", F.col("sleep_hours").cast("decimal(4,1)"))
           .withColumn("processed_timestamp", ts_lit(run_ts)))
    return conform(out, SILVER_ACTIVITIES)


# --- quarantine -----------------------------------------------------------

def quarantine_rejects(admissions: DataFrame, doses: DataFrame, vitals: DataFrame,
                       activities: DataFrame) -> DataFrame:
    """Every raw row a silver build drops, with the first rule it broke."""
    parts = [
        ("admissions", admissions, "admission_id", _admission_reason(False)),
        ("doses", doses, "mar_id", _dose_reason()),
        ("vitals", vitals, "vital_id",
         F.when(F.col("recorded_datetime").isNull(), "no_recorded_time")),
        ("activities", activities, "activity_id",
         F.when(F.col("activity_date").isNull(), "no_activity_date")),
    ]
    frames = [df.select(F.lit(name).alias("source_table"), F.col(key).alias("record_id"),
                        reason.alias("reason")).where(F.col("reason").isNotNull())
              for name, df, key, reason in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return conform(out, "source_table string, record_id bigint, reason string")

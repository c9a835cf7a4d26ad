"""Silver to gold: derived clinical fields and the two pre-aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, DEFAULT_RUN_TS, conform, date_lit, mean, ratio, ts_lit,
)
from wardflow.functions.rules import GOLD_ON_TIME_MINUTES, READMISSION_DAYS
from wardflow.operators.sequence import latest_prior_date
from wardflow.plans.clinical import crisis_flag, hypoxia_flag
from wardflow.plans.prepare import date_dimension
from wardflow.plans.silver import (
    SILVER_ACTIVITIES, SILVER_DOSES, SILVER_VITALS, minutes_between,
)

GOLD_ADMISSIONS = (
    "admission_id bigint, patient_id bigint, ward_id bigint, bed_id bigint, "
    "admission_date date, admission_datetime timestamp_ntz, discharge_date date, "
    "discharge_datetime timestamp_ntz, admission_type string, chief_complaint string, "
    "primary_diagnosis_id bigint, secondary_diagnosis_ids string, attending_doctor_id bigint, "
    "length_of_stay int, is_readmission boolean, readmission_days_since_discharge int, "
    "discharge_disposition string, total_charges decimal(12,2), admission_date_id bigint, "
    "created_at timestamp_ntz")


def gold_admissions(silver: DataFrame, run_ts=DEFAULT_RUN_TS,
                    calendar: DataFrame | None = None) -> DataFrame:
    """Gold stays with a recomputed 30-day readmission flag and calendar key.

    ``readmission_days_since_discharge`` counts days from the patient's
    latest discharge strictly before this admission date, whichever stay it
    belongs to (stays may overlap).  It is a backward as-of join, computed
    on one row per (patient, day) so a patient with very many stays does not
    make one task large.
    """
    spark = silver.sparkSession
    cal = calendar if calendar is not None else date_dimension(spark)
    rows = silver.drop("is_readmission", "readmission_days_since_discharge")
    with_prior = latest_prior_date(rows, "patient_id", "admission_date", "discharge_date",
                                   "_prior_discharge")
    gap = F.datediff(F.col("admission_date"), F.col("_prior_discharge"))
    out = (with_prior
           .withColumn("readmission_days_since_discharge", gap)
           .withColumn("is_readmission", F.coalesce(gap <= READMISSION_DAYS, F.lit(False)))
           .join(cal.select(F.col("date").alias("admission_date"),
                                    F.col("date_id").alias("admission_date_id")),
                 "admission_date", "left")
           .withColumn("created_at", ts_lit(run_ts)))
    return conform(out, GOLD_ADMISSIONS)


def gold_doses(silver: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Gold doses with the signed administration delay and a timeliness category."""
    given = F.coalesce(F.upper(F.col("status")) == "GIVEN", F.lit(False))
    delay = F.when(given & F.col("administered_datetime").isNotNull(),
                   minutes_between(F.col("scheduled_datetime"), F.col("administered_datetime")))
    d = F.col("administration_delay_minutes")
    category = (F.when(~given, "Not Administered")
                .when(d.between(-GOLD_ON_TIME_MINUTES, GOLD_ON_TIME_MINUTES), "On Time")
                .when(d > GOLD_ON_TIME_MINUTES, "Late")
                .when(d < -GOLD_ON_TIME_MINUTES, "Early")
                .otherwise("Unknown"))
    out = (silver.withColumn("administration_delay_minutes", delay)
           .withColumn("timeliness_category", category)
           .withColumn("created_at", ts_lit(run_ts)))
    return conform(out, SILVER_DOSES + ", administration_delay_minutes int, "
                                       "timeliness_category string, created_at timestamp_ntz")


VITAL_FLAGS = ("hypertensive_crisis", "tachycardia", "bradycardia", "fever", "hypoxia",
               "tachypnea")


def gold_vitals(silver: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Gold vital signs with six warning flags (false when the inputs are unknown)."""
    false = F.lit(False)
    out = (silver
           .withColumn("hypertensive_crisis",
                       crisis_flag(F.col("blood_pressure_systolic"),
                                   F.col("blood_pressure_diastolic")))
           .withColumn("tachycardia", F.coalesce(F.col("heart_rate") > 100, false))
           .withColumn("bradycardia", F.coalesce(F.col("heart_rate") < 60, false))
           .withColumn("fever", F.coalesce(F.col("temperature") > 38.0, false))
           .withColumn("hypoxia", hypoxia_flag(F.col("oxygen_saturation")))
           .withColumn("tachypnea", F.coalesce(F.col("respiratory_rate") > 20, false))
           .withColumn("created_at", ts_lit(run_ts)))
    flags = ", ".join(f"{f} boolean" for f in VITAL_FLAGS)
    return conform(out, f"{SILVER_VITALS}, {flags}, created_at timestamp_ntz")


def gold_activities(silver: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Gold daily assessments: the silver rows plus an audit stamp."""
    return conform(silver.withColumn("created_at", ts_lit(run_ts)),
                   SILVER_ACTIVITIES + ", created_at timestamp_ntz")


def daily_ward_metrics(gold_adm: DataFrame, gold_dose: DataFrame, wards: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pre-aggregate per admission date and ward.

    Doses are counted per (stay, scheduled day) first and matched to each
    stay row on its admission day, so the dose feed is folded before it
    meets the stays.  Every stay row, repeats included, adds its stay's
    counts.
    """
    t = date_lit(as_of)
    per_stay_day = (gold_dose.groupBy("admission_id",
                                      F.to_date("scheduled_datetime").alias("admission_date"))
                    .agg(F.count("*").alias("_doses"),
                         F.count_if(~F.coalesce(F.upper(F.col("status")) == "GIVEN",
                                                F.lit(False))).alias("_errors")))
    rows = (gold_adm.join(wards.select("ward_id", "bed_capacity"), "ward_id")
            .join(per_stay_day, ["admission_id", "admission_date"], "left"))
    out = (rows.groupBy(F.col("admission_date").alias("date"), "ward_id")
           .agg(F.count_distinct("patient_id").alias("total_patients"),
                F.count_if(F.col("admission_date") == t).alias("total_admissions"),
                F.count_if(F.col("discharge_date") == t).alias("total_discharges"),
                F.first("bed_capacity").alias("_cap"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias(
                    "avg_length_of_stay"),
                F.coalesce(F.sum("_doses"), F.lit(0)).alias("total_medication_doses"),
                F.coalesce(F.sum("_errors"), F.lit(0)).alias("medication_error_count"))
           .withColumn("bed_occupancy_rate", ratio("total_patients", "_cap", 2)))
    return conform(out, "date date, ward_id bigint, total_patients bigint, "
                        "total_admissions bigint, total_discharges bigint, "
                        "bed_occupancy_rate double, avg_length_of_stay double, "
                        "total_medication_doses bigint, medication_error_count bigint")


def monthly_kpis(gold_adm: DataFrame) -> DataFrame:
    """Pre-aggregate per admission month (text yyyy-MM)."""
    out = (gold_adm.groupBy(F.date_format("admission_date", "yyyy-MM").alias("year_month"))
           .agg(F.count("*").alias("total_admissions"),
                F.count("discharge_date").alias("total_discharges"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias(
                    "avg_length_of_stay"),
                ratio(F.count_if(F.col("is_readmission")), F.count("*"), 2).alias(
                    "readmission_rate"),
                F.sum("total_charges").alias("total_revenue")))
    return conform(out, "year_month string, total_admissions bigint, total_discharges bigint, "
                        "avg_length_of_stay double, readmission_rate double, "
                        "total_revenue decimal(22,2)")

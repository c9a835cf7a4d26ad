"""Patient flow and length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, cents, conform, days_before, mean, months_before, one_row, ratio,
)
from wardflow.plans.common import latest_days, scalar_max, stays


def latest_day_admissions(admissions: DataFrame) -> DataFrame:
    """Stays admitted on the latest admission date in the data."""
    s = stays(admissions, ["admission_date"])
    latest = scalar_max(s, "admission_date")
    out = (s.agg(F.max("admission_date").alias("latest_date"),
                 F.count_if(F.col("admission_date") == latest).alias("admissions")))
    return conform(out, "latest_date date, admissions bigint")


def admission_trend(admissions: DataFrame, last_n: int = 12) -> DataFrame:
    """Admissions per month for the ``last_n`` latest months that have stays."""
    per_month = (stays(admissions, ["admission_date"])
                 .where(F.col("admission_date").isNotNull())
                 .groupBy(F.trunc("admission_date", "month").alias("month"))
                 .agg(F.count("*").alias("admissions")))
    out = per_month.orderBy(F.col("month").desc()).limit(last_n)
    return conform(out, "month date, admissions bigint")


def top_diagnoses(admissions: DataFrame, diagnoses: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent primary diagnoses over the latest 180 days of admissions."""
    s = latest_days(stays(admissions, ["admission_date", "primary_diagnosis_id"]),
                    "admission_date", 180)
    per_dx = s.groupBy("primary_diagnosis_id").agg(F.count("*").alias("admissions"))
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name", "category")
    out = (per_dx.join(dx, "primary_diagnosis_id")
           .groupBy("diagnosis_name", "category").agg(F.sum("admissions").alias("admissions"))
           .orderBy(F.col("admissions").desc(), F.col("diagnosis_name").asc(),
                    F.col("category").asc())
           .limit(n))
    return conform(out, "diagnosis_name string, category string, admissions bigint")


def _admitted_since(admissions: DataFrame, as_of, days: int, cols) -> DataFrame:
    return stays(admissions, ["admission_date", *cols]).where(
        F.col("admission_date") >= days_before(as_of, days))


def admission_sources(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day mix of admission types: count, share, mean stay, revenue."""
    s = _admitted_since(admissions, as_of, 90,
                        ["admission_type", "length_of_stay", "total_charges"])
    per_type = (s.groupBy(F.upper(F.trim("admission_type")).alias("admission_type"))
                .agg(F.count("*").alias("admissions"),
                     F.sum("length_of_stay").alias("_los_sum"),
                     F.count("length_of_stay").alias("_los_n"),
                     F.sum(cents("total_charges")).alias("revenue")))
    total = per_type.agg(F.sum("admissions")).scalar()
    out = (per_type.withColumn("share", ratio(F.col("admissions"), total))
           .withColumn("avg_los", mean(F.col("_los_sum"), F.col("_los_n"))))
    return conform(out, "admission_type string, admissions bigint, share double, "
                        "avg_los double, revenue decimal(22,2)")


def patient_flow(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard view of the admission mix: type, stays, mean stay."""
    return admission_sources(admissions, as_of).select("admission_type", "admissions", "avg_los")


def disposition_outcomes(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day discharge outcomes per disposition.

    ``readmissions`` uses the source flag, which marks the returning stay.
    """
    s = stays(admissions, ["discharge_date", "discharge_disposition", "length_of_stay",
                           "is_readmission"]).where(
        F.col("discharge_date") >= days_before(as_of, 90))
    per = (s.groupBy("discharge_disposition")
           .agg(F.count("*").alias("discharges"),
                F.sum("length_of_stay").alias("_los_sum"),
                F.count("length_of_stay").alias("_los_n"),
                F.count_if(F.col("is_readmission")).alias("readmissions")))
    total = per.agg(F.sum("discharges")).scalar()
    out = (per.withColumn("share", ratio(F.col("discharges"), total))
           .withColumn("avg_los", mean(F.col("_los_sum"), F.col("_los_n")))
           .withColumn("readmission_rate", ratio("readmissions", "discharges")))
    return conform(out, "discharge_disposition string, discharges bigint, share double, "
                        "avg_los double, readmissions bigint, readmission_rate double")


def disposition_breakdown(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard view of discharge dispositions: count, mean stay, share."""
    return disposition_outcomes(admissions, as_of).select(
        "discharge_disposition", "discharges", "avg_los", "share")


def admission_time_pattern(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admissions by weekday and hour of arrival over ninety days (Sunday first)."""
    s = _admitted_since(admissions, as_of, 90, ["admission_datetime", "length_of_stay"]).where(
        F.col("admission_datetime").isNotNull())
    out = (s.groupBy(F.dayofweek("admission_datetime").alias("day_number"),
                     F.hour("admission_datetime").alias("hour"))
           .agg(F.count("*").alias("admissions"),
                F.sum("length_of_stay").alias("_los_sum"),
                F.count("length_of_stay").alias("_los_n"),
                F.first(F.date_format("admission_datetime", "EEEE")).alias("day_of_week"))
           .withColumn("avg_los", mean(F.col("_los_sum"), F.col("_los_n")))
           .orderBy("day_number", "hour"))
    return conform(out, "day_of_week string, day_number int, hour int, admissions bigint, "
                        "avg_los double")


def average_los(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean stay over the latest 60 days of discharges, and over the 30 days to the report date."""
    s = stays(admissions, ["discharge_date", "length_of_stay"])
    latest = latest_days(s, "discharge_date", 60).agg(
        mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los_latest_60d"))
    recent = s.where(F.col("discharge_date") >= days_before(as_of, 30)).agg(
        mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los_last_30d"))
    return conform(one_row(latest, recent), "avg_los_latest_60d double, avg_los_last_30d double")


def monthly_los(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Length-of-stay statistics per discharge month over twelve calendar months."""
    s = stays(admissions, ["discharge_date", "length_of_stay"]).where(
        F.col("discharge_date") >= months_before(as_of, 12))
    out = (s.groupBy(F.trunc("discharge_date", "month").alias("month"))
           .agg(F.count("*").alias("discharges"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los"),
                F.round(F.stddev_samp("length_of_stay"), 1).alias("stddev_los"),
                F.min("length_of_stay").alias("min_los"),
                F.max("length_of_stay").alias("max_los")))
    return conform(out, "month date, discharges bigint, avg_los double, stddev_los double, "
                        "min_los int, max_los int")


def los_by_ward(admissions: DataFrame, wards: DataFrame) -> DataFrame:
    """Length of stay per ward over the latest 120 days of discharges."""
    s = latest_days(stays(admissions, ["ward_id", "discharge_date", "length_of_stay"]),
                    "discharge_date", 120)
    per_ward = s.groupBy("ward_id").agg(
        F.count("*").alias("discharges"),
        F.sum("length_of_stay").alias("_los_sum"),
        F.count("length_of_stay").alias("_los_n"),
        F.min("length_of_stay").alias("min_los"),
        F.max("length_of_stay").alias("max_los"))
    out = (per_ward.join(wards.select("ward_id", "ward_name", "ward_type"), "ward_id")
           .groupBy("ward_name", "ward_type")
           .agg(F.sum("discharges").alias("discharges"),
                mean(F.sum("_los_sum"), F.sum("_los_n")).alias("avg_los"),
                F.min("min_los").alias("min_los"),
                F.max("max_los").alias("max_los")))
    return conform(out, "ward_name string, ward_type string, discharges bigint, avg_los double, "
                        "min_los int, max_los int")


def los_quantiles_by_ward(admissions: DataFrame, wards: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay per ward.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so memory stays fixed however many stays a ward has.  With the
    default accuracy the rank error is at most 1/10000 of the group size.
    """
    s = (stays(admissions, ["ward_id", "length_of_stay"])
         .where(F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") >= 0))
         .join(wards.select("ward_id"), "ward_id", "left_semi"))
    out = s.groupBy("ward_id").agg(
        F.count("*").alias("stays"),
        F.percentile_approx("length_of_stay", 0.5, accuracy).alias("p50_los"),
        F.percentile_approx("length_of_stay", 0.9, accuracy).alias("p90_los"))
    return conform(out, "ward_id bigint, stays bigint, p50_los int, p90_los int")


def distinct_patients_by_month(admissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Stays (exact) and approximate distinct patients admitted per month.

    HyperLogLog++ sketches are merged map-side; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    s = stays(admissions, ["admission_date", "patient_id"]).where(
        F.col("admission_date").isNotNull() & F.col("patient_id").isNotNull())
    out = (s.groupBy(F.trunc("admission_date", "month").alias("month"))
           .agg(F.count("*").alias("stays"),
                F.approx_count_distinct("patient_id", rsd).alias("patients")))
    return conform(out, "month date, stays bigint, patients bigint")

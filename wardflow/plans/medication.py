"""Medication administration analytics.

Doses are the largest feed.  Each query first narrows it (time window
pushed into the scan, status reduced to a flag or small code), then removes
re-sent copies by ``mar_id`` (copies are identical, so filtering first
changes nothing), folds the doses to one row per stay (and status or hour
where needed) and only then joins the much smaller stay table and the ward
catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, cents, conform, is_given, midnight_days_before, money_ratio, cents_long,
    ratio,
)
from wardflow.plans.common import latest_days, once_by, stays

ERROR_STATUSES = ("Missed", "Refused", "Held")


def _status_code() -> F.Column:
    """Status as a small code: 0 given, 1 missed, 2 refused, 3 held, -1 anything else."""
    st = F.upper(F.trim("status"))
    return (F.when(st == "GIVEN", 0).when(st == "MISSED", 1).when(st == "REFUSED", 2)
            .when(st == "HELD", 3).otherwise(-1))


def _stay_wards(admissions: DataFrame, wards: DataFrame, ward_cols=("ward_name",)) -> DataFrame:
    s = stays(admissions, ["ward_id"])
    return s.join(wards.select("ward_id", *ward_cols), "ward_id").select(
        "admission_id", "ward_id", *ward_cols)


def _per_stay(doses: DataFrame, extra_keys=(), **aggs) -> DataFrame:
    return doses.groupBy("admission_id", *extra_keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])


def adherence_by_ward(doses: DataFrame, admissions: DataFrame, wards: DataFrame,
                      days: int = 30) -> DataFrame:
    """Given share of doses per ward over the latest 30 days of scheduled doses."""
    recent = latest_days(doses.select("mar_id", "admission_id", "scheduled_datetime",
                                      is_given().alias("given")), "scheduled_datetime", days)
    d = once_by(recent, "mar_id", ["admission_id", "given"])
    per_stay = _per_stay(d, total=F.count("*"), given=F.count_if("given"))
    out = (per_stay.join(_stay_wards(admissions, wards), "admission_id")
           .groupBy("ward_name")
           .agg(F.sum("total").alias("total_doses"), F.sum("given").alias("given_doses"))
           .withColumn("adherence_rate", ratio("given_doses", "total_doses")))
    return conform(out, "ward_name string, total_doses bigint, given_doses bigint, "
                        "adherence_rate double")


def dose_status_by_ward(doses: DataFrame, admissions: DataFrame, wards: DataFrame,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven-day dose outcomes per ward."""
    recent = doses.where(F.col("scheduled_datetime") >= midnight_days_before(as_of, 7)).select(
        "mar_id", "admission_id", _status_code().alias("code"))
    d = once_by(recent, "mar_id", ["admission_id", "code"])
    code = F.col("code")
    per_stay = _per_stay(
        d, total=F.count("*"), given=F.count_if(code == 0),
        missed=F.count_if(code == 1), refused=F.count_if(code == 2),
        held=F.count_if(code == 3))
    sums = [F.sum(c).alias(c) for c in ("total", "given", "missed", "refused", "held")]
    out = (per_stay.join(_stay_wards(admissions, wards), "admission_id")
           .groupBy("ward_id", "ward_name").agg(*sums)
           .withColumn("adherence_rate", ratio("given", "total")))
    return conform(out, "ward_id bigint, ward_name string, total bigint, given bigint, "
                        "missed bigint, refused bigint, held bigint, adherence_rate double")


def dose_errors(doses: DataFrame, admissions: DataFrame, wards: DataFrame,
                days: int = 60) -> DataFrame:
    """Missed, refused and held doses per ward over the latest 60 days of scheduled doses."""
    recent = latest_days(doses.select("mar_id", "admission_id", "scheduled_datetime",
                                      _status_code().alias("code")), "scheduled_datetime", days)
    d = once_by(recent.where(F.col("code") >= 1), "mar_id", ["admission_id", "code"])
    per_stay = (d.groupBy("admission_id", "code").agg(F.count("*").alias("error_count"))
                .withColumn("status", F.element_at(F.array(*[F.lit(s) for s in ERROR_STATUSES]),
                                                   F.col("code"))))
    out = (per_stay.join(_stay_wards(admissions, wards), "admission_id")
           .groupBy("ward_name", "status").agg(F.sum("error_count").alias("error_count")))
    return conform(out, "ward_name string, status string, error_count bigint")


def top_medications(doses: DataFrame, medications: DataFrame, days: int = 90,
                    n: int = 15) -> DataFrame:
    """Most administered drugs over the latest 90 days of scheduled doses, any status."""
    recent = latest_days(doses.select("mar_id", "medication_id", "scheduled_datetime"),
                         "scheduled_datetime", days)
    d = once_by(recent, "mar_id", ["medication_id"])
    per_drug = d.groupBy("medication_id").agg(F.count("*").alias("doses"))
    meds = medications.select("medication_id", "drug_name", "drug_class",
                                      cents("cost_per_unit").alias("_unit"))
    out = (per_drug.join(meds, "medication_id")
           .withColumn("total_cost", (F.col("_unit") * F.col("doses")).cast("decimal(18,2)"))
           .orderBy(F.col("doses").desc(), F.col("medication_id"))
           .limit(n))
    return conform(out, "medication_id bigint, drug_name string, drug_class string, "
                        "doses bigint, total_cost decimal(18,2)")


def dose_timing_by_hour(doses: DataFrame, days: int = 30) -> DataFrame:
    """Scheduled and given doses per hour of day over the latest 30 days.

    ``on_time_rate`` is the given share; administration time is not used.
    """
    recent = latest_days(doses.select("mar_id", "scheduled_datetime", is_given().alias("given")),
                         "scheduled_datetime", days)
    d = once_by(recent.withColumn("hour", F.hour("scheduled_datetime")), "mar_id",
                ["hour", "given"])
    out = (d.groupBy("hour")
           .agg(F.count("*").alias("scheduled"), F.count_if("given").alias("given"))
           .withColumn("on_time_rate", ratio("given", "scheduled")))
    return conform(out, "hour int, scheduled bigint, given bigint, on_time_rate double")


def drug_class_cost(doses: DataFrame, medications: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Thirty-day cost of given doses per drug class."""
    d = once_by(doses.where((F.col("scheduled_datetime") >= midnight_days_before(as_of, 30))
                            & is_given()),
                "mar_id", ["patient_id", "medication_id"])
    meds = medications.select("medication_id", "drug_class",
                                      cents_long("cost_per_unit").alias("_unit_cents"))
    out = (d.join(meds, "medication_id")
           .groupBy("drug_class")
           .agg(F.count("*").alias("doses"),
                F.count_distinct("patient_id").alias("patients"),
                F.sum("_unit_cents").alias("_cents"))
           .withColumn("total_cost", (F.col("_cents").cast("decimal(38,0)") / 100)
                       .cast("decimal(18,2)"))
           .withColumn("cost_per_dose", money_ratio("_cents", "doses", 18))
           .withColumn("cost_per_patient", money_ratio("_cents", "patients", 18)))
    return conform(out, "drug_class string, doses bigint, patients bigint, "
                        "total_cost decimal(18,2), cost_per_dose decimal(18,2), "
                        "cost_per_patient decimal(18,2)")


def adherence_summary(by_ward: DataFrame, target: float = 95.0) -> DataFrame:
    """Hospital adherence headline from ``adherence_by_ward`` rows."""
    out = (by_ward.agg(F.coalesce(F.sum("total_doses"), F.lit(0)).alias("scheduled"),
                       F.coalesce(F.sum("given_doses"), F.lit(0)).alias("given"))
           .withColumn("not_given", F.col("scheduled") - F.col("given"))
           .withColumn("adherence_rate",
                       F.coalesce(ratio("given", "scheduled"), F.lit(0.0)))
           .withColumn("target_delta", F.round(F.col("adherence_rate") - F.lit(target), 1)))
    return conform(out, "scheduled bigint, given bigint, not_given bigint, adherence_rate double, "
                        "target_delta double")


def dose_error_mix(errors: DataFrame) -> DataFrame:
    """Count and share of non-given doses per status, from ``dose_errors`` rows."""
    per = errors.groupBy("status").agg(F.sum("error_count").alias("error_count"))
    out = per.withColumn("share", ratio(F.col("error_count"),
                                        per.agg(F.sum("error_count")).scalar()))
    return conform(out, "status string, error_count bigint, share double")


def medication_cost_drivers(top: DataFrame, n: int = 10) -> DataFrame:
    """Costliest drugs among the ``top_medications`` rows, with the total of all of them."""
    # ``top`` holds at most the fifteen top-medication rows, so ranking them in
    # one window is a fixed, tiny amount of work
    out = (top.withColumn("top15_total_cost", top.agg(F.sum("total_cost")).scalar())
           .withColumn("cost_rank", F.row_number().over(
               Window.orderBy(F.col("total_cost").desc(), F.col("medication_id"))))
           .where(F.col("cost_rank") <= n))
    return conform(out, "cost_rank int, medication_id bigint, drug_name string, "
                        "total_cost decimal(18,2), top15_total_cost decimal(28,2)")


def drug_class_volume(top: DataFrame) -> DataFrame:
    """Doses and cost per drug class over the ``top_medications`` rows."""
    out = top.groupBy("drug_class").agg(F.sum("doses").alias("doses"),
                                        F.sum("total_cost").alias("total_cost"))
    return conform(out, "drug_class string, doses bigint, total_cost decimal(28,2)")


def peak_dose_hour(timing: DataFrame) -> DataFrame:
    """Hour with the most scheduled doses; the earliest hour wins a tie."""
    out = timing.orderBy(F.col("scheduled").desc(), F.col("hour")).limit(1)
    return conform(out, "hour int, scheduled bigint")


def medication_alerts(by_ward: DataFrame, errors: DataFrame, min_rate: float = 95.0,
                      max_errors: int = 20) -> DataFrame:
    """Wards below the adherence target and wards with many non-given doses."""
    low = (by_ward.where(F.col("adherence_rate") < min_rate)
           .select(F.lit("low_adherence").alias("kind"), "ward_name",
                   F.col("adherence_rate").cast("double").alias("value")))
    many = (errors.groupBy("ward_name").agg(F.sum("error_count").alias("n"))
            .where(F.col("n") > max_errors)
            .select(F.lit("many_errors").alias("kind"), "ward_name",
                    F.col("n").cast("double").alias("value")))
    return conform(low.unionByName(many), "kind string, ward_name string, value double")

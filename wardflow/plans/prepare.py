"""Derived reference tables and data profiles.

Beds, the calendar and the care schedule are expanded with ``explode`` over
``sequence``: each source row generates its own rows inside one task, with
no join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform, one_row, ratio, mean
from wardflow.plans.common import stays


def bed_inventory(wards: DataFrame) -> DataFrame:
    """One row per bed, numbered by a running count over wards in ward_id order.

    The running offset is computed on the ward catalog (one row per ward),
    then each ward expands into its beds.
    """
    cap = F.greatest(F.col("bed_capacity"), F.lit(0))
    before = Window.orderBy("ward_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = wards.select("ward_id", "ward_name", cap.alias("_cap")).withColumn(
        "_offset", F.coalesce(F.sum("_cap").over(before), F.lit(0)))
    beds = offsets.where(F.col("_cap") > 0).select(
        "ward_id", "ward_name", "_offset",
        F.explode(F.sequence(F.lit(1), F.col("_cap"))).alias("_n"))
    icu = F.col("ward_name").contains("ICU")
    out = beds.select(
        (F.col("_offset") + F.col("_n")).alias("bed_id"),
        "ward_id",
        F.format_string("%s-%03d", F.upper(F.substring("ward_name", 1, 3)), F.col("_n"))
        .alias("bed_number"),
        F.when(icu, "ICU").otherwise("Standard").alias("bed_type"),
        icu.alias("has_ventilator"),
        F.lit(True).alias("has_monitor"),
        F.lit(True).alias("is_available"))
    return conform(out, "bed_id bigint, ward_id bigint, bed_number string, bed_type string, "
                        "has_ventilator boolean, has_monitor boolean, is_available boolean")


def date_dimension(spark: SparkSession, start=_dt.date(2020, 1, 1), years: int = 5) -> DataFrame:
    """One row per day from ``start`` for ``years`` years, both ends included.

    ``date_id`` counts from 1; ``is_holiday`` is false and ``fiscal_year``
    is the calendar year.
    """
    first = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(str(start))
    last = first.replace(year=first.year + years)
    n = (last - first).days + 1
    days = spark.range(0, n).select(
        (F.col("id") + 1).alias("date_id"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    out = days.select(
        "date_id", "date",
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        F.weekofyear("date").alias("week"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year("date").alias("fiscal_year"))
    return conform(out, "date_id bigint, date date, day int, day_of_week string, week int, "
                        "month int, month_name string, quarter int, year int, "
                        "is_weekend boolean, is_holiday boolean, fiscal_year int")


# Care rounds per stay day: (kind, hours after the admission time of day).
CARE_ROUNDS = {
    "dose": (0, 8, 16),
    "vital": (0, 6, 12, 18),
    "assessment": (0,),
}


def stay_schedule(admissions: DataFrame) -> DataFrame:
    """Planned care slots of each stay: 8 per stay day.

    Every stay expands its own days and rounds; rows per stay are
    ``8 * length_of_stay``.
    """
    s = stays(admissions, ["admission_datetime", "length_of_stay"]).where(
        F.col("admission_datetime").isNotNull() & (F.col("length_of_stay") >= 1))
    rounds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(slot).alias("slot"), F.lit(h).alias("hours"))
        for kind, hours in CARE_ROUNDS.items() for slot, h in enumerate(hours)])
    days = s.select("admission_id", "admission_datetime",
                    F.explode(F.sequence(F.lit(0), F.col("length_of_stay") - 1)).alias("day_index"))
    slots = days.select("*", F.explode(rounds).alias("_r"))
    out = slots.select(
        "admission_id",
        F.col("_r.kind").alias("kind"),
        "day_index",
        F.col("_r.slot").alias("slot"),
        F.timestamp_add("HOUR", F.col("day_index") * 24 + F.col("_r.hours"),
                        F.col("admission_datetime")).alias("slot_time"))
    return conform(out, "admission_id bigint, kind string, day_index int, slot int, "
                        "slot_time timestamp_ntz")


def dataset_summary(patients: DataFrame, staff: DataFrame, admissions: DataFrame,
                    doses: DataFrame, vitals: DataFrame, activities: DataFrame,
                    procedures: DataFrame) -> DataFrame:
    """One-row profile: table sizes, stays per patient, mean stay, source readmission rate."""
    s = stays(admissions, ["length_of_stay", "is_readmission"])
    stay_stats = s.agg(
        F.count("*").alias("_stays"),
        mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("mean_los"),
        ratio(F.count_if(F.col("is_readmission")), F.count("*")).alias("readmission_rate"))
    out = one_row(
        patients.agg(F.count("*").alias("patients_rows"),
                     F.count_distinct("patient_id").alias("_patients")),
        staff.agg(F.count("*").alias("staff_rows")),
        admissions.agg(F.count("*").alias("admissions_rows")),
        doses.agg(F.count("*").alias("doses_rows")),
        vitals.agg(F.count("*").alias("vitals_rows")),
        activities.agg(F.count("*").alias("activities_rows")),
        procedures.agg(F.count("*").alias("procedures_rows")),
        stay_stats,
    ).withColumn("stays_per_patient", ratio("_stays", "_patients", 2, factor=1))
    return conform(out, "patients_rows bigint, staff_rows bigint, admissions_rows bigint, "
                        "doses_rows bigint, vitals_rows bigint, activities_rows bigint, "
                        "procedures_rows bigint, stays_per_patient double, mean_los double, "
                        "readmission_rate double")

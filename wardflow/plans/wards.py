"""Census and ward operations: occupancy, bed status, scorecards, workload.

Stays are folded to per-ward counts before they meet the ward catalog, so
the only large shuffle in each query is the stay de-duplication itself.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, as_date, conform, date_lit, days_before, full_name,
    midnight_days_before, nz, one_row, ratio,
)
from wardflow.operators.sequence import next_in_sequence
from wardflow.plans.common import is_active, patients_once, stays
from wardflow.plans.prepare import bed_inventory


def total_beds(wards: DataFrame) -> DataFrame:
    return wards.agg(F.sum("bed_capacity").cast("long").alias("total_beds"))


def current_occupancy(admissions: DataFrame, wards: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct patients in active stays against total bed capacity."""
    active = stays(admissions, ["patient_id", "discharge_date"]).where(is_active(as_of))
    census = active.agg(F.count_distinct("patient_id").alias("current_patients"))
    out = one_row(census, total_beds(wards)).withColumn(
        "occupancy_rate", ratio("current_patients", "total_beds"))
    return conform(out, "current_patients bigint, total_beds bigint, occupancy_rate double")


def hospital_status(admissions: DataFrame, wards: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Census line for the report date, with same-day admissions and discharges."""
    t = date_lit(as_of)
    active = stays(admissions, ["patient_id", "admission_date", "discharge_date"]).where(
        is_active(as_of))
    census = active.agg(
        F.count_distinct("patient_id").alias("current_patients"),
        F.count_distinct(F.when(F.col("admission_date") == t, F.col("admission_id")))
        .alias("admissions_today"),
        F.count_distinct(F.when(F.col("discharge_date") == t, F.col("admission_id")))
        .alias("discharges_today"))
    out = (one_row(census, total_beds(wards))
           .withColumn("report_date", t)
           .withColumn("occupancy_rate", ratio("current_patients", "total_beds")))
    return conform(out, "report_date date, current_patients bigint, total_beds bigint, "
                        "occupancy_rate double, admissions_today bigint, discharges_today bigint")


def _active_per_ward(admissions: DataFrame, as_of) -> DataFrame:
    return (stays(admissions, ["ward_id", "discharge_date"]).where(is_active(as_of))
            .groupBy("ward_id").agg(F.count("*").alias("occupied")))


def bed_status(wards: DataFrame, admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occupied (active stays) and available beds of every ward."""
    per_ward = _active_per_ward(admissions, as_of)
    out = (wards.join(per_ward, "ward_id", "left")
           .withColumn("occupied", nz("occupied"))
           .withColumn("available", F.col("bed_capacity") - F.col("occupied"))
           .withColumn("occupancy_pct", ratio("occupied", "bed_capacity")))
    return conform(out, "ward_id bigint, ward_name string, ward_type string, bed_capacity int, "
                        "occupied bigint, available bigint, occupancy_pct double")


def ward_type_occupancy(wards: DataFrame, admissions: DataFrame,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occupancy per ward type, as the dashboard's join computes it and by true capacity.

    The dashboard joins wards to active stays before summing capacity, so a
    ward's capacity counts once per active stay (``total_beds``); the
    capacity-based figures are ``actual_beds`` and ``actual_occupancy_rate``.
    """
    per_ward = _active_per_ward(admissions, as_of)
    n = nz("occupied")
    out = (wards.join(per_ward, "ward_id", "left")
           .groupBy("ward_type")
           .agg(F.sum(n).alias("active_stays"),
                F.sum(F.col("bed_capacity") * F.greatest(n, F.lit(1))).alias("total_beds"),
                F.sum("bed_capacity").alias("actual_beds"))
           .withColumn("occupancy_rate", ratio("active_stays", "total_beds"))
           .withColumn("actual_occupancy_rate",
                       ratio("active_stays", "actual_beds")))
    return conform(out, "ward_type string, active_stays bigint, total_beds bigint, "
                        "occupancy_rate double, actual_beds bigint, "
                        "actual_occupancy_rate double")


def ward_scorecard(wards: DataFrame, admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-ward 30-day scorecard over stays open or discharged in the last 30 days."""
    since = days_before(as_of, 30)
    window = stays(admissions, ["ward_id", "patient_id", "admission_date", "discharge_date",
                                "length_of_stay", "is_readmission"]).where(
        F.col("discharge_date").isNull() | (F.col("discharge_date") >= since))
    discharged_los = F.when(F.col("discharge_date").isNotNull(), F.col("length_of_stay"))
    per_ward = window.groupBy("ward_id").agg(
        F.count_distinct("patient_id").alias("current_patients"),
        F.count_if(F.col("admission_date") >= since).alias("admissions_30d"),
        F.sum(discharged_los).alias("_los_sum"),
        F.count(discharged_los).alias("_los_n"),
        F.count_if(F.col("is_readmission")).alias("_readmits"),
        F.count("*").alias("_stays"))
    out = (wards.join(per_ward, "ward_id", "left")
           .withColumn("current_patients", nz("current_patients"))
           .withColumn("admissions_30d", nz("admissions_30d"))
           .withColumn("occupancy_rate", ratio("current_patients", "bed_capacity"))
           .withColumn("avg_los", ratio("_los_sum", "_los_n", 1, factor=1))
           .withColumn("readmission_rate",
                       F.coalesce(ratio("_readmits", "_stays"), F.lit(0.0))))
    return conform(out, "ward_id bigint, ward_name string, bed_capacity int, "
                        "current_patients bigint, occupancy_rate double, admissions_30d bigint, "
                        "avg_los double, readmission_rate double")


def discharge_forecast(admissions: DataFrame, patients: DataFrame, wards: DataFrame,
                       diagnoses: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stays due for discharge from the report date through two days later."""
    t = as_date(as_of)
    due = stays(admissions, ["patient_id", "ward_id", "primary_diagnosis_id", "admission_date",
                             "discharge_date", "length_of_stay"]).where(
        F.col("discharge_date").between(F.lit(t), F.lit(t + _dt.timedelta(days=2))))
    people = patients_once(patients, ["mrn", "first_name", "last_name"])
    out = (due.join(people, "patient_id")
           .join(wards.select("ward_id", "ward_name"), "ward_id")
           .join(diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                          "diagnosis_name"), "primary_diagnosis_id")
           .withColumn("patient_name", full_name("first_name", "last_name")))
    return conform(out, "admission_id bigint, mrn string, patient_name string, ward_name string, "
                        "admission_date date, discharge_date date, length_of_stay int, "
                        "diagnosis_name string")


NURSE_ROLES = ("Registered Nurse", "Licensed Practical Nurse")


def nurse_workload(staff: DataFrame, activities: DataFrame, doses: DataFrame,
                   vitals: DataFrame, wards: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Thirty-day workload of each active nurse, repeated per ward of their department.

    Each fact is reduced to per-nurse distinct counts on its own before the
    join, instead of joining the three facts and undoing the fan-out.
    """
    since = midnight_days_before(as_of, 30)
    nurses = staff.where(F.col("is_active") & F.col("role").isin(*NURSE_ROLES)).select(
        "staff_id", "role", "department").dropDuplicates(["staff_id"])
    assessed = (activities.where(F.col("recorded_datetime") >= since)
                .groupBy(F.col("recorded_by_staff_id").alias("staff_id"))
                .agg(F.count_distinct("activity_id").alias("assessments"),
                     F.count_distinct("activity_date").alias("assessment_days")))
    given = (doses.where(F.col("administered_datetime") >= since)
             .groupBy(F.col("administered_by_staff_id").alias("staff_id"))
             .agg(F.count_distinct("mar_id").alias("doses")))
    read = (vitals.where(F.col("recorded_datetime") >= since)
            .groupBy(F.col("recorded_by_staff_id").alias("staff_id"))
            .agg(F.count_distinct("vital_id").alias("readings")))
    out = (nurses.join(assessed, "staff_id", "left")
           .join(given, "staff_id", "left")
           .join(read, "staff_id", "left")
           .join(wards.select("department", "ward_name"), "department", "left"))
    for c in ("assessments", "assessment_days", "doses", "readings"):
        out = out.withColumn(c, nz(c))
    return conform(out, "staff_id bigint, role string, department string, ward_name string, "
                        "assessments bigint, assessment_days bigint, doses bigint, "
                        "readings bigint")


def overview_counts(patients: DataFrame, admissions: DataFrame, staff: DataFrame,
                    wards: DataFrame) -> DataFrame:
    """Landing-page headline counts."""
    out = one_row(
        patients.agg(F.count_distinct("patient_id").alias("total_patients")),
        admissions.agg(F.count_distinct("admission_id").alias("total_admissions")),
        staff.agg(F.count_if(F.col("is_active")).alias("active_staff")),
        total_beds(wards))
    return conform(out, "total_patients bigint, total_admissions bigint, active_staff bigint, "
                        "total_beds bigint")


def staff_patient_ratio(staff: DataFrame, admissions: DataFrame, wards: DataFrame,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active staff per active patient in each department."""
    depts = (staff.select("department").unionByName(wards.select("department"))
             .where(F.col("department").isNotNull()).distinct())
    active_staff = (staff.where(F.col("is_active")).groupBy("department")
                    .agg(F.count("*").alias("active_staff")))
    active_patients = (stays(admissions, ["patient_id", "ward_id", "discharge_date"])
                       .where(is_active(as_of))
                       .join(wards.select("ward_id", "department"), "ward_id")
                       .groupBy("department")
                       .agg(F.count_distinct("patient_id").alias("active_patients")))
    out = (depts.join(active_staff, "department", "left")
           .join(active_patients, "department", "left")
           .withColumn("active_staff", nz("active_staff"))
           .withColumn("active_patients", nz("active_patients"))
           .withColumn("staff_per_patient",
                       ratio("active_staff", "active_patients", 2, factor=1)))
    return conform(out, "department string, active_staff bigint, active_patients bigint, "
                        "staff_per_patient double")


def daily_ward_census(admissions: DataFrame, wards: DataFrame,
                      start=_dt.date(2021, 1, 1), as_of=DEFAULT_AS_OF) -> DataFrame:
    """True census per ward and day: stays in a bed at midnight, every day of the span.

    Each stay becomes +1 on its admission day and -1 on its discharge day;
    per (ward, day) sums are folded first and a running sum per ward gives
    the census.  The per-ward window holds one row per calendar day, so it
    does not grow with the number of stays.
    """
    first, last = as_date(start), as_date(as_of)
    s = (stays(admissions, ["ward_id", "admission_date", "discharge_date"])
         .where(F.col("admission_date").isNotNull()
                & (F.col("discharge_date").isNull()
                   | (F.col("discharge_date") >= F.col("admission_date"))))
         .join(wards.select("ward_id"), "ward_id", "left_semi"))
    lo = F.lit(first)

    def _events(day_col: str, sign: int, count_name: str) -> DataFrame:
        d = F.col(day_col)
        return (s.where(d.isNotNull() & (d <= F.lit(last)))
                .select("ward_id", F.greatest(d, lo).alias("day"),
                        F.lit(sign).alias("_delta"),
                        F.when(d >= lo, 1).otherwise(0).alias(count_name)))

    events = (_events("admission_date", 1, "admissions")
              .unionByName(_events("discharge_date", -1, "discharges"),
                           allowMissingColumns=True)
              .groupBy("ward_id", "day")
              .agg(F.sum("_delta").alias("_delta"),
                   F.sum(nz("admissions")).alias("admissions"),
                   F.sum(nz("discharges")).alias("discharges")))
    grid = wards.select(
        "ward_id", "bed_capacity",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    running = Window.partitionBy("ward_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (grid.join(events, ["ward_id", "day"], "left")
           .withColumn("admissions", nz("admissions"))
           .withColumn("discharges", nz("discharges"))
           .withColumn("census", F.sum(nz("_delta")).over(running))
           .withColumn("occupancy_rate", ratio("census", "bed_capacity")))
    return conform(out, "ward_id bigint, day date, admissions bigint, discharges bigint, "
                        "census bigint, occupancy_rate double")


def census_forecast(admissions: DataFrame, wards: DataFrame, as_of=DEFAULT_AS_OF,
                    history_days: int = 28) -> DataFrame:
    """Midnight census expected a week ahead, per ward, for twelve weeks back and one to come.

    The forecast of a day is the ward's mean census over the ``history_days`` that end a week
    before it, so nothing dated later can move it.  ``census`` is null for days to come.
    """
    last = as_date(as_of)
    first = last - _dt.timedelta(days=83)
    census = daily_ward_census(admissions, wards, first - _dt.timedelta(days=6 + history_days), last).select(
        "ward_id", "day", "census")
    lately = Window.partitionBy("ward_id").orderBy("day").rowsBetween(1 - history_days, 0)
    ahead = census.select("ward_id", F.date_add("day", 7).alias("day"), F.avg("census").over(lately).alias("forecast"))
    out = ahead.where(F.col("day") >= F.lit(first)).join(census, ["ward_id", "day"], "left")
    return conform(out, "ward_id bigint, day date, forecast double, census bigint")


def monthly_outcomes(admissions: DataFrame, wards: DataFrame,
                     start=_dt.date(2021, 1, 1), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly mortality among discharges and mean daily bed occupancy.

    Each stay, de-duplicated once, moves the census up on its admission day and down on its
    discharge day.  The running sum sees one row per calendar day.
    """
    first, last = as_date(start), as_date(as_of)
    arrival, leaving = F.col("admission_date"), F.col("discharge_date")
    s = (stays(admissions, ["ward_id", "admission_date", "discharge_date", "discharge_disposition"])
         .join(wards.select("ward_id", F.lit(1).alias("known")), "ward_id", "left"))
    in_bed = F.when(arrival.isNotNull() & (leaving.isNull() | (leaving >= arrival)), nz("known")).otherwise(0)
    left = F.when(leaving >= F.lit(first.replace(day=1)), 1).otherwise(0)
    died = F.when(F.col("discharge_disposition") == "Expired", left).otherwise(0)

    def change(day: Column, census: Column, discharges: Column, deaths: Column) -> Column:
        return F.struct(day.alias("day"), census.alias("change"), discharges.alias("discharges"), deaths.alias("deaths"))
    changes = (s.select(F.inline(F.array(change(arrival, in_bed, F.lit(0), F.lit(0)), change(leaving, -in_bed, left, died))))
               .where(F.col("day") <= F.lit(last))
               .groupBy(F.greatest("day", F.lit(first)).alias("day"))
               .agg(*[F.sum(c).alias(c) for c in ("change", "discharges", "deaths")]))
    calendar = total_beds(wards).select("total_beds", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    running = Window.partitionBy("total_beds").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (calendar.join(changes, "day", "left")
           .withColumn("census", F.sum(nz("change")).over(running))
           .groupBy(F.date_format("day", "yyyy-MM").alias("year_month"))
           .agg(F.sum(nz("discharges")).alias("discharges"), F.sum(nz("deaths")).alias("deaths"),
                ratio(F.sum("census"), F.sum("total_beds"), 2).alias("avg_bed_occupancy_rate"))
           .withColumn("mortality_rate", ratio("deaths", "discharges", 2)))
    return conform(out, "year_month string, discharges bigint, deaths bigint, "
                        "mortality_rate double, avg_bed_occupancy_rate double")


def bed_turnaround(admissions: DataFrame, wards: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long beds stand empty between a discharge and the next admission to them.

    Stays (latest version each) with a bed, an admission time and a bed
    that exists in the ward's inventory are ordered per bed by admission
    time and id.  Each discharged stay followed by another stay in the same
    bed gives one turnover: hours from its discharge to the next admission.
    A next admission before the discharge is a double booking, counted as a
    conflict and left out of the times.  One row per ward and month of the
    discharge: beds_used, turnovers, conflicts, mean and approximate median
    hours (1 decimal).  Neighbours are found per (bed, day), so a bed with a
    very long history does not make one task large.
    """
    beds = bed_inventory(wards).select("bed_id", "ward_id")
    s = (stays(admissions, ["bed_id", "admission_datetime", "discharge_datetime"])
         .where(F.col("bed_id").isNotNull() & F.col("admission_datetime").isNotNull())
         .join(beds, "bed_id")
         .withColumn("_day", F.to_date("admission_datetime"))
         .withColumn("_ord", F.struct("admission_datetime", "admission_id")))
    seq = next_in_sequence(s, "bed_id", "_day", "_ord", ["admission_datetime"])
    gap_min = F.timestamp_diff("MINUTE", F.col("discharge_datetime"),
                               F.col("next_admission_datetime"))
    pairs = (seq.where(F.col("discharge_datetime").isNotNull()
                       & F.col("next_admission_datetime").isNotNull())
             .withColumn("_gap", gap_min)
             .withColumn("month", F.trunc(F.to_date("discharge_datetime"), "month")))
    ok = F.col("next_admission_datetime") >= F.col("discharge_datetime")
    out = (pairs.groupBy("ward_id", "month")
           .agg(F.count_distinct("bed_id").alias("beds_used"),
                F.count_if(ok).alias("turnovers"),
                F.count_if(~ok).alias("conflicts"),
                F.sum(F.when(ok, F.col("_gap"))).alias("_minutes"),
                F.percentile_approx(F.when(ok, F.col("_gap")), 0.5, accuracy).alias("_p50"))
           .withColumn("avg_turnaround_hours",
                       ratio(F.col("_minutes"), F.col("turnovers") * 60, 1, factor=1))
           .withColumn("median_turnaround_hours", F.round(F.col("_p50") / 60, 1)))
    return conform(out, "ward_id bigint, month date, beds_used bigint, turnovers bigint, "
                        "conflicts bigint, avg_turnaround_hours double, "
                        "median_turnaround_hours double")

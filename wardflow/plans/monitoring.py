"""Following the hospital over time: time to discharge, patients per span of days, drifting wards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, conform, date_lit, is_given, ratio, status_is
from wardflow.functions.rules import DOSE_STATUSES
from wardflow.plans.common import once_by, stays

#: Sketch size 2^14: counts are off by 0.8 percent in the standard deviation.
SKETCH_SIZE = 14
#: Days are joined to blocks of up to 2^12, so that a span takes two blocks of each size at most.
BLOCK_LEVELS = 13


def discharge_curves(admissions: DataFrame, diagnoses: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier estimate, per diagnosis, of the share of patients still in hospital after each day.

    A stay that is open on ``as_of`` counts as at risk up to then and never as a discharge.
    """
    end = F.when(F.col("discharge_date") <= date_lit(as_of), F.col("discharge_date"))
    lengths = stays(admissions, ["admission_date", "discharge_date", "primary_diagnosis_id"]).where(
        (F.col("admission_date") <= date_lit(as_of)) & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date")))).select(
        F.col("primary_diagnosis_id").alias("diagnosis_id"), end.isNotNull().alias("ended"),
        F.datediff(F.coalesce(end, date_lit(as_of)), F.col("admission_date")).alias("day")).join(
        diagnoses.select("diagnosis_id"), "diagnosis_id", "left_semi")
    days = lengths.groupBy("diagnosis_id", "day").agg(F.count("*").alias("stays"), F.count_if("ended").alias("discharges"))
    longest_first = Window.partitionBy("diagnosis_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("diagnosis_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = days.withColumn("at_risk", F.sum("stays").over(longest_first)).withColumn(
        "still_in", F.product(1 - F.col("discharges") / F.col("at_risk")).over(so_far)).where("discharges > 0")
    return conform(out, "diagnosis_id bigint, day int, at_risk bigint, discharges bigint, still_in double")


def daily_patients(admissions: DataFrame) -> DataFrame:
    """One summary per admission day: its stays, and a sketch of the patients among them."""
    known = stays(admissions, ["patient_id", "admission_date"]).where("patient_id IS NOT NULL AND admission_date IS NOT NULL")
    return known.groupBy("admission_date").agg(F.count("*").alias("stays"), F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))


def month_spans(first: dt.date = dt.date(2021, 1, 1), last: dt.date = dt.date(2025, 12, 31)) -> list[tuple[dt.date, dt.date]]:
    """Every span of whole calendar months between two days."""
    starts = [dt.date(y, m, 1) for y in range(first.year, last.year + 2) for m in range(1, 13)]
    months = [(a, b - dt.timedelta(days=1)) for a, b in zip(starts, starts[1:], strict=False) if a >= first and b - dt.timedelta(days=1) <= last]
    return [(a, b) for i, (a, _) in enumerate(months) for _, b in months[i:]]


def patients_per_span(spark: SparkSession, summaries: DataFrame, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Stays and different patients admitted in each span of days, from daily summaries alone.

    Summaries are first merged to blocks of 1, 2, 4, ... days; a span is then covered by a few blocks
    instead of all its days.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))).alias("level")
    blocks = summaries.select("*", level).groupBy("level", F.expr("shiftright(unix_date(admission_date), level)").alias("block")).agg(
        F.sum("stays").alias("stays"), F.hll_union_agg("patients").alias("patients"))
    asked = spark.createDataFrame(list(spans), "first_day date, last_day date").distinct()
    # the blocks of a level that the next larger ones can't cover: at most one at each end
    edges = asked.select("*", level).select(
        "first_day", "last_day", "level", F.expr("-shiftright(-unix_date(first_day), level)").alias("a"),
        F.expr("shiftright(unix_date(last_day) + 1, level)").alias("b"))
    top = F.col("level") == BLOCK_LEVELS - 1
    cover = F.when(top, F.sequence("a", F.col("b") - 1)).otherwise(F.array_compact(F.array(
        F.when(F.col("a") % 2 != 0, F.col("a")), F.when(F.col("b") % 2 != 0, F.col("b") - 1))))
    parts = edges.where("a < b").select("first_day", "last_day", "level", F.explode(cover).alias("block")).join(blocks, ["level", "block"])
    found = parts.groupBy("first_day", "last_day").agg(F.sum("stays").alias("stays"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))
    out = asked.join(found, ["first_day", "last_day"], "left").fillna(0, ["stays", "patients"])
    return conform(out, "first_day date, last_day date, stays bigint, patients bigint")


def ward_drift_alarms(doses: DataFrame, admissions: DataFrame, wards: DataFrame, usual_year: int = 2021,
                      slack: str = "0.02", limit: int = 20) -> DataFrame:
    """Cumulative-sum chart per ward of doses not given beyond its usual share plus ``slack``.

    The excess never falls below zero: it is the running sum less the lowest point that
    the sum has reached, which needs no step-by-step loop.
    """
    known = F.lit(False)
    for status in DOSE_STATUSES:
        known = known | status_is("status", status)
    counted = once_by(doses.where(F.col("scheduled_datetime").isNotNull() & known), "mar_id", ["admission_id", "scheduled_datetime", "status"]).groupBy(
        "admission_id", F.to_date("scheduled_datetime").alias("day")).agg(F.count("*").alias("doses"), F.count_if(~is_given()).alias("missed"))
    place = stays(admissions, ["ward_id"]).join(wards.select("ward_id"), "ward_id", "left_semi")
    days = counted.join(place, "admission_id").groupBy("ward_id", "day").agg(F.sum("doses").alias("doses"), F.sum("missed").alias("missed"))
    ward = Window.partitionBy("ward_id")
    before = F.year("day") == usual_year
    share = ratio(F.sum(F.when(before, F.col("missed"))).over(ward), F.sum(F.when(before, F.col("doses"))).over(ward), 3, factor=1)
    order = ward.orderBy("day")
    step = F.col("missed") - F.col("doses") * (F.col("share") + F.lit(slack).cast("decimal(4,3)"))
    chart = days.withColumn("share", share.cast("decimal(4,3)")).where((F.year("day") > usual_year) & F.col("share").isNotNull()).withColumn(
        "total", F.sum(step.cast("decimal(18,3)")).over(order)).withColumn(
        "excess", F.col("total") - F.least(F.lit(0), F.min("total").over(order))).withColumn(
        "opened", F.when((F.col("excess") > 0) & (F.coalesce(F.lag("excess").over(order), F.lit(0)) == 0), F.col("day")))
    out = chart.withColumn("alarm", F.col("excess") > limit).withColumn(
        "drifting_since", F.when(F.col("excess") > 0, F.last("opened", ignorenulls=True).over(order)))
    return conform(out, "ward_id bigint, day date, doses bigint, missed bigint, excess decimal(18,3), alarm boolean, drifting_since date")

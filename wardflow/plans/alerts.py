"""Dashboard roll-ups and alert rules over the results of other queries.

Nothing is collected.  Roll-ups of one query take its DataFrame, so a caller may persist
and reuse it; those that would combine several reports on stays take the stays themselves
and de-duplicate them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, conform, mean, nz, one_row, ratio
from wardflow.plans.common import is_active, stays
from wardflow.plans.wards import total_beds

OCCUPANCY_TARGET = 85.0
READMISSION_TARGET = 12.0
OCCUPANCY_WARNING = 90.0
READMISSION_ERROR = 15.0


def executive_kpis(admissions: DataFrame, wards: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Four headline figures with deltas against the occupancy and readmission targets.

    The stays are de-duplicated once: one aggregation counts them per admission day, per
    discharge day and per current patient.  What follows sees a row per calendar day.
    """
    s = stays(admissions, ["patient_id", "admission_date", "discharge_date", "length_of_stay", "is_readmission"])
    counted = (s.withColumn("current", F.when(is_active(as_of), F.col("patient_id")))
               .groupingSets([["admission_date"], ["discharge_date"], ["current"]],
                             "admission_date", "discharge_date", "current")
               .agg(F.grouping_id().alias("kind"), F.count("*").alias("n"), F.sum("length_of_stay").alias("los"),
                    F.count("length_of_stay").alias("los_n"), F.count_if("is_readmission").alias("returns")))
    days = (counted.groupBy("kind", F.coalesce("admission_date", "discharge_date").alias("day"))
            .agg(F.count("current").alias("patients"), *[F.sum(c).alias(c) for c in ("n", "los", "los_n", "returns")])
            .withColumn("latest", F.max("day").over(Window.partitionBy("kind"))))
    by_admission, by_discharge = F.col("kind") == 0b011, F.col("kind") == 0b101
    recent = by_discharge & (F.col("day") >= F.date_sub("latest", 60))

    def lately(column: str) -> Column:
        return F.sum(F.when(recent, F.col(column)))
    figures = days.agg(
        nz(F.sum("patients")).alias("current_patients"), mean(lately("los"), lately("los_n")).alias("avg_los"),
        ratio(lately("returns"), lately("n")).alias("readmission_rate"),
        nz(F.sum(F.when(by_admission & (F.col("day") == F.col("latest")), F.col("n")))).alias("latest_day_admissions"))
    rate = F.col("readmission_rate")
    # the figures have one decimal, so rounding the difference to one decimal
    # gives the exact difference without floating-point residue
    out = (one_row(figures, total_beds(wards))
           .withColumn("occupancy_rate", ratio("current_patients", "total_beds"))
           .withColumn("occupancy_delta",
                       F.round(F.col("occupancy_rate") - F.lit(OCCUPANCY_TARGET), 1))
           .withColumn("readmission_delta",
                       F.when(rate.isNotNull() & (rate != 0),
                              F.round(rate - F.lit(READMISSION_TARGET), 1))))
    return conform(out, "current_patients bigint, occupancy_rate double, occupancy_delta double, "
                        "avg_los double, readmission_rate double, readmission_delta double, "
                        "latest_day_admissions bigint")


def executive_alerts(occupancy: DataFrame, readmission: DataFrame) -> DataFrame:
    """Warning above 90 percent occupancy; error above 15 percent readmissions."""
    high_occ = (occupancy.where(F.col("occupancy_rate") > OCCUPANCY_WARNING)
                .select(F.lit("warning").alias("level"), F.lit("high_occupancy").alias("alert"),
                        F.col("occupancy_rate").alias("value")))
    high_readm = (readmission.where(F.col("readmission_rate") > READMISSION_ERROR)
                  .select(F.lit("error").alias("level"), F.lit("high_readmission").alias("alert"),
                          F.col("readmission_rate").alias("value")))
    return conform(high_occ.unionByName(high_readm), "level string, alert string, value double")


def bed_totals(status: DataFrame) -> DataFrame:
    """Hospital totals over ``bed_status`` rows."""
    out = (status.agg(F.sum("bed_capacity").alias("total_beds"),
                      F.sum("occupied").alias("occupied"),
                      F.sum("available").alias("available"))
           .withColumn("available_pct", ratio("available", "total_beds")))
    return conform(out, "total_beds bigint, occupied bigint, available bigint, "
                        "available_pct double")


def occupancy_bands(status: DataFrame, high: float = 90.0, low: float = 50.0) -> DataFrame:
    """High above 90 percent, low below 50 percent, otherwise normal."""
    pct = F.col("occupancy_pct")
    out = status.withColumn("band", F.when(pct > high, "High").when(pct < low, "Low")
                            .otherwise("Normal"))
    return conform(out, "ward_id bigint, ward_name string, occupancy_pct double, band string")


def discharge_counts(forecast: DataFrame) -> DataFrame:
    """Forecast discharges in total, per date and per ward.

    Dates and wards are two grouping sets of one aggregation; the total is a
    global aggregate, so it is 0 rather than missing when nothing is due.
    """
    grouped = (forecast.groupingSets([["discharge_date"], ["ward_name"]],
                                     "discharge_date", "ward_name")
               .agg(F.count("*").alias("discharges"),
                    F.grouping_id().alias("_gid"))
               .withColumn("level", F.when(F.col("_gid") == 1, "date").otherwise("ward")))
    total = forecast.agg(F.count("*").alias("discharges")).select(
        F.lit("total").alias("level"), F.lit(None).cast("date").alias("discharge_date"),
        F.lit(None).cast("string").alias("ward_name"), "discharges")
    spec = "level string, discharge_date date, ward_name string, discharges bigint"
    return conform(total, spec).unionByName(conform(grouped, spec))


def readmission_vs_average(trend: DataFrame) -> DataFrame:
    """Latest month's readmission rate against the plain mean of the monthly rates."""
    out = (trend.agg(F.max("month").alias("latest_month"),
                     F.max_by("readmission_rate", "month").alias("latest_rate"),
                     F.avg("readmission_rate").alias("average_rate"),
                     F.count("*").alias("_months"))
           .where(F.col("_months") > 0)
           .withColumn("position", F.when(F.col("latest_rate") >= F.col("average_rate"), "above")
                       .otherwise("below")))
    return conform(out, "latest_month date, latest_rate double, average_rate double, "
                        "position string")


def quality_recommendations(admissions: DataFrame, wards: DataFrame,
                            target: float = READMISSION_TARGET) -> DataFrame:
    """Readmission rate above target; wards whose mean stay exceeds mean + one deviation.

    Rates cover the latest 60 days of discharges, stays the latest 120.  Both come from one
    count per ward and day.  Each ward is cut to its own latest 120 days before the hospital's
    latest day is sought, so that step sees a bounded number of rows per ward.
    """
    s = stays(admissions, ["ward_id", "discharge_date", "length_of_stay", "is_readmission"])
    day = F.col("discharge_date")
    days = s.where(day.isNotNull()).groupBy("ward_id", "discharge_date").agg(
        F.count("*").alias("n"), F.count_if("is_readmission").alias("returns"),
        F.sum("length_of_stay").alias("los"), F.count("length_of_stay").alias("los_n"))
    for group in (Window.partitionBy("ward_id"), Window.partitionBy()):
        days = days.withColumn("latest", F.max(day).over(group)).where(day >= F.date_sub("latest", 120))
    lately = day >= F.date_sub("latest", 60)
    per_ward = days.groupBy("ward_id").agg(
        F.sum(F.when(lately, F.col("n"))).alias("n"), F.sum(F.when(lately, F.col("returns"))).alias("returns"),
        F.sum("los").alias("los"), F.sum("los_n").alias("los_n"))
    named = per_ward.join(wards.select("ward_id", "ward_name", "ward_type", F.lit(True).alias("known")), "ward_id", "left")
    means = named.groupBy("known", "ward_name", "ward_type").agg(
        F.sum("n").alias("n"), F.sum("returns").alias("returns"),
        F.when(F.col("known"), mean(F.sum("los"), F.sum("los_n"))).alias("avg_los"))
    totals = means.agg(
        ratio(F.sum("returns"), F.sum("n")).alias("rate"), (F.avg("avg_los") + F.stddev_samp("avg_los")).alias("limit"),
        F.collect_list(F.struct("ward_name", "avg_los")).alias("wards"))
    long_wards = F.filter("wards", lambda w: w.avg_los > F.col("limit"))

    def finding(name: str, detail: Column, value: str) -> Column:
        return F.struct(F.lit(name).alias("finding"), detail.alias("detail"), F.col(value).alias("value"))
    out = totals.select(F.inline(F.array_compact(F.array(
        F.when(F.col("rate") > target, finding("readmission_above_target", F.lit(None).cast("string"), "rate")),
        F.when(F.size(long_wards) > 0, finding(
            "long_stay_wards", F.array_join(F.array_sort(F.transform(long_wards, lambda w: w.ward_name)), ", "), "limit"))))))
    return conform(out, "finding string, detail string, value double")

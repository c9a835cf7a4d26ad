"""Revenue per department, procedure charges, bills, and revenue as it was reported.

Money arrives as double; every amount is rounded half up to cents and
summed as a decimal, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, cents, cents_long, conform, date_lit, days_before, is_given, mean,
    midnight_days_before, money_ratio, nz,
)
from wardflow.operators.ranking import top_n
from wardflow.plans.common import latest_days, once_by, stays


def department_revenue(admissions: DataFrame, wards: DataFrame) -> DataFrame:
    """Revenue and stays per department over the latest 120 days of discharges."""
    s = latest_days(stays(admissions, ["ward_id", "discharge_date", "total_charges"]),
                    "discharge_date", 120)
    per_ward = s.groupBy("ward_id").agg(F.sum(cents("total_charges")).alias("revenue"),
                                        F.count("*").alias("stays"))
    out = (per_ward.join(wards.select("ward_id", "department"), "ward_id")
           .groupBy("department")
           .agg(F.sum("revenue").alias("revenue"), F.sum("stays").alias("stays")))
    return conform(out, "department string, revenue decimal(22,2), stays bigint")


def department_yield(admissions: DataFrame, wards: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day revenue per department, per stay and per patient-day."""
    s = stays(admissions, ["ward_id", "discharge_date", "total_charges", "length_of_stay"]).where(
        F.col("discharge_date") >= days_before(as_of, 90))
    per_ward = s.groupBy("ward_id").agg(
        F.count("*").alias("stays"),
        F.sum(cents_long("total_charges")).alias("_cents"),
        F.sum("length_of_stay").alias("_days"))
    per_dept = (per_ward.join(wards.select("ward_id", "department"), "ward_id")
                .groupBy("department")
                .agg(F.sum("stays").alias("stays"), F.sum("_cents").alias("_cents"),
                     F.sum("_days").alias("_days")))
    out = (per_dept
           .withColumn("revenue", (F.col("_cents").cast("decimal(38,0)") / 100)
                       .cast("decimal(22,2)"))
           .withColumn("revenue_per_stay", money_ratio("_cents", "stays"))
           .withColumn("revenue_per_patient_day", money_ratio("_cents", "_days")))
    return conform(out, "department string, stays bigint, revenue decimal(22,2), "
                        "revenue_per_stay decimal(22,2), revenue_per_patient_day decimal(22,2)")


def top_procedures(procedures: DataFrame, procedure_catalog: DataFrame, as_of=DEFAULT_AS_OF,
                   n: int = 20) -> DataFrame:
    """Procedures with the highest charges over ninety days."""
    p = once_by(procedures.where(F.col("actual_datetime") >= midnight_days_before(as_of, 90)),
                "procedure_event_id", ["procedure_id", "procedure_charges", "duration_minutes"])
    per = p.groupBy("procedure_id").agg(
        F.count("*").alias("performed"),
        F.sum(cents_long("procedure_charges")).alias("_cents"),
        F.count("procedure_charges").alias("_charged"),
        F.sum("duration_minutes").alias("_minutes"),
        F.count("duration_minutes").alias("_timed"))
    cat = procedure_catalog.select("procedure_id", "procedure_name", "procedure_type")
    ranked = (per.join(cat, "procedure_id")
              .withColumn("total_charges", (F.col("_cents").cast("decimal(38,0)") / 100)
                          .cast("decimal(22,2)"))
              .withColumn("avg_charge", money_ratio("_cents", "_charged", 14))
              .withColumn("avg_duration", mean(F.col("_minutes"), F.col("_timed"), 0)))
    out = top_n(ranked, [F.col("total_charges").desc_nulls_last(), F.col("procedure_id")], n)
    return conform(out, "procedure_id bigint, procedure_name string, procedure_type string, "
                        "performed bigint, total_charges decimal(22,2), avg_charge decimal(14,2), "
                        "avg_duration double")


def stay_bills(admissions: DataFrame, procedures: DataFrame, doses: DataFrame, medications: DataFrame) -> DataFrame:
    """Each stay's bill beside its procedures and drugs, to find stays billed below their own items.

    Items are added up per stay before they meet the stays, each kind on its own, so neither repeats the other.
    """
    done = once_by(procedures, "procedure_event_id", ["admission_id", "procedure_charges"]).groupBy("admission_id").agg(
        F.sum(cents("procedure_charges")).alias("procedure_charges"))
    given = once_by(doses.where(is_given()), "mar_id", ["admission_id", "medication_id"]).groupBy("admission_id", "medication_id").count()
    drugs = given.join(medications.select("medication_id", cents("cost_per_unit").alias("cost")), "medication_id").groupBy("admission_id").agg(
        F.sum(F.col("count") * F.col("cost")).alias("drug_cost"))
    bills = stays(admissions, ["total_charges"]).join(done, "admission_id", "left").join(drugs, "admission_id", "left").select(
        "admission_id", cents("total_charges").alias("billed"), nz("procedure_charges").alias("procedure_charges"), nz("drug_cost").alias("drug_cost"))
    rest = bills.withColumn("remainder", F.col("billed") - F.col("procedure_charges") - F.col("drug_cost"))
    return conform(rest.withColumn("underbilled", F.col("remainder") < 0), "admission_id bigint, billed decimal(12,2), "
                   "procedure_charges decimal(22,2), drug_cost decimal(22,2), remainder decimal(22,2), underbilled boolean")


def reporting_triangle(admissions: DataFrame, start, as_of) -> DataFrame:
    """Discharges and revenue per month as each month-end report since ``start`` knew them.

    Every version of a stay counts in the reports from the month it was written until the next version's.
    These steps are added up as changes, so no report reads all versions again.
    """
    month = F.trunc("created_at", "month")
    versions = admissions.where("admission_id IS NOT NULL").groupBy("admission_id", month.alias("written")).agg(
        F.max_by(F.struct("discharge_date", "total_charges"), "created_at").alias("v"))
    following = F.lead("written").over(Window.partitionBy("admission_id").orderBy("written"))
    known = versions.select("written", following.alias("replaced"), F.trunc("v.discharge_date", "month").alias("discharge_month"),
                            nz(cents("v.total_charges")).alias("revenue")).where("discharge_month IS NOT NULL")
    first = F.trunc(date_lit(start), "month")
    steps = known.select("discharge_month", F.explode(F.array(
        F.struct(F.greatest("written", first).alias("month"), F.lit(1).alias("n"), F.col("revenue").alias("amount")),
        F.struct(F.greatest("replaced", first).alias("month"), F.lit(-1).alias("n"), (-F.col("revenue")).alias("amount")))).alias("s"),
        "replaced").where("s.n = 1 OR replaced IS NOT NULL").groupBy("discharge_month", "s.month").agg(F.sum("s.n").alias("n"), F.sum("s.amount").alias("amount"))
    last = F.when(F.last_day(date_lit(as_of)) == date_lit(as_of), date_lit(as_of)).otherwise(F.add_months(date_lit(as_of), -1))
    months = admissions.sparkSession.range(1).select(F.explode(F.sequence(first, F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = months.select("month", F.explode(F.sequence(first, "month", F.expr("INTERVAL 1 MONTH"))).alias("discharge_month"))
    # a stay may be known before its month of discharge; the month's first report takes that in
    moved = steps.select("discharge_month", F.greatest("month", "discharge_month").alias("month"), "n", "amount").groupBy("discharge_month", "month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("discharge_month").orderBy("month")
    out = grid.join(moved, ["discharge_month", "month"], "left").select(
        F.last_day("month").alias("report_date"), "discharge_month", "month", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("discharges"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    changed = out.withColumn("revenue_change", F.col("revenue") - F.lag("revenue").over(so_far))
    return conform(changed, "report_date date, discharge_month date, discharges bigint, revenue decimal(22,2), revenue_change decimal(22,2)")

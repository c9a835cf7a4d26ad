"""Care pathways: sequences of diagnoses that many patients go through from stay to stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.plans.common import stays
from wardflow.sources.store import work_root


def care_pathways(admissions: DataFrame, diagnoses: DataFrame, least_patients: int = 5, least_permille: int = 5, gap_days: int = 365) -> DataFrame:
    """Sequences of two or more diagnoses that at least so many patients, and so many of all, follow.

    Stays may be skipped, but each must begin within ``gap_days`` of the one chosen before.  Pathways grow
    by one step a round, only from those that enough patients follow, since a longer one never has more.
    For each patient on a pathway the rounds keep every stay at which it may end, not all
    ways to get there; whether a later stay continues it depends on the last such end before it.
    """
    names = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"), F.col("diagnosis_name").alias("name"))
    known = stays(admissions, ["patient_id", "admission_date", "primary_diagnosis_id"]).where(
        "patient_id IS NOT NULL AND admission_date IS NOT NULL").join(names, "primary_diagnosis_id").select(
        "patient_id", "name", F.struct("admission_date", "admission_id").alias("stay"))
    work_root(admissions.sparkSession)
    known = known.checkpoint()
    patients = known.select("patient_id").distinct().count()
    least = max(least_patients, -(-patients * least_permille // 1000))

    def common(ends: DataFrame) -> DataFrame:
        return ends.groupBy("pathway").agg(F.count_distinct("patient_id").alias("patients")).where(F.col("patients") >= least)

    ends = known.select(F.array("name").alias("pathway"), "patient_id", "stay")
    often = common(ends).checkpoint()
    known = known.join(often.select(F.col("pathway")[0].alias("name")), "name", "left_semi").checkpoint()
    ends, found = ends.join(often, "pathway", "left_semi"), []
    before = Window.partitionBy("pathway", "patient_id").orderBy("stay", "ends").rowsBetween(Window.unboundedPreceding, -1)
    while not often.isEmpty():
        walked = ends.select("pathway", "patient_id").distinct().join(known, "patient_id").select("pathway", "patient_id", "stay", "name", F.lit(False).alias("ends"))
        met = walked.unionByName(ends.withColumn("name", F.lit(None).cast("string")).withColumn("ends", F.lit(True)))
        last = F.max(F.when(F.col("ends"), F.col("stay.admission_date"))).over(before)
        longer = met.withColumn("last", last).where(~F.col("ends") & (F.datediff("stay.admission_date", "last") <= gap_days)).select(
            F.concat("pathway", F.array("name")).alias("pathway"), "patient_id", "stay").checkpoint()
        often = common(longer).checkpoint()
        found.append(often)
        ends = longer.join(often, "pathway", "left_semi")
    out = often.limit(0)
    for level in found:
        out = out.unionByName(level)
    return out.select("pathway", F.size("pathway").alias("steps"), "patients")

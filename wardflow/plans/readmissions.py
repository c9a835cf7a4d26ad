"""Readmissions and patient cohorts.

Unless stated otherwise the readmission figures use the source system's own
flag on each stay, which marks the returning stay, as the dashboards do.
``gold_admissions`` recomputes the flag from the stays themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    DEFAULT_AS_OF, as_date, cents, cents_long, conform, date_lit, days_before, full_name, mean,
    money_ratio, months_before, ratio,
)
from wardflow.operators.sequence import episode_numbers, next_in_sequence
from wardflow.plans.common import latest_days, patients_once, stays


def readmission_rate(admissions: DataFrame) -> DataFrame:
    """Share of flagged stays among the latest 60 days of discharges."""
    s = latest_days(stays(admissions, ["discharge_date", "is_readmission"]),
                    "discharge_date", 60)
    out = s.agg(ratio(F.count_if(F.col("is_readmission")), F.count("*")).alias(
        "readmission_rate"))
    return conform(out, "readmission_rate double")


def readmission_pairs(admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame,
                      as_of=DEFAULT_AS_OF, window_days: int = 30) -> DataFrame:
    """Every pair of a recent discharge and the same patient's return 1 to 30 days later.

    A range join: both sides get a bucket of ``window_days`` days and the
    first stay is repeated into the next bucket, so the equi-join on
    (patient, bucket) only compares stays less than two windows apart.  The
    work per patient follows the number of close pairs, not the square of
    the patient's stays.
    """
    cols = ["patient_id", "admission_date", "discharge_date", "length_of_stay",
            "primary_diagnosis_id"]
    s = stays(admissions, cols).where(F.col("patient_id").isNotNull())
    epoch = F.lit(as_date("1970-01-01"))
    first = (s.where(F.col("discharge_date") >= days_before(as_of, 90))
             .select(F.col("admission_id").alias("first_admission_id"), "patient_id",
                     F.col("admission_date").alias("first_admission_date"),
                     F.col("discharge_date").alias("first_discharge_date"),
                     F.col("length_of_stay").alias("first_los"),
                     "primary_diagnosis_id")
             .withColumn("_b0", F.floor(F.datediff(F.col("first_discharge_date"), epoch)
                                        / window_days))
             .withColumn("_bucket", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)))
             .drop("_b0"))
    ret = (s.where(F.col("admission_date").isNotNull())
           .select(F.col("admission_id").alias("return_admission_id"), "patient_id",
                   F.col("admission_date").alias("return_admission_date"),
                   F.col("length_of_stay").alias("return_los"))
           .withColumn("_bucket", F.floor(F.datediff(F.col("return_admission_date"), epoch)
                                          / window_days)))
    gap = F.datediff(F.col("return_admission_date"), F.col("first_discharge_date"))
    pairs = (first.join(ret, ["patient_id", "_bucket"])
             .where((gap >= 1) & (gap <= window_days)
                    & (F.col("first_admission_id") != F.col("return_admission_id")))
             .withColumn("days_between", gap)
             .drop("_bucket"))
    people = patients_once(patients, ["mrn", "first_name", "last_name"])
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name")
    out = (pairs.join(people, "patient_id").join(dx, "primary_diagnosis_id")
           .withColumn("patient_name", full_name("first_name", "last_name"))
           .orderBy(F.col("return_admission_date").desc(), F.col("first_admission_id"),
                    F.col("return_admission_id")))
    return conform(out, "first_admission_id bigint, return_admission_id bigint, mrn string, "
                        "patient_name string, diagnosis_name string, first_admission_date date, "
                        "first_discharge_date date, return_admission_date date, "
                        "days_between int, first_los int, return_los int")


def readmission_by_diagnosis(admissions: DataFrame, diagnoses: DataFrame,
                             min_stays: int = 10, n: int = 10) -> DataFrame:
    """Diagnoses with the highest readmission rate over the latest 180 days of discharges."""
    s = latest_days(stays(admissions, ["discharge_date", "primary_diagnosis_id",
                                       "is_readmission"]), "discharge_date", 180)
    per_dx = s.groupBy("primary_diagnosis_id").agg(
        F.count("*").alias("stays"), F.count_if(F.col("is_readmission")).alias("readmissions"))
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name", "category")
    out = (per_dx.join(dx, "primary_diagnosis_id")
           .groupBy("diagnosis_name", "category")
           .agg(F.sum("stays").alias("stays"), F.sum("readmissions").alias("readmissions"))
           .where(F.col("stays") >= min_stays)
           .withColumn("readmission_rate", ratio("readmissions", "stays"))
           .orderBy(F.col("readmission_rate").desc(), F.col("diagnosis_name"), F.col("category"))
           .limit(n))
    return conform(out, "diagnosis_name string, category string, stays bigint, "
                        "readmissions bigint, readmission_rate double")


def high_risk_diagnoses(admissions: DataFrame, as_of=DEFAULT_AS_OF, min_stays: int = 10,
                        n: int = 20) -> DataFrame:
    """Primary diagnoses with the highest readmission rate over 180 days of discharges."""
    s = stays(admissions, ["discharge_date", "primary_diagnosis_id", "is_readmission",
                           "length_of_stay"]).where(
        (F.col("discharge_date") >= days_before(as_of, 180))
        & F.col("primary_diagnosis_id").isNotNull())
    out = (s.groupBy("primary_diagnosis_id")
           .agg(F.count("*").alias("stays"),
                F.count_if(F.col("is_readmission")).alias("readmissions"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los"))
           .where(F.col("stays") >= min_stays)
           .withColumn("readmission_rate", ratio("readmissions", "stays"))
           .orderBy(F.col("readmission_rate").desc(), F.col("primary_diagnosis_id"))
           .limit(n))
    return conform(out, "primary_diagnosis_id bigint, stays bigint, readmissions bigint, "
                        "readmission_rate double, avg_los double")


def readmission_trend(admissions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly discharges, readmissions and rate over twelve calendar months."""
    s = stays(admissions, ["discharge_date", "is_readmission"]).where(
        F.col("discharge_date") >= months_before(as_of, 12))
    out = (s.groupBy(F.trunc("discharge_date", "month").alias("month"))
           .agg(F.count("*").alias("discharges"),
                F.count_if(F.col("is_readmission")).alias("readmissions"))
           .withColumn("readmission_rate", ratio("readmissions", "discharges")))
    return conform(out, "month date, discharges bigint, readmissions bigint, "
                        "readmission_rate double")


def frequent_patients(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                      as_of=DEFAULT_AS_OF, min_stays: int = 3) -> DataFrame:
    """Patients with three or more stays admitted in the last twelve months.

    The diagnosis list is built from a set per patient; it is bounded by the
    diagnosis catalog, whatever the number of stays.
    """
    s = stays(admissions, ["patient_id", "admission_date", "length_of_stay", "total_charges",
                           "primary_diagnosis_id"]).where(
        F.col("admission_date") >= months_before(as_of, 12))
    people = patients_once(patients, ["mrn", "first_name", "last_name"])
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name")
    names = F.array_sort(F.collect_set("diagnosis_name"))
    per = (s.join(people.select("patient_id"), "patient_id", "left_semi")
           .join(dx, "primary_diagnosis_id", "left")
           .groupBy("patient_id")
           .agg(F.count("*").alias("admissions"),
                F.min("admission_date").alias("first_admission"),
                F.max("admission_date").alias("last_admission"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los"),
                F.sum(cents("total_charges")).alias("total_charges"),
                F.when(F.size(names) > 0, F.array_join(names, "; ")).alias("diagnoses"))
           .where(F.col("admissions") >= min_stays))
    out = (per.join(people, "patient_id")
           .withColumn("patient_name", full_name("first_name", "last_name")))
    return conform(out, "patient_id bigint, mrn string, patient_name string, admissions bigint, "
                        "first_admission date, last_admission date, avg_los double, "
                        "total_charges decimal(22,2), diagnoses string")


def age_band(age) -> F.Column:
    """Age band of the cohort reports; minors fall in 18-29, unknown age in 65+."""
    return (F.when(age.isNull(), "65+")
            .when(age < 30, "18-29")
            .when(age < 45, "30-44")
            .when(age < 65, "45-64")
            .otherwise("65+"))


def outcomes_by_age(patients: DataFrame, admissions: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month outcomes per age band (age as a difference of calendar years)."""
    s = stays(admissions, ["patient_id", "discharge_date", "length_of_stay", "is_readmission",
                           "total_charges"]).where(
        F.col("discharge_date") >= months_before(as_of, 12))
    people = patients_once(patients, ["date_of_birth"])
    age = F.year(date_lit(as_of)) - F.year("date_of_birth")
    out = (s.join(people, "patient_id")
           .groupBy(age_band(age).alias("age_band"))
           .agg(F.count("*").alias("stays"),
                mean(F.sum("length_of_stay"), F.count("length_of_stay")).alias("avg_los"),
                ratio(F.count_if(F.col("is_readmission")), F.count("*")).alias(
                    "readmission_rate"),
                money_ratio(F.sum(cents_long("total_charges")), F.count("total_charges"), 14)
                .alias("avg_charges")))
    return conform(out, "age_band string, stays bigint, avg_los double, readmission_rate double, "
                        "avg_charges decimal(14,2)")


def diagnosis_pathways(admissions: DataFrame, diagnoses: DataFrame, as_of=DEFAULT_AS_OF,
                       min_count: int = 3, n: int = 20) -> DataFrame:
    """Most common consecutive diagnosis transitions between a patient's stays (24 months)."""
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "diagnosis_name")
    s = (stays(admissions, ["patient_id", "admission_date", "primary_diagnosis_id"])
         .where(F.col("patient_id").isNotNull()
                & (F.col("admission_date") >= months_before(as_of, 24)))
         .join(dx, "primary_diagnosis_id"))
    seq = next_in_sequence(s, "patient_id", "admission_date", "admission_id",
                           ["diagnosis_name"])
    out = (seq.where(F.col("next_admission_id").isNotNull())
           .groupBy(F.col("diagnosis_name").alias("from_diagnosis"),
                    F.col("next_diagnosis_name").alias("to_diagnosis"))
           .agg(F.count("*").alias("transitions"),
                mean(F.sum(F.datediff("next_admission_date", "admission_date")), F.count("*"), 0)
                .alias("avg_days_between"))
           .where(F.col("transitions") >= min_count)
           .orderBy(F.col("transitions").desc(), "from_diagnosis", "to_diagnosis")
           .limit(n))
    return conform(out, "from_diagnosis string, to_diagnosis string, transitions bigint, "
                        "avg_days_between double")


def readmission_episodes(admissions: DataFrame, gap_days: int = 30) -> DataFrame:
    """Group each patient's stays into care episodes.

    A stay starting at most ``gap_days`` after the latest discharge of the
    episode so far joins it; an open stay keeps the episode open.
    """
    s = stays(admissions, ["patient_id", "admission_date", "discharge_date",
                           "length_of_stay"]).where(
        F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()
        & (F.col("discharge_date").isNull()
           | (F.col("discharge_date") >= F.col("admission_date"))))
    numbered = episode_numbers(s, "patient_id", "admission_date", "discharge_date", gap_days)
    out = (numbered.groupBy("patient_id", "episode_no")
           .agg(F.min(F.struct("admission_date", "admission_id")).getField("admission_id")
                .alias("first_admission_id"),
                F.count("*").alias("stays"),
                F.min("admission_date").alias("start_date"),
                F.when(F.count_if(F.col("discharge_date").isNull()) == 0,
                       F.max("discharge_date")).alias("end_date"),
                F.sum("length_of_stay").alias("total_los")))
    return conform(out, "patient_id bigint, episode_no int, first_admission_id bigint, "
                        "stays bigint, start_date date, end_date date, total_los bigint")

"""A readmission risk model trained on past stays.

The label of a discharged stay is whether the same patient was admitted
again 1 to 30 days after its discharge (found with a forward as-of join,
not from the source system's flag).  Features describe the stay, the
patient and their recent history.  A logistic regression from Spark ML is
trained on stays discharged before a cut-off, checked on a later held-out
window and used to score every discharged stay.  Training is distributed:
the optimiser aggregates gradients over the partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, as_date, conform, ratio
from wardflow.functions.rules import READMISSION_DAYS
from wardflow.operators.sequence import (
    count_in_prior_days, earliest_next_date, latest_prior_date,
)
from wardflow.plans.common import patients_once, stays
from wardflow.sources.store import work_root

CATEGORICAL = ("admission_type", "ward_type", "category", "severity_level",
               "discharge_disposition", "gender")
NUMERIC = ("age", "length_of_stay", "prior_stays_365d", "prior_stays_all", "days_since_prior",
           "had_prior", "log_charges", "secondary_dx")


def stay_features(admissions: DataFrame, patients: DataFrame, wards: DataFrame,
                  diagnoses: DataFrame) -> DataFrame:
    """One row per discharged stay with its features and its 30-day return label."""
    s = stays(admissions, ["patient_id", "ward_id", "primary_diagnosis_id", "admission_date",
                           "discharge_date", "admission_type", "length_of_stay",
                           "total_charges", "discharge_disposition", "secondary_diagnosis_ids"]
              ).where(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull())
    s = earliest_next_date(s, "patient_id", "discharge_date", "admission_date", "_next_admission")
    s = count_in_prior_days(s, "patient_id", "admission_date", 365, "prior_stays_365d")
    s = count_in_prior_days(s, "patient_id", "admission_date", 100 * 366, "prior_stays_all")
    s = latest_prior_date(s, "patient_id", "admission_date", "discharge_date", "_prior_discharge")
    since = F.datediff(F.col("admission_date"), F.col("_prior_discharge"))
    gap = F.datediff(F.col("_next_admission"), F.col("discharge_date"))
    people = patients_once(patients, ["date_of_birth", "gender"])
    dx = diagnoses.select(F.col("diagnosis_id").alias("primary_diagnosis_id"),
                                  "category", "severity_level")
    wt = wards.select("ward_id", "ward_type")
    return (s.where(F.col("discharge_date").isNotNull())
            .join(people, "patient_id", "left").join(dx, "primary_diagnosis_id", "left")
            .join(wt, "ward_id", "left")
            .withColumn("label", F.coalesce(gap <= READMISSION_DAYS, F.lit(False)).cast("double"))
            .withColumn("age", (F.datediff("admission_date", "date_of_birth") / 365.25))
            .withColumn("admission_type", F.upper(F.trim("admission_type")))
            .withColumn("log_charges", F.log1p(F.greatest(F.col("total_charges"), F.lit(0.0))))
            .withColumn("secondary_dx",
                        F.when(F.length(F.trim("secondary_diagnosis_ids")) > 0,
                               F.size(F.split(F.col("secondary_diagnosis_ids"), ","))
                               ).otherwise(0).cast("double"))
            .withColumn("length_of_stay", F.col("length_of_stay").cast("double"))
            .withColumn("prior_stays_365d", F.col("prior_stays_365d").cast("double"))
            .withColumn("prior_stays_all", F.col("prior_stays_all").cast("double"))
            .withColumn("had_prior", F.col("_prior_discharge").isNotNull().cast("double"))
            .withColumn("days_since_prior", F.log1p(F.coalesce(since, F.lit(3650)).cast("double"))))


def _pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC), outputCol="_numeric", handleInvalid="keep"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled"),
        VectorAssembler(inputCols=["_scaled", *encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _prepare(features: DataFrame) -> DataFrame:
    out = features
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out


def readmission_risk_scores(admissions: DataFrame, patients: DataFrame, wards: DataFrame,
                            diagnoses: DataFrame, as_of=DEFAULT_AS_OF,
                            holdout_days: int = 120) -> DataFrame:
    """Score every discharged stay's risk of a return within 30 days.

    Stays discharged up to ``holdout_days`` + 30 days before ``as_of`` train
    the model; stays discharged after that and at least 30 days before
    ``as_of`` (so their label is complete) are the held-out check; the
    newest stays are scored only.  ``split`` tells which is which.
    """
    t = as_date(as_of)
    label_end = t - _dt.timedelta(days=READMISSION_DAYS)
    train_end = label_end - _dt.timedelta(days=holdout_days)
    feats = _prepare(stay_features(admissions, patients, wards, diagnoses))
    split = (F.when(F.col("discharge_date") <= F.lit(train_end), "train")
             .when(F.col("discharge_date") <= F.lit(label_end), "holdout")
             .otherwise("score"))
    # every fitting stage reads the features again; a reliable checkpoint
    # computes them once and survives the loss of an executor
    work_root(admissions.sparkSession)
    feats = feats.withColumn("split", split).checkpoint()
    model = _pipeline().fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    out = (scored.withColumn("risk_score", vector_to_array("probability").getItem(1))
           .withColumn("risk_band", F.when(F.col("risk_score") >= 0.5, "high")
                       .when(F.col("risk_score") >= 0.2, "medium").otherwise("low"))
           .withColumn("returned_within_30d",
                       F.when(F.col("split") != "score", F.col("label") == 1.0)))
    return conform(out, "admission_id bigint, patient_id bigint, discharge_date date, "
                        "split string, risk_score double, risk_band string, "
                        "returned_within_30d boolean")


def risk_evaluation(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """Monthly quality of the risk model on the held-out stays.

    Per discharge month: stays, stays that returned within 30 days, the
    observed return rate and the mean predicted risk (both percent,
    1 decimal), and the area under the ROC curve (3 decimals).  The AUC is
    computed from score histograms with ``bins`` buckets per month: counts
    are aggregated per (month, bucket), and a window over at most ``bins``
    rows per month adds up the pairs, so no month is ever sorted as a whole.
    Pairs in the same bucket count one half, which bounds the error by the
    share of pairs that fall in one bucket.  A month without both returning
    and non-returning stays has no AUC (null).
    """
    held = (scores.where((F.col("split") == "holdout") & F.col("returned_within_30d").isNotNull())
            .withColumn("month", F.trunc("discharge_date", "month"))
            .withColumn("_pos", F.col("returned_within_30d").cast("long")))
    bucket = F.least(F.floor(F.col("risk_score") * bins), F.lit(bins - 1)).cast("int")
    hist = (held.groupBy("month", bucket.alias("_bin"))
            .agg(F.sum("_pos").alias("_p"), F.sum(1 - F.col("_pos")).alias("_n")))
    below = Window.partitionBy("month").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = hist.withColumn("_n_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    auc = (pairs.groupBy("month")
           .agg(F.try_divide(F.sum(F.col("_p") * (F.col("_n_below") + F.col("_n") / 2)),
                             F.sum("_p") * F.sum("_n")).alias("auc")))
    summary = held.groupBy("month").agg(
        F.count("*").alias("stays"), F.sum("_pos").alias("returns"),
        F.avg("risk_score").alias("_mean_risk"))
    out = (summary.join(auc, "month")
           .withColumn("observed_rate", ratio("returns", "stays"))
           .withColumn("mean_risk", F.round(F.col("_mean_risk") * 100, 1))
           .withColumn("auc", F.round("auc", 3)))
    return conform(out, "month date, stays bigint, returns bigint, observed_rate double, "
                        "mean_risk double, auc double")

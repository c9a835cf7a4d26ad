"""Approximate queries within their stated error, the risk model on held-out stays,
the care-plan and lab views on hand-made rows."""

import math

import pytest
from helpers import ts
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wardflow import jobs
from wardflow.plans import care
from wardflow.plans.common import stays
from wardflow.sources.feeds import Feeds
from wardflow.sources.schemas import DDL


def test_distinct_patients_within_three_percent(spark, sf001):
    got = {r.month: (r.stays, r.patients) for r in jobs.distinct_patients_by_month(spark, sf001).collect()}
    s = stays(Feeds(spark, sf001).admissions, ["admission_date", "patient_id"]).where(
        "admission_date is not null and patient_id is not null")
    exact = {r.month: (r.stays, r.patients) for r in s.groupBy(
        F.trunc("admission_date", "month").alias("month")).agg(
        F.count("*").alias("stays"), F.count_distinct("patient_id").alias("patients")).collect()}
    assert set(got) == set(exact)
    for month, (n, p) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - p) <= 0.03 * p


def test_los_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.ward_id: r for r in jobs.los_quantiles_by_ward(spark, sf001).collect()}
    f = Feeds(spark, sf001)
    s = (stays(f.admissions, ["ward_id", "length_of_stay"])
         .where("length_of_stay is not null and length_of_stay >= 0")
         .join(f.wards.select("ward_id"), "ward_id", "left_semi"))
    values = {}
    for r in s.collect():
        values.setdefault(r.ward_id, []).append(r.length_of_stay)
    assert set(got) == set(values)
    for ward, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ward].stays == n
        for q, v in ((0.5, got[ward].p50_los), (0.9, got[ward].p90_los)):
            slack = max(1, 0.01 * n)
            allowed = {vals[i - 1] for i in range(1, n + 1) if abs(i - q * n) <= slack}
            assert v in allowed, (ward, q, v)


def test_risk_model_beats_chance_on_held_out_stays(spark):
    import os
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    if not os.path.isdir(data):
        pytest.skip("needs the 0.1 scale folder")
    scores = jobs.readmission_risk_scores(spark, data).cache()
    splits = {r.split for r in scores.select("split").distinct().collect()}
    assert splits == {"train", "holdout", "score"}
    held = scores.where("split = 'holdout'").withColumn(
        "label", F.col("returned_within_30d").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(held)
    assert auc > 0.52
    assert scores.where("risk_score < 0 or risk_score > 1 or risk_score is null").count() == 0
    assert scores.where("split = 'score'").where("returned_within_30d is not null").count() == 0


GOALS = [
    (1, 1, 10, "Mobility", "walk", None, "Achieved", 100, 1, ts("2025-12-01 08:00:00"), None),
    (2, 1, 10, "Mobility", "stairs", None, "In Progress", 40, 1, ts("2025-12-02 08:00:00"), None),
    (3, 1, 10, "Nutrition", "eat", None, "Not Started", 0, 1, ts("2025-12-03 08:00:00"), None),
    (4, 1, 11, "Nutrition", "drink", None, "Discontinued", 0, 1, ts("2025-12-04 08:00:00"), None),
    (5, 1, 11, "Mobility", "old goal", None, "Achieved", 100, 1, ts("2024-01-01 08:00:00"), None),
    (2, 1, 10, "Mobility", "stairs", None, "In Progress", 40, 1, ts("2025-12-02 08:00:00"), None),
]


def test_goal_views(spark):
    goals = spark.createDataFrame(GOALS, DDL["care_plan_goals"])
    summary = {r.goal_type: r for r in care.goal_achievement(goals, "2025-12-31").collect()}
    assert (summary["Mobility"].total_goals, summary["Mobility"].achieved,
            summary["Mobility"].achieved_rate, summary["Mobility"].avg_progress) == (2, 1, 50.0, 70.0)
    assert (summary["Nutrition"].not_started, summary["Nutrition"].discontinued) == (1, 1)
    open_goals = care.stay_open_goals(goals).collect()
    assert [r.goal_id for r in open_goals] == [3, 2]
    only_11 = spark.createDataFrame([(11,)], "admission_id bigint")
    assert care.stay_open_goals(goals, only_11).count() == 0


def test_lab_view_keeps_latest_and_tiers(spark):
    rows = [(i, 1, 10, "Blood", "Test", 1, ts(f"2025-12-01 0{i % 10}:00:00"), None, "1", "u", "r",
             flag, "Lab") for i, flag in enumerate(["Critical", "High", "Low", "Normal", None])]
    labs = spark.createDataFrame(rows, DDL["lab_results"])
    out = care.stay_labs(labs, n=3).collect()
    assert [(r.rank, r.lab_id, r.tier) for r in out] == [
        (1, 4, "normal"), (2, 3, "normal"), (3, 2, "abnormal")]
    assert math.isclose(len(out), 3)


def test_binned_auc_matches_exact_auc(spark):
    import datetime as dt
    import random
    from wardflow.plans.risk import risk_evaluation
    rng = random.Random(3)
    rows = []
    for i in range(400):
        positive = rng.random() < 0.3
        score = min(1.0, max(0.0, rng.gauss(0.55 if positive else 0.45, 0.15)))
        month = dt.date(2025, 1 + i % 2, 10)
        rows.append((i, 1, month, "holdout", score, "x", positive))
    rows.append((999, 1, dt.date(2025, 1, 10), "score", 0.9, "x", None))
    scores = spark.createDataFrame(rows, "admission_id bigint, patient_id bigint, "
                                   "discharge_date date, split string, risk_score double, "
                                   "risk_band string, returned_within_30d boolean")
    got = {r.month: r for r in risk_evaluation(scores).collect()}
    for month in (dt.date(2025, 1, 1), dt.date(2025, 2, 1)):
        mine = [(s, p) for _, _, d, sp, s, _, p in rows if sp == "holdout" and d.month == month.month]
        pos = [s for s, p in mine if p]
        neg = [s for s, p in mine if not p]
        exact = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert got[month].stays == len(mine) and got[month].returns == len(pos)
        assert abs(got[month].auc - exact) < 0.01

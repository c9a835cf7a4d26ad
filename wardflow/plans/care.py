"""Care-plan goals and laboratory results.

A goal that moved on arrives again, whole, with a later update time: its latest
version counts.  Statuses and flags are matched regardless of case and blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, conform, mean, midnight_days_before, ratio
from wardflow.operators.ranking import restrict_to, top_n_per_key
from wardflow.operators.versions import latest_per_key
from wardflow.plans.common import once_by

# Goal statuses, as the care plan records them.
GOAL_STATUSES = ("Achieved", "In Progress", "Not Started", "Discontinued")
OPEN_GOAL_STATUSES = ("In Progress", "Not Started")


def current_goals(goals: DataFrame) -> DataFrame:
    """The latest version of each goal, with its status in the usual spelling."""
    latest = goals.withColumn("_updated", F.coalesce("last_updated_datetime", "created_datetime",
                                                     F.lit("1900-01-01").cast("timestamp_ntz")))
    return latest_per_key(latest, "goal_id", "_updated").withColumn("status", F.initcap(F.trim("status")))


def goal_achievement(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ninety-day goal outcomes per goal type: counts per status, achieved rate, mean progress."""
    g = current_goals(goals).where(
        F.col("created_datetime") >= midnight_days_before(as_of, 90))
    counts = [F.count_if(F.col("status") == s).alias(s.lower().replace(" ", "_"))
              for s in GOAL_STATUSES]
    out = (g.groupBy("goal_type")
           .agg(F.count("*").alias("total_goals"), *counts,
                mean(F.sum("progress_pct"), F.count("progress_pct")).alias("avg_progress"))
           .withColumn("achieved_rate", ratio("achieved", "total_goals"))
           .orderBy(F.col("achieved_rate").desc(), F.col("goal_type")))
    return conform(out, "goal_type string, total_goals bigint, achieved bigint, "
                        "in_progress bigint, not_started bigint, discontinued bigint, "
                        "achieved_rate double, avg_progress double")


def stay_open_goals(goals: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Goals of each stay still in progress or not started, newest first."""
    g = restrict_to(current_goals(goals), keys, "admission_id").where(
        F.col("status").isin(*OPEN_GOAL_STATUSES))
    out = g.orderBy(F.col("created_datetime").desc_nulls_last(), F.col("goal_id").desc())
    return conform(out, "admission_id bigint, goal_id bigint, goal_type string, "
                        "goal_description string, target_date date, status string, "
                        "progress_pct int, created_datetime timestamp_ntz")


def lab_tier(flag) -> Column:
    """The stored abnormal flag in three tiers: critical, abnormal (High or Low), normal."""
    flag = F.initcap(F.trim(flag))
    return (F.when(flag == "Critical", "critical")
            .when(flag.isin("High", "Low"), "abnormal")
            .otherwise("normal"))


def stay_labs(labs: DataFrame, keys: DataFrame | None = None, n: int = 20) -> DataFrame:
    """Latest lab results of each stay by collection time, with the flag tier."""
    lab = restrict_to(labs.dropDuplicates(["lab_id"]), keys, "admission_id")
    ranked = top_n_per_key(lab, "admission_id", [F.col("collected_datetime").desc_nulls_last(),
                                                 F.col("lab_id").desc()], n)
    out = ranked.withColumn("tier", lab_tier(F.col("abnormal_flag")))
    return conform(out, "admission_id bigint, rank int, lab_id bigint, test_type string, "
                        "test_name string, collected_datetime timestamp_ntz, "
                        "resulted_datetime timestamp_ntz, test_value string, "
                        "unit_of_measure string, reference_range string, abnormal_flag string, "
                        "tier string")


_NUMBER = r"-?[0-9]+(?:[.,][0-9]+)?"


def _number(text: Column, pattern: str, group: int) -> Column:
    """The number in a group of ``pattern``, with a decimal point or comma; null if it doesn't match."""
    return F.replace(F.nullif(F.regexp_extract(text, pattern, group), F.lit("")), F.lit(","), F.lit(".")).cast("double")


def clean_labs(labs: DataFrame) -> DataFrame:
    """Silver lab results: value and limits as numbers, and whether the stored flag fits them.

    A range reads ``low-high``, ``<high`` or ``>low``; a limit that stands alone is itself
    out of range.  Values with ``<`` or ``>`` and tests without limits get no flag.
    """
    text, limits = F.trim("test_value"), F.col("reference_range")
    result = rf"^([<>]?)({_NUMBER})\z"
    between = rf"^({_NUMBER})-({_NUMBER})"
    below, above = _number(limits, rf"^<({_NUMBER})", 1), _number(limits, rf"^>({_NUMBER})", 1)
    read = once_by(labs, "lab_id", ["admission_id", "test_name", "test_value", "reference_range", "abnormal_flag"]).select(
        "lab_id", "admission_id", "test_name",
        F.nullif(F.regexp_extract(text, result, 1), F.lit("")).alias("comparator"), _number(text, result, 2).alias("value"),
        F.coalesce(_number(limits, between, 1), above).alias("range_low"),
        F.coalesce(_number(limits, between, 2), below).alias("range_high"),
        F.upper(F.trim("abnormal_flag")).alias("stored_flag"))
    value, low, high = F.col("value"), F.col("range_low"), F.col("range_high")
    flag = (F.when(value.isNull() | F.col("comparator").isNotNull() | F.coalesce(low, high).isNull(), F.lit(None).cast("string"))
            .when((value < low) | (high.isNull() & (value == low)), "Low")
            .when((value > high) | (low.isNull() & (value == high)), "High").otherwise("Normal"))
    out = read.withColumn("flag", flag).withColumn("agrees", (F.upper("flag") == F.col("stored_flag")) | (
        (F.col("stored_flag") == "CRITICAL") & F.col("flag").isin("Low", "High")))
    return conform(out, "lab_id bigint, admission_id bigint, test_name string, comparator string, value double, "
                        "range_low double, range_high double, flag string, stored_flag string, agrees boolean")

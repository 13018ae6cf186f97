"""Approximate aggregates: sketch-based distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
that Spark builds per partition and merges after the shuffle, so memory per
group is fixed however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.functions import rules

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def daily_events_and_persons(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of arrival: exact distinct events, approximate distinct persons.

    Events are counted exactly: redeliveries share the original's arrival time,
    so a copy always falls on its original's day. Persons use HyperLogLog++ at
    ``rsd`` relative standard deviation. Copies are dropped before sketches are
    built, so that only one sketch for each day and task is shuffled.
    """
    days = feed.select(rules.utc_day("received_at").alias("day"), "event_id", "id").distinct()
    return days.groupBy("day").agg(
        F.count("event_id").alias("events"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_persons"),
    )


def quantiles_by_group(
    df: DataFrame, group: str, value: str, probs: list[float], names: list[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Row count and approximate quantiles of one column per group (NULLs ignored)."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q"),
    )
    return agg.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def bmi_quartiles(bmi_mart: DataFrame) -> DataFrame:
    """Approximate BMI quartiles per BMI category over rows with a BMI."""
    rows = bmi_mart.where(F.col("bmi").isNotNull())
    return quantiles_by_group(rows, "bmi_category", "bmi", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def pressure_quantiles(pressure_mart: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of both readings per pressure stage."""
    q = [0.5, 0.9]
    agg = pressure_mart.groupBy("hypertension_risk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col("ap_hi").cast("double"), q, QUANTILE_ACCURACY).alias("_hi"),
        F.percentile_approx(F.col("ap_lo").cast("double"), q, QUANTILE_ACCURACY).alias("_lo"),
    )
    return agg.select(
        "hypertension_risk", "rows",
        F.col("_hi")[0].alias("hi_p50"), F.col("_hi")[1].alias("hi_p90"),
        F.col("_lo")[0].alias("lo_p50"), F.col("_lo")[1].alias("lo_p90"),
    )


def arrival_lag_profile(feed: DataFrame) -> DataFrame:
    """Per UTC day of arrival: event counts by lateness class and approximate lag percentiles.

    Redeliveries count once. ``lag_p50``/``lag_p90``/``lag_p99`` are seconds
    from examination to arrival over events with an exam time, from a
    percentile sketch (rank error at most 1/10,000 of the day's events).
    """
    events = feed.dropDuplicates(["event_id"])
    lag = F.expr("(unix_micros(received_at) - unix_micros(exam_time)) div 1000000")
    rows = events.select(rules.utc_day("received_at").alias("day"), "exam_time", "received_at",
                         lag.alias("lag"))
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("exam_time").isNull(), 1)).alias("no_exam_time"),
        F.count(F.when(F.col("exam_time") > F.col("received_at"), 1)).alias("future_exam_time"),
        F.count(F.when(F.col("lag") > 86_400, 1)).alias("late"),
        F.percentile_approx(F.col("lag").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "day", "events", "no_exam_time", "future_exam_time", "late",
        F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"), F.col("_q")[2].alias("lag_p99"),
    )

"""The examination change feed as a stream, and per-event transformations.

The feed arrives as Parquet files in any order. Each row is an insert ('I'),
update ('U') or delete ('D') of one person's examination; a redelivery is an
exact copy of an earlier row with the same ``event_id`` and ``received_at``,
so it always falls on its original's day of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.functions import schemas as S


def read_feed_stream(spark: SparkSession, path: str, pattern: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``path``: one Parquet file, or a folder of part files.

    By default a micro-batch takes all files that have arrived;
    ``files_per_trigger`` makes batches smaller.
    """
    reader = spark.readStream.schema(S.FEED_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # only as a glob may a stream's path be a single file


def arrival_day() -> Column:
    return F.date_format(rules.utc_day("received_at"), "yyyy_MMdd").alias("etl_date")


def is_upsert() -> Column:
    return F.col("op").isin("I", "U")


def landed_events(feed: DataFrame) -> DataFrame:
    """Valid inserts and updates as ODS rows: age in years, arrival date as etl_date."""
    rows = feed.where(is_upsert() & rules.is_valid_record())
    return rows.withColumns({
        "age": rules.age_in_years("age"),
        "etl_date": arrival_day(),
    }).select(*S.FEED_COLUMNS, "etl_date")


def lateness_seconds() -> Column:
    """Arrival minus examination time in whole seconds, truncated toward zero."""
    return F.expr("(unix_micros(received_at) - unix_micros(exam_time)) div 1000000")


def quarantine_reason() -> Column:
    """Why an event is quarantined, or NULL: no exam time, future exam time, or over a day late."""
    return (
        F.when(F.col("exam_time").isNull(), "no_exam_time")
        .when(F.col("exam_time") > F.col("received_at"), "future_exam_time")
        .when(lateness_seconds() > 86_400, "late")
    )


def quarantined_events(feed: DataFrame) -> DataFrame:
    out = feed.select(
        "event_id", "id", "op", "received_at", "exam_time",
        quarantine_reason().alias("reason"), lateness_seconds().alias("lateness_seconds"),
        arrival_day(),
    )
    return out.where(F.col("reason").isNotNull())


def risk_labels(feed: DataFrame) -> DataFrame:
    """Valid inserts and updates with the five per-record risk classes of the marts."""
    rows = feed.where(is_upsert() & rules.is_valid_record())
    b = rules.bmi_value("weight", "height")
    return rows.select(
        "event_id", "id",
        rules.stored_bmi(b).alias("bmi"),
        rules.bmi_category(b).alias("bmi_category"),
        rules.hypertension_stage("ap_hi", "ap_lo").alias("hypertension_risk"),
        rules.diabetes_label("gluc").alias("diabetes_risk"),
        rules.smoking_drinking_class("smoke", "alco").alias("smoking_drinking_risk"),
        rules.lifestyle_label(rules.lifestyle_points("smoke", "alco", "active")).alias("lifestyle_score_label"),
        arrival_day(),
    )


def dated_categories(feed: DataFrame) -> DataFrame:
    """Valid inserts and updates with an exam time: the UTC exam day and BMI category of each."""
    rows = feed.where(is_upsert() & F.col("exam_time").isNotNull() & rules.is_valid_record())
    return rows.select("event_id", F.window("exam_time", "1 day").alias("w"), arrival_day(),
                       rules.bmi_category(rules.bmi_value("weight", "height")).alias("bmi_category")).select(
        "event_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "bmi_category", "etl_date")

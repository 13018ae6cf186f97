"""Structured Streaming jobs over the examination change feed.

Every job may be stopped and restarted at any point, and started again with a
new checkpoint, and neither loses nor repeats rows:

* landed outputs (ODS rows, deduplicated feed, quarantine, risk labels, BMI
  categories) are partitioned by day of arrival. A copy of an event arrives on
  its original's day, so each micro-batch is checked against the stored event
  ids of its own days alone. However late or early an event comes, it lands;
* the current-state table keeps each person's last event, whatever the order
  and number of deliveries.

Counts are aggregates over these tables, computed when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardiomart.functions import rules
from cardiomart.sources.store import path_exists
from cardiomart.streaming import feed as fd
from cardiomart.streaming.current import CurrentStateTable


#: Rows of a day of arrival that a micro-batch writes into one file.
ROWS_PER_FILE = 5_000_000


def _for_each_batch(stream: DataFrame, write: Callable[[DataFrame], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda batch, _: write(batch)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _land_once(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
               available_now: bool) -> StreamingQuery:
    """Append ``transform`` of each event to the table at ``path``, once per event id and day of arrival."""
    def write(batch: DataFrame) -> None:
        key = ["etl_date", "event_id"]
        rows = transform(batch).dropDuplicates(key).persist()
        try:
            days = {r["etl_date"]: r["count"] for r in rows.groupBy("etl_date").count().collect()}
            new = rows
            if path_exists(batch.sparkSession, path):
                stored = batch.sparkSession.read.schema("event_id long, etl_date string").parquet(path)
                new = rows.join(stored.where(F.col("etl_date").isin(list(days))), key, "left_anti").select(*rows.columns)
            # A day's rows go to one task and one file, those of a large day to a few.
            files = max([n // ROWS_PER_FILE + 1 for n in days.values()], default=1)
            large = F.col("etl_date").isin([day for day, n in days.items() if n > ROWS_PER_FILE])
            part = F.when(large, F.pmod(F.xxhash64("event_id"), F.lit(files))).otherwise(0)
            new.repartition("etl_date", part).write.mode("append").partitionBy("etl_date").parquet(path)
        finally:
            rows.unpersist()

    return _for_each_batch(stream, write, checkpoint, available_now)


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` of a table that one of these jobs lands."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_exam_feed(stream: DataFrame, ods_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land valid inserts and updates, once each, into an ODS table partitioned by arrival day."""
    return _land_once(stream, fd.landed_events, ods_path, checkpoint, available_now)


def dedup_exam_feed(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the feed without redelivered copies; every operation and row kept otherwise."""
    return _land_once(stream, lambda feed: feed.select("*", fd.arrival_day()), path, checkpoint, available_now)


def quarantine_events(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Divert late, exam-time-less and future-dated events into a quarantine table."""
    return _land_once(stream, fd.quarantined_events, path, checkpoint, available_now)


def label_exam_risks(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Label each valid streamed examination with the five per-record risk classes."""
    return _land_once(stream, fd.risk_labels, path, checkpoint, available_now)


def land_bmi_categories(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the exam day and BMI category of each valid examination, for ``daily_bmi_counts``."""
    return _land_once(stream, fd.dated_categories, path, checkpoint, available_now)


def daily_bmi_counts(spark: SparkSession, path: str) -> DataFrame:
    """Valid examinations per exam day and BMI category, late arrivals included."""
    landed = spark.read.schema("window_start timestamp, window_end timestamp, bmi_category string").parquet(path)
    return landed.groupBy("window_start", "window_end", "bmi_category").agg(F.count(F.lit(1)).alias("events"))


def upsert_current_records(stream: DataFrame, table: CurrentStateTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of the feed into the current-state table."""
    return _for_each_batch(stream, table.merge, checkpoint, available_now)


def cohort_distribution(table: CurrentStateTable) -> DataFrame:
    """BMI categories of current, valid, diseased records, with their count and share."""
    cohort = table.current().where((F.col("cardio") == 1) & rules.is_valid_record())
    counts = (cohort.groupBy(rules.bmi_category(rules.bmi_value("weight", "height")).alias("bmi_category"))
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("bmi_category", "count", rules.percent_text(F.col("count") / total * F.lit(100)).alias("percentage"))

"""Streaming jobs over a multi-file feed, stopped and restarted halfway.

The feed is made up for the test. It covers redeliveries, an update arriving
before its insert, an old update arriving after a delete, missing and future
exam times, a late arrival and an invalid height. Each job first sees three
files, stops, then restarts from its checkpoint after two more arrive; the
final result must equal the reference SQL over the whole feed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cardiomart.functions import schemas as S
from cardiomart.plans import queries, reference_sql
from cardiomart.streaming import feed as fd
from cardiomart.streaming import jobs as sj

from helpers import assert_same, bag, duck

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _ev(event_id, recv_h, exam_h, op, pid, height=170, weight=70.0, hi=120, lo=80, cardio=1, age=18250):
    exam = None if exam_h is None else _t(exam_h)
    measures = (age, 1, height, weight, hi, lo, 1, 1, 0, 0, 1, cardio)
    if op == "D":
        measures = (None,) * 12
    return (event_id, _t(recv_h), exam, op, pid) + measures


FILES = [
    [_ev(1, 0, -1, "I", 1), _ev(2, 1, 0.5, "I", 2, weight=95.0), _ev(3, 2, 1.5, "U", 3, weight=50.0)],
    [_ev(4, 3, 2.5, "U", 1, weight=80.0), _ev(5, 4, 3.5, "D", 2), _ev(6, 5, 0.0, "I", 3, weight=60.0)],
    [_ev(7, 6, None, "I", 4, cardio=0), _ev(8, 7, 2.0, "U", 2, weight=99.0), _ev(9, 8, -120, "I", 5)],
    [_ev(4, 3, 2.5, "U", 1, weight=80.0), _ev(10, 9, 10.0, "I", 6, height=260),
     _ev(11, 10, 10.5, "U", 5, weight=88.0)],
    [_ev(12, 11, 12.0, "I", 7), _ev(13, 12, 12.5, "U", 7, cardio=0), _ev(7, 6, None, "I", 4, cardio=0),
     _ev(14, 30, 30.0, "I", 8, weight=45.0), _ev(15, 31, 31.0, "U", 1, weight=120.0)],
]


@pytest.fixture(scope="module")
def feed_dirs(spark, scratch):
    root = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:6]}")
    whole = [row for rows in FILES for row in rows]
    spark.createDataFrame(whole, S.FEED_SCHEMA).coalesce(1).write.parquet(f"{root}/all/exam_feed.parquet")
    return root


@pytest.fixture(scope="module")
def con(feed_dirs):
    return duck(f"{feed_dirs}/all")


def _run_in_two_phases(spark, feed_dirs, start):
    """Stream files 0-2, stop; add files 3-4; restart from the same checkpoint."""
    run = f"{feed_dirs}/run-{uuid.uuid4().hex[:6]}"
    incoming = f"{run}/incoming"
    checkpoint = f"{run}/checkpoint"
    for phase, files in enumerate((range(0, 3), range(3, 5))):
        for k in files:
            spark.createDataFrame(FILES[k], S.FEED_SCHEMA).coalesce(1).write.parquet(f"{run}/staging{k}")
            src = [f for f in os.listdir(f"{run}/staging{k}") if f.endswith(".parquet")][0]
            os.makedirs(incoming, exist_ok=True)
            os.replace(f"{run}/staging{k}/{src}", f"{incoming}/exam_feed_{k:02d}.parquet")
        stream = fd.read_feed_stream(spark, incoming, "exam_feed_*.parquet", files_per_trigger=1)
        query = start(stream, run, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return run


def test_ingest(spark, feed_dirs, con):
    run = _run_in_two_phases(spark, feed_dirs, lambda s, r, c: sj.ingest_exam_feed(s, f"{r}/ods", c))
    schema = S.struct(S.FEED_COLUMNS + ["etl_date"], {f.name: f.dataType for f in S.FEED_SCHEMA.fields})
    assert_same(sj.read_landed(spark, f"{run}/ods", schema), con, reference_sql.STREAM_INGEST_EXAM_FEED)


def test_dedup(spark, feed_dirs, con):
    run = _run_in_two_phases(spark, feed_dirs, lambda s, r, c: sj.dedup_exam_feed(s, f"{r}/out", c))
    assert_same(sj.read_landed(spark, f"{run}/out", S.FEED_SCHEMA), con, reference_sql.STREAM_DEDUP_EXAM_FEED)


def test_quarantine(spark, feed_dirs, con):
    run = _run_in_two_phases(spark, feed_dirs, lambda s, r, c: sj.quarantine_events(s, f"{r}/out", c))
    out = spark.read.parquet(f"{run}/out").select(
        "event_id", "id", "op", "received_at", "exam_time", "reason", "lateness_seconds")
    assert_same(out, con, reference_sql.STREAM_LATE_ROW_QUARANTINE)
    assert {r.reason for r in out.collect()} == {"no_exam_time", "future_exam_time", "late"}


def test_risk_labels(spark, feed_dirs, con):
    run = _run_in_two_phases(spark, feed_dirs, lambda s, r, c: sj.label_exam_risks(s, f"{r}/out", c))
    assert_same(spark.read.parquet(f"{run}/out").drop("etl_date"), con, reference_sql.STREAM_EXAM_RISK_LABELS)


def test_daily_counts(spark, feed_dirs, con):
    run = _run_in_two_phases(spark, feed_dirs, lambda s, r, c: sj.land_bmi_categories(s, f"{r}/out", c))
    assert_same(sj.daily_bmi_counts(spark, f"{run}/out"), con, reference_sql.STREAM_BMI_CATEGORY_COUNTS)


FEED_QUERIES = ["stream_ingest_exam_feed", "stream_dedup_exam_feed", "stream_late_row_quarantine", "stream_exam_risk_labels",
                "stream_bmi_category_counts"]


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_as_a_folder_of_parts_gives_the_same_rows(spark, small_dir, feed_dirs, name):
    folder = f"{feed_dirs}/parts/exam_feed.parquet"
    if not os.path.exists(folder):
        feed = spark.read.parquet(f"{small_dir}/exam_feed.parquet")
        feed.repartitionByRange(4, F.desc("received_at")).write.parquet(folder)
    assert bag(getattr(queries, name)(spark, f"{feed_dirs}/parts").collect()) == bag(getattr(queries, name)(spark, small_dir).collect())


def test_latest_files_first_and_a_new_checkpoint_lose_and_repeat_nothing(spark, small_dir, feed_dirs):
    run = f"{feed_dirs}/late-{uuid.uuid4().hex[:6]}"
    feed = spark.read.parquet(f"{small_dir}/exam_feed.parquet")
    feed.repartitionByRange(4, F.desc("received_at")).write.parquet(f"{run}/feed")
    for checkpoint in ("one", "two"):
        sj.dedup_exam_feed(fd.read_feed_stream(spark, f"{run}/feed", files_per_trigger=1), f"{run}/out", f"{run}/{checkpoint}").awaitTermination()
    assert bag(sj.read_landed(spark, f"{run}/out", S.FEED_SCHEMA).collect()) == bag(feed.distinct().collect())


def test_arrival_dates_ignore_the_session_time_zone(spark, small_dir):
    def dates():
        ingest = queries.stream_ingest_exam_feed(spark, small_dir).groupBy("etl_date").count().collect()
        days = queries.approx_distinct_persons(spark, small_dir).select("day", "events").collect()
        return sorted(tuple(r) for r in ingest), sorted(tuple(r) for r in days)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = dates()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert dates() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Approximate aggregates against exact ones, and the quality profile's law."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.plans import queries


def test_distinct_persons_within_five_percent(spark, medium_dir):
    got = {r.day: (r.events, r.approx_persons) for r in queries.approx_distinct_persons(spark, medium_dir).collect()}
    feed = spark.read.parquet(f"{medium_dir}/exam_feed.parquet").withColumn("day", rules.utc_day("received_at"))
    exact = feed.groupBy("day").agg(F.countDistinct("event_id").alias("e"), F.countDistinct("id").alias("p"))
    for r in exact.collect():
        events, approx = got[r.day]
        assert events == r.e
        assert abs(approx - r.p) <= 0.05 * r.p


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_bmi_quartiles_within_rank_error(spark, medium_dir):
    mart = queries.bmi_analysis(spark, medium_dir).where(F.col("bmi").isNotNull())
    values = {}
    for r in mart.select("bmi_category", F.col("bmi").cast("double").alias("b")).collect():
        values.setdefault(r.bmi_category, []).append(r.b)
    for r in queries.approx_bmi_quantiles(spark, medium_dir).collect():
        vs = values[r.bmi_category]
        assert r.rows == len(vs)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vs, q, v)


def test_pressure_quantiles_within_rank_error(spark, small_dir):
    values = {}
    for r in queries.hypertension_risk(spark, small_dir).collect():
        values.setdefault(r.hypertension_risk, []).append(r)
    rows = queries.approx_pressure_quantiles(spark, small_dir).collect()
    assert {r.hypertension_risk: r.rows for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        for column, median, ninetieth in (("ap_hi", r.hi_p50, r.hi_p90), ("ap_lo", r.lo_p50, r.lo_p90)):
            known = [float(v[column]) for v in values[r.hypertension_risk] if v[column] is not None]
            assert median <= ninetieth if known else median is ninetieth is None
            assert not known or _rank_ok(known, 0.5, median) and _rank_ok(known, 0.9, ninetieth)


def test_quarantine_and_valid_partition_the_source(spark, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/cardio_data.parquet")
    valid = queries.valid_records(spark, odd_dir)
    rejected = queries.quarantine_invalid_records(spark, odd_dir).drop("reason")
    assert valid.count() + rejected.count() == source.count()
    assert valid.unionByName(rejected).exceptAll(source).count() == 0


def test_arrival_lag_profile(spark, medium_dir):
    from helpers import duck

    con = duck(medium_dir)
    exact = {
        r[0]: r[1:] for r in con.execute(
            "SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*), "
            "count(*) FILTER (WHERE exam_time IS NULL), count(*) FILTER (WHERE exam_time > received_at), "
            "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(exam_time) > 86400000000), "
            "list(CASE WHEN exam_time IS NOT NULL THEN "
            "(epoch_us(received_at) - epoch_us(exam_time)) // 1000000 END) "
            "FROM (SELECT DISTINCT * FROM exam_feed) GROUP BY 1").fetchall()
    }
    got = queries.feed_arrival_lag_profile(spark, medium_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        events, no_exam, future, late, lags = exact[r.day]
        assert (r.events, r.no_exam_time, r.future_exam_time, r.late) == (events, no_exam, future, late)
        lags = [float(x) for x in lags if x is not None]
        for q, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            assert _rank_ok(lags, q, v)

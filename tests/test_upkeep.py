"""Tables kept up to date from the change feed, what runs store and read back, and models. Rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cardiomart.functions import schemas as S
from cardiomart.operators import histories, marts, ml
from cardiomart.plans import jobs, queries
from cardiomart.plans.context import RunContext
from cardiomart.sources import readers
from cardiomart.streaming import feed as fd
from cardiomart.streaming import jobs as stream_jobs

from helpers import bag

DAY = dt.datetime(2024, 1, 10, 12)
MEASURES = {"age": 20_000, "gender": 1, "height": 170, "weight": 70.0, "ap_hi": 110, "ap_lo": 70, "cholesterol": 1, "gluc": 1,
            "smoke": 0, "alco": 0, "active": 1, "cardio": 0}


def event(number, person, days, op="U", timed=True, **changes):
    """One feed event; without an exam time it takes place when it arrives."""
    at = DAY + dt.timedelta(days=days)
    values = {c: None for c in MEASURES} if op == "D" else MEASURES | changes
    return (number, at if not timed else DAY + dt.timedelta(days=40 - number % 7), at if timed else None, op, person, *values.values())


def feed_of(spark, *events):
    return spark.createDataFrame(list(events), S.FEED_SCHEMA)


def test_history_across_repeats_deletes_and_late_events(spark):
    events = [event(1, 7, 0, "I"), event(2, 7, 1), event(3, 7, 2, weight=71.0), event(4, 7, 2.2, weight=71.0), event(5, 7, 3, "D"), event(6, 7, 4, "D"),
              event(7, 7, 5, weight=71.0), event(8, 7, 5, timed=False, weight=None), event(9, 8, 0, "D"), event(2, 7, 1)]
    expected = [(7, 1, 0, 2, 1, 70.0), (7, 2, 2, 3, 3, 71.0), (7, 3, 5, 5, 7, 71.0), (7, 4, 5, None, 8, None)]
    for order in (events, events[::-1]):
        found = histories.person_history(feed_of(spark, *order)).select("id", "version", "valid_from", "valid_to", "event_id", "weight").collect()
        since = [(*r[:2], *[None if t is None else (t - DAY).days for t in r[2:4]], *r[4:]) for r in sorted(found)]
        assert since == expected


def test_transitions_prevalence_and_survival_by_hand(spark):
    high = {"ap_hi": 180, "ap_lo": 120}
    feed = feed_of(spark, event(1, 1, 0, "I"), event(2, 1, 1, **high), event(3, 1, 2.5, cardio=1), event(4, 2, 0, "I"), event(5, 2, 2),
                   event(6, 3, 0, "I", cardio=1), event(7, 3, 3, "D"), event(8, 4, 1, "I", cardio=None), event(9, 5, 1, height=20))
    moves = {tuple(r) for r in histories.hypertension_transitions(feed).collect()}
    assert moves == {("正常", "正常", 1, 1, 0.5), ("正常", "高血压2级", 1, 1, 0.5), ("高血压2级", "正常", 1, 1, 1.0)}
    days = [tuple(r)[1:] for r in histories.prevalence_over_time(feed).orderBy("day").collect()]
    assert days == [(3, 3, 1, 1 / 3), (5, 4, 1, 1 / 4), (5, 4, 1, 1 / 4), (4, 3, 1, 1 / 3)]
    curves = {tuple(r) for r in histories.time_to_disease(feed).collect()}
    assert curves == {("disease", 2, 2, 1, 1, 0.5), ("hypertension", 0, 4, 0, 2, 1.0), ("hypertension", 1, 2, 1, 0, 0.5), ("hypertension", 2, 1, 0, 1, 0.5)}
    none = feed.where("false")
    for analysis in (histories.person_history, histories.hypertension_transitions, histories.prevalence_over_time, histories.time_to_disease):
        assert analysis(none).count() == 0


def test_exports_and_splits_return_what_is_stored(spark, small_dir, scratch, monkeypatch):
    ctx = RunContext(spark, small_dir, f"{scratch}/read-back")
    jobs.daily_warehouse_run(ctx)
    first, second = jobs.export_marts(ctx), jobs.export_marts(ctx)
    name = "ads_diabetes_risk"
    stored = ctx.serving.read(name, S.MART_SCHEMAS[name])
    assert first[name].count() == second[name].count() == stored.count() / 2 == jobs.read_mart(ctx, name).count()

    class Losing(type(ctx.serving)):
        """A database that stores every label as 'x'."""
        def append(self, df, name, partition_col=None):
            label = S.MART_LABEL.get(name, "id")
            super().append(df.withColumn(label, F.lit("x" if label != "id" else -1).cast(df.schema[label].dataType)), name, partition_col)

    lossy = Losing(spark, f"{scratch}/lossy")
    ctx.stores.update(serving=lossy, source_db=lossy)
    assert {r[0] for r in jobs.export_marts(ctx, [name])[name].select("diabetes_risk").distinct().collect()} == {"x"}
    assert {r[0] for r in jobs.split_source(ctx).select("id").distinct().collect()} == {-1}


def test_person_with_thousands_of_rows_in_every_mart(spark):
    """7,000 rows in each of five marts stand for more training rows than a long can count."""
    rows = spark.range(7000).select(F.lit(1).alias("id"), (F.col("id") % 2).alias("odd"))
    columns = {"bmi": "CAST(20 + odd AS FLOAT)", "overall_health_score": "CAST(odd * 10 AS INT)", "health_score_label": "IF(odd = 1, '中等', '差')",
               "hypertension_risk": "'正常'", "healthy_lifestyle_score": "3", "smoking_drinking_risk": "'低风险'"}
    held = rows.selectExpr("id", *[f"{sql} AS {c}" for c, sql in columns.items()])
    train = ml.training_rows({name: held for name in S.MART_NAMES}).checkpoint()
    assert train.agg(F.sum("rows")).first()[0] == 7000**5
    model = ml.fit_logistic(train)
    assert ml.accuracy(model.transform(train)).first()["accuracy"] == 1.0
    assert [r["rows"] for r in ml.logistic_parameters(model, train).collect()] == [7000**5 // 2] * 2


def test_saved_model_scores_like_the_fitted_one(spark, small_dir):
    saved = queries.score_with_saved_model(spark, small_dir)
    assert saved.columns == ["request_id", "bmi", "overall_health_score", "probability", "prediction"]
    rows = saved.collect()
    assert all(abs(sum(r["probability"]) - 1) < 1e-9 and r["prediction"] == r["probability"].index(max(r["probability"])) for r in rows)
    fitted = queries.score_new_records(spark, small_dir)
    assert bag(saved.drop("probability").collect()) == bag(fitted.collect())


@pytest.mark.parametrize("rows_per_file", [stream_jobs.ROWS_PER_FILE, 5])
def test_landed_days_have_few_files(spark, small_dir, scratch, monkeypatch, rows_per_file):
    monkeypatch.setattr(stream_jobs, "ROWS_PER_FILE", rows_per_file)
    path = f"{scratch}/landed-{rows_per_file}"
    stream = fd.read_feed_stream(spark, f"{small_dir}/exam_feed.parquet")
    stream_jobs.ingest_exam_feed(stream, path, f"{path}-checkpoint").awaitTermination()
    files = collections.Counter(f.split("/")[-2] for f in glob.glob(f"{path}/etl_date=*/*.parquet"))
    days = {r["etl_date"]: r["count"] for r in spark.read.parquet(path).groupBy("etl_date").count().collect()}
    assert sum(days.values()) == fd.landed_events(readers.read_source(spark, small_dir, "exam_feed")).dropDuplicates(["event_id"]).count()
    assert all(files[f"etl_date={day}"] <= n // rows_per_file + 1 for day, n in days.items())

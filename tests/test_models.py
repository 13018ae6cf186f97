"""Model checks by their laws: probabilities, accuracy, class sets, saved models."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from cardiomart.operators import ml
from cardiomart.plans import jobs, queries
from cardiomart.plans.context import RunContext, new_run_root
from cardiomart.sources.store import TableStore


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return ml.assemble_features(queries.encode_labels(spark, small_dir)).cache()


@pytest.fixture(scope="module")
def model(train):
    return ml.fit_logistic(train)


def _majority_share(train) -> float:
    counts = [r["count"] for r in train.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_predictions_obey_laws(train, model):
    preds = ml.predict(model, train).collect()
    assert len(preds) == train.count()
    labels = {r.label for r in train.select("label").distinct().collect()}
    for r in preds:
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert r.prediction in labels
        assert r.prediction == float(max(range(len(r.probability)), key=lambda k: (r.probability[k], -k)))
    acc = ml.accuracy(ml.predict(model, train)).first()
    assert acc.accuracy == acc.correct / acc.rows
    assert acc.accuracy >= _majority_share(train)


def test_parameters_per_class(train, model):
    params = ml.logistic_parameters(model, train).collect()
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    assert {r.label: r.rows for r in params} == counts
    for r in params:
        assert math.isfinite(r.intercept) and len(r.coefficients) == 5
        assert all(math.isfinite(c) for c in r.coefficients)


def test_equal_requests_get_equal_predictions(spark, small_dir):
    scored = queries.score_new_records(spark, small_dir)
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    complete = requests.dropna(subset=ml.FEATURES)
    assert scored.count() == complete.count()
    same = (scored.select("request_id", "prediction").join(complete, "request_id")
            .groupBy(*ml.FEATURES).agg(F.countDistinct("prediction").alias("n")))
    assert same.agg(F.max("n")).first()[0] == 1


def test_weighted_rows_stand_for_the_whole_product(spark, small_dir):
    marts = queries._marts(spark, small_dir)
    columns = ml.FEATURES + ["health_score_label"]
    product = ml.feature_table(marts).groupBy(*columns).agg(F.count("*").alias("rows"))
    weighted = ml.weighted_features(marts).select(*columns, "rows")
    assert weighted.exceptAll(product).count() == product.exceptAll(weighted).count() == 0


def test_weighted_fit_agrees_with_plain_fit(spark, small_dir, train, model):
    weighted = ml.training_rows(queries._marts(spark, small_dir)).cache()
    fitted = ml.fit_logistic(weighted)
    plain = ml.accuracy(ml.predict(model, train)).first()
    counted = ml.accuracy(fitted.transform(weighted)).first()
    assert counted.rows == plain.rows == train.count()
    assert counted.accuracy == pytest.approx(plain.accuracy, abs=0.01)
    assert fitted.coefficientMatrix.toArray() == pytest.approx(model.coefficientMatrix.toArray(), rel=0.05, abs=0.01)


def test_models_fit_where_one_id_repeats_in_every_mart(spark, odd_dir):
    classes = queries.logistic_fit(spark, odd_dir).collect()
    accuracy = queries.classification_accuracy(spark, odd_dir).first()
    assert accuracy.rows == sum(r.rows for r in classes) > 10**10
    assert accuracy.accuracy == accuracy.correct / accuracy.rows >= max(r.rows for r in classes) / accuracy.rows
    forest = ml.fit_forest(ml.weighted_features(queries._marts(spark, odd_dir)))
    assert forest.stages[-1].getNumTrees == 20


def test_train_then_score_again_with_the_saved_model(spark, small_dir, train):
    ctx = queries._warehouse_run(spark, small_dir, "train")
    elsewhere = TableStore(spark, new_run_root(spark, "other-database"))
    ctx = RunContext(spark, small_dir, ctx.root, stores={"serving": elsewhere})
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    rows = jobs.train_and_score(ctx, requests).collect()
    accuracy = queries.classification_accuracy(spark, small_dir).first().accuracy
    assert rows and all(r.training_accuracy == pytest.approx(accuracy) for r in rows)
    assert accuracy >= _majority_share(train)
    again = jobs.score_with_saved_model(ctx, requests).collect()
    assert {(r.request_id, r.prediction) for r in again} == {(r.request_id, r.prediction) for r in rows}
    assert elsewhere.exists("scored_requests") and elsewhere.exists("new_scores")


def test_logistic_fit_saves_model(spark, small_dir, scratch):
    ctx = RunContext.fresh(spark, small_dir, "save")
    train = ml.assemble_features(queries.encode_labels(spark, small_dir))
    fitted = ml.fit_logistic(train)
    fitted.write().overwrite().save(ctx.path("models", "logistic"))
    loaded = LogisticRegressionModel.load(ctx.path("models", "logistic"))
    assert loaded.numClasses == fitted.numClasses


def test_forest_predicts_seen_scores(spark, small_dir):
    preds = queries.random_forest_health_score(spark, small_dir)
    seen = {r[0] for r in preds.select("overall_health_score").distinct().collect()}
    assert {r[0] for r in preds.select("prediction").distinct().collect()} <= {float(s) for s in seen}
    acc = preds.agg(F.avg((F.col("prediction") == F.col("overall_health_score")).cast("double"))).first()[0]
    majority = preds.groupBy("overall_health_score").count().agg(F.max("count")).first()[0] / preds.count()
    assert acc >= majority - 1e-9


def test_index_labels_frequency_order(spark, small_dir):
    idx = queries.index_labels(spark, small_dir)
    for col in ml.INDEXED_LABELS:
        counts = idx.groupBy(col, f"{col}_index").count().collect()
        ordered = sorted(counts, key=lambda r: r[f"{col}_index"])
        assert [r[f"{col}_index"] for r in ordered] == [float(i) for i in range(len(ordered))]
        keys = [(-r["count"], r[col].encode("utf-8")) for r in ordered]
        assert keys == sorted(keys)


def test_indexed_labels_can_be_written(spark, small_dir, scratch):
    idx = queries.index_labels(spark, small_dir)
    idx.write.parquet(f"{scratch}/indexed")
    assert spark.read.parquet(f"{scratch}/indexed").count() == idx.count()


def test_forest_scores_stored_rows_without_joining_again(spark, small_dir):
    scored = queries.random_forest_health_score(spark, small_dir)
    assert all("/training_features/" in f for f in scored.inputFiles())
    assert "Join" not in scored._jdf.queryExecution().toString()


def test_counted_rows_are_repeated(spark):
    counted = spark.createDataFrame([(1, 1), (2, 3), (3, 20_001)], "id long, n long").selectExpr("id", "CAST(n AS decimal(38,0)) AS rows")
    assert {r["id"]: r["count"] for r in ml.repeat_rows(counted).groupBy("id").count().collect()} == {1: 1, 2: 3, 3: 20_001}


def test_logistic_predictions_need_no_second_join(spark, small_dir):
    scored = queries.logistic_predict(spark, small_dir)
    assert all("/training_features/" in f for f in scored.inputFiles())
    assert scored.count() == queries.feature_table(spark, small_dir).dropna(subset=ml.FEATURES).count()

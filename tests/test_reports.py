"""Cohort operators on small made-up marts: NULL labels, foreign labels, products."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from pyspark.sql import functions as F

from cardiomart.functions import labels as L
from cardiomart.operators import reports


def _marts(spark, health_labels):
    def one(cols, rows):
        return spark.createDataFrame(rows, cols)

    return {
        "ads_diabetes_risk": one("id bigint, diabetes_risk string", [(1, L.GLUC_NORMAL), (1, L.GLUC_PRE), (2, None)]),
        "ads_health_risk_analysis": one("id bigint, lifestyle_score_label string",
                                        [(1, L.LIFE_HEALTHY), (2, L.LIFE_AT_RISK)]),
        "ads_bmi_analysis": one("id bigint, bmi_category string", [(1, L.BMI_OBESE), (2, L.BMI_NORMAL)]),
        "ads_smoking_drinking_risk": one("id bigint, smoking_drinking_risk string",
                                         [(1, L.HABIT_LOW), (2, L.HABIT_HIGH)]),
        "ads_overall_health_score": one("id bigint, health_score_label string", health_labels),
        "ads_hypertension_risk": one("id bigint, hypertension_risk string", [(1, L.BP_NORMAL), (3, L.BP_PRE)]),
    }


def test_products_nulls_and_presence(spark):
    marts = _marts(spark, [(1, L.HEALTH_FAIR), (1, L.HEALTH_POOR), (2, L.HEALTH_POOR)])
    outcomes = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 1), (None, 1)], "id bigint, cardio int")
    rows = sorted(
        (r.id, r.diabetes_risk or "", r.health_score_label)
        for r in reports.disease_cohort(outcomes, marts).collect()
    )
    # Id 2 lacks the pressure mart and id 3 lacks the others; id 1 has 2 x 2 combinations.
    assert rows == sorted([(1, L.GLUC_NORMAL, L.HEALTH_FAIR), (1, L.GLUC_NORMAL, L.HEALTH_POOR),
                           (1, L.GLUC_PRE, L.HEALTH_FAIR), (1, L.GLUC_PRE, L.HEALTH_POOR)])


def test_null_label_is_kept(spark):
    marts = _marts(spark, [(1, L.HEALTH_FAIR), (2, L.HEALTH_POOR)])
    marts["ads_hypertension_risk"] = spark.createDataFrame([(1, None), (2, L.BP_STAGE1)],
                                                           "id bigint, hypertension_risk string")
    outcomes = spark.createDataFrame([(2, 1)], "id bigint, cardio int")
    rows = reports.disease_cohort(outcomes, marts).collect()
    assert [(r.id, r.diabetes_risk) for r in rows] == [(2, None)]


def test_foreign_label_fails_loudly(spark):
    marts = _marts(spark, [(1, "not a label"), (2, L.HEALTH_POOR)])
    outcomes = spark.createDataFrame([(1, 1)], "id bigint, cardio int")
    with pytest.raises((PySparkException, CapturedException)):
        reports.disease_cohort(outcomes, marts).collect()


def test_positions_are_dense_across_many_partitions(spark):
    df = spark.range(20000).select(((F.col("id") * 7919) % 20011).alias("k"), F.col("id"))
    df = df.repartition(13)
    numbered = reports.with_position(df, [F.col("k").asc(), F.col("id").asc()]).collect()
    assert sorted(r.position for r in numbered) == list(range(1, 20001))
    by_position = sorted(numbered, key=lambda r: r.position)
    keys = [(r.k, r.id) for r in by_position]
    assert keys == sorted(keys)


def test_preview_orders_nulls_first(spark):
    rows = [(3, "b"), (None, "a"), (1, None), (1, "a"), (2, "c")]
    df = spark.createDataFrame(rows, "x int, y string")
    got = [tuple(r) for r in reports.preview(df, 3).collect()]
    assert got == [(None, "a"), (1, None), (1, "a")]

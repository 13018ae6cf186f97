"""A seven-record warehouse, worked through by hand, run through every layer.

The records are made up for the test. Ids 5 and 6 fail the validity rule
(age 0, height 251), so ODS keeps five rows; id 4 is an exact duplicate, so
each detail table keeps four.
"""

from __future__ import annotations

import os
import uuid

import pytest

from cardiomart.functions import labels as L
from cardiomart.functions import schemas as S
from cardiomart.plans import jobs, queries
from cardiomart.plans.context import RunContext

RECORDS = [
    (1, 18250, 1, 170, 65.0, 110, 70, 1, 1, 0, 0, 1, 0),
    (2, 20075, 2, 160, 90.0, 150, 95, 3, 3, 1, 1, 0, 1),
    (3, 21900, 1, 175, 80.0, 125, 75, 2, 1, 1, 0, 1, 1),
    (4, 14600, 2, 180, 55.0, 180, 85, 1, 2, 0, 1, 0, 1),
    (4, 14600, 2, 180, 55.0, 180, 85, 1, 2, 0, 1, 0, 1),
    (5, 0, 1, 170, 70.0, 120, 80, 1, 1, 0, 0, 1, 1),
    (6, 18250, 2, 251, 70.0, 120, 80, 1, 1, 0, 0, 1, 1),
]


@pytest.fixture(scope="module")
def tiny_dir(spark, scratch):
    path = os.path.join(scratch, f"tiny-{uuid.uuid4().hex[:6]}")
    df = spark.createDataFrame(RECORDS, S.CARDIO_SCHEMA)
    df.write.parquet(f"{path}/cardio_data.parquet")
    df.select("id", "cardio").write.parquet(f"{path}/cardio_results.parquet")
    return path


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_layers(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "tiny")
    ods = jobs.load_ods(ctx, "cardio_data")
    assert sorted(r.id for r in ods.collect()) == [1, 2, 3, 4, 4]
    assert _by_id(ods, "age") == {1: 50, 2: 55, 3: 60, 4: 40}
    assert {r.etl_date for r in ods.collect()} == {"2024_0229"}
    dims = jobs.build_dwd(ctx)
    assert all(t.count() == 4 for t in dims.values())
    audit = dims["dim_user_info"].first()
    assert (audit.dwd_insert_user, audit.dwd_insert_time) == ("default_user", "2024-03-01 08:30:00")
    marts = jobs.build_marts(ctx)
    bmi = marts["ads_bmi_analysis"]
    assert {k: round(v, 2) for k, v in _by_id(bmi, "bmi").items()} == {1: 22.49, 2: 35.16, 3: 26.12, 4: 16.98}
    assert _by_id(bmi, "bmi_category") == {1: L.BMI_NORMAL, 2: L.BMI_OBESE, 3: L.BMI_OVERWEIGHT,
                                           4: L.BMI_UNDERWEIGHT}
    assert _by_id(marts["ads_hypertension_risk"], "hypertension_risk") == {
        1: L.BP_NORMAL, 2: L.BP_STAGE2, 3: L.BP_PRE, 4: L.BP_STAGE1}
    assert _by_id(marts["ads_diabetes_risk"], "diabetes_risk") == {
        1: L.GLUC_NORMAL, 2: L.GLUC_DIABETES, 3: L.GLUC_NORMAL, 4: L.GLUC_PRE}
    assert _by_id(marts["ads_smoking_drinking_risk"], "smoking_drinking_risk") == {
        1: L.HABIT_LOW, 2: L.HABIT_HIGH, 3: L.HABIT_SMOKING, 4: L.HABIT_DRINKING}
    life = marts["ads_health_risk_analysis"]
    assert _by_id(life, "healthy_lifestyle_score") == {1: 3, 2: 0, 3: 2, 4: 1}
    overall = marts["ads_overall_health_score"]
    assert _by_id(overall, "overall_health_score") == {1: 20, 2: 0, 3: 10, 4: 0}
    assert _by_id(overall, "health_score_label") == {1: L.HEALTH_GOOD, 2: L.HEALTH_POOR,
                                                     3: L.HEALTH_FAIR, 4: L.HEALTH_POOR}


def test_cohort_and_reports(spark, tiny_dir):
    cohort = queries.disease_cohort(spark, tiny_dir)
    assert sorted(r.id for r in cohort.collect()) == [2, 3, 4]
    dist = {r.health_score_label: (r["count"], r.avg_cardio, r.percentage)
            for r in queries.distribution_by_health_score(spark, tiny_dir).collect()}
    assert dist == {L.HEALTH_POOR: (2, 1.0, "66.67%"), L.HEALTH_FAIR: (1, 1.0, "33.33%")}
    report = queries.cohort_report(spark, tiny_dir).collect()
    size = [r for r in report if r.report == "cohort_size"]
    assert len(size) == 1 and size[0]["count"] == 3
    health = {r.key1: r.percentage for r in report if r.report == "health_score"}
    assert health == {L.HEALTH_POOR: "66.67%", L.HEALTH_FAIR: "33.33%"}
    positions = [(r.position, r.id) for r in queries.sorted_cohort(spark, tiny_dir).collect()]
    assert positions == [(1, 2), (2, 3), (3, 4)]


def test_prevalence_by_age_band(spark, tiny_dir):
    bands = queries.prevalence_by_age_band(spark, tiny_dir).collect()
    assert sorted((r.age_band, r.age_band_last, r.records, r.with_cardio, r.known, r.share) for r in bands) == [
        (40, 49, 1, 1, 1, 0.25), (50, 59, 2, 1, 2, 0.5), (60, 69, 1, 1, 1, 0.25)]


def test_narrow_tables_land_by_their_own_rules(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "narrow")
    people = spark.createDataFrame(
        [(1, 50, 1, 170, 65.0), (2, 0, 1, 170, 65.0), (3, 50, 2, 251, 70.0)], S.SOURCE_SCHEMAS["user_info"])
    landed = jobs.load_ods(ctx, "user_info", people).collect()
    assert [(r.id, r.age, r.etl_date) for r in landed] == [(1, 50, "20240229")]
    metrics = spark.createDataFrame([(1, -5, 70, 1, 1), (2, None, 80, 9, 0)], S.SOURCE_SCHEMAS["health_metrics"])
    landed = jobs.load_ods(ctx, "health_metrics", metrics).collect()
    assert sorted((r.id, r.ap_hi, r.gluc) for r in landed) == [(1, -5, 1), (2, None, 0)]


def test_source_split_by_hand(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "split-by-hand")
    returned = jobs.split_source(ctx).groupBy("table_name").count().collect()
    stored = {name: ctx.source_db.read(name, S.SOURCE_SCHEMAS[name]) for name in ("user_info", "lifestyle", "cardio_results")}
    assert {tuple(r) for r in stored["cardio_results"].collect()} == {(r[0], r[12]) for r in RECORDS}
    assert {tuple(r) for r in stored["lifestyle"].select("id", "smoke", "alco", "active").collect()} == {
        (r[0], r[9], r[10], r[11]) for r in RECORDS}
    assert {r.table_name: r["count"] for r in returned}["user_info"] == stored["user_info"].count()


def test_corrected_mode(spark, tiny_dir):
    overall = queries.overall_health_score_corrected(spark, tiny_dir)
    assert _by_id(overall, "health_score_label")[1] == L.HEALTH_EXCELLENT
    pressure = queries.hypertension_risk_corrected(spark, tiny_dir)
    assert _by_id(pressure, "hypertension_risk")[4] == L.BP_STAGE2


def test_empty_cohort(spark, tiny_dir, scratch):
    path = os.path.join(scratch, f"empty-{uuid.uuid4().hex[:6]}")
    spark.createDataFrame(RECORDS, S.CARDIO_SCHEMA).write.parquet(f"{path}/cardio_data.parquet")
    spark.createDataFrame([(1, 0)], "id bigint, cardio int").write.parquet(f"{path}/cardio_results.parquet")
    assert queries.cohort_size(spark, path).first().cohort_size == 0
    assert queries.distribution_combined(spark, path).count() == 0
    report = queries.cohort_report(spark, path).collect()
    assert [(r.report, r["count"]) for r in report] == [("cohort_size", 0)]


def test_reruns_replace_only_their_partition(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "rerun")
    first = jobs.load_ods(ctx, "cardio_data").count()
    again = jobs.load_ods(ctx, "cardio_data").count()
    assert first == again == 5
    later = RunContext(spark, tiny_dir, ctx.root, run_ts="2024-03-02 08:30:00")
    jobs.load_ods(later, "cardio_data")
    assert jobs.load_ods(ctx, "cardio_data").count() == 5
    assert later.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"]).count() == 10
    counts = {r.table_name: r.rows for r in jobs.daily_warehouse_run(ctx).collect()}
    counts_again = {r.table_name: r.rows for r in jobs.daily_warehouse_run(ctx).collect()}
    assert counts == counts_again and counts["ods_cardio_data"] == 5 and counts["dim_user_info"] == 4


def test_appends_are_not_idempotent(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "split")
    stored = lambda: sum(ctx.source_db.read(n, S.SOURCE_SCHEMAS[n]).count() for n in S.SOURCE_SCHEMAS if ctx.source_db.exists(n))
    first = jobs.split_source(ctx).count()
    assert stored() == first
    assert jobs.split_source(ctx).count() == first and stored() == 2 * first


def test_a_rerun_without_rows_empties_its_date_alone(spark, tiny_dir):
    ctx = RunContext.fresh(spark, tiny_dir, "empty")
    later = RunContext(spark, tiny_dir, ctx.root, run_ts="2024-03-02 08:30:00")
    rows = jobs.load_ods(ctx, "cardio_data").count()
    jobs.load_ods(later, "cardio_data")
    source = spark.read.parquet(f"{tiny_dir}/cardio_data.parquet")
    assert jobs.load_ods(ctx, "cardio_data", source.limit(0)).count() == 0
    assert later.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"]).count() == rows


def test_sorted_cohort_comes_out_in_position_order(spark, small_dir):
    rows = queries.sorted_cohort(spark, small_dir).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.id, r.diabetes_risk, r.lifestyle_score_label, r.bmi_category) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], *(x.encode("utf-8") for x in k[1:])))

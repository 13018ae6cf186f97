"""Named analyses over a directory of source tables, one function each.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
clinic's source tables as Parquet (``cardio_data``, ``cardio_results``,
``exam_feed``, ``score_requests``, ...), and returns a DataFrame. Functions
that store tables write them in a fresh folder under the session's shared
storage (see ``RunContext``) and return what they stored, read back. All use
the default run timestamp 2024-03-01 08:30:00, so the load date is
'2024_0229'.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiomart.functions import schemas as S
from cardiomart.operators import (approx, cleaning, histories, marts, ml, persons,
                                  reports, warehouse)
from cardiomart.plans import jobs
from cardiomart.plans.context import (
    DEFAULT_RUN_TS,
    DEFAULT_USER,
    WIDE_DATE_PATTERN,
    RunContext,
    load_date,
    new_run_root,
)
from cardiomart.sources import readers, sinks
from cardiomart.sources.store import run_concurrently
from cardiomart.streaming import feed as fd
from cardiomart.streaming import jobs as sj


def _ctx(spark: SparkSession, data_dir: str, label: str) -> RunContext:
    return RunContext.fresh(spark, data_dir, label)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide ODS rows of the default run, computed without storing them."""
    raw = readers.read_source(spark, data_dir, "cardio_data")
    return jobs.land(raw, "cardio_data", load_date(DEFAULT_RUN_TS, WIDE_DATE_PATTERN))


def _details(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return warehouse.build_detail_tables(_landed(spark, data_dir), DEFAULT_USER, DEFAULT_RUN_TS)


def _marts(spark: SparkSession, data_dir: str, corrected: bool = False) -> dict[str, DataFrame]:
    """The six marts of the default run, as a lazy plan over ``cardio_data``."""
    d = _details(spark, data_dir)
    return marts.build_marts(d["dim_user_info"], d["dim_health_metrics"], d["dim_lifestyle"], corrected)


def _warehouse_run(spark: SparkSession, data_dir: str, label: str, corrected: bool = False) -> RunContext:
    """Land the default run, store its detail tables and its marts; return the run's context.

    Each layer is a written table in the run's folder, so later steps read
    stored partitions instead of recomputing (or caching) the layers below.
    """
    ctx = _ctx(spark, data_dir, label)
    jobs.load_ods(ctx, "cardio_data")
    jobs.build_dwd(ctx)
    jobs.build_marts(ctx, corrected=corrected)
    return ctx


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_source(spark, data_dir, "cardio_results")


def _cohort(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """The disease cohort of the default run's marts, planned as one pass over the records."""
    return reports.disease_cohort_from_records(_outcomes(spark, data_dir), _landed(spark, data_dir), corrected)


def _stored_mart(spark: SparkSession, data_dir: str, name: str, corrected: bool = False) -> DataFrame:
    ctx = _ctx(spark, data_dir, name)
    ctx.ads.replace_partitions(_marts(spark, data_dir, corrected)[name], name)
    return jobs.read_mart(ctx, name)


# Cleaning and landing.

def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_records(readers.read_source(spark, data_dir, "cardio_data"))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected source rows with their first failing check, stored for review."""
    ctx = _ctx(spark, data_dir, "quarantine")
    rejected = cleaning.invalid_records(readers.read_source(spark, data_dir, "cardio_data"))
    ctx.ods.overwrite(rejected, "cardio_data_rejected")
    schema = S.struct(S.CARDIO_COLUMNS + ["reason"], {"reason": T.StringType()})
    return ctx.ods.read("cardio_data_rejected", schema)


def _load(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return jobs.load_ods(_ctx(spark, data_dir, f"load_ods_{name}"), name)

    run.__name__ = f"load_ods_{name}"
    run.__doc__ = f"Land source table {name} into ODS for the default run."
    return run


load_ods_cardio_data = _load("cardio_data")
load_ods_user_info = _load("user_info")
load_ods_health_metrics = _load("health_metrics")
load_ods_lifestyle = _load("lifestyle")
load_ods_cardio_results = _load("cardio_results")


def split_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.split_source(_ctx(spark, data_dir, "split_source"))


def build_dwd(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "build_dwd")
    jobs.load_ods(ctx, "cardio_data")
    return jobs.dwd_long_form(jobs.build_dwd(ctx))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty landed records in a total order over all thirteen columns."""
    return reports.preview(_landed(spark, data_dir), 20, S.CARDIO_COLUMNS)


# Marts.

def bmi_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_bmi_analysis")


def hypertension_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_hypertension_risk")


def diabetes_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_diabetes_risk")


def smoking_drinking_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_smoking_drinking_risk")


def lifestyle_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_health_risk_analysis")


def overall_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "ads_overall_health_score")


def bmi_analysis_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marts(spark, data_dir, corrected=True)["ads_bmi_analysis"]


def hypertension_risk_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marts(spark, data_dir, corrected=True)["ads_hypertension_risk"]


def overall_health_score_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marts(spark, data_dir, corrected=True)["ads_overall_health_score"]


def profile_metrics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _details(spark, data_dir)
    return marts.profile_metrics(d["dim_user_info"], d["dim_health_metrics"])


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _warehouse_run(spark, data_dir, "build_marts")
    return marts.marts_long_form({name: jobs.read_mart(ctx, name) for name in S.MART_NAMES})


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _warehouse_run(spark, data_dir, "export_marts")
    return marts.marts_long_form(jobs.export_marts(ctx))


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_warehouse_run(_ctx(spark, data_dir, "daily_run"))


# Cohort reports.

def disease_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir)


def sorted_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sorted_cohort(_cohort(spark, data_dir))


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_size(_cohort(spark, data_dir))


def _distribution(keys: list[str], name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return reports.distribution(_cohort(spark, data_dir), keys)

    run.__name__ = name
    run.__doc__ = f"Share of the disease cohort per {', '.join(keys)}."
    return run


distribution_by_lifestyle = _distribution(["lifestyle_score_label"], "distribution_by_lifestyle")
distribution_by_smoking_drinking = _distribution(["smoking_drinking_risk"], "distribution_by_smoking_drinking")
distribution_by_bmi = _distribution(["bmi_category"], "distribution_by_bmi")
distribution_by_health_score = _distribution(["health_score_label"], "distribution_by_health_score")
distribution_by_diabetes = _distribution(["diabetes_risk"], "distribution_by_diabetes")
distribution_combined = _distribution(
    ["bmi_category", "lifestyle_score_label", "smoking_drinking_risk"], "distribution_combined"
)


def distribution_by_hypertension(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hypertension_distribution_from_records(_outcomes(spark, data_dir), _landed(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, corrected: bool) -> DataFrame:
    label = "cohort_report_corrected" if corrected else "cohort_report"
    ctx = _warehouse_run(spark, data_dir, label, corrected)
    jobs.export_marts(ctx)
    return jobs.cohort_report(ctx)


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default run's marts to the serving store, then report from it."""
    return _report(spark, data_dir, corrected=False)


def cohort_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, corrected=True)


def prevalence_by_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    records = warehouse.distinct_rows(_landed(spark, data_dir))
    return reports.prevalence_by_factor(reports.label_records(records))


def combined_risk_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    records = warehouse.distinct_rows(_landed(spark, data_dir))
    return reports.combined_prevalence(reports.label_records(records))


def prevalence_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease prevalence per ten-year age band over the distinct landed records."""
    return reports.prevalence_by_age_band(warehouse.distinct_rows(_landed(spark, data_dir)))


def cohort_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the disease cohort and prevalence per ten-year age band, counted in persons."""
    return reports.cohort_by_age_band(_outcomes(spark, data_dir), _landed(spark, data_dir))


def refresh_marts_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the default run's marts up to date a month later, from the change feed alone."""
    first = _warehouse_run(spark, data_dir, "refresh_marts")
    later = RunContext(spark, data_dir, first.root, run_ts="2024-04-01 08:30:00")
    feed = readers.read_source(spark, data_dir, "exam_feed")
    return marts.marts_long_form(jobs.refresh_marts(later, feed, since=first.etl_date()))


def _two_warehouse_runs(spark: SparkSession, data_dir: str, label: str) -> tuple[RunContext, RunContext]:
    """The default run, and beside it that of the snapshot ``cardio_data_next`` a day later."""
    first = _warehouse_run(spark, data_dir, label)
    second = RunContext(spark, data_dir, first.root, run_ts="2024-03-02 08:30:00")
    snapshot = readers.read_parquet(spark, readers.source_path(data_dir, "cardio_data_next"), S.SOURCE_SCHEMAS["cardio_data"])
    jobs.load_ods(second, "cardio_data", snapshot)
    jobs.build_dwd(second)
    jobs.build_marts(second)
    return first, second


# Source quality.


def person_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored record per person out of the wide and the four narrow source tables."""
    ctx = _ctx(spark, data_dir, "person_master")
    narrow = {name: readers.read_source(spark, data_dir, name) for name in warehouse.SOURCE_SPLITS}
    master = persons.person_master(readers.read_source(spark, data_dir, "cardio_data"), narrow)
    ctx.dwd.overwrite(master, "person_master")
    return ctx.dwd.read("person_master", master.schema)


# Approximate aggregates.

def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_events_and_persons(readers.read_source(spark, data_dir, "exam_feed"))


def approx_bmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.bmi_quartiles(_marts(spark, data_dir)["ads_bmi_analysis"])


def approx_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.pressure_quantiles(_marts(spark, data_dir)["ads_hypertension_risk"])


def feed_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: late, undated and future-dated events, and lag percentiles."""
    return approx.arrival_lag_profile(readers.read_source(spark, data_dir, "exam_feed"))


# Models.

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_table(_marts(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.encode_labels(feature_table(spark, data_dir))


def encode_labels_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.encode_labels(feature_table(spark, data_dir), corrected=True)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.assemble_features(encode_labels(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.as_arrays(_training_rows(spark, data_dir), ["features"])


def _counted_features(ctx: RunContext) -> DataFrame:
    """The feature rows of every id with their counts, stored once for the fit and for the predictions."""
    counted = ml.counted_features(_marts(ctx.spark, ctx.data_dir))
    ctx.ads.overwrite(counted, "training_features")
    return ctx.ads.read("training_features", counted.schema)


def _fitted(spark: SparkSession, data_dir: str, label: str):
    """The classifier, saved in a new run's folder, and the weighted rows it was fitted on."""
    ctx = _ctx(spark, data_dir, label)
    train = ml.training_rows(_marts(spark, data_dir)).checkpoint()
    return jobs.fit_and_save(ctx, train), train


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class parameters of the fitted (and saved) logistic classifier."""
    model, train = _fitted(spark, data_dir, "logistic_fit")
    return ml.logistic_parameters(model, train)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "logistic_predict")
    counted = _counted_features(ctx)
    model = jobs.fit_and_save(ctx, ml.assemble_features(ml.encode_labels(ml.weigh(counted))).checkpoint())
    return ml.predict(model, ml.assemble_features(ml.encode_labels(counted)))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    model, train = _fitted(spark, data_dir, "classification_accuracy")
    return ml.accuracy(model.transform(train))


def score_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _fitted(spark, data_dir, "score_new_records")
    return ml.score_requests(model, readers.read_source(spark, data_dir, "score_requests")).drop("probability")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the requests in a run that knows only where it was saved."""
    training = _ctx(spark, data_dir, "score_with_saved_model")
    jobs.fit_and_save(training, ml.training_rows(_marts(spark, data_dir)).checkpoint())
    scoring = RunContext(spark, data_dir, training.root)
    return jobs.score_with_saved_model(scoring, readers.read_source(spark, data_dir, "score_requests"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the requests to score still look like the training data, feature by feature."""
    return ml.feature_drift(_marts(spark, data_dir), readers.read_source(spark, data_dir, "score_requests"))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _warehouse_run(spark, data_dir, "train_and_score")
    requests = readers.read_source(spark, data_dir, "score_requests")
    return jobs.train_and_score(ctx, requests)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    marts = _marts(spark, data_dir)
    return ml.index_labels(ml.feature_table(marts), ml.weighted_features(marts))


def random_forest_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest over BMI, lifestyle score and three label indexes (model saved)."""
    ctx = _ctx(spark, data_dir, "random_forest")
    counted = _counted_features(ctx)
    model = ml.fit_forest(ml.weigh(counted).checkpoint(), seed=42)
    model.write().overwrite().save(ctx.path("models", "forest"))
    return ml.forest_predictions(model, counted)


def clean_csv_file(spark: SparkSession, csv_path: str, corrected: bool = False) -> DataFrame:
    """Clean a CSV export at ``csv_path`` (header line, comma-separated)."""
    return jobs.clean_csv(spark, csv_path, corrected)


# Change feed (Structured Streaming). Each run streams the feed of
# ``data_dir`` with a fresh checkpoint, to completion, and reads its sink back.

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.read_feed_stream(spark, f"{data_dir}/exam_feed.parquet")


_INGEST_SCHEMA = S.struct(S.FEED_COLUMNS + ["etl_date"], {f.name: f.dataType for f in S.FEED_SCHEMA.fields})
_QUARANTINE_SCHEMA = T.StructType([
    S.FEED_SCHEMA["event_id"], S.FEED_SCHEMA["id"], S.FEED_SCHEMA["op"],
    S.FEED_SCHEMA["received_at"], S.FEED_SCHEMA["exam_time"],
    T.StructField("reason", T.StringType()), T.StructField("lateness_seconds", T.LongType()),
])
_LABELS_SCHEMA = T.StructType(
    [S.FEED_SCHEMA["event_id"], S.FEED_SCHEMA["id"], T.StructField("bmi", T.FloatType())]
    + [T.StructField(c, T.StringType()) for c in (
        "bmi_category", "hypertension_risk", "diabetes_risk",
        "smoking_drinking_risk", "lifestyle_score_label")]
)


def stream_ingest_exam_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "stream_ingest")
    sink = ctx.path("ods", "exam_feed")
    sj.ingest_exam_feed(_feed(spark, data_dir), sink, ctx.path("checkpoints", "ingest")).awaitTermination()
    return sj.read_landed(spark, sink, _INGEST_SCHEMA)


def stream_dedup_exam_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "stream_dedup")
    sink = ctx.path("ods", "exam_feed_dedup")
    sj.dedup_exam_feed(_feed(spark, data_dir), sink, ctx.path("checkpoints", "dedup")).awaitTermination()
    return sj.read_landed(spark, sink, S.FEED_SCHEMA)


def stream_late_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "stream_quarantine")
    sink = ctx.path("ods", "exam_feed_quarantine")
    sj.quarantine_events(_feed(spark, data_dir), sink, ctx.path("checkpoints", "quarantine")).awaitTermination()
    return sj.read_landed(spark, sink, _QUARANTINE_SCHEMA)


def stream_exam_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "stream_labels")
    sink = ctx.path("ads", "exam_risk_labels")
    sj.label_exam_risks(_feed(spark, data_dir), sink, ctx.path("checkpoints", "labels")).awaitTermination()
    return sj.read_landed(spark, sink, _LABELS_SCHEMA)


def stream_bmi_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir, "stream_bmi_counts")
    sink = ctx.path("ads", "daily_bmi_counts")
    sj.land_bmi_categories(_feed(spark, data_dir), sink, ctx.path("checkpoints", "counts")).awaitTermination()
    return sj.daily_bmi_counts(spark, sink)


# Persons over time, from the change feed.

def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person's record with the time during which it held, from the stored history table."""
    ctx = _ctx(spark, data_dir, "person_history")
    history = histories.person_history(readers.read_source(spark, data_dir, "exam_feed"))
    ctx.dwd.overwrite(history, "person_history")
    return ctx.dwd.read("person_history", history.schema)


def hypertension_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.hypertension_transitions(readers.read_source(spark, data_dir, "exam_feed"))


def prevalence_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.prevalence_over_time(readers.read_source(spark, data_dir, "exam_feed"))


def time_to_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.time_to_disease(readers.read_source(spark, data_dir, "exam_feed"))


# Single operators over the whole source tables.

def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_source(spark, data_dir, "cardio_data")


def age_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source record with its age converted from days to whole years."""
    return cleaning.age_in_years(_source(spark, data_dir))


def stamp_etl_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source record stamped with the default run's load date."""
    return cleaning.stamp_etl_date(_source(spark, data_dir), load_date(DEFAULT_RUN_TS, WIDE_DATE_PATTERN))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source record with the default run's audit user and time columns."""
    return warehouse.with_audit(_source(spark, data_dir), DEFAULT_USER, DEFAULT_RUN_TS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source without whole-row duplicates (differing rows of one id all stay)."""
    return warehouse.distinct_rows(_source(spark, data_dir))


def split_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.split_user_info(_source(spark, data_dir))


def split_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.split_health_metrics(_source(spark, data_dir))


def split_lifestyle(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.split_lifestyle(_source(spark, data_dir))


def split_cardio_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.split_cardio_results(_source(spark, data_dir))


def dim_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir)["dim_user_info"]


def dim_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir)["dim_health_metrics"]


def dim_lifestyle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir)["dim_lifestyle"]


def fact_cardio_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir)["fact_cardio_results"]


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the default run's landed records to a table partitioned by load date; read it back."""
    ctx = _ctx(spark, data_dir, "partitioned_append")
    sinks.write_partitioned(_landed(spark, data_dir), ctx.path("ods", "cardio_data"))
    return ctx.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"], load_date())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the default run into a catalog table and scan its load-date partition back."""
    ctx = RunContext(spark, data_dir, new_run_root(spark, "table_scan"),
                     catalog=f"cardiomart_{uuid.uuid4().hex[:8]}")
    jobs.load_ods(ctx, "cardio_data")
    return readers.read_catalog_table(spark, f"{ctx.catalog}_ods.cardio_data", load_date())


DISEASE_COHORT_SQL = """
WITH diseased AS (SELECT DISTINCT id, cardio FROM {outcomes} WHERE cardio = 1),
     staged AS (SELECT DISTINCT id FROM {pressure_mart}),
     glucose AS (SELECT DISTINCT id, diabetes_risk FROM {diabetes_mart}),
     lifestyles AS (SELECT DISTINCT id, lifestyle_score_label FROM {lifestyle_mart}),
     weights AS (SELECT DISTINCT id, bmi_category FROM {bmi_mart}),
     habits AS (SELECT DISTINCT id, smoking_drinking_risk FROM {habit_mart}),
     scores AS (SELECT DISTINCT id, health_score_label FROM {overall_mart})
SELECT id, cardio, diabetes_risk, lifestyle_score_label, bmi_category, smoking_drinking_risk, health_score_label
FROM diseased JOIN staged USING (id) JOIN glucose USING (id) JOIN lifestyles USING (id)
     JOIN weights USING (id) JOIN habits USING (id) JOIN scores USING (id)
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disease cohort written as Spark SQL over the marts registered as views.

    Each mart is reduced to its distinct labels per id before the join, so an id
    with many records gives its label sets and not their records' product.

    View names carry a per-call suffix so they never replace a caller's views.
    """
    m = _marts(spark, data_dir)
    frames = {
        "outcomes": _outcomes(spark, data_dir),
        "diabetes_mart": m["ads_diabetes_risk"], "lifestyle_mart": m["ads_health_risk_analysis"],
        "bmi_mart": m["ads_bmi_analysis"], "habit_mart": m["ads_smoking_drinking_risk"],
        "overall_mart": m["ads_overall_health_score"], "pressure_mart": m["ads_hypertension_risk"],
    }
    suffix = uuid.uuid4().hex[:8]
    names = {k: f"{k}_{suffix}" for k in frames}
    return readers.query_views(
        spark, DISEASE_COHORT_SQL.format(**names), **{names[k]: df for k, df in frames.items()}
    )


__all__ = [
    "feature_drift",
    "person_master",
    "refresh_marts_from_feed",
    "score_with_saved_model",
    "person_history",
    "hypertension_transitions",
    "prevalence_over_time",
    "time_to_disease",
    "cohort_by_age_band",
    "age_in_years",
    "stamp_etl_date",
    "audit_columns",
    "distinct_rows",
    "split_user_info",
    "split_health_metrics",
    "split_lifestyle",
    "split_cardio_results",
    "dim_user_info",
    "dim_health_metrics",
    "dim_lifestyle",
    "fact_cardio_results",
    "partitioned_append",
    "table_scan",
    "sql_over_views",
    "valid_records",
    "quarantine_invalid_records",
    "load_ods_cardio_data",
    "load_ods_user_info",
    "load_ods_health_metrics",
    "load_ods_lifestyle",
    "load_ods_cardio_results",
    "split_source_tables",
    "build_dwd",
    "preview_rows",
    "bmi_analysis",
    "hypertension_risk",
    "diabetes_risk",
    "smoking_drinking_risk",
    "lifestyle_score",
    "overall_health_score",
    "bmi_analysis_corrected",
    "hypertension_risk_corrected",
    "overall_health_score_corrected",
    "profile_metrics_join",
    "build_marts",
    "export_marts",
    "daily_warehouse_run",
    "disease_cohort",
    "sorted_cohort",
    "cohort_size",
    "distribution_by_lifestyle",
    "distribution_by_smoking_drinking",
    "distribution_by_bmi",
    "distribution_by_health_score",
    "distribution_by_diabetes",
    "distribution_combined",
    "distribution_by_hypertension",
    "cohort_report",
    "cohort_report_corrected",
    "prevalence_by_risk_factor",
    "combined_risk_prevalence",
    "prevalence_by_age_band",
    "approx_distinct_persons",
    "approx_bmi_quantiles",
    "approx_pressure_quantiles",
    "feed_arrival_lag_profile",
    "feature_table",
    "encode_labels",
    "encode_labels_corrected",
    "assemble_features",
    "logistic_fit",
    "logistic_predict",
    "classification_accuracy",
    "score_new_records",
    "train_and_score",
    "index_labels",
    "random_forest_health_score",
    "clean_csv_file",
    "stream_ingest_exam_feed",
    "stream_dedup_exam_feed",
    "stream_late_row_quarantine",
    "stream_exam_risk_labels",
    "stream_bmi_category_counts",
]

"""End-to-end warehouse jobs: land, detail, marts, export, report, train.

Each job reads its inputs, writes its tables through the run's stores and
returns what it wrote, read back, as a DataFrame. Jobs work on one load date:
they read only that ``etl_date`` partition (pruned at the scan) and replace
only that partition, so reruns and restarts after a failure converge to the
same tables and other dates stay intact.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiomart.functions import schemas as S
from cardiomart.operators import cleaning, marts, ml, reports, warehouse
from cardiomart.plans.context import NARROW_DATE_PATTERN, WIDE_DATE_PATTERN, RunContext
from cardiomart.sources import readers
from cardiomart.sources.store import CatalogStore, JdbcStore, TableStore, run_concurrently
from cardiomart.streaming.current import latest_events

# Per source table: does landing apply the validity rule, convert age, and which date pattern.
ODS_RULES = {
    "cardio_data": (True, True, WIDE_DATE_PATTERN),
    "user_info": (True, False, NARROW_DATE_PATTERN),
    "health_metrics": (False, False, NARROW_DATE_PATTERN),
    "lifestyle": (False, False, NARROW_DATE_PATTERN),
    "cardio_results": (False, False, NARROW_DATE_PATTERN),
}

_LONG_TYPES = {
    "id": "bigint", "age": "int", "gender": "int", "height": "int", "weight": "double",
    "ap_hi": "int", "ap_lo": "int", "cholesterol": "int", "gluc": "int", "smoke": "int",
    "alco": "int", "active": "int", "cardio": "int", "etl_date": "string",
    **{c: "string" for c in S.AUDIT_COLUMNS},
}


def land(raw: DataFrame, name: str, etl_date: str) -> DataFrame:
    """The ODS rows of one source table: validity rule and age conversion where they apply."""
    validate, to_years, _ = ODS_RULES[name]
    if validate:
        raw = cleaning.valid_records(raw)
    if to_years:
        raw = cleaning.age_in_years(raw)
    return cleaning.stamp_etl_date(raw, etl_date).select(*S.ODS_SCHEMAS[name].fieldNames())


def load_ods(ctx: RunContext, name: str, source: DataFrame | None = None) -> DataFrame:
    """Land one source table into its ODS table, replacing the run's partition."""
    raw = source if source is not None else readers.read_source(ctx.spark, ctx.data_dir, name)
    etl_date = ctx.etl_date(ODS_RULES[name][2])
    ctx.ods.replace_partitions(land(raw, name, etl_date), name, values=[etl_date])
    return ctx.ods.read(name, S.ODS_SCHEMAS[name], etl_date)


def append_run(store: TableStore | CatalogStore | JdbcStore, df: DataFrame, name: str, schema: T.StructType,
               etl_date: str | None = None) -> DataFrame:
    """Append rows to a table and return what this run stored there, read back.

    A ``run_id`` column beside the data tells the runs apart.
    """
    run_id = uuid.uuid4().hex
    store.append(df.withColumn("run_id", F.lit(run_id)), name, "etl_date" if etl_date else None)
    stored = store.read(name, T.StructType([*schema.fields, T.StructField("run_id", T.StringType())]), etl_date)
    return stored.where(F.col("run_id") == run_id).drop("run_id")


def split_source(ctx: RunContext, source: DataFrame | None = None) -> DataFrame:
    """Split the wide source into the four narrow tables and append them to the source database.

    Returns the rows of this run in long form, tagged by ``table_name``. Appends
    are not idempotent: a second run adds a second copy.
    """
    raw = source if source is not None else readers.read_source(ctx.spark, ctx.data_dir, "cardio_data")
    written = run_concurrently([
        (lambda name=name, split=split: append_run(ctx.source_db, split(raw), name, S.SOURCE_SCHEMAS[name]))
        for name, split in warehouse.SOURCE_SPLITS.items()
    ])
    return warehouse.long_form(dict(zip(warehouse.SOURCE_SPLITS, written)), S.CARDIO_COLUMNS, _LONG_TYPES)


def read_ods_partition(ctx: RunContext) -> DataFrame:
    return ctx.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"], ctx.etl_date(WIDE_DATE_PATTERN))


def build_dwd(ctx: RunContext) -> dict[str, DataFrame]:
    """Store the four detail tables of the run's ODS partition; return them read back."""
    ods = read_ods_partition(ctx)
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    tables = warehouse.build_detail_tables(ods, ctx.user, ctx.audit_time)
    run_concurrently([
        (lambda name=name, table=table: ctx.dwd.replace_partitions(table, name, values=[etl_date]))
        for name, table in tables.items()
    ])
    return {name: ctx.dwd.read(name, S.DWD_SCHEMAS[name], etl_date) for name in tables}


def dwd_long_form(tables: dict[str, DataFrame]) -> DataFrame:
    cols = S.CARDIO_COLUMNS + ["etl_date"] + S.AUDIT_COLUMNS
    return warehouse.long_form(tables, cols, _LONG_TYPES)


def read_detail(ctx: RunContext) -> dict[str, DataFrame]:
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    return {name: ctx.dwd.read(name, S.DWD_SCHEMAS[name], etl_date) for name in S.DWD_SCHEMAS}


def build_marts(ctx: RunContext, names: list[str] | None = None, corrected: bool = False) -> dict[str, DataFrame]:
    """Store the six marts from the run's detail partitions; return them read back."""
    dims = read_detail(ctx)
    built = marts.build_marts(
        dims["dim_user_info"], dims["dim_health_metrics"], dims["dim_lifestyle"], corrected
    )
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    names = names or S.MART_NAMES
    run_concurrently([
        (lambda name=name: ctx.ads.replace_partitions(built[name], name, values=[etl_date])) for name in names
    ])
    return {name: read_mart(ctx, name, etl_date) for name in names}


def read_mart(ctx: RunContext, name: str, etl_date: str | None = None, store: str = "ads") -> DataFrame:
    etl_date = etl_date or ctx.etl_date(WIDE_DATE_PATTERN)
    return ctx.store(store).read(name, S.MART_SCHEMAS[name], etl_date)


def export_marts(ctx: RunContext, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Append the run's stored marts, unchanged, to the serving database; returns the rows of this run, read back."""
    names = names or S.MART_NAMES
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    return dict(zip(names, run_concurrently([
        (lambda name=name: append_run(ctx.serving, read_mart(ctx, name), name, S.MART_SCHEMAS[name], etl_date)) for name in names])))


def refresh_marts(ctx: RunContext, feed: DataFrame, since: str) -> dict[str, DataFrame]:
    """Store the run's marts from those of the load date ``since`` and the changes of the feed.

    Only persons whom the feed mentions are worked out anew, each from the one
    current record that is left after their last event; the stored rows of all
    others are carried over under the new load date. The earlier date stays.
    """
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    latest = latest_events(feed).select("op", *S.CARDIO_COLUMNS).persist()
    landed = land(latest.where("op != 'D'"), "cardio_data", etl_date)
    details = warehouse.build_detail_tables(landed, ctx.user, ctx.audit_time)
    changed = marts.build_marts(details["dim_user_info"], details["dim_health_metrics"], details["dim_lifestyle"])

    def store(name: str) -> DataFrame:
        kept = read_mart(ctx, name, since).join(latest.select("id"), "id", "left_anti").withColumn("etl_date", F.lit(etl_date))
        rows = kept.unionByName(changed[name]).select(*S.MART_SCHEMAS[name].fieldNames())
        if isinstance(ctx.ads, CatalogStore):
            rows = rows.checkpoint()  # Spark refuses to overwrite a catalog table that it reads
        ctx.ads.replace_partitions(rows, name, values=[etl_date])
        return read_mart(ctx, name)

    try:
        latest.count()  # the six marts below share these rows, held in compressed columns
        return dict(zip(S.MART_NAMES, run_concurrently([(lambda name=name: store(name)) for name in S.MART_NAMES])))
    finally:
        latest.unpersist()


def serving_marts(ctx: RunContext, etl_date: str | None = None) -> dict[str, DataFrame]:
    """The six marts as the serving database holds them, for one load date."""
    etl_date = etl_date or ctx.etl_date(WIDE_DATE_PATTERN)
    return {name: ctx.serving.read(name, S.MART_SCHEMAS[name], etl_date) for name in S.MART_NAMES}


def cohort_report(ctx: RunContext, outcomes: DataFrame | None = None,
                  mart_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cohort size and five distributions, from outcomes and the served marts.

    The cohort is planned once and all six results come from one grouping-sets
    aggregate over it.
    """
    if outcomes is None:
        outcomes = readers.read_source(ctx.spark, ctx.data_dir, "cardio_results")
    mart_tables = mart_tables or serving_marts(ctx)
    cohort = reports.disease_cohort(outcomes, mart_tables)
    return reports.cohort_summary(cohort)


def daily_warehouse_run(ctx: RunContext, corrected: bool = False) -> DataFrame:
    """Land, build detail tables and build marts for one day; rows per stored partition."""
    load_ods(ctx, "cardio_data")
    build_dwd(ctx)
    build_marts(ctx, corrected=corrected)
    return partition_counts(ctx)


def stored_tables(ctx: RunContext) -> list[tuple[str, TableStore | CatalogStore | JdbcStore, str, T.StructType]]:
    """Every table that a daily run stores: its label, store, name there and schema."""
    tables = [("ods_cardio_data", ctx.ods, "cardio_data", S.ODS_SCHEMAS["cardio_data"])]
    tables += [(n, ctx.dwd, n, s) for n, s in S.DWD_SCHEMAS.items()]
    tables += [(n, ctx.ads, n, s) for n, s in S.MART_SCHEMAS.items()]
    return tables


def partition_counts(ctx: RunContext) -> DataFrame:
    """Rows in the run's partition of every stored table (ODS, detail, marts)."""
    etl_date = ctx.etl_date(WIDE_DATE_PATTERN)
    counts = [
        store.read(name, schema, etl_date).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(label).alias("table_name"), F.lit(etl_date).alias("etl_date"), "rows")
        for label, store, name, schema in stored_tables(ctx)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clean_csv(spark, path: str, corrected: bool = False, sep: str = ",") -> DataFrame:
    """Read a CSV export with its header, type it, fill defaults and add BMI."""
    return cleaning.clean_csv_records(readers.read_csv(spark, path, sep), corrected)


def fit_and_save(ctx: RunContext, train: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier and save it under the run's ``models`` folder."""
    model = ml.fit_logistic(train)
    model.write().overwrite().save(ctx.path("models", "logistic"))
    return model


def train_and_score(ctx: RunContext, requests: DataFrame, corrected: bool = False) -> DataFrame:
    """The training job: stored marts to features, fit, training accuracy, scored requests.

    The model is saved under the run's ``models`` folder and the scored
    requests are written to the serving database; the result is that table
    read back with the training accuracy on every row.
    """
    stored = {name: read_mart(ctx, name) for name in S.MART_NAMES}
    train = ml.training_rows(ml.deal_by_id(stored), corrected).checkpoint()
    model = fit_and_save(ctx, train)
    acc = ml.accuracy(model.transform(train)).first()["accuracy"]
    scored = ml.score_requests(model, requests).select(
        "request_id", "prediction", F.lit(acc).cast(T.DoubleType()).alias("training_accuracy")
    )
    ctx.serving.overwrite(scored, "scored_requests")
    return ctx.serving.read("scored_requests", scored.schema)


def score_with_saved_model(ctx: RunContext, requests: DataFrame) -> DataFrame:
    """Score requests with the classifier that the last training saved; nothing is fitted.

    The scores, with the probability of every class, go to ``new_scores`` in the
    serving database, in place of earlier ones.
    """
    model = LogisticRegressionModel.load(ctx.path("models", "logistic"))
    scored = ml.score_requests(model, requests)
    ctx.serving.overwrite(scored, "new_scores")
    return ctx.serving.read("new_scores", scored.schema)

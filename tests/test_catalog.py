"""The warehouse over catalog tables gives the same partitions as over Parquet paths."""

from __future__ import annotations

import uuid

from cardiomart.functions import schemas as S
from cardiomart.plans import jobs
from cardiomart.plans.context import RunContext, new_run_root
from cardiomart.sources import readers


def test_daily_run_in_catalog_matches_paths(spark, small_dir):
    prefix = f"cm{uuid.uuid4().hex[:6]}"
    in_catalog = RunContext(spark, small_dir, new_run_root(spark, "catalog"), catalog=prefix)
    on_paths = RunContext.fresh(spark, small_dir, "paths")
    a = {r.table_name: r.rows for r in jobs.daily_warehouse_run(in_catalog).collect()}
    b = {r.table_name: r.rows for r in jobs.daily_warehouse_run(on_paths).collect()}
    assert a == b
    assert spark.catalog.tableExists(f"{prefix}_ads.ads_bmi_analysis")
    # Rerun and a second date: only the run's own partition is replaced.
    assert {r.table_name: r.rows for r in jobs.daily_warehouse_run(in_catalog).collect()} == a
    later = RunContext(spark, small_dir, in_catalog.root, run_ts="2024-03-02 08:30:00", catalog=prefix)
    jobs.load_ods(later, "cardio_data")
    table = readers.read_catalog_table(spark, f"{prefix}_ods.cardio_data")
    dates = {r.etl_date: r["count"] for r in table.groupBy("etl_date").count().collect()}
    assert dates == {"2024_0229": a["ods_cardio_data"], "2024_0301": a["ods_cardio_data"]}
    again = in_catalog.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"], "2024_0229").count()
    assert again == a["ods_cardio_data"]


def test_export_and_report_through_catalog_tables(spark, small_dir):
    prefix = f"cm{uuid.uuid4().hex[:6]}"
    ctx = RunContext(spark, small_dir, new_run_root(spark, "catalog-report"), catalog=prefix)
    jobs.daily_warehouse_run(ctx).collect()
    exported = jobs.export_marts(ctx)
    assert spark.catalog.tableExists(f"{prefix}_serving.ads_overall_health_score")
    stored = {n: jobs.read_mart(ctx, n).count() for n in S.MART_NAMES}
    assert {n: df.count() for n, df in exported.items()} == stored
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))

    in_catalog = rows(jobs.cohort_report(ctx))
    on_paths_ctx = RunContext.fresh(spark, small_dir, "paths-report")
    jobs.daily_warehouse_run(on_paths_ctx).collect()
    jobs.export_marts(on_paths_ctx)
    assert in_catalog == rows(jobs.cohort_report(on_paths_ctx))

"""The command line runs the jobs against a session and folders it is given."""

from __future__ import annotations

from cardiomart.__main__ import run
from cardiomart.plans.context import new_run_root


def test_daily_export_report_train_and_merge(spark, small_dir):
    root = new_run_root(spark, "cli")
    base = ["--data-dir", small_dir, "--root", root, "--run-ts", "2024-03-01 08:30:00"]
    counts = {r.table_name: r.rows for r in run(spark, ["daily", *base]).collect()}
    assert len(counts) == 11 and counts["ods_cardio_data"] > 0
    run(spark, ["export", *base]).collect()
    report = run(spark, ["report", *base]).collect()
    assert [r["count"] for r in report if r.report == "cohort_size"][0] > 0
    scored = run(spark, ["train", *base, "--requests", f"{small_dir}/score_requests.parquet"]).collect()
    assert scored and scored[0].training_accuracy > 0
    again = run(spark, ["score", *base, "--requests", f"{small_dir}/score_requests.parquet"])
    assert again.count() == len(scored)
    current = run(spark, ["merge-feed", *base, "--pattern", "exam_feed.parquet"])
    assert current.count() > 0

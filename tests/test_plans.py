"""Physical plan checks: pushed filters, pruned partitions, no Python or cartesian operators."""

from __future__ import annotations

import re

from cardiomart.functions import schemas as S
from cardiomart.operators import ml, reports
from cardiomart.plans import jobs, queries
from cardiomart.plans.context import RunContext


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _all_plans(df) -> str:
    # Adaptive plans show their final form only after execution.
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_validity_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(queries.valid_records(spark, small_dir))
    assert "PushedFilters: [IsNotNull(age), IsNotNull(height), GreaterThan(age,0)" in plan
    assert "GreaterThanOrEqual(height,50)" in plan and "LessThanOrEqual(height,250)" in plan


def test_column_pruning(spark, small_dir):
    plan = _plan(queries.profile_metrics_join(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("smoke" not in s and "cardio" not in s for s in schemas)
    assert "ReadSchema: struct<id:bigint,age:int,height:int,ap_hi:int,ap_lo:int,cholesterol:int,gluc:int>" in plan


def test_partition_pruning_on_load_date(spark, small_dir):
    ctx = RunContext.fresh(spark, small_dir, "prune")
    jobs.load_ods(ctx, "cardio_data")
    other = RunContext(spark, small_dir, ctx.root, run_ts="2024-03-05 08:30:00")
    jobs.load_ods(other, "cardio_data")
    plan = _plan(ctx.ods.read("cardio_data", S.ODS_SCHEMAS["cardio_data"], "2024_0229"))
    assert "PartitionFilters: [isnotnull(etl_date" in plan and "2024_0229" in plan


def test_no_python_or_cartesian_operators(spark, small_dir):
    for df in (queries.cohort_report(spark, small_dir), queries.distribution_combined(spark, small_dir),
               queries.prevalence_by_risk_factor(spark, small_dir), queries.sorted_cohort(spark, small_dir)):
        plan = _all_plans(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def _nodes(plan: str, kind: str) -> int:
    """Number of plan nodes whose name ends with ``kind`` (from the numbered details)."""
    return len(re.findall(rf"^\(\d+\) \w*{kind}\b", plan, flags=re.MULTILINE))


def test_cohort_is_one_pass_over_each_input(spark, small_dir):
    plan = _plan(queries.disease_cohort(spark, small_dir))
    # One scan and one aggregate by id for the records and for the outcomes, then one join.
    assert _nodes(plan, "Scan parquet") == 2
    assert _nodes(plan, "Join") == 1
    assert _nodes(plan, "ObjectHashAggregate") == 0


def test_report_aggregates_once(spark, small_dir):
    plan = _plan(queries.cohort_report(spark, small_dir))
    assert plan.count("Expand (") == 1


def test_cohort_holds_one_number_per_id(spark, small_dir):
    plan = _plan(queries.cohort_size(spark, small_dir))
    assert len(re.findall(r"partial_bit_or\(", plan)) == 1
    assert _nodes(plan, "Sort") == 0


def test_a_task_holds_few_ids_of_a_large_cohort(spark, small_dir, monkeypatch):
    expected = sorted(map(tuple, queries.disease_cohort(spark, small_dir).collect()))
    monkeypatch.setattr(reports, "_IDS_PER_TASK", 10)
    cohort = queries.disease_cohort(spark, small_dir)
    people = len({row[0] for row in expected})
    dealt = [int(n) for n in re.findall(r"Arguments: hashpartitioning\(id#\d+L?, (\d+)\)", _plan(cohort))]
    assert people > 100 and len(dealt) == 2 and min(dealt) >= people / 10
    assert sorted(map(tuple, cohort.collect())) == expected


def test_training_moves_each_stored_mart_once(spark, small_dir):
    ctx = queries._warehouse_run(spark, small_dir, "moves")
    stored = {name: jobs.read_mart(ctx, name) for name in S.MART_NAMES}
    counted = ml.counted_features(ml.deal_by_id(stored))
    moved = re.findall(r"Arguments: hashpartitioning\((.*)\)", _plan(counted))
    assert len(moved) == 5 and all(re.fullmatch(r"id#\d+L?, \d+", keys) for keys in moved)
    assert counted.exceptAll(ml.counted_features(stored)).isEmpty()
    assert ml.counted_features(stored).exceptAll(counted).isEmpty()

"""Every analysis with reference SQL matches it on the smallest test tables."""

from __future__ import annotations

import pytest

from cardiomart.plans import queries, reference_sql

from helpers import assert_same, duck

NAMES = sorted(
    n for n in queries.__all__
    if callable(getattr(queries, n)) and hasattr(reference_sql, n.upper())
)


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, small_dir, con, name):
    assert_same(getattr(queries, name)(spark, small_dir), con, getattr(reference_sql, name.upper()))


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("corrected", [False, True])
def test_one_pass_cohort_equals_mart_cohort(spark, odd_dir, corrected):
    from cardiomart.operators import reports

    landed = queries._landed(spark, odd_dir)
    outcomes = spark.read.parquet(f"{odd_dir}/cardio_results.parquet")
    via_marts = reports.disease_cohort(outcomes, queries._marts(spark, odd_dir, corrected))
    one_pass = reports.disease_cohort_from_records(outcomes, landed, corrected)
    assert via_marts.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(via_marts).count() == 0
    a = reports.hypertension_distribution_from_marts(outcomes, queries._marts(spark, odd_dir, corrected))
    b = reports.hypertension_distribution_from_records(outcomes, landed, corrected)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

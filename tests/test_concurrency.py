"""Independent actions submitted together keep their order and surface failures."""

from __future__ import annotations

import pytest

from cardiomart.sources.store import run_concurrently


def test_results_in_submission_order(spark):
    counts = run_concurrently([(lambda n=n: spark.range(n).count()) for n in (5, 1, 3, 0)])
    assert counts == [5, 1, 3, 0]


def test_first_failure_is_raised(spark):
    def boom():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        run_concurrently([lambda: spark.range(2).count(), boom])

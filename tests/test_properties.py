"""Property test: the one-pass cohort equals the cohort joined from the six marts.

Records are generated (made up for the test) with few ids, so ids repeat with
differing readings, and with NULLs, out-of-range codes and boundary heights
and weights.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardiomart.functions import schemas as S
from cardiomart.operators import marts, reports, warehouse
from cardiomart.plans import jobs


def _maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


record = st.tuples(
    st.sampled_from([1, 2, 3, 4]),                       # id
    _maybe([200, 18250, 20075]),                         # age in days
    st.just(1),                                          # gender
    _maybe([150, 170, 200, 250]),                        # height
    _maybe([45.0, 65.0, 73.6, 99.8, 99.99, 100.0, 119.8, 120.0]),  # weight
    _maybe([-5, 110, 125, 135, 150, 180]),               # ap_hi
    _maybe([60, 79, 85, 95]),                            # ap_lo
    _maybe([1, 2, 3]),                                   # cholesterol
    _maybe([0, 1, 2, 3, 9]),                             # gluc
    _maybe([0, 1, 2]),                                   # smoke
    _maybe([0, 1, -1]),                                  # alco
    _maybe([0, 1, 2]),                                   # active
    _maybe([0, 1]),                                      # cardio
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=12), outcome_ids=st.lists(st.sampled_from([1, 2, 3, 4, 5])),
       corrected=st.booleans())
def test_one_pass_cohort_matches_joined_marts(spark, rows, outcome_ids, corrected):
    source = spark.createDataFrame(rows, S.CARDIO_SCHEMA)
    landed = jobs.land(source, "cardio_data", "2024_0229")
    dims = warehouse.build_detail_tables(landed, "u", "2024-03-01 08:30:00")
    built = marts.build_marts(dims["dim_user_info"], dims["dim_health_metrics"], dims["dim_lifestyle"], corrected)
    outcomes = spark.createDataFrame([(i, 1) for i in outcome_ids] + [(5, 0)], "id bigint, cardio int")
    joined = sorted(tuple(r) for r in reports.disease_cohort(outcomes, built).collect())
    one_pass = sorted(tuple(r) for r in reports.disease_cohort_from_records(outcomes, landed, corrected).collect())
    assert one_pass == joined

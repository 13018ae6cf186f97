"""Hand-derived boundary cases for every rule, in default and corrected mode.

All records here are made up for the tests; none describes a real person.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiomart.functions import labels as L
from cardiomart.functions import rules
from cardiomart.operators import cleaning


def _eval(spark, schema: str, rows: list[tuple], expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_validity_bounds(spark):
    rows = [(18250, h) for h in (49, 50, 250, 251, None)] + [(0, 170), (None, 170), (1, 170)]
    got = _eval(spark, "age int, height int", rows, rules.is_valid_record())
    assert [bool(x) for x in got] == [False, True, True, False, False, False, False, True]


def test_age_in_years_rounds_half_up(spark):
    got = _eval(spark, "age int", [(182,), (183,), (18250,), (20075,)], rules.age_in_years("age"))
    assert got == [0, 1, 50, 55]


@pytest.mark.parametrize("weight,expected", [
    (73.6, L.BMI_UNDERWEIGHT), (74.0, L.BMI_NORMAL), (99.6, L.BMI_NORMAL), (99.8, L.BMI_OBESE),
    (99.99, L.BMI_OBESE), (100.0, L.BMI_OVERWEIGHT), (119.6, L.BMI_OVERWEIGHT),
    (119.8, L.BMI_OBESE), (120.0, L.BMI_OBESE), (None, L.BMI_OBESE),
])
def test_bmi_category_default_bands(spark, weight, expected):
    got = _eval(spark, "weight double, height int", [(weight, 200)],
                rules.bmi_category(rules.bmi_value("weight", "height")))
    assert got == [expected]


def test_bmi_stored_value_and_gap(spark):
    df = spark.createDataFrame([(99.99, 200)], "weight double, height int")
    b = rules.bmi_value("weight", "height")
    row = df.select(rules.stored_bmi(b).alias("bmi"), rules.bmi_category(b).alias("c")).first()
    assert abs(row.bmi - 25.0) < 1e-6 and row.c == L.BMI_OBESE


@pytest.mark.parametrize("weight,expected", [
    (99.8, L.BMI_NORMAL), (99.99, L.BMI_NORMAL), (100.0, L.BMI_OVERWEIGHT),
    (119.8, L.BMI_OVERWEIGHT), (120.0, L.BMI_OBESE), (None, L.UNKNOWN),
])
def test_bmi_category_corrected(spark, weight, expected):
    got = _eval(spark, "weight double, height int", [(weight, 200)],
                rules.bmi_category(rules.bmi_value("weight", "height"), corrected=True))
    assert got == [expected]


@pytest.mark.parametrize("hi,lo,expected,corrected_expected", [
    (119, 79, L.BP_NORMAL, L.BP_NORMAL),
    (120, 79, L.BP_PRE, L.BP_PRE),
    (129, 79, L.BP_PRE, L.BP_PRE),
    (130, 79, L.BP_STAGE1, L.BP_STAGE1),
    (139, 79, L.BP_STAGE1, L.BP_STAGE1),
    (119, 80, L.BP_STAGE1, L.BP_STAGE1),
    (119, 89, L.BP_STAGE1, L.BP_STAGE1),
    (180, 85, L.BP_STAGE1, L.BP_STAGE2),
    (135, 100, L.BP_STAGE1, L.BP_STAGE2),
    (None, 85, L.BP_STAGE1, L.UNKNOWN),
    (140, 79, L.BP_STAGE2, L.BP_STAGE2),
    (119, 90, L.BP_STAGE2, L.BP_STAGE2),
    (None, 70, L.BP_STAGE2, L.UNKNOWN),
    (110, None, L.BP_STAGE2, L.UNKNOWN),
    (-10, -5, L.BP_NORMAL, L.BP_NORMAL),
])
def test_hypertension_stage(spark, hi, lo, expected, corrected_expected):
    rows = [(hi, lo)]
    assert _eval(spark, "ap_hi int, ap_lo int", rows, rules.hypertension_stage()) == [expected]
    assert _eval(spark, "ap_hi int, ap_lo int", rows,
                 rules.hypertension_stage(corrected=True)) == [corrected_expected]


def test_diabetes_label(spark):
    got = _eval(spark, "gluc int", [(1,), (2,), (3,), (0,), (9,), (None,)], rules.diabetes_label())
    assert got == [L.GLUC_NORMAL, L.GLUC_PRE, L.GLUC_DIABETES, L.UNKNOWN, L.UNKNOWN, L.UNKNOWN]


def test_smoking_drinking_class(spark):
    rows = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (None, 0)]
    got = _eval(spark, "smoke int, alco int", rows, rules.smoking_drinking_class())
    assert got == [L.HABIT_LOW, L.HABIT_SMOKING, L.HABIT_DRINKING, L.HABIT_HIGH, L.UNKNOWN, L.UNKNOWN]
    assert L.HABIT_SMOKING == "中风险（吸烟）"


def test_lifestyle_score_and_label(spark):
    rows = [(None, 0, 1), (0, 0, None), (0, 0, 2), (0, 0, 1), (1, 1, 0), (1, 1, -1)]
    df = spark.createDataFrame(rows, "smoke int, alco int, active int")
    out = df.select(rules.lifestyle_points().alias("s")).select("s", rules.lifestyle_label("s").alias("l"))
    got = [(r.s, r.l) for r in out.collect()]
    assert got == [(2, L.LIFE_HEALTHY), (None, L.LIFE_UNHEALTHY), (4, L.LIFE_UNHEALTHY),
                   (3, L.LIFE_VERY_HEALTHY), (0, L.LIFE_UNHEALTHY), (-1, L.LIFE_UNHEALTHY)]


def test_overall_points_both_modes(spark):
    schema = "height int, weight double, ap_hi int, ap_lo int, gluc int"
    rows = [(170, 65.0, 110, 70, 1), (160, 90.0, 150, 95, 3), (None, None, None, None, None)]
    default = _eval(spark, schema, rows, rules.overall_points())
    corrected = _eval(spark, schema, rows, rules.overall_points(corrected=True))
    assert default == [20, 0, 0]
    assert corrected == [30, 0, 0]
    labels = _eval(spark, "s int", [(30,), (20,), (29,), (10,), (0,)], rules.health_label("s"))
    assert labels == [L.HEALTH_EXCELLENT, L.HEALTH_GOOD, L.HEALTH_GOOD, L.HEALTH_FAIR, L.HEALTH_POOR]


def test_codes(spark):
    rows = [(L.BP_NORMAL, L.HABIT_SMOKING, L.HEALTH_EXCELLENT), (L.BP_STAGE2, L.HABIT_DRINKING, "x"),
            (None, None, None)]
    df = spark.createDataFrame(rows, "h string, s string, o string")
    out = df.select(
        rules.code_of("h", L.HYPERTENSION_CODES), rules.code_of("s", L.SMOKING_CODES),
        rules.code_of("s", L.SMOKING_CODES_CORRECTED), rules.code_of("o", L.HEALTH_CODES),
    ).collect()
    assert [tuple(r) for r in out] == [(0.0, 4.0, 1.0, 3.0), (3.0, 1.0, 1.0, 4.0), (4.0, 4.0, 4.0, 4.0)]


def test_percent_text_rounds_from_shortest_form(spark):
    rows = [(0.125,), (1.005,), (66.66666666666667,), (100.0,), (2.675,), (1e-05,)]
    got = _eval(spark, "x double", rows, rules.percent_text(F.col("x")))
    assert got == ["0.13%", "1.01%", "66.67%", "100.00%", "2.68%", "0.00%"]


def test_csv_typing_and_defaults(spark):
    # Made-up CSV fields covering the dirt the export is known to carry.
    rows = [
        ("1", " 62.7 ", "1", "165.0", "72,5", "x", "", "NA", "？", "1", "0", "1", "1"),
        ("2", "１３７１９", " 2 ", "200", "80", "120", "80", "2", "3", "-", "null", "2", "0"),
        ("id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
         "smoke", "alco", "active", "cardio"),
        ("3", "99999999999", "1", "0", "70", "120", "80", "1", "1", "0", "0", "1", "0"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cleaning.S.CARDIO_COLUMNS))
    out = cleaning.clean_csv_records(raw).collect()
    a, b, header, big = out
    assert (a.age, a.height, a.weight, a.ap_hi, a.ap_lo, a.cholesterol, a.gluc) == (62, 165.0, 0.0, 0, 0, 1, 1)
    assert a.bmi == 0.0
    assert (b.age, b.gender, b.smoke, b.alco, b.active) == (0, " 2 ", 0, 0, 2)
    assert abs(b.bmi - 80.0) < 1e-9
    assert header.id == "id" and header.cholesterol == 1 and header.age == 0
    assert big.age == 0 and big.bmi is None
    corrected = cleaning.clean_csv_records(raw, corrected=True).collect()
    assert abs(corrected[1].bmi - 20.0) < 1e-9 and corrected[3].bmi is None

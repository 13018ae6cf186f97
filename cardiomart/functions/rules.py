"""The warehouse's classification rules as Spark Column expressions.

Every rule is a plain ``when`` chain over built-in functions, so it stays
inside whole-stage code generation and Catalyst can fold, prune and push it.
A rule takes Columns (or column names) and returns a Column.

Default mode computes the established mart rules exactly, defects included, so
its results stay comparable with marts already in use:

* the BMI bands leave gaps between 24.9 and 25 and between 29.9 and 30, which
  fall to "obese", as does a missing BMI;
* the pressure rule tests stage 1 before stage 2 with OR, so 180/85 is stage 1,
  and a missing reading is stage 2 unless the other reading is in its stage 1
  band;
* the overall score divides weight by height in centimetres squared, so its
  BMI test practically never passes;
* the smoking-only class shares the "unknown" model code.

``corrected=True`` gives the evident intent instead. Neither mode is clinical
guidance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiomart.functions import labels as L


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_record(age: Column | str = "age", height: Column | str = "height") -> Column:
    """Landing validity rule: positive age and a height of 50 to 250 cm inclusive.

    A NULL in either makes the condition NULL, which a filter drops.
    """
    return (_c(age) > 0) & _c(height).between(50, 250)


def age_in_years(age_days: Column | str = "age") -> Column:
    """Days to whole years, rounded half up (1 to 182 days give 0)."""
    return F.round(_c(age_days) / F.lit(365)).cast("int")


def bmi_value(weight: Column | str = "weight", height_cm: Column | str = "height") -> Column:
    """Unrounded BMI in double: weight in kg over height in metres squared.

    NULL when either input is NULL or the height is 0.
    """
    metres = _c(height_cm) / F.lit(100.0)
    return F.try_divide(_c(weight).cast("double"), F.pow(metres, F.lit(2)))


def stored_bmi(bmi: Column) -> Column:
    """BMI as stored in the BMI mart: rounded half up to two decimals, as float."""
    return F.round(bmi, 2).cast("float")


def bmi_category(bmi: Column, corrected: bool = False) -> Column:
    """Weight category of an unrounded BMI; first match wins."""
    if corrected:
        return (
            F.when(bmi.isNull(), L.UNKNOWN)
            .when(bmi < 18.5, L.BMI_UNDERWEIGHT)
            .when(bmi < 25, L.BMI_NORMAL)
            .when(bmi < 30, L.BMI_OVERWEIGHT)
            .otherwise(L.BMI_OBESE)
        )
    return (
        F.when(bmi < 18.5, L.BMI_UNDERWEIGHT)
        .when((bmi >= 18.5) & (bmi <= 24.9), L.BMI_NORMAL)
        .when((bmi >= 25) & (bmi <= 29.9), L.BMI_OVERWEIGHT)
        .otherwise(L.BMI_OBESE)
    )


def _normal_pressure(hi: Column, lo: Column) -> Column:
    return (hi < 120) & (lo < 80)


def hypertension_stage(
    ap_hi: Column | str = "ap_hi", ap_lo: Column | str = "ap_lo", corrected: bool = False
) -> Column:
    """Blood-pressure stage from systolic and diastolic readings; first match wins."""
    hi, lo = _c(ap_hi), _c(ap_lo)
    chain = (
        F.when(_normal_pressure(hi, lo), L.BP_NORMAL)
        .when(hi.between(120, 129) & (lo < 80), L.BP_PRE)
        .when(hi.between(130, 139) | lo.between(80, 89), L.BP_STAGE1)
    )
    if not corrected:
        return chain.otherwise(L.BP_STAGE2)
    return (
        F.when(hi.isNull() | lo.isNull(), L.UNKNOWN)
        .when((hi >= 140) | (lo >= 90), L.BP_STAGE2)
        .otherwise(chain.otherwise(L.BP_STAGE2))
    )


def diabetes_label(gluc: Column | str = "gluc") -> Column:
    """Diabetes label of a glucose code 1/2/3; any other value or NULL is unknown."""
    g = _c(gluc)
    return (
        F.when(g == 1, L.GLUC_NORMAL)
        .when(g == 2, L.GLUC_PRE)
        .when(g == 3, L.GLUC_DIABETES)
        .otherwise(L.UNKNOWN)
    )


def smoking_drinking_class(smoke: Column | str = "smoke", alco: Column | str = "alco") -> Column:
    """Risk class of the smoking and drinking flags; other values or NULL are unknown."""
    s, a = _c(smoke), _c(alco)
    return (
        F.when((s == 0) & (a == 0), L.HABIT_LOW)
        .when((s == 1) & (a == 0), L.HABIT_SMOKING)
        .when((s == 0) & (a == 1), L.HABIT_DRINKING)
        .when((s == 1) & (a == 1), L.HABIT_HIGH)
        .otherwise(L.UNKNOWN)
    )


def lifestyle_points(
    smoke: Column | str = "smoke", alco: Column | str = "alco", active: Column | str = "active"
) -> Column:
    """One point for not smoking, one for not drinking, plus the raw activity value.

    A NULL smoke or alco adds nothing; a NULL active makes the score NULL.
    """
    return (
        F.when(_c(smoke) == 0, 1).otherwise(0)
        + F.when(_c(alco) == 0, 1).otherwise(0)
        + _c(active)
    ).cast("int")


def lifestyle_label(score: Column | str = "healthy_lifestyle_score") -> Column:
    s = _c(score)
    return (
        F.when(s == 3, L.LIFE_VERY_HEALTHY)
        .when(s == 2, L.LIFE_HEALTHY)
        .when(s == 1, L.LIFE_AT_RISK)
        .otherwise(L.LIFE_UNHEALTHY)
    )


def overall_bmi_points(height: Column | str = "height", weight: Column | str = "weight",
                       corrected: bool = False) -> Column:
    """The overall score's BMI term: 10 for a normal BMI, else 0 (never NULL).

    Default mode computes the BMI with height in centimetres, as the
    established rule does, so that test practically never passes.
    """
    h, w = _c(height), _c(weight).cast("double")
    if corrected:
        b = bmi_value(w, h)
        ok = (b >= 18.5) & (b < 25)
    else:
        b = F.try_divide(w, F.pow(h.cast("double"), F.lit(2)))
        ok = (b >= 18.5) & (b <= 24.9)
    return F.when(ok, 10).otherwise(0)


def overall_metric_points(ap_hi: Column | str = "ap_hi", ap_lo: Column | str = "ap_lo",
                          gluc: Column | str = "gluc") -> Column:
    """The overall score's pressure and glucose terms: 10 each when normal (0, 10 or 20)."""
    return (
        F.when(_normal_pressure(_c(ap_hi), _c(ap_lo)), 10).otherwise(0)
        + F.when(_c(gluc) == 1, 10).otherwise(0)
    )


def overall_points(
    height: Column | str = "height",
    weight: Column | str = "weight",
    ap_hi: Column | str = "ap_hi",
    ap_lo: Column | str = "ap_lo",
    gluc: Column | str = "gluc",
    corrected: bool = False,
) -> Column:
    """Ten points each for a normal BMI, normal pressure and normal glucose; never NULL.

    Default mode's BMI term uses height in centimetres, so the maximum is
    practically 20 (see ``overall_bmi_points``).
    """
    return (overall_bmi_points(height, weight, corrected) + overall_metric_points(ap_hi, ap_lo, gluc)).cast("int")


def health_label(score: Column | str = "overall_health_score") -> Column:
    s = _c(score)
    return (
        F.when(s >= 30, L.HEALTH_EXCELLENT)
        .when(s >= 20, L.HEALTH_GOOD)
        .when(s >= 10, L.HEALTH_FAIR)
        .otherwise(L.HEALTH_POOR)
    )


def code_of(label: Column | str, codes: dict[str, int]) -> Column:
    """Map exact label strings to numeric codes as double; anything else is 4."""
    lab = _c(label)
    chain = None
    for text, code in codes.items():
        chain = (F.when(lab == text, code) if chain is None else chain.when(lab == text, code))
    return chain.otherwise(L.OTHER_CODE).cast("double")


def percent_text(ratio_times_100: Column) -> Column:
    """Format a percentage with two decimals and a '%' sign, as '12.34%'.

    Rounds half up from the value's shortest decimal form (its string cast),
    not from its binary expansion, so 0.125 gives '0.13%'.
    """
    exact = ratio_times_100.cast("string").cast("decimal(38,18)")
    return F.concat(F.round(exact, 2).cast("decimal(38,2)").cast("string"), F.lit("%"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """Start of the UTC day holding a timestamp."""
    micros_per_day = 86_400_000_000
    day = F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day))
    return F.timestamp_micros(day * F.lit(micros_per_day))

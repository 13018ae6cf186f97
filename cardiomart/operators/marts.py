"""Risk marts: per-row classifications of the detail tables.

Five marts are narrow projections of one detail table and never shuffle. The
overall-score mart joins person and metrics rows on ``id`` alone: an id with
m person rows and n metrics rows gives m * n rows, as the warehouse defines
it. Both sides grow with the population, so no side is broadcast; Spark plans
a sort-merge join and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.functions import schemas as S


def bmi_analysis(users: DataFrame, corrected: bool = False) -> DataFrame:
    """BMI to two decimals (float) and its weight category from the unrounded value."""
    b = rules.bmi_value("weight", "height")
    return users.select(
        "id", "height", "weight", "etl_date",
        rules.stored_bmi(b).alias("bmi"),
        rules.bmi_category(b, corrected).alias("bmi_category"),
    )


def hypertension_risk(metrics: DataFrame, corrected: bool = False) -> DataFrame:
    return metrics.select(
        "id", "ap_hi", "ap_lo", "etl_date",
        rules.hypertension_stage("ap_hi", "ap_lo", corrected).alias("hypertension_risk"),
    )


def diabetes_risk(metrics: DataFrame) -> DataFrame:
    return metrics.select("id", "gluc", "etl_date", rules.diabetes_label("gluc").alias("diabetes_risk"))


def smoking_drinking_risk(lifestyle: DataFrame) -> DataFrame:
    return lifestyle.select(
        "id", "smoke", "alco", "etl_date",
        rules.smoking_drinking_class("smoke", "alco").alias("smoking_drinking_risk"),
    )


def lifestyle_score(lifestyle: DataFrame) -> DataFrame:
    """Healthy-lifestyle score (0 to 3 for clean flags) and its label."""
    scored = lifestyle.select(
        "id", "smoke", "alco", "active", "etl_date",
        rules.lifestyle_points("smoke", "alco", "active").alias("healthy_lifestyle_score"),
    )
    return scored.withColumn("lifestyle_score_label", rules.lifestyle_label("healthy_lifestyle_score"))


def profile_metrics(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pair every person row with every metrics row of the same id (inner, id only).

    ``etl_date`` comes from the metrics side.
    """
    u = users.select("id", "height", "weight")
    m = metrics.select("id", "ap_hi", "ap_lo", "gluc", "etl_date")
    return u.join(m, "id", "inner").select(
        "id", "height", "weight", "ap_hi", "ap_lo", "gluc", "etl_date"
    )


def overall_health_score(users: DataFrame, metrics: DataFrame, corrected: bool = False) -> DataFrame:
    """Ten points each for BMI, pressure and glucose over the person-metrics pairs."""
    pairs = profile_metrics(users, metrics)
    scored = pairs.withColumn(
        "overall_health_score",
        rules.overall_points("height", "weight", "ap_hi", "ap_lo", "gluc", corrected),
    )
    return scored.withColumn("health_score_label", rules.health_label("overall_health_score"))


def build_marts(
    users: DataFrame, metrics: DataFrame, lifestyle: DataFrame, corrected: bool = False
) -> dict[str, DataFrame]:
    """All six marts from the three detail tables, keyed by stored table name.

    ``corrected`` switches the BMI, pressure and overall rules to their
    corrected forms; the other three marts have one form.
    """
    return {
        "ads_bmi_analysis": bmi_analysis(users, corrected),
        "ads_hypertension_risk": hypertension_risk(metrics, corrected),
        "ads_diabetes_risk": diabetes_risk(metrics),
        "ads_smoking_drinking_risk": smoking_drinking_risk(lifestyle),
        "ads_health_risk_analysis": lifestyle_score(lifestyle),
        "ads_overall_health_score": overall_health_score(users, metrics, corrected),
    }


def marts_long_form(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack marts as (table_name, id, etl_date, label, score, bmi).

    ``label`` is the mart's label column, ``score`` its score column if it has
    one, ``bmi`` only for the BMI mart.
    """
    parts = []
    for name, df in marts.items():
        score = S.MART_SCORE.get(name)
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            F.col("id"),
            F.col("etl_date"),
            F.col(S.MART_LABEL[name]).alias("label"),
            (F.col(score) if score else F.lit(None)).cast("int").alias("score"),
            (F.col("bmi") if name == "ads_bmi_analysis" else F.lit(None)).cast("float").alias("bmi"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Declared schemas of every source and stored table.

Sources are always read with these schemas, never inferred, so a drifting
upstream type fails loudly instead of silently changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of one examination record, in source order.
CARDIO_COLUMNS = [
    "id", "age", "gender", "height", "weight", "ap_hi", "ap_lo",
    "cholesterol", "gluc", "smoke", "alco", "active", "cardio",
]

# The twelve measurement columns (everything but the person id).
MEASURE_COLUMNS = CARDIO_COLUMNS[1:]

_TYPES = {
    "id": T.LongType(),
    "age": T.IntegerType(),
    "gender": T.IntegerType(),
    "height": T.IntegerType(),
    "weight": T.DoubleType(),
    "ap_hi": T.IntegerType(),
    "ap_lo": T.IntegerType(),
    "cholesterol": T.IntegerType(),
    "gluc": T.IntegerType(),
    "smoke": T.IntegerType(),
    "alco": T.IntegerType(),
    "active": T.IntegerType(),
    "cardio": T.IntegerType(),
    "etl_date": T.StringType(),
}


def struct(columns: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    """Build a nullable StructType from column names, looking types up by name."""
    types = dict(_TYPES)
    types.update(extra or {})
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


CARDIO_SCHEMA = struct(CARDIO_COLUMNS)

# The CSV export carries the same columns, every field a string.
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CARDIO_COLUMNS])

USER_INFO_COLUMNS = ["id", "age", "gender", "height", "weight"]
HEALTH_METRICS_COLUMNS = ["id", "ap_hi", "ap_lo", "cholesterol", "gluc"]
# The source split keeps ap_lo in the lifestyle table; the detail split does not.
LIFESTYLE_SOURCE_COLUMNS = ["id", "smoke", "ap_lo", "alco", "active"]
LIFESTYLE_COLUMNS = ["id", "smoke", "alco", "active"]
CARDIO_RESULTS_COLUMNS = ["id", "cardio"]

SOURCE_COLUMNS = {
    "cardio_data": CARDIO_COLUMNS,
    "user_info": USER_INFO_COLUMNS,
    "health_metrics": HEALTH_METRICS_COLUMNS,
    "lifestyle": LIFESTYLE_SOURCE_COLUMNS,
    "cardio_results": CARDIO_RESULTS_COLUMNS,
}

SOURCE_SCHEMAS = {name: struct(cols) for name, cols in SOURCE_COLUMNS.items()}

AUDIT_COLUMNS = ["dwd_insert_user", "dwd_insert_time", "dwd_modify_user", "dwd_modify_time"]
_AUDIT_TYPES = {c: T.StringType() for c in AUDIT_COLUMNS}

DWD_COLUMNS = {
    "dim_user_info": USER_INFO_COLUMNS,
    "dim_health_metrics": HEALTH_METRICS_COLUMNS,
    "dim_lifestyle": LIFESTYLE_COLUMNS,
    "fact_cardio_results": CARDIO_RESULTS_COLUMNS,
}

DWD_SCHEMAS = {
    name: struct(cols + ["etl_date"] + AUDIT_COLUMNS, _AUDIT_TYPES)
    for name, cols in DWD_COLUMNS.items()
}

ODS_SCHEMAS = {name: struct(cols + ["etl_date"]) for name, cols in SOURCE_COLUMNS.items()}

_MART_TYPES = {
    "bmi": T.FloatType(),
    "bmi_category": T.StringType(),
    "hypertension_risk": T.StringType(),
    "diabetes_risk": T.StringType(),
    "smoking_drinking_risk": T.StringType(),
    "healthy_lifestyle_score": T.IntegerType(),
    "lifestyle_score_label": T.StringType(),
    "overall_health_score": T.IntegerType(),
    "health_score_label": T.StringType(),
}

MART_COLUMNS = {
    "ads_bmi_analysis": ["id", "height", "weight", "etl_date", "bmi", "bmi_category"],
    "ads_hypertension_risk": ["id", "ap_hi", "ap_lo", "etl_date", "hypertension_risk"],
    "ads_diabetes_risk": ["id", "gluc", "etl_date", "diabetes_risk"],
    "ads_smoking_drinking_risk": ["id", "smoke", "alco", "etl_date", "smoking_drinking_risk"],
    "ads_health_risk_analysis": [
        "id", "smoke", "alco", "active", "etl_date",
        "healthy_lifestyle_score", "lifestyle_score_label",
    ],
    "ads_overall_health_score": [
        "id", "height", "weight", "ap_hi", "ap_lo", "gluc", "etl_date",
        "overall_health_score", "health_score_label",
    ],
}

MART_SCHEMAS = {name: struct(cols, _MART_TYPES) for name, cols in MART_COLUMNS.items()}

# The label column each mart carries, and its score column where it has one.
MART_LABEL = {
    "ads_bmi_analysis": "bmi_category",
    "ads_hypertension_risk": "hypertension_risk",
    "ads_diabetes_risk": "diabetes_risk",
    "ads_smoking_drinking_risk": "smoking_drinking_risk",
    "ads_health_risk_analysis": "lifestyle_score_label",
    "ads_overall_health_score": "health_score_label",
}
MART_SCORE = {
    "ads_health_risk_analysis": "healthy_lifestyle_score",
    "ads_overall_health_score": "overall_health_score",
}
MART_NAMES = list(MART_COLUMNS)

FEED_COLUMNS = ["event_id", "received_at", "exam_time", "op"] + CARDIO_COLUMNS
FEED_SCHEMA = struct(
    FEED_COLUMNS,
    {"event_id": T.LongType(), "received_at": T.TimestampType(),
     "exam_time": T.TimestampType(), "op": T.StringType()},
)

MODEL_FEATURES = [
    "bmi", "overall_health_score", "hypertension_risk",
    "healthy_lifestyle_score", "smoking_drinking_risk",
]

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("bmi", T.DoubleType(), True),
    T.StructField("overall_health_score", T.IntegerType(), True),
    T.StructField("hypertension_risk", T.IntegerType(), True),
    T.StructField("healthy_lifestyle_score", T.IntegerType(), True),
    T.StructField("smoking_drinking_risk", T.IntegerType(), True),
])

"""Record cleaning: validity filter, unit conversion, CSV typing and defaults.

All steps are column expressions over one scan; the validity filter is
written on the raw columns so Parquet and JDBC sources receive it as a pushed
predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.functions import schemas as S

# Columns the CSV cleaning types, and the value a missing one becomes.
CSV_FLOAT_COLUMNS = ["height", "weight"]
CSV_INT_COLUMNS = ["age", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]
CSV_FILL_DEFAULTS = {
    "age": 0, "height": 0.0, "weight": 0.0, "ap_hi": 0, "ap_lo": 0,
    "cholesterol": 1, "gluc": 1, "smoke": 0, "alco": 0, "active": 0, "cardio": 0,
}

# An ASCII decimal numeral: optional sign, digits, optional fraction.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def valid_records(df: DataFrame) -> DataFrame:
    """Keep records with a positive age and a height of 50 to 250 cm (inclusive).

    A NULL age or height drops the record; repeated rows and ids are kept.
    """
    return df.where(rules.is_valid_record())


def invalid_reason() -> Column:
    """The first validity check a record fails, or NULL if it passes."""
    age, height = F.col("age"), F.col("height")
    return (
        F.when(age.isNull(), "age_missing")
        .when(age <= 0, "age_not_positive")
        .when(height.isNull(), "height_missing")
        .when((height < 50) | (height > 250), "height_out_of_range")
    )


def invalid_records(df: DataFrame) -> DataFrame:
    """Records the validity rule drops, each with the first reason it fails.

    Together with ``valid_records`` this partitions the input exactly.
    """
    return df.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def age_in_years(df: DataFrame) -> DataFrame:
    """Replace ``age`` in days by whole years, rounded half up."""
    return df.withColumn("age", rules.age_in_years("age"))


def stamp_etl_date(df: DataFrame, etl_date: str) -> DataFrame:
    """Add the load date partition value (a string such as '2024_0229')."""
    return df.withColumn("etl_date", F.lit(etl_date))


def numeral_text(field: Column) -> Column:
    """The field trimmed of blanks if it is an ASCII decimal numeral, else NULL.

    Empty fields, NA-like tokens, full-width digits and decimal commas all give
    NULL, whatever the session's ANSI setting.
    """
    trimmed = F.btrim(field, F.lit(" \t"))
    return F.when(trimmed.rlike(_NUMERAL), trimmed)


def cast_columns(df: DataFrame) -> DataFrame:
    """Type the CSV string fields: height and weight float, nine columns int.

    Floats are parsed from the text directly (correctly rounded). Integer
    columns go through an exact decimal and truncate fractions toward zero
    ('62.7' gives 62), giving NULL beyond the int range. ``id`` and ``gender``
    stay strings.
    """
    typed = {c: numeral_text(F.col(c)).try_cast("float") for c in CSV_FLOAT_COLUMNS}
    typed.update({
        c: numeral_text(F.col(c)).try_cast("decimal(38,18)").try_cast("int") for c in CSV_INT_COLUMNS
    })
    return df.withColumns(typed)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing cholesterol and glucose become 1 (normal); other typed fields 0."""
    return df.fillna(CSV_FILL_DEFAULTS)


def derive_bmi(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Add an unrounded ``bmi`` (double) to cleaned CSV records.

    Default mode keeps the established formula, weight / (h / 100) * (h / 100),
    which is the weight itself up to rounding; corrected mode divides by the
    square. Either way a zero height gives NULL.
    """
    w = F.col("weight").cast("double")
    metres = F.col("height").cast("double") / F.lit(100.0)
    if corrected:
        bmi = F.try_divide(w, metres * metres)
    else:
        bmi = F.try_divide(w, metres) * metres
    return df.withColumn("bmi", F.when(F.col("height") != 0, bmi))


def clean_csv_records(raw: DataFrame, corrected: bool = False) -> DataFrame:
    """Typed, default-filled CSV records with a BMI column; no row is dropped."""
    out = derive_bmi(fill_defaults(cast_columns(raw)), corrected)
    return out.select(*S.CARDIO_COLUMNS, "bmi")

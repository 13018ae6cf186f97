"""One record per person out of several source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.functions import schemas as S

#: The narrow tables that fill gaps of each column, in order of preference.
FILLED_FROM = {
    **{c: ["user_info"] for c in S.USER_INFO_COLUMNS[1:]}, **{c: ["health_metrics"] for c in S.HEALTH_METRICS_COLUMNS[1:]},
    **{c: ["lifestyle"] for c in S.LIFESTYLE_COLUMNS[1:]}, "ap_lo": ["health_metrics", "lifestyle"], "cardio": ["cardio_results"],
}


def _possible(df: DataFrame) -> DataFrame:
    """``df`` with impossible ages and heights as NULL."""
    limits = {"age": F.col("age") > 0, "height": F.col("height").between(50, 250)} if "age" in df.columns else {}
    return df.withColumns({c: F.when(possible, F.col(c)) for c, possible in limits.items()})


def person_master(wide: DataFrame, narrow: Mapping[str, DataFrame]) -> DataFrame:
    """One row per id that any table holds, each column filled by itself, and how many came from narrow tables.

    A value of the wide table at the greatest age wins, ties going to the
    greatest value; without one, the greatest value of the narrow tables. Each
    table becomes rows of one union with a single aggregate by id, so copies and
    much repeated ids shrink before they are shuffled.
    """
    tables = [_possible(df).withColumn("_table", F.lit(name)) for name, df in [("", wide), *narrow.items()]]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    def of(table: str, column: str, value: Column | None = None) -> Column:
        return F.max(F.when((F.col("_table") == table) & F.col(column).isNotNull(), F.col(column) if value is None else value))

    found = rows.groupBy("id").agg(
        *[of("", c, F.struct(F.col("age").alias("at"), F.col(c).alias("value"))).alias(f"_{c}") for c in S.MEASURE_COLUMNS],
        *[of(table, c).alias(f"_{table}_{c}") for c in S.MEASURE_COLUMNS for table in FILLED_FROM[c]])
    own = {c: F.col(f"_{c}.value") for c in S.MEASURE_COLUMNS} | {"age": rules.age_in_years(F.col("_age.value"))}
    other = {c: F.coalesce(*[F.col(f"_{table}_{c}") for table in FILLED_FROM[c]]) for c in S.MEASURE_COLUMNS}
    filled = reduce(lambda a, b: a + b, [(own[c].isNull() & other[c].isNotNull()).cast("int") for c in S.MEASURE_COLUMNS])
    return found.select("id", *[F.coalesce(own[c], other[c]).alias(c) for c in S.MEASURE_COLUMNS], filled.alias("filled"))

"""Detail layer: vertical splits of the examination record, deduplicated and audited.

Deduplication is a whole-row ``dropDuplicates``, which Spark plans as a hash
aggregate with a map-side partial step. That matters for hot ids: a record
re-sent millions of times collapses to a handful of rows inside each map task
before anything is shuffled, so no reducer receives the hot key's bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.functions import rules
from cardiomart.functions import schemas as S

DEFAULT_AUDIT_USER = "default_user"


def with_audit(df: DataFrame, user: str, run_ts: str) -> DataFrame:
    """Add insert/modify user and time audit strings.

    ``run_ts`` is the run's single timestamp, 'yyyy-MM-dd HH:mm:ss', so every
    table of one run carries the same time and reruns stay reproducible.
    """
    user = user or DEFAULT_AUDIT_USER
    return df.withColumns({
        "dwd_insert_user": F.lit(user),
        "dwd_insert_time": F.lit(run_ts),
        "dwd_modify_user": F.lit(user),
        "dwd_modify_time": F.lit(run_ts),
    })


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; differing rows of one id all survive."""
    return df.dropDuplicates()


# Source-side splits of the wide record into the four narrow source tables.

def split_user_info(raw: DataFrame) -> DataFrame:
    """Person columns with age converted to years, whole-row duplicates removed."""
    return distinct_rows(
        raw.select("id", rules.age_in_years("age").alias("age"), "gender", "height", "weight")
    )


def split_health_metrics(raw: DataFrame) -> DataFrame:
    return raw.select(*S.HEALTH_METRICS_COLUMNS)


def split_lifestyle(raw: DataFrame) -> DataFrame:
    """Habit columns; this source-side shape also carries ``ap_lo``."""
    return raw.select(*S.LIFESTYLE_SOURCE_COLUMNS)


def split_cardio_results(raw: DataFrame) -> DataFrame:
    return raw.select(*S.CARDIO_RESULTS_COLUMNS)


SOURCE_SPLITS = {
    "user_info": split_user_info,
    "health_metrics": split_health_metrics,
    "lifestyle": split_lifestyle,
    "cardio_results": split_cardio_results,
}


# Detail tables from one partition of the wide ODS table.

def _dim(ods: DataFrame, columns: list[str], user: str, run_ts: str) -> DataFrame:
    return with_audit(distinct_rows(ods.select(*columns, "etl_date")), user, run_ts)


def dim_user_info(ods: DataFrame, user: str, run_ts: str) -> DataFrame:
    return _dim(ods, S.USER_INFO_COLUMNS, user, run_ts)


def dim_health_metrics(ods: DataFrame, user: str, run_ts: str) -> DataFrame:
    return _dim(ods, S.HEALTH_METRICS_COLUMNS, user, run_ts)


def dim_lifestyle(ods: DataFrame, user: str, run_ts: str) -> DataFrame:
    return _dim(ods, S.LIFESTYLE_COLUMNS, user, run_ts)


def fact_cardio_results(ods: DataFrame, user: str, run_ts: str) -> DataFrame:
    return _dim(ods, S.CARDIO_RESULTS_COLUMNS, user, run_ts)


DWD_BUILDERS = {
    "dim_user_info": dim_user_info,
    "dim_health_metrics": dim_health_metrics,
    "dim_lifestyle": dim_lifestyle,
    "fact_cardio_results": fact_cardio_results,
}


def build_detail_tables(ods: DataFrame, user: str, run_ts: str) -> dict[str, DataFrame]:
    """The four detail tables of one ODS partition, keyed by table name."""
    return {name: build(ods, user, run_ts) for name, build in DWD_BUILDERS.items()}


def long_form(tables: dict[str, DataFrame], columns: list[str], types: dict) -> DataFrame:
    """Stack tables of differing shapes into one, tagged by ``table_name``.

    Columns a table lacks are NULL of the declared type.
    """
    parts = []
    for name, df in tables.items():
        have = set(df.columns)
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c) for c in columns],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

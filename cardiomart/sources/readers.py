"""Readers for the warehouse's inputs: Parquet source tables, CSV exports, JDBC.

Every reader takes an explicit schema so nothing is inferred at read time and
Parquet scans prune columns and push filters from the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiomart.functions import schemas as S


def source_path(data_dir: str, name: str) -> str:
    """Location of source table ``name`` in a directory of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the clinic's source tables with its declared schema."""
    if name == "cardio_train":
        schema = S.CSV_SCHEMA
    elif name == "exam_feed":
        schema = S.FEED_SCHEMA
    elif name == "score_requests":
        schema = S.SCORE_REQUEST_SCHEMA
    else:
        schema = S.SOURCE_SCHEMAS[name]
    return read_parquet(spark, source_path(data_dir, name), schema)


def read_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: T.StructType = S.CSV_SCHEMA) -> DataFrame:
    """Read a CSV export with a header line; every field stays a string.

    The schema is declared, so the header only names the columns; fields are
    matched by position and nothing is inferred.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Read a whole database table.

    ``split`` is ``(column, lower, upper, partitions)``: the table is read by
    that many parallel range queries on a numeric column instead of one
    connection, which is what a table of any size needs.
    """
    props = dict(properties or {})
    if split is None:
        return spark.read.jdbc(url, table, properties=props)
    column, lower, upper, parts = split
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=parts, properties=props,
    )


def read_catalog_table(spark: SparkSession, name: str, etl_date: str | None = None) -> DataFrame:
    """Read a catalog table, optionally a single ``etl_date`` partition (pruned)."""
    df = spark.read.table(name)
    if etl_date is not None:
        df = df.where(F.col("etl_date") == etl_date)
    return df


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named as temporary views.

    Each keyword names a view (``query_views(spark, "SELECT ... FROM marts", marts=df)``).
    The query is resolved at once, so the views are dropped again before it runs.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)

"""Sinks: partitioned table writes and database appends.

``write_partitioned`` writes a DataFrame partitioned by ``etl_date`` either to
a path (Parquet or another file format) or to a catalog table
(``saveAsTable``); ``mode="overwrite"`` replaces only the partitions the
DataFrame carries. ``write_jdbc`` appends rows to a database table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardiomart.sources.store import overwrite_catalog_partitions


def write_partitioned(df: DataFrame, target: str, mode: str = "append", fmt: str = "parquet",
                      partition_col: str = "etl_date", catalog_table: bool = False) -> None:
    """Append to, or replace partitions of, a table partitioned by ``partition_col``.

    ``target`` is a path, or a table name when ``catalog_table`` is set. In
    overwrite mode only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), never the whole table.
    """
    writer = df.write.format(fmt).partitionBy(partition_col).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if catalog_table:
        if mode == "overwrite" and df.sparkSession.catalog.tableExists(target):
            overwrite_catalog_partitions(df, target, partition_col)
        else:
            writer.saveAsTable(target)
    else:
        writer.save(target)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int | None = None) -> None:
    """Append rows to a database table; ``num_partitions`` caps concurrent connections."""
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))

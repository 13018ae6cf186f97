"""Sources and sinks: SQL over views, partitioned writes, CSV and catalog reads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cardiomart.functions import schemas as S
from cardiomart.plans import queries
from cardiomart.sources import readers, sinks
from cardiomart.sources.store import TableStore


def test_query_views(spark, small_dir):
    marts = queries.bmi_analysis(spark, small_dir)
    out = readers.query_views(
        spark, "SELECT bmi_category, count(*) AS n FROM bmi_mart GROUP BY bmi_category", bmi_mart=marts
    )
    expected = {r.bmi_category: r["count"] for r in marts.groupBy("bmi_category").count().collect()}
    assert {r.bmi_category: r.n for r in out.collect()} == expected


def test_write_partitioned_replaces_only_its_partition(spark, scratch):
    path = os.path.join(scratch, f"part-{uuid.uuid4().hex[:6]}")
    day1 = spark.createDataFrame([(1, "20240101"), (2, "20240101")], "id bigint, etl_date string")
    day2 = spark.createDataFrame([(3, "20240102")], "id bigint, etl_date string")
    sinks.write_partitioned(day1, path)
    sinks.write_partitioned(day2, path)
    sinks.write_partitioned(day2.withColumn("id", F.lit(9).cast("long")), path, mode="overwrite")
    got = spark.read.schema("id bigint, etl_date string").parquet(path)
    assert sorted((r.id, r.etl_date) for r in got.collect()) == [(1, "20240101"), (2, "20240101"), (9, "20240102")]


def test_write_partitioned_catalog_table(spark):
    name = f"default.parts_{uuid.uuid4().hex[:6]}"
    day1 = spark.createDataFrame([(1, "20240101")], "id bigint, etl_date string")
    day2 = spark.createDataFrame([(2, "20240102")], "id bigint, etl_date string")
    sinks.write_partitioned(day1, name, catalog_table=True)
    sinks.write_partitioned(day2, name, catalog_table=True)
    sinks.write_partitioned(day2.withColumn("id", F.lit(7).cast("long")), name, mode="overwrite",
                            catalog_table=True)
    got = readers.read_catalog_table(spark, name)
    assert sorted((r.id, r.etl_date) for r in got.collect()) == [(1, "20240101"), (7, "20240102")]
    assert [r.id for r in readers.read_catalog_table(spark, name, "20240101").collect()] == [1]


def test_csv_reader_keeps_strings(spark, scratch):
    # A made-up export: a padded field, a stray header line and an empty field.
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:6]}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(S.CARDIO_COLUMNS) + "\n")
        f.write("1, 2 ,1,170,70.5,120,80,1,1,0,0,1,0\n")
        f.write(",".join(S.CARDIO_COLUMNS) + "\n")
        f.write("2,,2,165,,110,70,1,1,0,0,1,1\n")
    rows = readers.read_csv(spark, path).collect()
    assert [r.id for r in rows] == ["1", "id", "2"]
    assert rows[0].age == " 2 " and rows[2].age is None
    cleaned = queries.clean_csv_file(spark, path).collect()
    assert [(r.id, r.age, r.weight) for r in cleaned] == [("1", 2, 70.5), ("id", 0, 0.0), ("2", 0, 0.0)]


def test_stored_partitions_are_packed_tightly(spark, scratch):
    store = TableStore(spark, f"{scratch}/packed")
    store.replace_partitions(spark.range(10).selectExpr("id", "'2024_0229' AS etl_date"), "numbers", values=["2024_0229"])
    files = spark.read.parquet(store.path("numbers")).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)

"""Table stores: where the warehouse layers and the serving database live.

``TableStore`` keeps each table as a Parquet directory under one root, the
layout a metastore-free data lake uses. Tables partitioned by ``etl_date``
are written with dynamic partition overwrite, so a run replaces only the
partitions it produces and a rerun or a restart after a failure converges to
the same rows; other dates are never touched. Reads declare the schema, so a
``yyyyMMdd`` partition value stays a string and a date filter prunes
partitions.

``CatalogStore`` keeps the same tables in a catalog database (a Hive
metastore, or Spark's in-memory catalog), created with ``saveAsTable`` and
replaced one partition at a time with ``INSERT OVERWRITE ... PARTITION``.

``JdbcStore`` offers the same append/read interface over a database reached by
JDBC, for deployments that serve the marts from one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_concurrently(actions: list[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions (for example table writes) as concurrent jobs.

    The scheduler interleaves their stages, so small or single-task stages of
    one write do not leave the cluster idle while the others wait. Results
    come back in order; the first failure is raised.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def overwrite_catalog_partitions(df: DataFrame, table: str, partition_col: str = "etl_date",
                                 values: list[str] | None = None) -> None:
    """Replace the given partitions of an existing catalog table, one static INSERT OVERWRITE each.

    Other partitions and the session's partition-overwrite mode are left
    untouched. Without ``values`` the distinct partition values of ``df`` are
    collected first (one per load date the batch carries).
    """
    spark = df.sparkSession
    columns = [c for c in spark.table(table).columns if c != partition_col]
    if values is None:
        values = [r[0] for r in df.select(partition_col).distinct().collect()]
    view = f"cardiomart_batch_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in columns)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = '{value}') "
                f"SELECT {select} FROM `{view}` WHERE `{partition_col}` = '{value}'"
            )
    finally:
        spark.catalog.dropTempView(view)


def shared_root(spark: SparkSession) -> str:
    """The session's shared storage folder (checkpoint dir, else warehouse dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_one_machine = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        if root.startswith(("file:", "/")) and not on_one_machine:
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {root} is local to each machine")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a reliable folder if the session has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/cardiomart-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class TableStore:
    """A namespace of Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_col: str = "etl_date",
                           values: list[str] | None = None) -> None:
        """Replace the partitions present in ``df``, or the given ``values``; others stay intact.

        A partition named in ``values`` that gets no rows becomes empty.
        """
        for value in values or []:
            rows = df.where(F.col(partition_col) == value).drop(partition_col)
            rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(name)}/{partition_col}={value}")
        if values is not None:
            return
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str, partition_col: str | None = None) -> None:
        """Append rows (not idempotent: running twice stores two copies)."""
        writer = df.write.mode("append")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType, etl_date: str | None = None,
             partition_col: str = "etl_date") -> DataFrame:
        """Read a table back; with ``etl_date`` only that partition is scanned."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if etl_date is not None:
            df = df.where(F.col(partition_col) == F.lit(etl_date))
        return df.select(*schema.fieldNames())


class CatalogStore:
    """A catalog database of partitioned tables (``saveAsTable`` / ``INSERT OVERWRITE``).

    The first write creates the table partitioned by ``etl_date``; later
    writes replace only the partitions they carry, with a static partition
    overwrite per load date, which leaves every other partition and the
    session's overwrite mode untouched.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.database = database
        self.fmt = fmt
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def replace_partitions(self, df: DataFrame, name: str, partition_col: str = "etl_date",
                           values: list[str] | None = None) -> None:
        """Replace the partitions present in ``df`` (or the given ``values``)."""
        if not self.exists(name):
            df.write.format(self.fmt).partitionBy(partition_col).saveAsTable(self.table(name))
            return
        overwrite_catalog_partitions(df, self.table(name), partition_col, values)

    def append(self, df: DataFrame, name: str, partition_col: str | None = None) -> None:
        writer = df.write.mode("append").format(self.fmt)
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.saveAsTable(self.table(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").format(self.fmt).saveAsTable(self.table(name))

    def read(self, name: str, schema: T.StructType, etl_date: str | None = None,
             partition_col: str = "etl_date") -> DataFrame:
        df = self.spark.read.table(self.table(name))
        if etl_date is not None:
            df = df.where(F.col(partition_col) == F.lit(etl_date))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class JdbcStore:
    """Append and read tables of a database over JDBC.

    Appends are not idempotent, as with any plain INSERT: a rerun adds a
    second copy. Reads of large tables should pass ``split`` so they run as
    parallel range queries.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def append(self, df: DataFrame, name: str, partition_col: str | None = None) -> None:
        df.write.jdbc(self.url, name, mode="append", properties=self.properties)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the rows of a table; the table itself, its grants and its indexes stay."""
        df.write.option("truncate", "true").jdbc(self.url, name, mode="overwrite", properties=self.properties)

    def read(self, name: str, schema: T.StructType, etl_date: str | None = None,
             partition_col: str = "etl_date",
             split: tuple[str, int, int, int] | None = None) -> DataFrame:
        from cardiomart.sources.readers import read_jdbc

        df = read_jdbc(self.spark, self.url, name, self.properties, split)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if etl_date is not None:
            df = df.where(F.col(partition_col) == F.lit(etl_date))
        return df

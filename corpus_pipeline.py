"""From raw documents to training shards, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: it gets what the stage
before kept and returns a DataFrame. ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiomart.llm import benchmark_leaks, curriculum, passage_quality, ring, simhash
from cardiomart.llm.queries import QUALITY_THRESHOLD, table
from cardiomart.sources.store import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = passage_quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    return passage_quality.score_quality(docs, model, into="_quality").where(F.col("_quality") >= QUALITY_THRESHOLD).drop("_quality")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    first = simhash.simhash_groups(rows, id_col="_row").where("_row = component_id").select("_row").distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return benchmark_leaks.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix reads them, in the order of training.

    A last column, ``position``, tells their place in it from 0 to 1. Where the
    documents have a column of that name, it gets underscores in front.
    """
    position = "position"
    while position.lower() in map(str.lower, docs.columns):
        position = f"_{position}"
    plan = curriculum.plan_curriculum(docs)
    return (plan.select("row", "tie", F.explode("positions").alias("_due"))
            .orderBy("_due", "tie").select("row.*", F.col("_due").alias(position)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their training shard and their slot in it; the slots of a shard keep the order of training."""
    return ring.shard_documents(docs, time_col=docs.columns[-1])


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to a new shared folder and read again."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Each operation on text corpora as a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels``. Every function works on its whole table and
returns one row per input row, unless it says otherwise; long texts are
returned as digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiomart.llm import (benchmark_leaks, cap_filters, curriculum, line_index, main_text, passage_quality, personal_data,
                            random_secrets, ring, simhash, threshold_search, token_alignment, whitening)
from cardiomart.sources.store import shared_root

QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text.extract_pages(table(spark, data_dir, "pages"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents hold, but for their last holder.

    The documents enter a new line index in two batches, as a growing corpus does.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    index = line_index.LineIndex(spark, f"{shared_root(spark)}/line-index-{uuid.uuid4().hex}",
                                 shards=max(8, documents.count() // 1000))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    for batch in (0, 1):
        index.insert(documents.where(half == batch))
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document contains."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document, in the order of training."""
    plan = curriculum.plan_curriculum(table(spark, data_dir, "documents"), keep=["doc_id"])
    return (plan.select("row.doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "tie")
            .orderBy(F.col("position").asc_nulls_last(), "tie").drop("tie"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; the shards' row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return ring.shard_documents(rows, group_col="text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model that never sees the labels of the held-out fifth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = passage_quality.fit_quality(documents, table(spark, data_dir, "labels"))
    return passage_quality.score_quality(documents, model).select(
        "doc_id", passage_quality.held_out().alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate links and group of every vector."""
    return cap_filters.near_vectors(table(spark, data_dir, "embeddings"))


def joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def of_kind(kind: str):
    return lambda span: span["kind"] == kind


def count_of(kind: str) -> Column:
    return F.size(F.filter("base", of_kind(kind))).cast("long").alias(f"n_{kind}")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of exact matches, and the places of all spans."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit_field(documents))
    by_kind = F.concat(*[F.array_sort(F.filter(F.concat("base", "added"), of_kind(kind)))
                         for kind in personal_data.KINDS])
    return found.select("doc_id", *map(count_of, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined(by_kind).alias("spans"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of known patterns, and the places of all spans."""
    found = random_secrets.find_secrets(table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count_of, random_secrets.PATTERNS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("base", "added"))).alias("spans"))


def align_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary cover each other in every document.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def on_grid(vectors: DataFrame, steps: int, origin: int = 0) -> DataFrame:
    """Usable embeddings as whole numbers: ``steps`` to a unit, counted from ``origin``.

    Vectors that are null or hold null or non-finite components are left out.
    Components too large for a long count as the largest ones.
    """
    most = 4e18
    step = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * steps))) + origin)
    return vectors.where(threshold_search.usable(F.col("embedding"))).select("vec_id", step.alias("vector"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the sixteen leading principal components, with unit variance on each."""
    return whitening.whiten(on_grid(table(spark, data_dir, "embeddings"), 64, 1_000_000))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    rows = on_grid(table(spark, data_dir, "embeddings"), 256)
    return threshold_search.highest_products(rows.where("vec_id % 50 = 0"), rows)

"""Exact search for the highest inner products, in three phases with a uniform threshold.

Vectors are cut into two halves, and a score is the sum of two partial scores
that are computed apart. First every half lists its best partial scores; the
full scores of the listed vectors give a cutoff that the answer can't fall
below. A vector that reaches the cutoff has at least half of it in one of its
halves, so each half then gives all its entries from there on. For these alone
the missing half is looked up.

Queries and candidates meet in blocks, so the work of a task is bounded
however many there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiomart.sources.store import shared_root

#: Queries and candidates that meet in one task, and queries scored at once there.
QUERIES, CANDIDATES, STEP = 4096, 8192, 256
#: Partial scores that each half of a block lists for a query in the first phase.
LISTED = 64

ENTRIES = "q long, c long, half int, part long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))), F.lit(False))


def padded(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the vectors of ``column`` filled up with zeros to the longest one's length."""
    longest = rows.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]
    zeros = F.array_repeat(F.lit(0).cast(rows.schema[column].dataType.elementType), F.lit(longest) - F.size(column))
    return rows.withColumn(column, F.concat(column, zeros))


def matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("piece").combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where all sums stay below 2**53, which is faster."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 2**53:
        return (one.astype(np.float64) @ two.T.astype(np.float64)).astype(np.int64)
    return one @ two.T


def sides(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    asks = table.column("asks").to_numpy()
    return table.filter(pa.array(asks)), table.filter(pa.array(~asks))


def partial_scores(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some queries of a block, the keys of its candidates, and their partial scores."""
    queries, candidates = sides(table)
    if len(queries) and len(candidates):
        pieces, keys = matrix(candidates), candidates.column("key").to_numpy()
        for start in range(0, len(queries), STEP):
            some = queries.slice(start, STEP)
            yield some, keys, products(matrix(some), pieces)


def entries(table: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    q, c, part = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*found) if found else ([], [], [])))
    half = np.full(len(q), table.column("half")[0].as_py(), np.int32)
    return pa.table({"q": q, "c": c, "half": half, "part": part})


def best_entries(table: pa.Table) -> pa.Table:
    """First phase: the best partial scores of each query in one half of a block."""
    found = []
    for queries, keys, parts in partial_scores(table):
        n = min(LISTED, len(keys))
        at = np.argpartition(-parts, n - 1, axis=1)[:, :n]
        found.append((np.repeat(queries.column("key").to_numpy(), n), keys[at].ravel(), np.take_along_axis(parts, at, axis=1).ravel()))
    return entries(table, found)


def sufficient_entries(table: pa.Table) -> pa.Table:
    """Second phase: all partial scores of at least half the query's cutoff; a query without a cutoff takes all."""
    found = []
    for queries, keys, parts in partial_scores(table):
        cutoff = queries.column("cutoff").fill_null(-(2**63)).to_numpy()
        i, j = np.nonzero(parts >= (cutoff - cutoff // 2)[:, None])  # whole numbers: one half reaches the cutoff's larger half
        found.append((queries.column("key").to_numpy()[i], keys[j], parts[i, j]))
    return entries(table, found)


def add_missing(pairs: pa.Table, table: pa.Table) -> pa.Table:
    """Third phase: full scores, from the partial ones and the half that a pair lacks."""
    queries, candidates = sides(table)
    score, open_ = pairs.column("part").to_numpy().copy(), np.flatnonzero(~pairs.column("whole").to_numpy())
    pieces = []
    for side, name in ((queries, "q"), (candidates, "c")):
        keys = side.column("key").to_numpy()
        order = np.argsort(keys)
        pieces.append((matrix(side), order[np.searchsorted(keys[order], pairs.column(name).to_numpy()[open_])] if len(open_) else open_))
    for start in range(0, len(open_), 1 << 16):
        one, two = (rows[at[start:start + (1 << 16)]] for rows, at in pieces)
        score[open_[start:start + (1 << 16)]] += np.einsum("ij,ij->i", one, two)
    return pa.table({"q": pairs.column("q"), "c": pairs.column("c"), "score": score})


def highest_products(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id``, ``rank`` from 1, ``id_col``, ``score``.

    Both tables have ``id_col`` and ``vector_col``, an array of whole numbers
    whose products must sum to less than 2**63. Ties go to the smaller id.
    Rows with the query's own id are not its candidates; a query with fewer
    than ``k`` gets them all. Missing components at the end of a vector count as
    0. Rows without a vector take no part. Copies are scored once: of equal
    candidates the ``k + 1`` smallest ids are enough.
    """
    spark = queries.sparkSession
    root = f"{shared_root(spark)}/threshold-search-{uuid.uuid4().hex}"
    both = padded(queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.lit(True).alias("asks")).unionAll(
        candidates.select(id_col, vector_col, F.lit(False))).where("vector is not null"), "vector")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = (both.where("not asks").select("vector", "id", copy.alias("copy")).where(F.col("copy") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    key = F.monotonically_increasing_id().alias("key")
    classes.select(key, "vector", "ids").write.parquet(f"{root}/candidates")
    both.where("asks").select(key, "vector", "id").write.parquet(f"{root}/queries")
    held, asked = spark.read.parquet(f"{root}/candidates"), spark.read.parquet(f"{root}/queries")
    q_blocks, c_blocks = -(-asked.count() // QUERIES) or 1, -(-held.count() // CANDIDATES) or 1

    def block(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    middle = F.floor(F.size("vector") / 2).cast("int")
    half = F.posexplode(F.array(F.slice("vector", F.lit(1), middle), F.slice("vector", middle + 1, F.size("vector") - middle))).alias("half", "piece")

    def dealt(cutoffs: DataFrame | None = None) -> DataFrame:
        """Each half of every query beside the same half of every candidate, in blocks."""
        asks = asked.withColumn("cutoff", F.lit(None).cast("long")) if cutoffs is None else asked.join(cutoffs, "key", "left")
        asks = asks.select(F.lit(True).alias("asks"), "key", "cutoff", block("key", q_blocks).alias("qb"), half)
        gives = held.select(F.lit(False).alias("asks"), "key", F.lit(None).cast("long").alias("cutoff"), block("key", c_blocks).alias("cb"), half)
        return (asks.withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
                .unionByName(gives.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))))

    def scored(found: DataFrame) -> DataFrame:
        """The full score of every pair with an entry, per candidate id."""
        pairs = (found.groupBy("q", "c").agg(F.sum("part").alias("part"), (F.count("*") == 2).alias("whole"), F.min("half").alias("seen"))
                 .select("q", "c", "part", "whole", (1 - F.col("seen")).alias("half"), block("q", q_blocks).alias("qb"), block("c", c_blocks).alias("cb")))
        blocks = ["half", "qb", "cb"]
        return pairs.groupBy(*blocks).cogroup(dealt().groupBy(*blocks)).applyInArrow(add_missing, "q long, c long, score long")

    def ranked(scores: DataFrame) -> DataFrame:
        """The best ``k`` of the scored candidates of each query, its own id left out."""
        named = (scores.join(held.select(F.col("key").alias("c"), "ids"), "c").join(asked.select(F.col("key").alias("q"), "id"), "q")
                 .select("q", F.col("id").alias("query_id"), "score", F.explode("ids").alias("id")).where("id != query_id"))
        place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
        return named.withColumn("rank", place).where(F.col("rank") <= k)

    first = dealt().groupBy("half", "qb", "cb").applyInArrow(best_entries, ENTRIES)
    cutoffs = ranked(scored(first)).where(F.col("rank") == k).select(F.col("q").alias("key"), F.col("score").alias("cutoff"))
    rest = dealt(cutoffs).groupBy("half", "qb", "cb").applyInArrow(sufficient_entries, ENTRIES)
    return ranked(scored(rest)).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Near-duplicate embeddings by spherical-cap filters from random product codes.

A filter is a direction; it catches the vectors whose inner product with it
exceeds a threshold, a cap of the sphere. The directions are all combinations
of the codewords of two halves, so a vector's filters are decoded from two
short tables of inner products instead of testing every direction. Vectors
that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.llm.components import connected_components, local_roots
from cardiomart.sources.store import ensure_checkpoint_dir

#: Independent codes at least, and the filters of each that catch a vector on average in a table of up to SMALL vectors.
#: In larger tables filters are narrower: both numbers grow, so that the same share of near pairs is found.
CODES, FILTERS_PER_CODE, SMALL = 8, 4, 50_000
#: The share of pairs at exactly the wanted similarity that filters must find, tried on so many random pairs.
RECALL, TRIED = 0.99, 500
#: Distinct vectors that a filter catches, on average; the number of filters follows from it.
VECTORS_PER_FILTER = 512
#: Larger buckets are compared in pairs of blocks of this many vectors.
BLOCK = 512


class ProductCode:
    """``size`` squared filter directions for vectors of ``dims`` dimensions."""

    def __init__(self, dims: int, size: int, hits: float, seed: int):
        random = np.random.default_rng(seed)
        self.turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        self.half = dims // 2
        self.words = []
        for width in (self.half, dims - self.half):
            words = random.standard_normal((size, max(width, 1)))[:, :width]
            norms = np.linalg.norm(words, axis=1, keepdims=True)
            self.words.append(words / np.where(norms > 0, norms, 1) * math.sqrt(width))
        self.first = seed * size**2
        self.filters = self.first + size**2  # all numbers of its filters are below this one
        self.threshold = NormalDist().inv_cdf(1 - min(0.5, hits / size**2))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filter numbers of all filters of this code that catch the unit ``vectors``."""
        turned = vectors @ self.turn
        one, two = turned[:, :self.half] @ self.words[0].T, turned[:, self.half:] @ self.words[1].T
        rows, first = np.nonzero(one >= self.threshold - two.max(axis=1, keepdims=True))
        found = []
        for i in range(0, len(rows), 1 << 14):
            r, f = rows[i:i + (1 << 14)], first[i:i + (1 << 14)]
            at, second = np.nonzero(two[r] >= self.threshold - one[r, f][:, None])
            found.append((r[at], self.first + f[at] * two.shape[1] + second))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def choose_codes(dims: int, vectors: int, similarity: float) -> list[ProductCode]:
    """As many codes as find RECALL of random pairs at ``similarity`` in a table of so many vectors."""
    hits = FILTERS_PER_CODE * max(1.0, vectors / SMALL) ** 0.25
    size = max(8, math.ceil(math.sqrt(hits * vectors / VECTORS_PER_FILTER)))
    one, other = np.random.default_rng(dims).standard_normal((2, TRIED, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = similarity * one + math.sqrt(max(0.0, 1 - similarity**2)) * other
    codes, found = [], np.zeros(TRIED, bool)
    while len(codes) < CODES or found.mean() < RECALL and len(codes) < 32 * CODES:
        codes.append(ProductCode(dims, size, hits, len(codes)))
        caught = [rows * codes[-1].filters + filters for rows, filters in map(codes[-1].decode, (one, other))]
        found[np.intersect1d(*caught) // codes[-1].filters] = True
    return codes


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision; none of ``vectors`` may be zero."""
    made = np.array(vectors.tolist(), dtype=np.float64)
    made /= np.abs(made).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def met_before(filters: pa.ChunkedArray, here: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of ``left`` share a filter with which of ``right`` whose number is below ``here``."""
    lists = filters.combine_chunks()
    ends, codes = lists.offsets.to_numpy(), lists.values.to_numpy()
    rows = np.union1d(left, right)
    own = [codes[ends[r]:ends[r + 1]] for r in rows]
    names, at, times = np.unique(np.concatenate([*own, codes[:0]]), return_inverse=True, return_counts=True)
    shared = (names < here) & (times > 1)
    owner, kept = np.repeat(np.arange(len(rows)), [len(x) for x in own]), shared[at]
    has = np.zeros((len(rows), shared.sum()), np.float32)
    has[owner[kept], (np.cumsum(shared) - 1)[at[kept]]] = 1
    return has[np.searchsorted(rows, left)] @ has[np.searchsorted(rows, right)].T > 0


def near_vectors(vectors: DataFrame, similarity: float = 0.95,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``similarity``
    that the filters find; ``component_id`` is the smallest id reachable by
    such links, and ``kept`` marks the row that has it. Vectors that are null,
    zero, or hold null or non-finite components link with nothing, others only
    with vectors of their own length. Copies are compared once and counted by number. A
    repeated id keeps all its rows. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    whole = (F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = F.coalesce(whole, F.lit(False))
    classes = (plain.where(usable).groupBy("vector")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min(F.xxhash64("vector")).alias("key"))
               .select("key", "first", "copies", "vector").checkpoint())
    lengths = {r["dims"]: r["count"] for r in classes.groupBy(F.size("vector").alias("dims")).count().collect()}
    codes = {dims: choose_codes(dims, n, similarity) for dims, n in lengths.items() if n > BLOCK}

    @F.pandas_udf("array<long>")
    def filters(batch: pd.Series) -> pd.Series:
        """The filters of each vector; the few vectors of a rare length share one."""
        out = [np.zeros(1, np.int64)] * len(batch)
        sizes = batch.map(len).to_numpy()
        for dims in set(sizes.tolist()) & set(codes):
            own = np.flatnonzero(sizes == dims)
            units = unit_rows(batch.iloc[own])
            rows, found = map(np.concatenate, zip(*(code.decode(units) for code in codes[dims])))
            order = np.lexsort((found, rows))
            for i, caught in zip(own, np.split(found[order], np.searchsorted(rows[order], np.arange(1, len(own))))):
                out[i] = caught
        return pd.Series(out)

    caught = classes.withColumn("filters", filters("vector"))
    spread = caught.select("*", F.size("vector").alias("dims"), F.explode("filters").alias("filter"))
    blocks = spread.groupBy("dims", "filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda other: F.struct(F.least("mine", other).alias("a"), F.greatest("mine", other).alias("b")))
    dealt = (spread.join(blocks, ["dims", "filter"]).withColumn("mine", mine)
             .select("key", "copies", "vector", "filters", "dims", "filter", "mine", F.explode(meetings).alias("meeting"))
             .select("*", "meeting.a", "meeting.b").drop("meeting"))

    def compare(table: pa.Table) -> pa.Table:
        """Links of one pair of blocks, each counted in the first filter that both vectors share."""
        keys, copies, mine = (table.column(c).to_numpy() for c in ("key", "copies", "mine"))
        here, a, b = (table.column(c)[0].as_py() for c in ("filter", "a", "b"))
        units = unit_rows(table.column("vector").to_pandas())
        left, right = np.flatnonzero(mine == a), np.flatnonzero(mine == b)
        near = units[left] @ units[right].T >= similarity
        if a == b:
            np.fill_diagonal(near, False)
        met = met_before(table.column("filters"), here, left[near.any(axis=1)], right[near.any(axis=0)])
        near[np.ix_(near.any(axis=1), near.any(axis=0))] &= ~met
        links = np.zeros(len(keys), np.int64)
        links[left] += near @ copies[right]
        if a != b:
            links[right] += near.T @ copies[left]
        i, j = np.nonzero(near)
        roots = local_roots(left[i], right[j], len(keys))
        kept = links > 0
        return pa.table({"key": keys[kept], "links": links[kept], "root": keys[roots[kept]]})

    found = dealt.groupBy("dims", "filter", "a", "b").applyInArrow(compare, "key long, links long, root long").checkpoint()
    counted = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("key", "root")).withColumnRenamed("node", "key")
    named = (classes.select("key", "first", "copies").join(counted, "key", "left").join(roots, "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    names = named.groupBy("root").agg(F.min("first").alias("component"))
    classes_named = named.join(names, "root").select("key", "copies", "links", "component")
    return (plain.select("id", F.when(usable, F.xxhash64("vector")).alias("key")).join(classes_named, "key", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))

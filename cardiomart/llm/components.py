"""Connected components of links, found with joins and aggregates alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.sources.store import ensure_checkpoint_dir


def local_roots(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node reachable from each of ``nodes`` nodes by the links ``left[i]``-``right[i]``."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has two columns of comparable ids. Each round hangs the larger
    neighbours of every node under its smallest neighbour, then does the same
    for the smaller ones, until nothing changes: a number of rounds that grows
    with the logarithm of the longest chain. Each round is checkpointed, so a
    lost executor does not restart the search.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.where("root > node").join(lowest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(lowest, "node").where("root != low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = smaller.union(lowest).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.union(edges.select("root", "root").distinct())
        state = now

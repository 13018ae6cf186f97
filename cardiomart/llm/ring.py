"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring of 64-bit hashes. A document belongs to
the first point at or after the hash of its text, so equal texts start out
together. A shard takes no more rows than its quota; what overflows continues
clockwise to the next shards with room. Quotas differ by one row at most, so
the row counts do too, and only overflowing rows leave their home shard.

The driver sees one row count for each point of the ring, a number that
depends on the shards alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.llm.running import cell_bits, running_totals


def ring_points(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions on the ring (signed 64 bits) and the shard that owns each."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big", signed=True), shard)
        for shard in range(shards) for node in range(virtual_nodes)
    )
    return np.array([p for p, _ in points]), np.array([s for _, s in points])


def bounded_loads(counts: np.ndarray, owners: np.ndarray, quotas: list[int]) -> list[tuple[int, int, int]]:
    """Ranges ``(first row, shard, first slot)`` that fill every shard to its quota.

    ``counts`` has the rows of each ring point; rows are numbered through the
    ring. The owners of the points take their own rows first; then a walk
    clockwise gives the overflow to the next shards with room.
    """
    room, used = list(quotas), [0] * len(quotas)
    ranges, waiting = [], {}

    def give(first: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard])
        if taken:
            ranges.append((first, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return taken

    first = 0
    for point, rows in enumerate(map(int, counts)):
        taken = give(first, rows, int(owners[point]))
        if taken < rows:
            waiting[point] = (first + taken, rows - taken)
        first += rows
    carried: list[tuple[int, int]] = []
    for step in range(2 * len(counts)):
        point = step % len(counts)
        left = []
        for start, rows in carried:
            taken = give(start, rows, int(owners[point]))
            if taken < rows:
                left.append((start + taken, rows - taken))
        carried = left + ([waiting.pop(point)] if point in waiting else [])
    return sorted(ranges)


def shard_documents(documents: DataFrame, shards: int = 24, virtual_nodes: int = 64,
                    id_col: str = "doc_id", group_col: str = "text", time_col: str | None = None) -> DataFrame:
    """Every row of ``documents`` with its ``shard`` and its ``slot`` in the shard.

    Slots count from 0 without gaps. Rows with equal ``group_col`` share a
    shard unless its quota ends among them. Nulls are values like any other;
    repeated rows get slots of their own; an empty table gives an empty result. Existing columns named ``shard`` or ``slot`` are
    replaced, all others are kept.

    With ``time_col``, a column of times from 0 to 1, the slots of each shard
    follow these times, nulls last. The shards stay the same.
    """
    points, owners = ring_points(shards, virtual_nodes)

    @F.pandas_udf("int")
    def home(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, position.to_numpy()) % len(points))

    # Rows alike in hash, turn and time can change places: whichever comes first, the shards get the same times.
    time = F.coalesce(F.col(f"`{time_col}`").cast("double"), F.lit(1.5)) if time_col else F.lit(0.5)
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("shard", "slot")]).alias("row"),
        F.xxhash64(group_col).alias("position"), F.xxhash64(id_col, group_col).alias("turn"), F.lit(1).alias("one"),
        ((time - 0.5) * F.lit(2.0**62)).cast("long").alias("time"),
    ).withColumn("point", home("position"))
    counts = np.zeros(len(points), dtype=np.int64)
    for point, n in rows.groupBy("point").count().collect():
        counts[point] = n
    total = int(counts.sum())
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    ranges = np.array(bounded_loads(counts, owners, quotas) or [(0, 0, 0)])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])

    @F.pandas_udf("shard int, slot long")
    def place(point: pd.Series, before: pd.Series, among: pd.Series) -> pd.DataFrame:
        row = starts[point.to_numpy()] + before.to_numpy() + among.to_numpy()
        at = np.searchsorted(ranges[:, 0], row, side="right") - 1
        return pd.DataFrame({"shard": ranges[at, 1], "slot": ranges[at, 2] + row - ranges[at, 0]})

    groups = rows.groupBy("point", "position").agg(F.sum("one").alias("size"))
    groups = running_totals(groups, "point", ["position"], "size", "before", cell_bits(total)).select("position", "before")
    numbered = running_totals(rows, "position", ["turn", "time"], "one", "among", cell_bits(total), of_group=groups)
    placed = numbered.withColumn("place", place("point", "before", "among")).select("row", "turn", "time", "one", "place.shard", "place.slot")
    if time_col:
        placed = running_totals(placed.drop("slot"), "shard", ["time", "turn"], "one", "slot", cell_bits(total) + 2)
    return placed.select("row.*", "shard", "slot")

"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cell_bits(rows: int) -> int:
    """Bits of a hash that cut ``rows`` rows into about sqrt(rows) cells."""
    return max(1, math.ceil(math.log2(max(rows, 2)) / 2))


def running_totals(rows: DataFrame, group: str, order: list[str], value: str, into: str,
                   bits: int, cut_by: int = 1, of_group: DataFrame | None = None) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before each row of its group.

    Rows follow the 64-bit hash columns ``order``. The first ``cut_by`` of them
    cut a group into cells by their leading ``bits`` bits. Only the sums of
    cells are totalled per group; single rows are sorted inside their cell, so
    a group with a third of all rows is spread over many tasks. ``group`` must
    not be null. ``of_group`` has one row per group; its columns are added to the
    group's rows. Rows equal in every order column take turns arbitrarily.
    """
    cells = [f"_cell_{i}" for i in range(cut_by)]
    rows = rows.withColumns({c: F.shiftright(order[i], 64 - bits) for i, c in enumerate(cells)})
    sums = rows.groupBy(group, *cells).agg(F.sum(value).alias("_cell_sum"))
    earlier = Window.partitionBy(group).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, *cells, F.coalesce(F.sum("_cell_sum").over(earlier), F.lit(0)).alias("_offset"))
    if of_group is not None:
        offsets = offsets.join(of_group, group)
    inside = (Window.partitionBy(group, *cells).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(offsets, [group, *cells])
            .withColumn(into, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop(*cells, "_offset"))

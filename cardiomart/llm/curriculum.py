"""Mixing sources to target weights by a time-varying curriculum.

Each source has a weight that changes linearly from the start of training to
its end. The integral of the weights sets how many words a source gives; the
cumulative demand, inverted, tells at which time each of its words is due.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiomart.llm.running import cell_bits, running_totals

#: Weight of a source at the start and at the end of training, by its rank modulo 3.
#: The means are 1, 2 and 3.
SCHEDULE = [(1.5, 0.5), (2.0, 2.0), (2.5, 3.5)]
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, most_repeats: int, schedule: list[tuple[float, float]]) -> DataFrame:
    """Add weights and ``target`` words to one row per source.

    Targets share the words of all sources by mean weight. None exceeds
    ``most_repeats`` times its source; the excess goes to the others by weight.
    That is one water level: each target is the lower of its cap and level
    times weight. With sources in order of cap per weight, the level is the
    largest of what is left for a source and all after it per unit of weight.
    """
    rank = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    pairs = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedule])
    weighed = (totals.withColumn("w", pairs[rank])
               .withColumn("weight", (F.col("w.start") + F.col("w.end")) / 2)
               .withColumn("ramp", (F.col("w.start") - F.col("w.end")) / (F.col("w.start") + F.col("w.end")))
               .withColumn("cap", F.col("source_size").cast("double") * most_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before, onwards = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum(F.col("source_size").cast("double")).over(everything)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source_key", "source_size", "target", "ramp"))


def due_time(share: Column, ramp: Column) -> Column:
    """When a source has given ``share`` of its words, as a part of the training time.

    A weight falling by ``ramp`` has given t + ramp * t * (1 - t) by time t;
    this is the inverse.
    """
    return 2 * share / (1 + ramp + F.sqrt(F.greatest((1 + ramp) * (1 + ramp) - 4 * ramp * share, F.lit(0.0))))


def plan_curriculum(documents: DataFrame, most_repeats: int = 3, schedule: list[tuple[float, float]] = SCHEDULE,
                    keep: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` with what the mix takes of it, and when.

    Adds ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken,
    repeats counted) and ``positions`` (the due times, 0 to 1, of its copies).
    A source is read in an order fixed by hashes, again from its start where
    its target exceeds it, until the target is met; of the last document only
    the words up to the target count as taken. So taken words meet each target
    to a word. Rows of no words take nothing; a null source is a source of its
    own. The columns of ``documents``, or those in ``keep``, come as the struct
    ``row``; without the text, little is shuffled.
    """
    whole = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("row"),
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")).alias("source_key"),
        F.xxhash64("doc_id").alias("turn"), F.xxhash64("doc_id", "text").alias("tie"), word_count("text").alias("size"))
    source = F.when(F.col("source_key") != "-", F.substring("source_key", 2, 2**31 - 1))
    totals = (whole.groupBy("source_key").agg(F.sum("size").alias("source_size"))
              .withColumn("source", source))
    targets = source_targets(totals, most_repeats, schedule)
    ordered = running_totals(whole, "source_key", ["turn", "tie"], "size", "before", cell_bits(documents.count()),
                             of_group=targets)
    budget = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                         lambda k: F.col("before") + k * F.col("source_size"))
    taken = F.aggregate("starts", F.lit(0).cast("long"), lambda total, start: total + F.greatest(
        F.lit(0), F.least(F.col("size"), budget - start)).cast("long"))
    return (ordered.withColumn("starts", starts)
            .withColumn("taken", taken)
            .withColumn("positions", F.transform(
                F.filter("starts", lambda start: (F.col("size") > 0) & (start < budget)),
                lambda start: due_time(start / F.col("target"), F.col("ramp"))))
            .select("row", "size", "source_size", "target", "taken", "positions", "tie"))

"""Incremental, reversible removal of lines that many documents repeat.

An index remembers which documents hold which lines. The exact memory is a log
of references, (line, document, +1 or -1), that only grows by appending. In
front of it stand cuckoo filters, one for each shard of the lines: a line that
its filter does not know is new, so a batch of documents has to look up only
the few lines that it shares with earlier ones. Cuckoo filters can forget, so
deleting documents takes their lines out again, and what remains is cleaned as
if they had never been there.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiomart.sources.store import path_exists

#: White space at the ends of a line that does not matter.
BLANKS = " \t\n\x0b\x0c\r"
SLOTS = 4
#: Very common lines are cut into parts of at most one in so many of all references.
PARTS = 1000
#: A shard's filter and the number of lines it knows; without slots it is too full.
FILTER = "shard int, keys long, slots binary"
#: Filters are built anew beyond this share of their places.
FULLEST = 0.8
BATCH = "batch int, references string, filters string"


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit marks: it may know a key it never got, but never forgets one it has."""

    def __init__(self, keys: int = 0, slots: bytes | None = None):
        if slots is None:
            self.slots = np.zeros((1 << max(2, int(keys / SLOTS / 0.8)).bit_length(), SLOTS), np.uint16)
        else:
            self.slots = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark of each key and its two buckets; each bucket follows from the other and the mark."""
        marks = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys >> np.uint64(16)).astype(np.int64) % len(self.slots)
        return marks, first, self.other(first, marks)

    def other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 % len(self.slots))

    def knows(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        return (self.slots[first] == marks[:, None]).any(1) | (self.slots[second] == marks[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys, all at once; False if the filter is too full for them."""
        marks, bucket, _ = self.places(keys)
        for step in range(500):
            if not len(marks):
                return True
            order = np.argsort(bucket, kind="stable")
            marks, bucket = marks[order], bucket[order]
            turn = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.slots[bucket] == 0
            fits = turn < free.sum(1)
            slot = (free.cumsum(1) == (turn + 1)[:, None]).argmax(1)
            self.slots[bucket[fits], slot[fits]] = marks[fits]
            marks, bucket = marks[~fits], bucket[~fits]
            if step:  # both buckets are full: the first in each bucket takes a place there, and its owner moves on
                lead = np.flatnonzero(np.diff(bucket, prepend=-1))
                place = (step + (bucket[lead] >> 3)) % SLOTS
                marks[lead], self.slots[bucket[lead], place] = self.slots[bucket[lead], place], marks[lead].copy()
            bucket = self.other(bucket, marks)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out one mark for each of some distinct keys that were added."""
        for mark, *buckets in zip(*self.places(keys)):
            for b in buckets:
                at = np.flatnonzero(self.slots[b] == mark)
                if len(at):
                    self.slots[b, at[0]] = 0
                    break


def line_key(line: Column) -> Column:
    """What equal lines share: the MD5 of the trimmed line with A-Z in lower case."""
    return F.unhex(F.md5(F.encode(F.translate(F.btrim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "UTF-8")))


class LineIndex:
    """Lines of at least ``least_chars`` code points, and the documents that hold them.

    Tables lie under ``root``, a shared folder that is new or holds an index,
    which is then continued with its own number of shards. A batch counts once
    its last table is written, so one that failed may be repeated. One index
    object at a time may write. ``shards`` sets the number of filters; one
    shard's lines must fit in a task. Documents without an id count as one
    document.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int, least_chars: int = 20):
        self.spark, self.root, self.shards, self.least_chars = spark, root.rstrip("/"), shards, least_chars
        self.references: list[str] = []
        self.filters: str | None = None
        stored = path_exists(spark, f"{self.root}/batches")
        batches = spark.read.schema(BATCH).parquet(f"{self.root}/batches").orderBy("batch").collect() if stored else []
        if batches:
            self.references = [f"{self.root}/{b['references']}" for b in batches]
            self.filters = f"{self.root}/{batches[-1]['filters']}"
            self.shards = spark.read.parquet(self.filters).count()

    def write(self, rows: DataFrame, name: str) -> str:
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def remember(self, references: str, filters: str) -> None:
        """Make a batch part of the index, now and when it is opened again."""
        names = [path.removeprefix(f"{self.root}/") for path in (references, filters)]
        self.spark.createDataFrame([(len(self.references), *names)], BATCH).coalesce(1).write.mode("append").parquet(f"{self.root}/batches")
        self.references.append(references)
        self.filters = filters

    def lines(self, documents: DataFrame) -> DataFrame:
        """``key`` and ``doc_id`` for each different long line of each document."""
        long = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1),
                        lambda x: F.length(F.btrim(x, F.lit(BLANKS))) >= self.least_chars)
        return documents.select("doc_id", F.explode(F.array_distinct(F.transform(long, line_key))).alias("key"))

    def log(self, *more: str) -> DataFrame:
        return self.spark.read.parquet(*self.references, *more)

    def exact(self) -> DataFrame:
        """``key`` and ``doc_id`` of all references that hold."""
        return self.log().groupBy("key", "doc_id").agg(F.sum("change").alias("held")).where("held > 0").drop("held")

    def held_keys(self, *more: str) -> DataFrame:
        """The ``key`` of every line that some document holds, by its number of references."""
        return self.log(*more).groupBy("key").agg(F.sum("change").alias("held")).where("held > 0").select("key")

    def sharded(self, keys: DataFrame) -> DataFrame:
        """Distinct ``keys`` with their shard and the 64 bits that the filters use."""
        bits = F.conv(F.substring(F.hex("key"), 1, 16), 16, -10).cast("long")
        return keys.select("key", bits.alias("bits"), F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard"))

    def known(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct ``keys`` that earlier documents hold: filters first, then the references."""
        def probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            hit = np.zeros(len(keys), bool)
            for slots in filters["slots"]:
                hit |= CuckooFilter(slots=slots).knows(keys["bits"].to_numpy().view(np.uint64))
            return keys.loc[hit, ["key"]]

        likely = (self.sharded(keys).groupBy("shard").cogroup(self.spark.read.parquet(self.filters).groupBy("shard"))
                  .applyInPandas(probe, "key binary"))
        return self.held_keys().join(likely, "key", "left_semi")

    def changed(self, keys: DataFrame, references: str, forget: bool = False) -> str:
        """Write filters that know the distinct ``keys`` too, or no longer.

        Every held line has exactly one mark in its shard's only filter, so
        taking out a mark never makes the filter forget another line. A filter
        that gets too full is built anew, with room for as many lines again,
        from all lines held after the batch ``references``.
        """
        def change(shard: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            bits = keys["bits"].to_numpy(np.int64).view(np.uint64)
            known, held = CuckooFilter(slots=filters["slots"].iloc[0]), int(filters["keys"].iloc[0])
            if forget:
                known.remove(bits)
                held, fits = held - len(bits), True
            else:
                held += len(bits)
                fits = held <= known.slots.size * FULLEST and known.add(bits)
            return pd.DataFrame({"shard": shard[0], "keys": held, "slots": [known.slots.tobytes() if fits else None]})

        def build(shard: tuple, keys: pd.DataFrame, _: pd.DataFrame) -> pd.DataFrame:
            bits = keys["bits"].to_numpy(np.int64).view(np.uint64)
            room = 2 * len(bits)
            while not (built := CuckooFilter(room)).add(bits):
                room = 2 * room + 1
            return pd.DataFrame({"shard": shard[0], "keys": len(bits), "slots": [built.slots.tobytes()]})

        def apply(action, keys: DataFrame, filters: DataFrame) -> DataFrame:
            return self.sharded(keys).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(action, FILTER)

        if self.filters is None:
            return self.write(apply(build, keys, self.spark.range(self.shards).select(F.col("id").cast("int").alias("shard"))), "filters")
        path = self.write(apply(change, keys, self.spark.read.parquet(self.filters)), "filters")
        filters = self.spark.read.parquet(path)
        full = filters.where("slots IS NULL").select("shard")
        if full.isEmpty():
            return path
        of_full = self.sharded(self.held_keys(references)).join(full, "shard", "left_semi").select("key")
        return self.write(filters.where("slots IS NOT NULL").unionByName(apply(build, of_full, full)), "filters")

    def insert(self, documents: DataFrame) -> None:
        """Remember the lines of new ``documents``."""
        added = self.write(self.lines(documents).withColumn("change", F.lit(1)), "references")
        keys = self.spark.read.parquet(added).select("key").distinct()
        if self.references:
            keys = keys.join(self.known(keys), "key", "left_anti")
        self.remember(added, self.changed(keys, added))

    def delete(self, documents: DataFrame) -> None:
        """Forget ``documents`` that were inserted with the same texts."""
        gone = self.write(self.lines(documents).withColumn("change", F.lit(-1)), "references")
        keys = self.spark.read.parquet(gone).select("key").distinct().join(self.held_keys(), "key", "left_semi")
        self.remember(gone, self.changed(keys.join(self.held_keys(gone), "key", "left_anti"), gone, forget=True))

    def repeated(self, least_documents: int) -> DataFrame:
        """``key``, ``last`` (the largest id) and ``parts`` of lines that at least so many documents hold.

        A line is dealt with in as many parts as it has thousandths of all
        references, so fewer than ``PARTS`` lines have more than one.
        """
        references = self.log().count()
        lines = (self.exact().groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
                 .where(F.col("documents") >= least_documents))
        parts = F.ceil(F.col("documents") * PARTS / max(references, 1))
        return self.spark.read.parquet(self.write(lines.select("key", "last", parts.alias("parts")), "repeated"))

    def clean(self, documents: DataFrame, least_documents: int = 3) -> DataFrame:
        """``documents`` with ``kept``, the text without its repeated lines, ``n_lines`` and ``n_dropped``.

        A line that at least ``least_documents`` documents hold stays only in
        the one with the largest id. A null or empty text is one empty line;
        rows with equal ids count as one document and are all cleaned.
        """
        repeated = self.repeated(least_documents)
        common = repeated.where("parts > 1").select("key", F.col("parts").alias("cut_into"))
        part = F.pmod(F.xxhash64("doc_id"), F.coalesce("cut_into", F.lit(1)))
        held = (self.exact().join(F.broadcast(common), "key", "left").select("key", "doc_id", part.alias("part"))
                .join(repeated.select("key", "last", F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
                      .withColumn("part", F.col("part") - 1), ["key", "part"]))
        drops = (held.where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last")))
                 .groupBy("doc_id").agg(F.collect_list("key").alias("drop")).withColumnRenamed("doc_id", "drop_id"))
        least = self.least_chars

        @F.pandas_udf("kept string, n_lines long, n_dropped long")
        def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            rows = []
            for text, drop in zip(texts, drops):
                lines = (text or "").split("\n")
                known = set() if drop is None else set(map(bytes, drop))
                kept = [x for x in lines if not known or len(bare := x.strip(BLANKS)) < least
                        or hashlib.md5(bare.encode("utf-8", "replace").lower()).digest() not in known]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

        return (documents.join(drops, documents["doc_id"].eqNullSafe(drops["drop_id"]), "left")
                .select(*[documents[c] for c in documents.columns], cut("text", "drop").alias("cut"))
                .select(*documents.columns, "cut.*"))

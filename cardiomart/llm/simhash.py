"""SimHash near-duplicates by exact comparison of tiles of fingerprints.

Fingerprints with equal population counts in every part form a tile. Two
fingerprints within a radius have part counts that differ by no more than the
radius in sum, so most pairs of tiles are skipped unseen; the others are
compared whole with exclusive-or and bit counts. The search is exact.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.llm.components import connected_components, local_roots
from cardiomart.sources.store import ensure_checkpoint_dir

SPACE = re.compile(rb"[\x20\x09-\x0D]+")
TILE_ROWS = 2048
NOTHING = np.zeros(0, np.int64), np.zeros(0, np.int64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed number.

    A-Z are lower-cased; a bit is set if over half of the shingles' XXH64 have
    it. A text shorter than a shingle is one shingle; one without words gives 0.
    """
    raw = SPACE.sub(b" ", (text or "").encode("utf-8", "surrogatepass").lower()).strip(b" ")
    if not raw:
        return 0
    spaces = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(raw)]])
    n = max(1, len(starts) - words + 1)
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(raw[a:b], 42) for a, b in pairs), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):  # in blocks, so that a long text needs little memory
        ones += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs within ``radius`` differing bits, one of each side."""
    near = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= radius
    return np.nonzero(near) if near.any() else NOTHING


def near_links(prints: DataFrame, radius: int, parts: int = 4) -> DataFrame:
    """Links ``a``-``b`` that connect the distinct fingerprints ``print`` as all near pairs would.

    From each pair of tiles come at most as many links as it has fingerprints,
    however many pairs are near. ``parts`` cuts the 64 bits for the population
    counts: more parts skip more tile pairs but send each tile to more others.
    """
    width = 64 // parts
    counts = F.array(*[F.bit_count(F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1)))
                       .cast("int") for i in range(parts)])
    keyed = prints.select("print", counts.alias("tile"))
    blocks = keyed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    tiles = (keyed.join(blocks, "tile").withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
             .groupBy("tile", "block").agg(F.collect_list("print").alias("prints")))
    # Half of the neighbours: the other half meets this tile from its own side.
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=parts)
             if sum(map(abs, s)) <= radius and s >= (0,) * parts]
    near = F.explode(F.array(*[F.array(*[F.col("tile")[i] + s[i] for i in range(parts)]) for s in steps]))
    # Blocks meet by tile and number, so the pairs of the commonest tile are spread over as many tasks as it has blocks.
    met = blocks.select(F.col("tile").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    left = tiles.select(near.alias("other"), F.col("tile").alias("from"), F.col("block").alias("from_block"), F.col("prints").alias("left"))
    right = tiles.select(F.col("tile").alias("other"), "block", F.col("prints").alias("right"))
    pairs = (left.join(met, "other").where("from != other or from_block <= block")
             .join(right, ["other", "block"]).select("left", "right"))

    def links(batches):
        for batch in batches:
            lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
            out = [np.zeros((2, 0), np.int64)]
            for k in range(len(batch)):
                one, two = (values[offsets[k]:offsets[k + 1]] for offsets, values in lists)
                i, j = near_pairs(one, two, radius)
                if len(i):
                    ids, at = np.unique(np.concatenate([one[i], two[j]]), return_inverse=True)
                    roots = local_roots(at[:len(i)], at[len(i):], len(ids))
                    kept = roots != np.arange(len(ids))
                    out.append(np.stack([ids[kept], ids[roots[kept]]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(out, axis=1))), ["a", "b"])

    return pairs.mapInArrow(links, "a long, b long")


def simhash_groups(documents: DataFrame, words: int = 3, radius: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (hex) and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits lead to. Texts that are null or have no words share the
    fingerprint zero and link like any other. A null id belongs to its group
    but never names it, unless the group has no other id. Copies meet as one
    fingerprint, so their number costs nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    rows = documents.select(F.col(id_col), hashed(text_col).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_links(prints.select("print"), radius))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(names, "root").select("print", "component_id"), "print")
            .select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))

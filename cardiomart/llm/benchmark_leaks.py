"""Finding short benchmark items inside documents of any length.

Items and documents are sets of word shingles. An item leaks into a document
that contains at least a given share of its shingles. Jaccard similarity would
hide a short item in a long document, so the search asks for containment: an
item of n shingles that may miss m of them is looked up by its m + 1 smallest
hashes. A document that contains enough of the item has at least one of these,
whatever its own length. Items of one size class share the number of hashes.
What is found is then checked against the shingles themselves.

An item shorter than a shingle is one run of its own length, and documents are
searched for runs of that length too. Scripts that put no spaces between words
are cut into characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
#: Thai to Burmese, Khmer, kana, and Han: letters of scripts without spaces, one word each.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORDS_OR_LETTERS = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
#: Items of fewer words, such as "yes", say nothing inside a longer document.
LEAST_WORDS = 3
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
FOUND = "array<struct<item_id: long, containment: double>>"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    text = (text or "").lower()
    return (WORDS_OR_LETTERS if ANY_UNSPACED.search(text) else WORDS).findall(text)


def shingle_hashes(words: list[str], length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; fewer words are one run. Valid in this process only."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    length = min(length, len(words))
    n = len(words) - length + 1 if words else 0
    hashes = np.full(n, length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class ItemIndex:
    """The smallest hashes of benchmark items, by size class, and their shingles for the check."""

    def __init__(self, items: list[tuple[int, str]], length: int, containment: float):
        self.length, self.containment = length, containment
        self.items, keys, owners = [], [], []
        for item_id, text in items:
            words = words_of(text)
            hashes = np.unique(shingle_hashes(words, length))
            if not len(hashes):
                continue
            largest_of_class = 2 ** (len(hashes)).bit_length() - 1
            lookups = min(len(hashes), int((1 - containment) * largest_of_class + 1e-9) + 1)
            keys.append(hashes[:lookups])
            owners.append(np.full(lookups, len(self.items)))
            run = min(length, len(words))
            self.items.append((item_id, run, hashes, {tuple(words[i:i + run]) for i in range(len(words) - run + 1)}))
        self.short_runs = {run for _, run, _, _ in self.items if LEAST_WORDS <= run < length}
        keys, owners = np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, int)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.keys & np.uint64((1 << 20) - 1)] = True

    def search(self, text: str | None) -> list[dict]:
        """Items that ``text`` contains, with the share of their shingles that it has."""
        words = words_of(text)
        whole = min(self.length, len(words))
        hashes = {run: shingle_hashes(words, run) for run in {whole, *(r for r in self.short_runs if r < whole)}}
        owners = set()
        for of_run in hashes.values():
            probes = np.unique(of_run[self.likely[of_run & np.uint64((1 << 20) - 1)]])
            first, last = np.searchsorted(self.keys, probes), np.searchsorted(self.keys, probes, side="right")
            owners |= {int(x) for a, b in zip(first, last) for x in self.owners[a:b]}
        found = []
        for i in sorted(owners):
            item_id, run, item_hashes, item_shingles = self.items[i]
            starts = np.flatnonzero(np.isin(hashes[run], item_hashes)).tolist() if run in hashes else []
            share = len({tuple(words[at:at + run]) for at in starts} & item_shingles) / len(item_shingles)
            if share >= self.containment:
                found.append({"item_id": item_id, "containment": share})
        return found


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    block, chars = [], 0
    for item_id, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def leaked_items(benchmark: DataFrame, text: str, words: int = 5, containment: float = 0.8,
                 id_col: str = "item_id", text_col: str = "text") -> Column:
    """A column with the benchmark items that the column ``text`` contains.

    Words are compared in lower case, without punctuation. An item shorter than
    ``words`` words is found wherever its words stand in a row; one of fewer than
    ``LEAST_WORDS`` only in an equal document. Texts that are null or have no
    words contain nothing and are contained in nothing. Repeated items are found each time; an empty
    benchmark gives an empty array.
    """
    context = benchmark.sparkSession.sparkContext

    def search_of(items: Broadcast):
        @F.pandas_udf(FOUND)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(items.value, words, containment)
            for texts in batches:
                yield pd.Series([index.search(t) for t in texts])
        return search

    found = [search_of(context.broadcast(block))(text) for block in item_blocks(benchmark, id_col, text_col)]
    return F.concat(*found) if found else F.array().cast(FOUND)


def find_leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that a document contains."""
    return (documents.select("doc_id", F.explode(leaked_items(benchmark, "text", words, containment)).alias("leak"))
            .select("doc_id", "leak.*"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item."""
    return documents.where(F.size(leaked_items(benchmark, "text", words, containment)) == 0)

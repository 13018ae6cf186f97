"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Both tokenizers cut the same bytes. A text is divided at an offset near its
middle where tokens of both end, found by bisection, and its halves are
divided alike until an interval has no shared cut inside; what remains are the
smallest groups of tokens with equal bytes. All intervals of a batch of texts
are divided together.

Tokens whose bytes overlap are linked. How often each pair of ids is linked in
the whole corpus tells which ids correspond. Counts are summed for each batch
of texts before they are shuffled, and only the pairs that a batch holds come
back to it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardiomart.sources.store import shared_root

#: A space between words: both tokenizers begin a token there, so words are encoded once each.
WORD_CUT = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")
#: A word that others may stand beside without a change to its tokens, and how many are encoded as one text.
PLAIN_WORD, TOGETHER = re.compile(r"[\w!-~](?:.*[\w!-~])?", re.S), 1000
#: Words that a task remembers with their tokens before it starts anew.
KNOWN_WORDS = 500_000
#: Characters of text that are aligned at once, and that share one list of linked pairs; a longer text goes alone.
PART, BATCH = 1 << 21, 1 << 25


@cache
def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def marked_numbers(most: int) -> np.ndarray:
    """The numbers below ``most`` in decimal digits, once before each mark that may follow a token in a digest."""
    digits = np.arange(most).astype("S")
    return np.stack([np.char.add(digits, mark).astype(f"S{len(str(most)) + 1}") for mark in (b",", b"|", b";", b"")])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i]`` to ``starts[i] + lengths[i]``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Vocabulary:
    """One tokenizer: the ids of texts, and the bytes of each id."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(p) for p in pieces], np.int64)

    @classmethod
    def byte_level(cls, file: bytes) -> Vocabulary:
        """A byte-level BPE from a ``tokenizers`` file; it gets each text behind a space."""
        model = Tokenizer.from_str(file.decode())
        model.encode_special_tokens = True
        names = {i: token for token, i in model.get_vocab().items()}
        pieces = [bytes(byte_alphabet().get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        return cls(lambda texts: [e.ids for e in model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], pieces)

    @classmethod
    def sentence_pieces(cls, file: bytes) -> Vocabulary:
        """A SentencePiece model, which puts the space before a text by itself."""
        model = SentencePieceProcessor(model_proto=file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        return cls(lambda texts: model.encode(texts, num_threads=1), pieces)


class Words:
    """The tokens of every word met so far, by both vocabularies."""

    def __init__(self, vocabularies: list[Vocabulary]):
        self.vocabularies = vocabularies
        # A piece that goes on after a space could join two words; then whole texts count as words.
        joined = any(re.search(r"[\w!-~] ", piece.decode(errors="ignore")) for v in vocabularies for piece in v.pieces)
        self.split = None if joined else WORD_CUT.split
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32) for _ in self.vocabularies]
        self.sizes = [np.zeros(0, np.int64) for _ in self.vocabularies]
        self.whole = np.zeros(0, bool)

    def encode_together(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Per vocabulary the tokens of all words and their number in each; None unless both give back every word's bytes."""
        text, found = " ".join(words), []
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for vocabulary in self.vocabularies:
            ids = vocabulary.encode([text])[0]
            if b"".join(map(vocabulary.pieces.__getitem__, ids)) != b" " + text.encode():
                return None
            ids = np.array(ids, np.int32)
            token_ends = np.cumsum(vocabulary.lengths[ids])
            last = np.searchsorted(token_ends, ends)
            if (token_ends[last] != ends).any():
                return None
            found.append((ids, np.diff(last, prepend=-1)))
        return found

    def encode_apart(self, word: str) -> tuple[list[tuple[np.ndarray, np.ndarray]], bool]:
        """The same for a single word, and whether both vocabularies give back its bytes."""
        ids = [v.encode([word])[0] for v in self.vocabularies]
        whole = all(b"".join(map(v.pieces.__getitem__, i)) == b" " + word.encode() for v, i in zip(self.vocabularies, ids))
        return [(np.array(i, np.int32), np.array([len(i)])) for i in ids], whole

    def learn(self, words: list[str]) -> None:
        """Encode new words, plain ones many at a time."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        plain = [w for w in new if PLAIN_WORD.fullmatch(w)] if self.split is not None else []
        apart = [w for w in new if not PLAIN_WORD.fullmatch(w)] if plain else new
        order, found, whole = [], [], []
        for start in range(0, len(plain), TOGETHER):
            some = plain[start:start + TOGETHER]
            together = self.encode_together(some)
            if together is None:
                apart += some
            else:
                order, whole = order + some, whole + [True] * len(some)
                found.append(together)
        for word in apart:
            tokens, complete = self.encode_apart(word)
            order.append(word)
            found.append(tokens)
            whole.append(complete)
        self.numbers.update(zip(order, count(len(self.numbers))))
        for k in range(len(self.vocabularies)):
            self.ids[k] = np.concatenate([self.ids[k], *(tokens[k][0] for tokens in found)])
            self.sizes[k] = np.concatenate([self.sizes[k], *(tokens[k][1] for tokens in found)])
        self.whole = np.concatenate([self.whole, np.array(whole, bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Of each text whether it has tokens; then, by vocabulary, the tokens of all texts and their number in each."""
        words = [[] if not t else [t] if self.split is None else self.split(t) for t in texts]
        flat = [w for ws in words for w in ws]
        self.learn(flat)
        at = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
        owner = np.repeat(np.arange(len(texts)), [len(ws) for ws in words])
        has = np.array([bool(t) for t in texts], bool)
        has[owner[~self.whole[at]]] = False
        at, owner = at[has[owner]], owner[has[owner]]
        tokens, numbers = [], []
        for ids, sizes in zip(self.ids, self.sizes):
            tokens.append(ids[spread((np.cumsum(sizes) - sizes)[at], sizes[at])])
            numbers.append(np.bincount(owner, sizes[at], len(texts)).astype(np.int64))
        return has, tokens, numbers


def shared_cuts(one: np.ndarray, two: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets ``one`` are also in the sorted offsets ``two``, by divide and conquer.

    ``last`` holds the positions in ``one`` where a text ends, which are shared.
    Each interval is divided at the shared offset nearest to its middle: offsets
    around the middle are looked up by bisection, in a window that widens until
    one is shared or the interval is exhausted, which makes it a leaf.
    """
    cuts = [last]
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while len(low):
        open_ = low < high
        low, high = low[open_], high[open_]
        divided = [np.zeros((3, 0), np.int64)]
        reach = 0
        while len(low):
            middle = (low + high) // 2
            first, end = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
            tried = spread(first, end - first)
            shared = two[np.searchsorted(two, one[tried])] == one[tried]
            far = np.where(shared, np.abs(tried - np.repeat(middle, end - first)) * 2 + (tried > np.repeat(middle, end - first)), 1 << 62)
            nearest = np.minimum.reduceat(far, np.cumsum(end - first) - (end - first))
            hit = nearest < 1 << 62
            cut = middle + np.where(nearest % 2 == 1, 1, -1) * (nearest // 2)
            divided.append(np.stack([low[hit], cut[hit], high[hit]]))
            rest = ~hit & ((first > low) | (end < high))
            low, high = low[rest], high[rest]
            reach = reach * 4 + 1
        left, cut, right = np.sort(np.concatenate(divided, axis=1), kind="stable")  # intervals don't overlap: each row alone gives their order
        cuts.append(cut)
        low, high = np.stack([left, cut + 1], axis=1).ravel(), np.stack([cut, right], axis=1).ravel()
    return np.sort(np.concatenate(cuts))


class Aligned:
    """The groups and links of a batch of encoded texts."""

    def __init__(self, vocabularies: list[Vocabulary], has: np.ndarray, tokens: list[np.ndarray], numbers: list[np.ndarray]):
        ends = [np.cumsum(v.lengths[ids]) for v, ids in zip(vocabularies, tokens)]
        self.has, self.tokens, self.numbers, self.ends = has, tokens, numbers, ends
        self.most = max(len(v.pieces) for v in vocabularies)
        self.text_ends = [np.cumsum(n)[has] for n in numbers]
        # The last token of each group, by position, for both vocabularies.
        self.last = [shared_cuts(*ends, self.text_ends[0] - 1) if has.any() else np.zeros(0, np.int64)]
        self.last.append(np.searchsorted(ends[1], ends[0][self.last[0]]))

    def group_counts(self) -> np.ndarray:
        out = np.zeros(len(self.has), np.int64)
        out[self.has] = np.diff(np.searchsorted(self.last[0], self.text_ends[0]), prepend=0)
        return out

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        table = marked_numbers(self.most)
        out = np.zeros(sum(map(len, self.tokens)), table.dtype)
        for k, after in ((0, 1), (1, 2)):
            ids, mark = self.tokens[k], np.zeros(len(self.tokens[k]), np.int8)
            mark[self.last[k]] = after
            if k:
                mark[self.text_ends[k] - 1] = 3
            group = np.searchsorted(self.last[k], np.arange(len(ids)))
            # The first vocabulary stands before the second in each group.
            others = np.concatenate([[0], self.last[1 - k] + 1])
            out[np.arange(len(ids)) + others[group + k]] = table[mark, ids]
        stops = iter((self.text_ends[0] + self.text_ends[1]).tolist())
        start, found = 0, []
        for has in self.has.tolist():
            stop = next(stops) if has else start
            found.append(sha256(out[start:stop].tobytes().translate(None, b"\0")).hexdigest() if has else "")
            start = stop
        return found

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the pair of ids, as one number, of every link.

        Between two neighbouring ends of either vocabulary lies the overlap of
        exactly one token of each.
        """
        overlaps = np.sort(np.concatenate(self.ends), kind="stable")
        overlaps = overlaps[np.diff(overlaps, prepend=-1) > 0]
        a, b = (np.searchsorted(ends, overlaps) for ends in self.ends)
        text = np.flatnonzero(self.has)[np.searchsorted(self.text_ends[0], a, "right")]
        return text, self.tokens[0][a].astype(np.int64) << 32 | self.tokens[1][b]


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[str]]]:
    """The rows of ``id`` and ``text`` in parts of bounded text: its length, the ids and the texts."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        lengths = np.cumsum([0, *(len(t or "") for t in texts)])
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(lengths, lengths[start] + PART, "right")) - 1)
            yield int(lengths[stop] - lengths[start]), batch.column(0).slice(start, stop - start), texts[start:stop]
            start = stop


def align_batches(files: tuple[bytes, bytes], schema: pa.Schema):
    """A function for ``mapInArrow`` from ``id`` and ``text`` to rows of texts, and one row of linked pairs per batch of texts."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        vocabularies = [Vocabulary.byte_level(files[0]), Vocabulary.sentence_pieces(files[1])]
        words = Words(vocabularies)
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for length, ids, texts in parts(batches):
            found = Aligned(vocabularies, *words.encode(texts))
            text, pair = found.links()
            pairs, at = np.unique(pair, return_inverse=True)
            keys, times = np.unique(text * max(len(pairs), 1) + at, return_counts=True)
            columns = *found.numbers, found.group_counts(), found.digests()
            held.append((ids, columns, pairs, *np.divmod(keys, max(len(pairs), 1)), times))
            size += length
            if size >= BATCH:
                yield from write_batch(number, held, schema)
                number, held, size = number + 1, [], 0
        if held:
            yield from write_batch(number, held, schema)

    return align


def write_batch(number: int, held: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of one batch of texts; their pairs are positions in the batch's list, the most frequent first."""
    pairs = np.unique(np.concatenate([part[2] for part in held]))
    places = [np.searchsorted(pairs, listed)[at] for _, _, listed, _, at, _ in held]
    total = sum(np.bincount(place, part[5], len(pairs)) for place, part in zip(places, held)).astype(np.int64)
    order = np.argsort(-total, kind="stable")
    rank = np.empty(len(pairs), np.int32)
    rank[order] = np.arange(len(pairs))
    for place, (ids, columns, _, owner, _, times) in zip(places, held):
        stops = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
        by_rank = np.lexsort((rank[place], owner))
        lists = [pa.ListArray.from_arrays(stops, x[by_rank].astype(np.int32)) for x in (rank[place], times)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), number)), ids, *map(pa.array, columns), *lists,
             *(pa.nulls(len(ids), schema.field(c).type) for c in ("pairs", "links"))], schema=schema)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), *(pa.nulls(1, f.type) for f in list(schema)[1:-2]), pa.array([pairs[order]]), pa.array([total[order]])],
        schema=schema)


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers cover each other in every row of ``documents``.

    Columns: ``id_col``; ``n_a`` and ``n_b``, the tokens of each tokenizer;
    ``n_groups``, the smallest groups with equal bytes, and ``groups_sha256`` over
    them; ``n_links``, the pairs of overlapping tokens; ``n_best``, those links
    whose pair of ids is the most frequent in the corpus for its second id;
    ``count_sum``, the corpus counts of the linked pairs, summed over the links.

    A null or empty text, and one whose bytes a tokenizer doesn't give back, has
    no tokens: zeros and an empty digest. Names of special tokens are plain text.
    Repeated rows and ids stay apart. The files are read here and sent along, so
    executors need no copy.
    """
    spark = documents.sparkSession
    files = tuple(open(path, "rb").read() for path in (byte_level_file, piece_file))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    columns = (f"batch long, id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "at array<int>, times array<int>, pairs array<long>, links array<long>")
    made = to_arrow_schema(StructType.fromDDL(columns))
    path = f"{shared_root(spark)}/token-alignment-{uuid.uuid4().hex}"
    rows.mapInArrow(align_batches(files, made), columns).write.option("compression", "zstd").parquet(path)
    held = (spark.read.schema(columns).parquet(path).where("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "links")))
            .select("batch", "pos", "col.pairs", "col.links"))
    counts = held.groupBy("pairs").agg(F.sum("links").alias("count"))
    # At most as many rows per second id as the first vocabulary has entries.
    of_second = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_second))
    known = held.join(counts, "pairs").select("batch", "pos", "count", "best")

    def score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        pos = pairs.column("pos").to_numpy()
        count[pos], best[pos] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
        at, times = (texts.column(c).combine_chunks() for c in ("at", "times"))
        stops = at.offsets.to_numpy()
        at, times = at.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times, times * best[at], times * count[at])]
        n_links, n_best, count_sum = (x[stops[1:]] - x[stops[:-1]] for x in sums)
        return pa.table({"id": texts.column("id"), **{c: texts.column(c) for c in ("n_a", "n_b", "n_groups")},
                         "n_links": n_links, "n_best": n_best, "count_sum": count_sum, "groups_sha256": texts.column("groups_sha256")})

    texts = spark.read.schema(columns).parquet(path).where("pairs is null").drop("pairs", "links")
    result = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return (texts.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(score, result)
            .withColumnRenamed("id", id_col))

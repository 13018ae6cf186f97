"""Whitening, exact top-k search and tokenizer alignment against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from cardiomart.llm import queries, threshold_search, token_alignment, whitening

VECTORS = "vec_id long, vector array<long>, id string, score string, n string"  # names that clash with working columns


def vectors(spark, rows, schema=VECTORS):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x", "x", "x") for i, v in rows], schema)


def best(rows, asked, k):
    """Every query against every other row, one by one."""
    rows = [(i, np.array(v)) for i, v in rows if v is not None]
    out = set()
    for q in asked:
        for i, v in rows:
            if i == q:
                scores = sorted((-int(v @ w), j) for j, w in rows if j != q)
                out |= {(q, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("blocks", [(4096, 8192, 64), (7, 11, 2)])
def test_search_equals_comparing_everything(spark, monkeypatch, blocks):
    for name, size in zip(("QUERIES", "CANDIDATES", "LISTED"), blocks):
        monkeypatch.setattr(threshold_search, name, size)
    random = np.random.default_rng(1)
    rows = [(i, random.integers(-90, 90, 6)) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(40)] + [(300, [0] * 6), (301, None), (302, [-5] * 6), (303, [2**20] * 6)]
    asked = [3, 5, 210, 239, 300, 301, 302, 303]
    table = vectors(spark, rows)
    found = threshold_search.highest_products(table.where(table.vec_id.isin(asked)), table)
    assert {tuple(r) for r in found.collect()} == best(rows, asked, 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]


def test_search_in_few_rows_and_vectors_of_two_lengths(spark):
    rows = [(1, [1, 2, 3]), (2, [4, 5]), (3, [1])]
    table = vectors(spark, rows)
    full = [(i, v + [0] * (3 - len(v))) for i, v in rows]
    assert {tuple(r) for r in threshold_search.highest_products(table, table).collect()} == best(full, [1, 2, 3], 5)
    none = table.where("vec_id > 9")
    assert threshold_search.highest_products(none, table).count() == threshold_search.highest_products(table, none).count() == 0
    assert threshold_search.highest_products(none, none).count() == 0


def test_products_beyond_floating_point_are_exact():
    big = np.array([[2**29 + 1, 3]])
    assert threshold_search.products(big, big)[0, 0] == (2**29 + 1) ** 2 + 9


def whitened_by_eigenvectors(rows, components):
    x = np.array([v for _, v in rows])
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    spread, directions = np.linalg.eigh(centred.T @ centred / n)
    spread, directions = spread[::-1], directions[:, ::-1]
    made = (x - total / n) @ directions[:, :components] / np.sqrt(spread[:components])
    return n, made, spread / spread.sum(), [sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total)) for v in x]


@pytest.mark.parametrize("unevenness", [1, 1e5])
def test_whitening_equals_an_eigendecomposition(spark, unevenness):
    random = np.random.default_rng(2)
    scales = np.geomspace(10 * unevenness, 10, 5)
    rows = [(i, np.floor(random.standard_normal(5) * scales).astype(int) + 1_000_000) for i in range(200)]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    table = whitening.whiten(vectors(spark, rows + [(5000, None)]), components=3).toPandas()
    n, made, share, deviations = whitened_by_eigenvectors(rows, 3)
    assert len(table) == 3 * len(rows) and set(table["n"]) == {n} and table["identity_error"].max() < 1e-9
    for component, part in table.groupby("component"):
        part = part.set_index("vec_id").loc[[i for i, _ in rows]]
        expected = made[:, component - 1]
        assert np.allclose(part["whitened"] * np.sign(part["whitened"].iloc[0] * expected[0]), expected, atol=1e-6)
        assert np.allclose(part["explained"], share[component - 1], rtol=1e-6) and part["deviation"].tolist() == deviations


def test_whitening_without_variance_in_some_directions(spark):
    rows = [(i, [i, 2 * i, 7, i % 3]) for i in range(30)]  # the second column repeats the first, the third is constant
    table = whitening.whiten(vectors(spark, rows)).toPandas()
    assert set(table["component"]) == {1, 2} and table["identity_error"].max() < 1e-9 and np.isfinite(table["whitened"]).all()
    assert whitening.whiten(vectors(spark, [(1, [4, 4]), (2, [4, 4])])).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0
    huge = whitening.whiten(vectors(spark, [(1, [0, 0]), (2, [4 * 10**18, 1])])).toPandas()
    assert huge["deviation"].isna().all() and len(huge) == 2


def test_embeddings_on_a_grid(spark, tmp_path):
    rows = [(0, [0.5, -0.51]), (50, [1e30, 0.0]), (51, None), (52, [None, 1.0]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (55, [0.1, 0.2])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    grid = {r["vec_id"]: r["vector"] for r in queries.on_grid(queries.table(spark, str(tmp_path), "embeddings"), 64, 1000).collect()}
    assert grid == {0: [1032, 967], 50: [4 * 10**18 + 1000, 1000], 55: [1006, 1012]}


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_by_hand(text, vocabularies):
    """Numbers of tokens and groups, the digest, and the linked ids of one text, token by token."""
    spans = []
    for vocabulary in vocabularies:
        ids = vocabulary.encode([text])[0] if text else []
        ends = np.cumsum([len(vocabulary.pieces[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
        if not text or b"".join(vocabulary.pieces[i] for i in ids) != b" " + text.encode():
            return (0, 0, 0), "", []
    cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for start, end, i in side if low <= start and end <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for a, b, i in spans[0] for c, d, j in spans[1] if max(a, c) < min(b, d)]
    return (len(spans[0]), len(spans[1]), len(cuts)), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n\n new\tlines \r\n", "naïve café, Straße 12",
         "汉字文本没有空格" * 9, "<|endoftext|> and <s> are plain here </s>", "a ▁ mark that one tokenizer takes for a space", "\x00 nul", "x" * 700,
         " odd　blanks here", "emoji \U0001F600\U0001F468‍\U0001F469 end", "word " * 3000]


@pytest.mark.parametrize("part", [token_alignment.PART, 20])
def test_alignment_equals_a_comparison_token_by_token(part, tokenizer_files, monkeypatch):
    vocabularies = [read(open(path, "rb").read()) for read, path in
                    zip((token_alignment.Vocabulary.byte_level, token_alignment.Vocabulary.sentence_pieces), tokenizer_files)]
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", part)
    words = token_alignment.Words(vocabularies)
    random = np.random.default_rng(3)
    pieces = [" ", "  ", "the", "ing", "é", "字", ".", "'s", "12", "\n", " ", "\U0001F600", "Zq"]
    texts = TEXTS[:-1] + ["".join(random.choice(pieces, 30)) for _ in range(100)]
    found = token_alignment.Aligned(vocabularies, *words.encode(texts))
    owner, pairs = found.links()
    for i, (text, groups, digest) in enumerate(zip(texts, found.group_counts(), found.digests())):
        numbers, expected, links = aligned_by_hand(text, vocabularies)
        assert (found.numbers[0][i], found.numbers[1][i], groups) == numbers and digest == expected, text
        assert sorted(pairs[owner == i].tolist()) == sorted(a << 32 | b for a, b in links)


@pytest.mark.parametrize("batch", [token_alignment.BATCH, 1])
def test_alignment_counts_over_the_corpus(spark, tokenizer_files, batch):
    vocabularies = [token_alignment.Vocabulary.byte_level(open(tokenizer_files[0], "rb").read()),
                    token_alignment.Vocabulary.sentence_pieces(open(tokenizer_files[1], "rb").read())]
    texts = TEXTS[:-1] + ["word " * 300] + ["The cat"] * 5
    parts = 1 if batch > 1 else 7  # in one batch, and spread over several
    rows = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, batch string").repartition(parts)
    by_hand = [aligned_by_hand(t, vocabularies) for t in texts]
    counts = collections.Counter(link for _, _, links in by_hand for link in links)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = collections.Counter(
        (i // 2, *numbers, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, (numbers, digest, links) in enumerate(by_hand))
    found = token_alignment.align_tokenizers(rows, *tokenizer_files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert collections.Counter(map(tuple, found.collect())) == expected
    assert token_alignment.align_tokenizers(rows.where("doc_id < 0"), *tokenizer_files).count() == 0

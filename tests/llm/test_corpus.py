"""Text corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import re
import uuid

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardiomart.llm import (benchmark_leaks, cap_filters, components, curriculum, line_index, main_text, passage_quality,
                            personal_data, random_secrets, ring, simhash)

DOCUMENTS = "doc_id long, text string, source string, size string"  # size clashes with a result column on purpose
LONG = "word " * 30_000


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"])[i % len(sources or ["a"])], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " \n\t ", "one", "a b c", "a b c", LONG, "é ü ß \U0001F600 end"]


def test_main_text_of_a_marked_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><header><h2>Title</h2></header><p>A&nbsp;&amp; b<br>c<b>d</b> <p>Short.
    <aside>Related</aside><form><p>Mail me</p></form><script>var t="</p>";</script><section id="comments"><p>Nice post, I like it.</p></section>
    <p>End.</article><aside>More</aside><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(page) == "Title A & b cd Short. End."
    assert main_text.main_text(page.replace("<body>", "<body class='with-sidebar'>")) == "Title A & b cd Short. End."
    assert [main_text.main_text(x) for x in (None, "", "<nav>x</nav>", "<p")] == ["", "", "", ""]


PROSE = "This is the text of the article and it is long enough to be judged by the words that are in it."


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>"])
def test_a_head_may_lack_its_end_tag(start):
    assert main_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><style>p{{}}</style>{start}{PROSE}") == PROSE


@pytest.mark.parametrize("page", [
    "<div class='content with-sidebar'><div>{0}</div><div class=sidebar><p>{1}</p></div></div>",
    "<div class='site has-sidebar'><div class='content has-comments'><p>{0}</p></div></div><div class=sidebar>{1}</div>",
    "<article class='post category-newsletter'><p>{0}</p></article><div class=comments><article class=comment>{1}</article></div>",
    "<div class='content with-sidebar'><main><p>{0}</p></main><div class=sidebar>{1}</div></div>",
    "<article><p>{0}</p></article><div class=comments>" + 9 * "<article class=comment><p>{1}</p></article>" + "</div>",
])
def test_a_wrapper_named_after_a_margin_is_none(page):
    other = "You are here for the first time and it is good that you will read what others say."
    assert main_text.main_text(page.format(f"{PROSE} {PROSE}", other)) == f"{PROSE} {PROSE}"
    assert main_text.main_text(f"<div>Home</div><div class=comments>{PROSE}</div><p>{other}</p>").endswith(other)


def test_teasers_marked_as_articles_do_not_replace_the_story():
    cards = 6 * "<article><a href=x>Read what else is new in the town and in the country, and why it is so</a></article>"
    assert main_text.main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div>{cards}") == f"{PROSE} {PROSE}"
    cards = 6 * "<article><h3>More</h3><p>It is the first of the days on which all that was new is now old.</p></article>"
    assert f"{PROSE} {PROSE}" in main_text.main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div>{cards}")


def test_short_blocks_follow_their_neighbours():
    prose = "This is the text of the article and it is long enough to be judged by the words that are in it."
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><div>Menu</div><p>{prose}</p><h3>Next</h3><p>{prose}</p><div>Up</div><div><a href=c>About this site</a></div>"
    text = main_text.main_text(page)
    assert text.startswith(prose) or text.startswith("Menu")
    assert f"{prose} Next {prose}" in text and "Home" not in text and "About" not in text


def brute_clean(texts, least=3):
    key = lambda x: x.strip(line_index.BLANKS).encode().lower().decode()
    held = collections.defaultdict(set)
    for i, text in texts.items():
        for x in (text or "").split("\n"):
            if len(key(x)) >= 20:
                held[key(x)].add(i)
    return {i: "\n".join(x for x in (text or "").split("\n") if len(held[key(x)]) < least or max(held[key(x)]) == i)
            for i, text in texts.items()}


def test_line_index_inserts_and_deletes(spark, scratch):
    a, b = "This line is in many documents.", "ANOTHER line, quite long too"
    texts = dict(enumerate([f"{a}\nx", f" {a.upper()}\t\n{b}", f"{b}\n{a}\n{a}", f"{b.lower()}\nshort", None, "", f"{b}\n{LONG}"]))
    docs = documents(spark, texts.values())
    index = line_index.LineIndex(spark, f"{scratch}/{uuid.uuid4().hex}", shards=3)
    index.insert(docs.where("doc_id < 3"))
    index.insert(docs.where("doc_id >= 3"))
    kept = {r["doc_id"]: r["kept"] for r in index.clean(docs).collect()}
    assert kept == brute_clean(texts)
    index.delete(docs.where("doc_id in (2, 6)"))
    rest = {i: t for i, t in texts.items() if i not in (2, 6)}
    assert {r["doc_id"]: r["kept"] for r in index.clean(docs.where("doc_id not in (2, 6)")).collect()} == brute_clean(rest)
    known = index.known(docs.select(line_index.line_key(F.lit(a)).alias("key")).distinct()).count()
    assert known == 1


def test_a_reopened_index_goes_on(spark, scratch):
    """Later sessions insert and delete as if the index had never been closed; its filters grow but don't multiply."""
    root = f"{scratch}/{uuid.uuid4().hex}"
    texts = {i: "\n".join(f"this line has the number {n} of all" for n in range(i * 40, i * 40 + 120)) for i in range(40)}
    docs = documents(spark, texts.values())
    for batch in ("doc_id < 2", "doc_id BETWEEN 2 AND 9", "doc_id > 9"):
        line_index.LineIndex(spark.newSession(), root, shards=3).insert(docs.where(batch))
    line_index.LineIndex(spark, root, shards=5).delete(docs.where("doc_id IN (7, 20)"))
    index = line_index.LineIndex(spark, root, shards=3)
    rest = {i: t for i, t in texts.items() if i not in (7, 20)}
    kept = index.clean(docs.where("doc_id NOT IN (7, 20)")).collect()
    assert {r["doc_id"]: r["kept"] for r in kept} == brute_clean(rest)
    filters = spark.read.parquet(index.filters).collect()
    held = index.held_keys()
    assert len(filters) == 3 and sum(f["keys"] for f in filters) == held.count() == index.known(held).count()
    assert index.known(spark.createDataFrame([(b"new",)], "key binary")).count() == 0


@pytest.mark.parametrize("n", [1, 50, 20_000])
def test_cuckoo_filter_forgets_only_what_is_removed(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
    cuckoo = line_index.CuckooFilter(n)
    assert cuckoo.add(keys) and cuckoo.knows(keys).all()
    cuckoo.remove(keys[: n // 2])
    assert cuckoo.knows(keys[n // 2:]).all() and cuckoo.knows(keys[: n // 2]).mean() < 0.01 if n > 1 else True


def test_leaks_match_brute_force(spark):
    random = np.random.default_rng(0)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(random.choice(words, n)) for n in (3, 5, 9, 12, 30, 60, 100)]
    texts = list(ODD) + [items[0]]
    for item in items:
        for cut in (0, 1, 2, 4, 7):
            part = item.split()
            part[len(part) // 2:len(part) // 2 + (cut > 3)] = ["changed"] * (cut > 3)
            texts.append(" ".join([*random.choice(words, 400), *part[: len(part) - cut], *random.choice(words, 50)]).upper())
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")

    def shingles(text, length):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()

    expected = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) for n in [min(5, len(x.split()))]
                if len(shingles(x, n) & shingles(t, n)) >= 0.8 * len(shingles(x, n))}
    found = benchmark_leaks.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) > 15
    assert benchmark_leaks.without_leaks(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_short_questions_are_found_inside_longer_texts(spark):
    """Questions made up for the test; one-word items count only as whole documents."""
    items = ["What is photosynthesis?", "光合作用是什么？", "Yes.", "写诗"]
    texts = ["Quiz of the week. What is photosynthesis? Answer below.", "今天的问题：光合作用是什么？请回答。", "yes", "Yes, he said so.",
             "Photosynthesis is what plants do.", "光合作用很重要。", "他喜欢写诗。", None, "what IS photosynthesis"]
    found = benchmark_leaks.find_leaks(documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (8, 0)}


def brute_targets(sizes, weights, most=3):
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over


def test_curriculum_meets_its_targets(spark):
    texts = ["w " * (1 + i % 17 + 300 * (i % 50 == 0)) for i in range(400)] + ODD
    sources = ["b", "a", "a", "a", None, "é", "a", "a", "c", ""]
    rows = curriculum.plan_curriculum(documents(spark, texts, sources)).select("row.doc_id", "row.source", "*").collect()
    assert len(rows) == len(texts)
    sizes = collections.Counter()
    for r in rows:
        sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
    order = sorted(s for s in sizes if s is not None) + [None]
    expected = brute_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    taken = collections.Counter()
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["source"]]) and r["taken"] <= 3 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"]) and len(r["positions"]) == -(-r["taken"] // max(r["size"], 1))
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert curriculum.plan_curriculum(documents(spark, ["a"]).limit(0)).count() == 0


def test_shards_are_level_and_keep_equal_texts(spark):
    texts = ["copy"] * 90 + [f"text {i % 100}" for i in range(200)] + ODD
    rows = ring.shard_documents(documents(spark, texts), shards=7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    homes = collections.defaultdict(set)
    for r in rows:
        homes[r["text"]].add(r["shard"])
    assert sum(len(homes[f"text {i}"]) > 1 for i in range(100)) <= 7  # one group at most for each shard that fills up
    assert ring.shard_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_few_equal_texts_are_split_between_shards(spark):
    rows = ring.shard_documents(documents(spark, [f"text {i % 400}" for i in range(4000)]), shards=5, virtual_nodes=1).collect()
    homes = collections.defaultdict(set)
    for r in rows:
        homes[r["text"]].add(r["shard"])
    assert len(rows) == 4000 and sum(len(h) > 1 for h in homes.values()) <= 2 * 5  # a border for each shard and each ring point


def test_shards_keep_the_order_of_training(spark):
    texts = [f"text {i} " + "word " * (i % 9) for i in range(150)]
    mixed = corpus_pipeline.mix(spark, documents(spark, texts, ["a", "b", "c"]), "")
    rows = corpus_pipeline.shard(spark, mixed, "").collect()
    assert len(rows) == mixed.count() > len({r["doc_id"] for r in rows})
    shards = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["slot"]):
        shards[r["shard"]].append(r)
    for held in shards.values():
        assert [r["slot"] for r in held] == list(range(len(held)))
        assert [r["position"] for r in held] == sorted(r["position"] for r in held)


def test_mix_and_shards_keep_clashing_columns(spark):
    docs = documents(spark, ["one two", "three", "four"]).withColumn("position", F.lit("mine")).withColumn("_position", F.lit(7))
    rows = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "").collect()
    assert len(rows) >= 3 and {(r["position"], r["_position"]) for r in rows} == {("mine", 7)}


def test_fingerprints_and_groups(spark):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(random.choice(words, 200)) for _ in range(30)]
    texts = list(ODD) + base + [t.upper() for t in base] + [t + " tail" for t in base] + [base[0] + f" {i}" for i in range(40)]

    def plain(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints == {i: plain(t) for i, t in enumerate(texts)}
    pairs = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3]
    roots = components.local_roots(*np.array(pairs).T, len(texts))
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(roots))
    assert simhash.simhash_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_blocks_of_one_tile_all_meet(spark, monkeypatch):
    """Fingerprints with the same population counts, in blocks of a few rows."""
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)
    prints = [(0b11 << i) | (1 << j) for i in range(12) for j in range(12)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in sorted(set(prints))], "print long"), 2)
    roots = {r["root"] for r in components.connected_components(links).collect()}
    assert roots == {min(prints)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    roots = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_vectors_link_as_by_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 16))
    vectors = [*(centres[i % 40] + random.standard_normal(16) * 0.12 for i in range(300)), *centres[:5], *centres[:5], centres[0] * 1e-30]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, key string")
    found = {r["vec_id"]: r for r in cap_filters.near_vectors(table).collect()}
    units = np.array(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    roots = components.local_roots(*np.nonzero(near), len(vectors))
    assert [found[i]["n_links"] for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == roots.tolist()
    assert all((found[900 + i]["n_links"], found[900 + i]["kept"]) == (0, True) for i in range(len(odd)))
    assert cap_filters.near_vectors(table.limit(0)).count() == 0


def test_quality_generalises_to_held_out_documents(spark):
    random = np.random.default_rng(5)
    words = ["the", "of", "and", "river", "stone", "walked", "under", "light", "evening", "market"]
    good = [" ".join(random.choice(words, 150)) for _ in range(150)]
    mixed = [" ".join([*random.choice(words, 100), *["$$$ ###"] * 60]) for _ in range(150)]
    docs = documents(spark, good + mixed + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = passage_quality.fit_quality(docs, labels)
    rows = passage_quality.score_quality(docs, model).select("doc_id", "score", passage_quality.held_out().alias("out")).collect()
    tested = [(r["score"] >= 0.5) == (r["doc_id"] < 150) for r in rows if r["out"] and r["doc_id"] < 300]
    assert len(tested) > 30 and np.mean(tested) > 0.95 and all(0 <= r["score"] <= 1 for r in rows)
    untaught = passage_quality.fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in passage_quality.score_quality(docs, untaught).collect()} == {0.5}


def leftmost(pattern, text, keep):
    return [m.span() for m in re.finditer(pattern, text) if keep(m)]


#: Addresses, numbers and keys below are made up for the test.
PRIVATE = ["a@b.c x@y.org@z.com @q.de a..b@c-d.e.f_g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 010.000.001.255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112",
           "+1 (555) 010-9999 +1 +12 +49 30 1234567 4111111111111111 call 030-555-0199", "😀 me@x.io 10.0.0.1", "@" * 50 + "9" * 5000]


def test_base_patterns_of_personal_data(spark):
    digits = lambda m: re.sub(r"\D", "", m[0])
    for text in PRIVATE:
        expected = [(0, *s) for s in leftmost(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True)]
        expected += [(1, *s) for s in leftmost(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split(".")))]
        expected += [(2, *s) for s in leftmost(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)))]
        expected += [(3, *s) for s in leftmost(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(digits(m)) <= 15)]
        assert personal_data.base_spans(text) == expected
    docs = documents(spark, PRIVATE * 20 + ODD)
    rows = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()
    for r in rows:
        spans = sorted((s["start"], s["end"]) for s in r["added"])
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert all(e <= b["start"] or b["end"] <= s for s, e in spans for b in r["base"])
    assert len(rows) == len(PRIVATE) * 20 + len(ODD)


def test_patterns_and_random_strings_as_secrets(spark):
    random = np.random.default_rng(6)
    letters = np.array(list(random_secrets.BASE62))
    keys = ["".join(random.choice(letters, 40)) + "7" for _ in range(60)]
    slugs = [f"aaaaaaaaaaaaaaabbbbbbbbbbbbbbbbbbbcccccccccccccc{i}" for i in range(60)]
    texts = [f"see {k} here" for k in keys] + slugs + ODD + [
        "token=abc password: 'S3cret-value' API_KEY==x/y.z+12345 tokentoken:token:abcdefgh", "AKIA1234 xAKIAABCDEFGHIJKL9 AKIAAKIAABCDEFGHIJK",
        "😀 " + "0f" * 16 + " " + "ab" * 15 + " secret = " + "0f" * 20]
    rows = {r["doc_id"]: r for r in random_secrets.find_secrets(documents(spark, texts)).collect()}
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
                "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    for i, text in enumerate(texts):
        expected = sorted((a, rank, kind, b) for rank, (kind, (p, keep)) in enumerate(patterns.items()) for a, b in leftmost(p, text or "", keep))
        assert [tuple(s) for s in rows[i]["base"]] == expected
    found = [bool(rows[i]["added"]) for i in range(120)]
    assert np.mean(found[:60]) > 0.85 and not any(found[60:])
    assert random_secrets.find_secrets(documents(spark, ["a"]).limit(0)).count() == 0


def test_random_strings_in_paths_are_secrets(spark):
    random = np.random.default_rng(7)
    keys = ["".join(random.choice(list(random_secrets.BASE62 + "-_"), 40)) + "_7" for _ in range(60)]  # made up for the test
    slugs = [f"aaaaaaaaaaaaaaabbbbbbbbbbbbbbbbbbbcccccccccccccc{i}" for i in range(60)]
    path = "a" * 60 + "/" + "b" * 60 + "/"
    texts = [f"https://site.com/v1/reset/{k} now" for k in keys] + [f"see {path}{k} now" for k in keys] + slugs + [f"{path}a_1"] * 9
    rows = {r["doc_id"]: r["added"] for r in random_secrets.find_secrets(documents(spark, texts)).collect()}
    held = [any(texts[i][s["start"]:s["end"]].endswith(keys[i % 60]) for s in rows[i]) for i in range(120)]
    assert np.mean(held[:60]) > 0.85 and np.mean(held[60:]) > 0.85
    assert all(s["end"] - s["start"] == 42 for i in range(60, 120) for s in rows[i])
    assert not any(rows[i] for i in range(120, len(texts)))


def test_long_strings_and_many_matches_take_linear_time(spark):
    """An image embedded as text, and a text with tens of thousands of made-up passwords, beside short ones."""
    symbols = np.array(list(random_secrets.BASE62 + "+/"))
    image = "".join(np.random.default_rng(1).choice(symbols, 60_000))
    texts = [f"see {image} end", "password=abcdefgh1 " * 30_000, "a path-like_name/with-1-dash+plus/Zk3_9xQ-7Lm2+VbT8/rYwEo5sNd", None]
    found = {r["doc_id"]: r for r in random_secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(s["start"], s["end"]) for s in found[0]["added"]] == [(4, 60_004)]
    assert [s["start"] for s in found[1]["base"]] == [19 * i for i in range(30_000)] and found[1]["added"] == []
    assert len(found[2]["added"]) > 0 and found[3]["base"] == found[3]["added"] == []


def test_running_values_across_blocks(spark):
    values = np.random.default_rng(5).integers(0, 9, 700).tolist()
    row = spark.createDataFrame([(values, []), ([3], None)], "many array<int>, none array<int>")
    found = row.select(random_secrets.running(F.col("many"), 0, lambda a, b: a + b), random_secrets.running(F.col("many"), 0, F.greatest),
                       random_secrets.running(F.col("none"), 0, F.greatest)).collect()
    assert [list(x) for x in found[0]] == [np.cumsum(values).tolist(), np.maximum.accumulate(values).tolist(), []]
    assert found[1][0] == [3]


RUSSIAN = "Сегодня утром в городе открылась новая библиотека, и жители пришли посмотреть на залы. Книги стоят на полках до потолка."
CHINESE = "今天早上，城市里开了一座新的图书馆，居民们都来参观。书架一直延伸到天花板，孩子们坐在窗边看书。"


def test_stories_in_forms_other_languages_and_links(spark):
    linked = "It is also worth it to read the full report that the office has written on all of this."
    pages = [f"<form action=x><div><a href=a>Home</a></div><p>{PROSE}</p><p>{PROSE}</p><input name=q></form>",
             *(f"<div><a href=a>Menu</a></div><div><p>{x}</p><p>{x}</p></div><div><a href=b>Contact and other facts on this site</a></div>" for x in (RUSSIAN, CHINESE)),
             f"<article><p>{PROSE}</p><p><a href=r>{linked}</a></p><p>{PROSE}</p></article>", f"<p>{PROSE}</p><form><p>Mail me the news that you have.</p></form>",
             "<div>" * 20_000 + "</b></i>" * 20_000]
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    texts = [r["text"] for r in main_text.extract_pages(rows).orderBy("page_id").collect()]
    assert texts == [f"{PROSE} {PROSE}", f"{RUSSIAN} {RUSSIAN}", f"{CHINESE} {CHINESE}", f"{PROSE} {linked} {PROSE}", PROSE, ""]
    assert main_text.extract_pages(rows.where("false")).count() == 0


@pytest.mark.parametrize("vectors", [50_000, 5_000_000, 100_000_000, 1_000_000_000])
def test_filters_find_near_pairs_in_tables_of_any_size(vectors):
    random = np.random.default_rng(11)
    one, other = random.standard_normal((2, 400, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.95 * one + np.sqrt(1 - 0.95**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    found, caught = set(), 0
    for code in cap_filters.choose_codes(64, vectors, 0.95):
        first, second = (set(zip(*map(np.ndarray.tolist, code.decode(v)))) for v in (one, near))
        found |= {row for row, _ in first & second}
        caught += len(first) / len(one)
    assert len(found) >= 0.95 * len(one) and caught < 64


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [1.0]), (6, [0.0, 0.0]), (7, [])]
    rows += [(10 + i, [float(x) for x in np.random.default_rng(i).standard_normal(8)]) for i in range(600)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cap_filters.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i] for i in range(1, 8)] == [(1, 1), (1, 1), (1, 3), (1, 3), (0, 5), (0, 6), (0, 7)]

"""Quality classifier, language model, vector search and page rules against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from wheelcount.llm import neighbours, ngram_lm, quality, url_filter

RNG = random.Random(1)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(500)]


def test_classifier_tells_junk_on_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(WORDS, k=rng.randint(20, 200))).capitalize() + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in rng.choices(WORDS[:9], k=rng.randint(20, 200)))  # made-up junk
    rows = [(i, junk() if i % 5 == 0 else good()) for i in range(900)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs.where("doc_id < 600"), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 5 > 0) for i in range(600, 900)]
    assert np.mean(right) > 0.98
    assert {r.doc_id for r in quality.keep_good(docs, model).collect()} == {i for i, s in scores.items() if s >= 0.5}
    blank = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, blank).collect()} == {0.5}


def test_language_model_is_a_probability_and_counts_exactly(spark, monkeypatch):
    rng = random.Random(5)
    texts = ["the " * rng.randint(0, 3) + " ".join(rng.choices(WORDS, weights=range(500, 0, -1), k=rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(ngram_lm, "PART_BYTES", 4_000)
    model = ngram_lm.train(docs.where("doc_id >= 50"))
    assert model.parts > 10 and model.spread
    tokens = lambda text: [*(text or "").lower().encode().split(), b"\n"]
    count = Counter(t for text in texts[50:] for t in tokens(text))
    assert (model.tokens, model.words) == (sum(count.values()), len(count))
    scored = {r.doc_id: r for r in ngram_lm.score(docs, model).collect()}
    for i, text in enumerate(texts):
        base = sum(math.log10((count[t] + 1) / (model.tokens + model.words + 1)) for t in tokens(text))
        assert math.isclose(scored[i].base_score, base, rel_tol=1e-9)
        assert (scored[i].n_tokens, scored[i].n_known) == (len(tokens(text)), sum(t in count for t in tokens(text)))
    assert sum(scored[i].score for i in range(50)) > sum(scored[i].base_score for i in range(50))
    # Whatever comes before, the chances of all words and of an unseen one add up to 1.
    words = np.array([ngram_lm.xxhash.xxh64_intdigest(w) for w in count], dtype=np.uint64)
    _, alone, _ = ngram_lm._about_words(model, words)
    for before in (b" ", b"the", WORDS[0].encode(), b"never-seen"):
        first = np.full(len(words), ngram_lm.xxhash.xxh64_intdigest(before), dtype=np.uint64)
        n = ngram_lm._pair_counts(model, first, words)
        times, _, left = (x[0] for x in ngram_lm._about_words(model, first[:1]))
        own = (n - model.pair_discounts[np.minimum(n, 3)]) / max(times, 1)
        assert math.isclose((own + left * alone).sum() + left * model.unseen, 1, rel_tol=1e-6)
    empty = ngram_lm.train(docs.where("false"))
    assert {r.score for r in ngram_lm.score(docs.where("doc_id = 301"), empty).collect()} == {0.0}


def test_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[:200] = vectors[0]  # many equal rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] + [1.0] * 15), (None, [1.0] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, query_block=40).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float32).astype(np.float64)
    hits = 0
    for q in range(0, 1500, 20):
        score = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -score)).tolist() if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(order))
        assert len(found[q]) == 10 and all(math.isclose(s, score[i], rel_tol=1e-12) for i, s in found[q])
    assert set(found) == set(range(0, 1500, 20)) and hits / 750 >= 0.9
    few = neighbours.nearest_neighbours(table.where("vec_id < 5"), table.where("vec_id = 0"), k=10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.example/a/", None),
        (2, "https://mirror.example/x?utm_source=y", "<link rel='canonical' href='http://bad.example/a'>"),
        (3, "https://third.example/", '<meta http-equiv="refresh" content="0; url=https://mirror.example/x">'),
        (4, "http://sub.BAD.example/a", None), (5, "http://notbad.example/a", None), (6, "http://bad.example/ok/1?a#b", None),
        (7, "https://copy.example/1", "<LINK href=http://bad.example/ok/1?a rel=canonical>"), (8, None, None), (9, "no address", ""),
    ], "page_id int, url string, html string")
    rules = [("bad.example", "/", False), ("bad.example", "/ok/", True)]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()}
    blocked = {i for i, r in rows.items() if r.verdict == "block"}
    assert len(rows) == 9 and blocked == {1, 2, 3, 4}
    assert (rows[4].host, rows[4].path, rows[4].rule) == ("sub.bad.example", "/a", "bad.example/")
    assert (rows[6].path, rows[6].rule, rows[7].rule, rows[8].host, rows[9].path) == ("/ok/1", "bad.example/ok/", None, "", "")
    assert url_filter.judge_urls(pages, []).where("verdict = 'block'").count() == 0


def test_blocks_reach_aliases_over_relative_and_escaped_links(spark):
    """Made-up pages; each target is written as pages write it and names the blocked page beside it."""
    canonical = '<head>{}<link rel="canonical" href="{}"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    cases = [
        ("http://a1.example/old", canonical.format("", "/bad"), "http://a1.example/bad"),
        ("http://a2.example/old", canonical.format("", "//b2.example/bad"), "https://b2.example/bad"),
        ("http://a3.example/x/old?q=1", canonical.format("", "bad"), "http://a3.example/x/bad"),
        ("http://a4.example/x/y/old", refresh.format("../../bad/./2"), "http://a4.example/bad/2"),
        ("http://a5.example/old", canonical.format("", "http://b5.example/bad?a=1&amp;b=2"), "http://b5.example/bad?a=1&b=2"),
        ("http://a6.example/bad", refresh.format("?a=1&#38;b=2"), "http://a6.example/bad?a=1&b=2"),
        ("http://a7.example", refresh.format("bad"), "http://a7.example/bad"),
        ("http://a8.example/old", canonical.format('<base href="/x/">', "bad"), "http://a8.example/x/bad"),
        ("http://a9.example/old", canonical.format("", "/bad?next=http://c.example/"), "http://a9.example/bad?next=http://c.example/"),
    ]
    free = [
        ("http://c.example/", None), ("http://c1.example/old", canonical.format("", "#top")), ("/old", canonical.format("", "/bad")),
        ("http://c2.example/old", canonical.format("", "mailto:x@a1.example")), (None, canonical.format("", "/bad")),
    ]
    links = url_filter.page_links(spark.createDataFrame([*((a, html) for a, html, _ in cases), *free], "url string, html string"))
    key = url_filter.address_key
    found = {r.source: r.key for r in links.select("source", key(links.target).alias("key")).collect()}
    wanted = spark.createDataFrame([(a, b) for a, _, b in cases], "a string, b string")
    expected = {r.a: r.key for r in wanted.select("a", key(wanted.b).alias("key")).collect()}
    assert found == expected | {"http://c1.example/old": "c1.example/old"}
    # The pages named are blocked by rules of their own; the others only as their aliases.
    rules = [(b.split("/")[2], "/" + b.split("?")[0].split("/", 3)[3], False) for _, _, b in cases]
    rows = [*((a, html) for a, html, _ in cases), *((b, None) for _, _, b in cases), *free]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id int, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()}
    assert verdicts == {i: "block" if i < 2 * len(cases) else "allow" for i in range(len(rows))}

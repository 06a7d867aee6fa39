"""Source mixing, lexical search and whitening against brute-force versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import mixing, search, whitening

DOCS = "doc_id bigint, text string, source string, size string, part string, unit string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], DOCS).repartition(3)


def made_up(n, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcDEé1") for _ in range(draw.randint(1, 6))) for _ in range(60)]
    sources = ["a", "a", "a", "a", "b", "B", "é", None]
    odd = [(None, "no id", "a"), (None, "no id", "a"), (n, None, "b"), (n + 1, "", "a"), (n + 2, " \n", None), (n + 3, "word " * 30_000, "b")]
    return [(i, " ".join(draw.choices(words, k=draw.randint(1, 40))), draw.choice(sources)) for i in range(n)] + odd


def targets_by_hand(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        shared = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if shared[s] >= most * sizes[s]}
        if not full:
            return target | shared
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


def test_mix_reaches_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)  # several levels
    rows = made_up(900)
    got = mixing.mix_sources(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter(
        (i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, s in rows
    )
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"]
    assert all(r["source_size"] == sizes[r["source"]] for r in got)
    want = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) < 45 for s in want if s != "b")
    assert abs(taken["b"] - want["b"]) < 30_000
    assert Counter(mixing.mix_sources(documents(spark, rows[::-1])).collect()) == Counter(got)


def test_mix_is_unbiased(spark):
    """Short and long documents are taken equally often."""
    draw = random.Random(3)
    rows = [(i, "w " * (1 + i % 50), draw.choice("ab")) for i in range(6000)]
    got = mixing.mix_sources(documents(spark, rows), weights=(1, 2)).where("source = 'a'").collect()
    expected = got[0]["target"] / got[0]["source_size"]
    for short in (True, False):
        copies = [r["copies"] for r in got if (r["size"] <= 25) == short]
        assert np.mean(copies) == pytest.approx(expected, abs=0.06)


def test_mixed_corpus(spark):
    docs = documents(spark, made_up(80))
    copies = {(r["doc_id"], r["source"]): r["copies"] for r in mixing.document_copies(docs).where("copies > 0").collect()}
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns
    assert Counter((r["doc_id"], r["source"]) for r in mixed.collect()) == copies
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mixed_corpus(docs.limit(0)).count() == 0


def ranked_by_hand(docs, items, top=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or ""))

    counted = [(i, c) for i, c in ((i, terms(t)) for i, t, _ in docs) if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if t in c
            )
            scores += [(-score, -1 if i is None else i)] if score else []
        found += [(item, k + 1, None if i < 0 else i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return Counter(found)


def test_search(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", 4)
    monkeypatch.setattr(search, "ITEMS_PER_PASS", 7)
    monkeypatch.setattr(search, "PIECE", 100)
    docs = made_up(400) + made_up(30)
    items = [(i, t) for i, t, _ in made_up(15, seed=1)[:15]] + [(90, None), (91, "absent"), (92, "no ID 1"), (None, "word")]
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    got = search.search(documents(spark, docs), queries)
    assert Counter(map(tuple, got.collect())) == ranked_by_hand(docs, items)
    same = spark.createDataFrame([(1, "word"), (1, "no WORD")], queries.select("item_id", "text").schema)
    assert Counter(map(tuple, search.search(documents(spark, docs), same).collect())) == ranked_by_hand(docs, [(1, "no word")])
    assert search.search(documents(spark, docs).limit(0), queries).count() == 0
    assert search.search(documents(spark, docs), queries.limit(0)).columns == got.columns


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(500, 12)) @ draw.normal(size=(12, 12)) / 5).astype(np.float32)
    big = (1 << 62) + 1
    rows = [(big + i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "clash")] * 2
    left_out = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0]]
    table = "vec_id bigint, embedding array<float>, x string"
    made = spark.createDataFrame(rows + [(-i, v, "clash") for i, v in enumerate(left_out)], table).repartition(3)
    got = defaultdict(list)
    for r in whitening.whiten(made, components=5).orderBy("component").collect():
        got[r["vec_id"]].append(r)

    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :5] / np.sqrt(values[:5])
    assert set(got) == {r[0] for r in rows} and len(got[None]) == 10 and all(len(got[big + i]) == 5 for i in range(500))
    whitened = np.array([[r["whitened"] for r in got[big + i]] for i in range(500)])
    signs = np.sign((whitened * want[:500]).sum(0))
    assert np.allclose(whitened * signs, want[:500], atol=1e-9)
    for i in range(500):
        first = got[big + i][0]
        assert first["deviation"] == sum(int(v) ** 2 for v in n * x[i] - sums) and first["n"] == n
        assert first["explained"] == pytest.approx(values[0] / values.sum()) and first["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    table = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], table)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, table)).count() == 0

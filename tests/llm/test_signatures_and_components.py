"""Signatures of similar sets, and components of long chains, on data made up for the tests."""

import random
import time

import numpy as np

from orderlens.llm.components import components
from orderlens.llm.jaccard import _across, _described, _sketch, shingle_set, signatures


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(7)

    def made(n):
        return np.unique(draw.integers(0, 2**64 - 1, n, dtype=np.uint64))

    similar = 0
    for k in range(3000):
        x = made(int(draw.integers(1, 60 if k % 3 else 400)))
        gone, new = int(draw.integers(0, len(x) // 4 + 1)), int(draw.integers(0, len(x) // 3 + 1))
        y = np.union1d(draw.permutation(x)[gone:], made(new))
        both = len(np.intersect1d(x, y))
        if 4 * both >= 3 * (len(x) + len(y) - both):
            similar += 1
            assert len(np.intersect1d(signatures(x), signatures(y)))
    assert similar > 1000


def test_components_of_chains_and_tangles(spark):
    draw = random.Random(1)
    ids = draw.sample(range(-(10**12), 10**12), 900)
    edges = list(zip(ids[:500], ids[1:500])) + [tuple(draw.sample(ids[500:], 2)) for _ in range(250)]
    low = {i: i for e in edges for i in e}
    changed = True
    while changed:
        changed = False
        for a, b in [*edges, *edges[::-1]]:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    got = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == low and len(got) == len(low)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_sketches_differ_no_more_than_their_sets():
    draw = np.random.default_rng(5)
    for n in (1, 5, 300, 4000):
        x, y = (np.unique(draw.integers(0, 2**64 - 1, n, dtype=np.uint64)) for _ in range(2))
        y = np.union1d(x[n // 3 :], y[n // 2 :])
        differ = sum(int(a ^ b).bit_count() for a, b in zip(_sketch(x).view(np.uint64), _sketch(y).view(np.uint64), strict=True))
        assert 0 < differ <= len(np.setxor1d(x, y)) and not (_sketch(x) ^ _sketch(x)).any()


def test_sets_that_meet_in_many_groups_are_paired_few_times(spark):
    draw = random.Random(3)
    rows, meetings = [], {}
    for group in draw.sample(range(-(10**15), 10**15), 200):
        members = sorted(draw.sample(range(40), 30))
        rows += [(group, len(members), place, key, key) for place, key in enumerate(members)]
        for i, a in enumerate(members):
            for b in members[i + 1 :]:
                meetings[a, b] = meetings.get((a, b), 0) + 1
    placed = spark.createDataFrame(rows, "group bigint, n int, place int, key bigint, component bigint")
    described = spark.range(40).selectExpr("id key", "100L n_shingles", "array_repeat(0L, 16) sketch")
    placed = _described(placed, described)
    # Two passes, so that a pair's first group may only come up in the second one.
    pairs = [(r["a"], r["b"]) for part in ((0, 5), (5, 40)) for r in _across(placed, *part).collect()]
    assert set(pairs) == set(meetings)
    assert len(pairs) < 2 * len(meetings) < sum(meetings.values()) / 50


def test_shingles_of_long_and_odd_texts():
    # Texts made up for the test; the long one takes more powers than are kept.
    words = [f"w{i}é" for i in range(20_000)]
    whole = shingle_set(" ".join(words))
    assert len(whole) == 20_000 - 4 and (whole[1:] > whole[:-1]).all()
    for at in (0, 7_000, 19_995):
        assert shingle_set("\t\n " + "  ".join(words[at : at + 5]).upper().replace("É", "é") + "\r")[0] in whole
    assert len(shingle_set(" ".join(words * 2))) == 20_000
    assert [len(shingle_set(t)) for t in (None, "", " \t", "a", "a b", "a b c d e f")] == [0, 0, 0, 1, 1, 2]


def test_signing_a_text_takes_little_time():
    draw = random.Random(2)
    texts = [" ".join(str(draw.randrange(10**6)) for _ in range(400)) for _ in range(500)]
    # The yardstick is sorting on the same machine, so that its speed doesn't matter.
    yard = [draw.random() for _ in range(200_000)]

    def least(work):
        times = []
        for _ in range(5):
            began = time.process_time()
            work()
            times.append(time.process_time() - began)
        return min(times)

    assert least(lambda: [signatures(shingle_set(t)) for t in texts]) < 6 * least(lambda: sorted(yard))

"""Equal 50-byte strings among pieces of texts."""

import time

import numpy as np

from orderlens.llm import repeats


def test_repeats_among_many_pieces_are_found_fast():
    draw = np.random.default_rng(5)
    ids = draw.permutation(60_000)
    # Made-up pieces: copies of 3,000 strings, most with a changed byte before or after the anchor.
    text = draw.integers(97, 123, (3_000, repeats.WIDTH)).astype(np.uint8)[draw.integers(0, 3_000, 60_000)]
    around = np.r_[: repeats.BEFORE, repeats.BEFORE + repeats.ANCHOR : repeats.WIDTH]
    text[np.arange(60_000), draw.choice(around, 60_000)] = ord("a")
    column = np.arange(repeats.WIDTH)
    low, size = draw.integers(0, 26, 60_000), draw.integers(50, 76, 60_000)
    text[(column < low[:, None]) | (column >= (low + size)[:, None])] = 255
    began = time.process_time()
    row, begin, end = repeats._repeated_in_pieces(text, ids)
    assert time.process_time() - began < 5

    owner, places = {}, []
    for i, piece in enumerate(text):
        raw = piece.tobytes()
        for p in range(low[i], min(low[i] + size[i], repeats.WIDTH) - 49):
            key = raw[p : p + 50]
            places.append((i, p, key))
            owner[key] = min(owner.get(key, ids[i]), ids[i])
    want = {(i, p) for i, p, key in places if owner[key] < ids[i]}
    assert len(want) > 10_000
    assert {(r, p) for r, b, e in zip(row, begin, end, strict=True) for p in range(b, e - 49)} == want


def test_documents_learn_what_they_keep_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 100)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    passage = " ".join(f"Sentence {i} of a passage made up for this test." for i in range(40))
    pages = spark.range(300).selectExpr("id doc_id", f"concat(sha2(string(id), 256), '{passage}') text")
    kept = repeats._kept_over_common(pages, repeats.common_anchors(pages)).collect()
    sizes = {r["doc_id"]: len(r["names"]) for r in kept}
    assert len(kept) == len(sizes) == 300
    assert sizes.pop(0) > len(passage) - 100 and max(sizes.values()) <= repeats.LENGTH

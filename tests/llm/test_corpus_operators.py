"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import bpe, decontamination, jaccard, language, licenses, merkle, pii, quality, repeats, toxicity
from orderlens.llm.rows import ASCII_LOWER

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, key bigint"


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(25)]
    edited = []
    for text in base[:12]:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "changed"
        edited.append(" ".join(parts))
    odd = [None, "", " ", "\n\n", "one", "two words", "a " * 500, "x" * 5000, base[0], base[0], base[1].upper()]
    return base + edited + odd


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, None, "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_licenses(spark, empty):
    rows = [(1, "Under the MIT License (mit license)."), (2, "SPDX-License-Identifier: Apache-2.0"), (3, None), (4, "a b")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [d["start"] for d in found[1]["detections"] if d["phrase"]] == [2, 4]
    assert {d["label"] for d in found[2]["detections"]} == {"apache-2.0"}
    assert found[3]["n_words"] == 0 and found[4]["detections"] == []
    assert len(licenses.rules()) > 200
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("GPLv2", "gpl-2.0"),
        ("Licensed under the GPLv3+.", "gpl-3.0"),
        ("GNU GPL version 3", "gpl-3.0"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
        ("https://www.gnu.org/licenses/gpl-3.0", "gpl-3.0"),
        ("LGPLv3", "lgpl"),
        ("LGPLv2.1", "lgpl"),
        ("AGPLv3", "agpl"),
        ("released under the GNU GPL", "gpl"),
        ("GPL", "gpl"),
    ],
)
def test_names_of_the_gpl(text, label):
    assert {d.label for d in licenses.detect(text.encode().translate(licenses.WORD_BYTES).split())} == {label}


def test_bpe_equals_the_library(docs, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    from tokenizers import Tokenizer

    description = bpe.read_description()
    draw = random.Random(1)
    odd = ["".join(draw.choice(" \n\tab'sé.,9²東🙂\x1c\xa0") for _ in range(40)) for _ in range(500)]
    sample = [t or "" for t in texts] + odd + [" <|endoftext|>x", "  a  b  "]
    known, own = Tokenizer.from_str(description), bpe.Tokenizer(description)
    packed = own.encode_all(sample)
    for text, want, got in zip(sample, known.encode_batch(sample, add_special_tokens=False), packed, strict=True):
        assert np.frombuffer(got, "<u4").tolist() == want.ids
        assert own.decode(got) == text
    encoded = bpe.encode_texts(docs, description, ["doc_id"])
    back = {r["doc_id"]: r["decoded"] for r in bpe.decode_ids(encoded, description, ["doc_id"]).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def linked_by_all_pairs(texts):
    """(size of the shingle set, smallest place reachable) for each text, comparing every pair."""
    sets = []
    for text in texts:
        words = (text or "").encode().translate(ASCII_LOWER).split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    low = list(range(len(texts)))
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    before = None
    while before != low:
        before = list(low)
        for i, j in links:
            low[i] = min(low[i], low[j])
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == linked_by_all_pairs(texts)
    assert jaccard.near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_with_common_passages(spark):
    """Passages are common to unrelated texts, so candidate groups hold texts that aren't similar."""
    draw = random.Random(8)
    passages = [" ".join(f"p{i}w{k}" for k in range(12)) for i in range(4)]
    texts = []
    for i in range(90):
        own = " ".join(f"d{i // 3}w{k}" for k in range(draw.randint(2, 14)))
        texts.append(" ".join([*draw.sample(passages, 2), own, *["more"] * (i % 3)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == linked_by_all_pairs(texts)
    assert 1 < len({c for _, c in got.values()}) < len(texts)


def test_repeats_equal_brute_force(docs, texts, empty):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = [True] * 50
        want[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("broadcast", [0, 500_000])
def test_repeats_over_common_anchors_are_the_same(docs, monkeypatch, broadcast):
    want = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "COMMON", 3)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    monkeypatch.setattr(repeats, "MAX_BROADCAST_STRINGS", broadcast)
    assert len(repeats.common_anchors(docs)) > 10
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want


def test_no_task_gets_all_copies_of_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 100)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    line = "This line stands at the end of every page of the whole made-up site."
    pages = spark.range(400).selectExpr("id doc_id", f"concat(sha2(string(id), 512), ' {line}') text")
    text = {r["doc_id"]: r["text"].encode() for r in pages.collect()}
    compared = Counter()
    for row in repeats._shared_pieces(pages, 24, repeats.common_anchors(pages)).collect():
        compared.update(repeats.pieces(text[row["doc_id"]])[0][np.frombuffer(row["numbers"], np.int32)].tolist())
    assert max(compared.values()) < 100
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(pages).collect()}
    assert kept[0].endswith(line) and all(len(kept[i]) <= 129 for i in range(1, 400))


def test_decontamination(spark, docs, texts, empty):
    items = [("1", texts[3]), ("2", "one"), ("3", None), (None, texts[4])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = {r["doc_id"]: r for r in decontamination.mark_contaminated(docs, benchmark).collect()}
    assert len(marked) == len(texts)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[3])
    assert marked[3]["n_hit"] == marked[3]["n_words"] == len(words) and "1" in marked[3]["items"]
    assert marked[texts.index("one")]["items"] == ["2"] and not marked[20]["contaminated"]
    assert decontamination.mark_contaminated(empty, benchmark).count() == 0


def test_personal_data(docs):
    text = "mail a.b@c.example, 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, call +49 (30) 1234567."
    found = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.pattern_spans(text)]
    assert found == [
        ("email", "a.b@c.example"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234567"),
    ]
    masked = pii.mask(text, [{"kind": pii.KINDS[k], "start": a, "end": b} for a, k, b in pii.pattern_spans(text)])
    assert masked == "mail [EMAIL], [IP] or 999.1.1.1, card [CARD], call [PHONE]."
    assert all(not r["spans"] for r in pii.find_personal_data(docs, ["doc_id"]).collect())


def test_fingerprints(docs, texts, empty):
    got = {r["doc_id"]: r for r in merkle.fingerprints_with_neighbours(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    assert got[0]["fingerprint"] == got[texts.index(texts[0], 1)]["fingerprint"]
    assert merkle.likeness(merkle.fingerprint("A b. C d.\nE f."), merkle.fingerprint("A b. C x.\nE f.")) == pytest.approx(2 / 3)
    assert merkle.fingerprints_with_neighbours(empty).count() == 0


def test_classifiers_on_held_out_labels(spark, data_root, empty):
    sf = os.path.join(data_root, "sf0.01")
    for report, label in ((quality.quality_report, "quality"), (toxicity.toxicity_report, "toxic")):
        labels = spark.read.parquet(f"{sf}/labels.parquet").where(f"{label} is not null")
        held_out = report(spark, sf).where("held_out").join(labels, "doc_id")
        right, n = held_out.selectExpr(f"sum(int(predicted = {label}))", "count(*)").first()
        assert right / n > 0.9
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.score_quality(empty, none).count() == toxicity.score_toxicity(empty, none).count() == 0


def test_languages(spark, data_root, empty):
    sf = os.path.join(data_root, "sf0.01")
    found = language.language_report(spark, sf)
    right, n = found.selectExpr("sum(int(lang = declared))", "count(*)").first()
    assert right / n > 0.9
    pages = spark.createDataFrame([(1, None, None), (2, "http://[", "")], "page_id bigint, url string, html string")
    assert language.identify_languages(pages, empty).count() == 2
    assert language.identify_languages(pages, spark.read.parquet(f"{sf}/documents.parquet")).count() == 2

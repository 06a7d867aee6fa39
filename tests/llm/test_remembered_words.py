"""Words that come up again are merged once, with a vocabulary and texts made up for the test."""

import json

import numpy as np

from orderlens.llm import bpe


def _tokenizer():
    letters = bpe.byte_letters()
    merges = [("a", "b"), ("ab", "c"), (letters[32], "abc"), ("b", "c")]
    names = [*letters.values(), *(x + y for x, y in merges)]
    vocabulary = {name: i for i, name in enumerate(names)}
    return bpe.Tokenizer(json.dumps({"model": {"vocab": vocabulary, "merges": [f"{x} {y}" for x, y in merges]}}))


def test_words_of_the_texts_at_hand_stay_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    tokenizer, merged = _tokenizer(), []
    merge = tokenizer.merge_short
    monkeypatch.setattr(tokenizer, "merge_short", lambda pieces: merged.extend(pieces) or merge(pieces))
    for turn in range(5):
        text = "abc abc, bc xabcabc é " + " ".join(f"{'abcdefgh'[turn]}{'q' * i}" for i in range(15, 0, -1)) + " abc" * turn
        text += " " + " ".join(chr(0x4E00 + 100 * turn + i) for i in range(60))
        ids = tokenizer.encode_all([text])[0]
        assert tokenizer.decode(ids) == text
        pieces = [p.encode() for p in bpe.PIECES.findall(text)]
        assert np.frombuffer(ids, "<u4").tolist() == [i for p in pieces for i in tokenizer.merge_piece(p)]
        assert len(tokenizer.known) < 200
    assert merged.count(b" xabcabc") == 1

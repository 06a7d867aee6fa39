"""Byte-level BPE encoding and decoding with a given vocabulary and merge list.

Merges are found with a segment tree over the ranks of adjacent pairs: its root names the
leftmost pair of the lowest rank, and each merge updates a few leaves in logarithmic time.
Words repeat a lot, so each Python worker remembers the ids of recent ones.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from functools import cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rows import map_texts
from orderlens.sources.tables import read_table

#: How byte-level BPE cuts text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always begins a new piece, so texts are first cut there.
CHUNKS = re.compile(r"(?= \S)")
#: A space without a visible character after it, where cutting at each space would be wrong.
UNEVEN = re.compile(r" (?!\S)")
#: Pieces of at most so many bytes (a quarter as many characters) are merged many at a time.
SHORT = 64
#: Chunks remembered in each Python worker; when there are more, only those of the texts at hand are kept.
REMEMBERED = 200_000
NO_PAIR = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Tokenizer:
    """Encodes and decodes texts by a tokenizer description in JSON."""

    def __init__(self, description: str):
        parts = json.loads(description)
        letter = byte_letters()
        value = {c: b for b, c in letter.items()}
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.byte_id = [vocabulary[letter[b]] for b in range(256)]
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merge[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        pairs = sorted((left * len(vocabulary) + right, *found) for (left, right), found in self.merge.items())
        self.width = len(vocabulary)
        self.pair, self.rank = np.array([p[:2] for p in pairs], np.int64).reshape(-1, 2).T.copy()
        self.merged = np.array([i for _, i in sorted(self.merge.values())], np.int64)
        self.byte_ids = np.array(self.byte_id, np.int64)
        # Ranks of all pairs of single bytes, with which each piece begins; 256 stands for its end.
        self.byte_rank = np.full((257, 257), NO_PAIR)
        for i, left in enumerate(self.byte_id):
            for j, right in enumerate(self.byte_id):
                if found := self.merge.get((left, right)):
                    self.byte_rank[i, j] = found[0]
        self.byte_rank = self.byte_rank.ravel()
        bytes_of = {i: bytes(value[c] for c in token) for token, i in vocabulary.items()}
        bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.bytes_of = np.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], object)
        names = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}

    def merge_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: apply the leftmost merge of the lowest rank until none is left."""
        ids = [self.byte_id[b] for b in piece]
        n = len(ids)
        if n < 2:
            return ids
        merge, none = self.merge, (NO_PAIR, 0)
        size = 1 << (n - 1).bit_length()
        # A leaf is rank * n + position, so the smallest leaf is the leftmost pair of the lowest rank.
        tree = [NO_PAIR * n] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = merge.get((ids[i], ids[i + 1]), none)[0] * n + i
        for k in range(size - 1, 0, -1):
            left, right = tree[2 * k], tree[2 * k + 1]
            tree[k] = left if left < right else right

        def put(i: int, rank: int) -> None:
            k = size + i
            tree[k] = rank * n + i
            k >>= 1
            while k:
                left, right = tree[2 * k], tree[2 * k + 1]
                best = left if left < right else right
                if tree[k] == best:
                    break
                tree[k] = best
                k >>= 1

        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < NO_PAIR:
            i = tree[1] % n
            j = after[i]
            ids[i] = merge[ids[i], ids[j]][1]
            ids[j] = -1
            after[i] = k = after[j]
            put(j, NO_PAIR)
            if k < n:
                before[k] = i
                put(i, merge.get((ids[i], ids[k]), none)[0])
            else:
                put(i, NO_PAIR)
            if (h := before[i]) >= 0:
                put(h, merge.get((ids[h], ids[i]), none)[0])
        return [i for i in ids if i >= 0]

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """``merge_piece`` for many short pieces at once, packed.

        Each piece is a column of pair leaves. With so few, their minimum is found without inner nodes.
        """
        count = len(pieces)
        n = np.fromiter(map(len, pieces), np.int64, count)
        size = int(n.max()) + 1
        raw = np.full((count, size + 1), 256)
        raw[np.arange(size + 1) < n[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
        raw = raw.T.copy()
        ids = np.append(self.byte_ids, -1).take(raw)
        after = np.minimum(np.arange(1, size + 2)[:, None], n)
        before = np.repeat(np.arange(-1, size)[:, None], count, axis=1)
        none = NO_PAIR // size

        def leaf(left, right, at):
            key = left * self.width + right
            found = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            return np.where((self.pair[found] == key) & (right >= 0), self.rank[found], none) * size + at

        leaves = np.minimum(self.byte_rank.take(raw[:-1] * 257 + raw[1:]), none) * size + np.arange(size)[:, None]
        rows = np.arange(count)
        while True:
            root = leaves.min(axis=0)[rows]
            going = root < none * size
            rows, root = rows[going], root[going]
            if not len(rows):
                break
            rank, i = np.divmod(root, size)
            j, h = after[i, rows], before[i, rows]
            k = after[j, rows]
            new = self.merged[rank]
            ids[i, rows], ids[j, rows] = new, -1
            after[i, rows], before[k, rows] = k, i
            leaves[j, rows] = none * size
            leaves[i, rows] = leaf(new, ids[k, rows], i)
            led = np.flatnonzero(h >= 0)
            h, at = h[led], rows[led]
            leaves[h, at] = leaf(ids[h, at], new[led], h)
        ids = ids.T
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of distinct chunks."""
        # Letters alone, with or without a leading space, are one piece.
        cut = {c: PIECES.findall(c) for c in chunks if not (c[1:].isalpha() and (c[0] == " " or c[0].isalpha()))}
        pieces = {c for c in chunks if c not in cut}.union(*cut.values())
        ids: dict[str, bytes] = {"": b""}
        # Pieces of like length waste the least room when merged together.
        by_size = sorted(pieces, key=len)
        short = bisect_right(by_size, SHORT // 4, key=len)
        for piece in by_size[short:]:
            ids[piece] = np.array(self.merge_piece(piece.encode("utf-8", "replace")), "<u4").tobytes()
        for at in range(0, short, 4000):
            part = by_size[at : min(at + 4000, short)]
            ids |= zip(part, self.merge_short([p.encode("utf-8", "replace") for p in part]), strict=True)
        return [b"".join([ids[p] for p in cut[c]]) if c in cut else ids[c] for c in chunks]

    def _segments(self, text: str) -> list[str | list[str]]:
        """Special tokens as they are; other parts as chunks, all but the first without their leading space."""
        parts = self.split.split(text) if self.split and any(s in text for s in self.special) else [text]
        found: list[str | list[str]] = []
        for part in parts:
            if part in self.special:
                found.append(part)
            elif UNEVEN.search(part):
                first, *rest = CHUNKS.split(part)
                found.append([first, *(c[1:] for c in rest)])
            else:
                found.append(part.split(" "))
        return found

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[list[str | list[str]]] = []
        size = 0
        for text in texts:
            group.append(self._segments(text))
            size += len(text)
            if size > 2_000_000:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, group: list[list[str | list[str]]]) -> list[bytes]:
        chunks = [s for segments in group for s in segments if isinstance(s, list)]
        words = set().union(*chunks)
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words.intersection(self.known)}
        heads = list({s[0] for s in chunks})
        first = dict(zip(heads, self._learn(heads), strict=True))
        new = list(words.difference(self.known))
        self.known |= zip(new, self._learn([" " + c for c in new]), strict=True)
        known = self.known.__getitem__
        out = [
            b"".join(
                self.special[s].to_bytes(4, "little") if isinstance(s, str) else b"".join([first[s[0]], *map(known, s[1:])])
                for s in segments
            )
            for segments in group
        ]
        for chunk in new:
            if len(chunk) > SHORT:
                del self.known[chunk]
        return out

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, special tokens included."""
        return b"".join(self.bytes_of[np.frombuffer(packed, "<u4")].tolist()).decode("utf-8", "replace")


@cache
def _tokenizer(description: str) -> Tokenizer:
    return Tokenizer(description)


def read_description(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, description: str, columns: list[str]) -> DataFrame:
    """``columns`` plus ids (packed little-endian 32-bit) of every whole text, one row per input row.

    The file's special tokens keep their own ids where a text spells them out. Null and empty
    texts give no ids. The description, a few megabytes, is broadcast to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def work(batch):
        tokenizer = _tokenizer(shared.value)
        return {"ids": tokenizer.encode_all([text or "" for text in batch["__text"]])}

    return map_texts(docs, columns, "ids binary", work)


def decode_ids(encoded: DataFrame, description: str, columns: list[str]) -> DataFrame:
    """``columns``, ids and the decoded text of each row of packed ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(description)
    source = encoded.select(*columns, F.col("ids").alias("text"))

    def work(batch):
        tokenizer = _tokenizer(shared.value)
        packed = [bytes(x) if x is not None else b"" for x in batch["__text"]]
        return {"ids": packed, "decoded": [tokenizer.decode(x) for x in packed]}

    return map_texts(source, columns, "ids binary, decoded string", work)


def encode_and_decode(docs: DataFrame, description: str, columns: list[str]) -> DataFrame:
    """``columns``, ids and decoded: ``encode_texts`` and ``decode_ids`` in one step, for a round trip.

    One Python worker does both, so each task holds the vocabulary once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def work(batch):
        tokenizer = _tokenizer(shared.value)
        ids = tokenizer.encode_all([text or "" for text in batch["__text"]])
        return {"ids": ids, "decoded": [tokenizer.decode(x) for x in ids]}

    return map_texts(docs, columns, "ids binary, decoded string", work)


def token_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, read_description(folder), ["doc_id"]).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Remove passages that repeat across documents: each 50-byte string stays where it occurs first.

Texts are cut into short overlapping pieces so that equal 50-byte strings meet in the same task: a
window's anchor is the 25-byte string in it with the smallest hash, and a piece covers neighbouring
windows with the same anchor. Only pieces whose anchor occurs in several documents travel. Each
task sorts the suffixes that start at its pieces' anchors, and what stands before the anchors read
backwards, with the length that neighbours have in common. Equal 50-byte strings have the same anchor
at the same place, so these two orders tell which ones are equal.

An anchor that very many pieces share, such as one in a footer or a licence, would fill a task.
The 50-byte strings over such anchors are compared as single rows instead, so that equal ones are
merged before they travel and no task holds all places of a passage. Each document then learns
which of them it keeps, not the many places where they go.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.jaccard import MAX_BROADCAST_IDS, _mix
from orderlens.llm.rows import map_texts, utf8
from orderlens.sources.tables import read_table

LENGTH, ANCHOR = 50, 25
BEFORE = LENGTH - ANCHOR  # the most bytes of a piece before its anchor
WIDTH = LENGTH + BEFORE  # the longest piece
SEGMENT = 1 << 20
BUCKETS_PER_GB = 100
#: About how many pieces may share an anchor before their strings are compared as single rows.
COMMON = 10_000
#: Common anchors are found in one of so many documents, and in all documents over SEGMENT bytes.
SAMPLE = 64
#: So many places of a text, or strings over common anchors, are worked on at a time.
CHUNK = 100_000
#: Up to so many names of strings that documents keep are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_STRINGS = 500_000
U64 = np.uint64
FACTOR = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(SEGMENT, FACTOR, U64))
INVERSES = np.cumprod(np.full(SEGMENT, pow(FACTOR, -1, 1 << 64), U64))


def pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start, end and anchor's place of each piece of a text; every 50-byte string lies in one."""
    found = []
    for base in range(0, max(len(raw) - LENGTH + 1, 0), SEGMENT - LENGTH + 1):
        b = np.frombuffer(raw, np.uint8, min(SEGMENT, len(raw) - base), base).astype(U64) + U64(1)
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(b * POWERS[: len(b)])])
        hashed = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[: len(b) - ANCHOR + 1])
        low = (hashed & ~U64(SEGMENT - 1)) | np.arange(len(hashed), dtype=U64)
        for step in (1, 2, 4, 8):
            low = np.minimum(low[:-step], low[step:])
        reach = LENGTH - ANCHOR + 1 - 16
        place = (np.minimum(low[:-reach], low[reach:]) & U64(SEGMENT - 1)).astype(np.int64)
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        found.append((hashed[place[edges[:-1]]], base + edges[:-1], base + edges[1:] + LENGTH - 1, base + place[edges[:-1]]))
    if not found:
        return np.zeros(0, U64), *np.zeros((3, 0), np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def sorted_strings(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of strings of equal length, one in each row, and the length each has in common with the one before."""
    width = text.shape[1]
    words = np.zeros((len(text), -(-width // 8) * 8), np.uint8)
    words[:, :width] = text
    order = np.lexsort(words.view(">u8").astype(U64).T[::-1])
    text = text[order]
    same = text[1:] == text[:-1]
    return order, np.append(0, np.where(same.all(axis=1), width, same.argmin(axis=1)))


def _cuts(starts: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Start and end of each part of ``n`` rows; no parts if there are no rows."""
    return list(zip(starts, np.append(starts[1:], n)[: len(starts)], strict=True))


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    bucket = ((hashes >> U64(32)) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    return names, [order[a:b] for a, b in _cuts(starts, len(order))]


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes: pieces overlap, so they take several times their text's size otherwise."""
    return zlib.compress(values.tobytes(), 1)


def _unpacked(packed: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, packed)), kind)


def _by_document(ids: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    order = np.argsort(ids, kind="stable")
    names, starts = np.unique(ids[order], return_index=True)
    cuts = _cuts(starts, len(order))
    return pd.DataFrame({"doc_id": names} | {k: [v[order[a:b]].tobytes() for a, b in cuts] for k, v in columns.items()})


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Hashes of the anchors that about ``COMMON`` pieces or more share."""
    long = F.octet_length("text") > SEGMENT
    sample = docs.where(long | (F.rand(1) < 1 / SAMPLE)).select("text", F.when(long, 1).otherwise(SAMPLE).alias("weight"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"], strict=True):
                anchors, n = np.unique(pieces(utf8(text))[0], return_counts=True)
                yield pd.DataFrame({"anchor": anchors.view(np.int64), "n": n * weight})

    counts = sample.mapInPandas(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = [r["anchor"] for r in counts.where(F.col("n") >= COMMON).collect()]
    return np.array(found, np.int64).view(U64)


def _over_common(raw: bytes, common: np.ndarray) -> list[np.ndarray]:
    """Where the 50-byte strings over common anchors start in a text, up to ``CHUNK`` places at a time."""
    anchor, start, end, _ = pieces(raw)
    chosen = np.isin(anchor, common)
    change = np.zeros(len(raw) + 1, np.int8)
    np.add.at(change, start[chosen], 1)
    np.add.at(change, end[chosen] - LENGTH + 1, -1)
    places = np.flatnonzero(np.cumsum(change, dtype=np.int8))
    return [places[low : low + CHUNK] for low in range(0, len(places), CHUNK)]


def _names(raw: bytes, places: np.ndarray) -> np.ndarray:
    """A 64-bit name for each of the 50-byte strings that start at these places."""
    text = np.zeros((len(places), -(-LENGTH // 8) * 8), np.uint8)
    text[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), LENGTH)[places]
    name = np.zeros(len(places), U64)
    for word in text.view(U64).T:
        name = _mix(name + word)
    return name.view(np.int64)


def _kept_over_common(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id and names of the strings over common anchors that no document with a smaller id has.

    Each string stays in one document only, so this is short however many documents share it. Every document
    with a common anchor has a row, also if all its strings go.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table() -> pd.DataFrame:
            names, ids = zip(*found.values(), strict=True)
            return pd.DataFrame({"string": list(found), "name": names, "doc_id": ids})

        for batch in batches:
            found = {}
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                raw = utf8(text)
                for places in _over_common(raw, common):
                    # No string is as short as an id, so this one stays in its document.
                    found[str(doc_id).encode()] = (0, doc_id)
                    for place, name in zip(places.tolist(), _names(raw, places).tolist(), strict=True):
                        string = raw[place : place + LENGTH]
                        if string not in found or doc_id < found[string][1]:
                            found[string] = (name, doc_id)
                    if len(found) > CHUNK:
                        yield table()
                        found = {}
            if found:
                yield table()

    strings = docs.select("doc_id", "text").mapInPandas(send, "string binary, name bigint, doc_id bigint")
    first = strings.groupBy("string", "name").agg(F.min("doc_id").alias("doc_id"))
    return first.groupBy("doc_id").agg(F.collect_list("name").alias("names")).checkpoint()


def _shared_pieces(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """doc_id and numbers (packed, 32-bit) of the pieces whose anchor occurs in several documents.

    Pieces with an anchor in ``common`` are left out.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low : low + 1000]
                each = [pieces(utf8(t))[0] for t in part["text"]]
                sizes = [len(x) for x in each]
                hashes, ids = np.concatenate(each), np.repeat(part["doc_id"].to_numpy(np.int64), sizes)
                numbers = np.concatenate([np.arange(s, dtype=np.int32) for s in sizes])
                rare = ~np.isin(hashes, common)
                hashes, ids, numbers = hashes[rare], ids[rare], numbers[rare]
                names, rows = _dealt(hashes, buckets)
                columns = {"signs": hashes.astype(np.uint32), "ids": ids, "numbers": numbers}
                yield pd.DataFrame({"bucket": names} | {k: [_packed(v[r]) for r in rows] for k, v in columns.items()})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        signs, ids, numbers = (
            _unpacked(rows[c], t) for c, t in (("signs", np.uint32), ("ids", np.int64), ("numbers", np.int32))
        )
        order = np.argsort(signs, kind="stable")
        starts = np.flatnonzero(np.diff(signs[order].astype(np.int64), prepend=-1))
        several = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
        kept = order[np.repeat(several, np.diff(starts, append=len(order)))]
        return _by_document(ids[kept], numbers=numbers[kept])

    packed = docs.mapInPandas(send, "bucket bigint, signs binary, ids binary, numbers binary")
    return packed.groupBy("bucket").applyInPandas(meet, "doc_id bigint, numbers binary")


def _repeated_in_pieces(text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and end of the spans in which 50-byte strings also occur in a piece with a smaller id.

    ``text`` has a piece in each row, with its anchor at column ``BEFORE`` and 255 where the piece has no byte.
    """
    rows, shared = sorted_strings(text[:, BEFORE:])
    text, ids = text[rows], ids[rows]
    backwards, shared_before = sorted_strings(text[:, :BEFORE][:, ::-1])
    repeated = np.zeros((len(text), BEFORE + 3), np.int8)
    before = np.zeros(len(text), np.int64)
    for start in range(BEFORE + 1):
        inside = np.flatnonzero((text[:, start] != 255) & (text[:, start + LENGTH - 1] != 255))
        if not len(inside):
            continue
        # Strings that start here are equal if they are so from the anchor on and before it.
        before[backwards] = np.cumsum(shared_before < BEFORE - start)
        name = np.cumsum(shared < LENGTH - BEFORE + start)[inside] * (len(text) + 1) + before[inside]
        order = np.argsort(name, kind="stable")
        inside, name = inside[order], name[order]
        starts = np.flatnonzero(np.diff(name, prepend=-1))
        owner = np.repeat(np.minimum.reduceat(ids[inside], starts), np.diff(starts, append=len(name)))
        repeated[inside, start + 1] = owner < ids[inside]
    edge = np.diff(repeated, axis=1)
    (row, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    return rows[row], begin, end + LENGTH - 1


def _cut_out(raw: bytes, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Pieces of a text as ``_repeated_in_pieces`` takes them; 255 occurs in no UTF-8 text."""
    edge = np.full(BEFORE, 255, np.uint8)
    padded = np.concatenate([edge, np.frombuffer(raw, np.uint8), edge])
    found = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[place]
    column = np.arange(WIDTH) + (place - BEFORE)[:, None]
    return np.where((column >= start[:, None]) & (column < end[:, None]), found, np.uint8(255))


def _repeated_spans(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, starts and ends (packed) of byte ranges that also occur in a document with a smaller id.

    ``docs`` has doc_id, text and the numbers of the pieces to compare.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                hashes, ids, places, strings = [], [], [], []
                for doc_id, text, numbers in batch.iloc[low : low + 500][["doc_id", "text", "numbers"]].itertuples(index=False):
                    raw = utf8(text)
                    anchor, start, end, place = pieces(raw)
                    chosen = np.unique(np.frombuffer(b"".join(numbers), np.int32))
                    chosen = chosen[chosen < len(anchor)]
                    if len(chosen):
                        hashes.append(anchor[chosen])
                        ids.append(np.full(len(chosen), doc_id, np.int64))
                        places.append(place[chosen])
                        strings.append(_cut_out(raw, start[chosen], end[chosen], place[chosen]))
                if strings:
                    names, rows = _dealt(np.concatenate(hashes), buckets)
                    columns = {"ids": np.concatenate(ids), "places": np.concatenate(places), "strings": np.concatenate(strings)}
                    yield pd.DataFrame({"bucket": names} | {k: [_packed(v[r]) for r in rows] for k, v in columns.items()})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        ids, places = (_unpacked(rows[c], np.int64) for c in ("ids", "places"))
        row, begin, end = _repeated_in_pieces(_unpacked(rows["strings"], np.uint8).reshape(-1, WIDTH), ids)
        first = places[row] - BEFORE
        return _by_document(ids[row], starts=(first + begin).astype(np.int32), ends=(first + end).astype(np.int32))

    packed = docs.mapInPandas(send, "bucket bigint, ids binary, places binary, strings binary")
    return packed.groupBy("bucket").applyInPandas(meet, "doc_id bigint, starts binary, ends binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A byte goes if a 50-byte string over it also starts in a document with a smaller doc_id. Matches
    never cross documents. Null texts count as empty. Rows that share a doc_id never remove each
    other's text, and a null doc_id counts as the largest.
    """
    top = 2**63 - 1
    docs = docs.select(F.coalesce("doc_id", F.lit(top)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] / 1e9
    buckets = max(24, int(BUCKETS_PER_GB * size))

    common = common_anchors(docs)
    shared = _shared_pieces(docs, buckets, common).groupBy("doc_id").agg(F.collect_list("numbers").alias("numbers")).checkpoint()
    ids = shared.select("doc_id")
    if len(common):
        kept = _kept_over_common(docs, common)
        ids = ids.union(kept.select("doc_id")).distinct().checkpoint()
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    # Texts meet their pieces and their spans in one query, so that Spark shuffles them once for both.
    texts = docs.join(ids, "doc_id", "left_semi")
    spans = _repeated_spans(texts.join(shared, "doc_id"), buckets)
    spans = spans.groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))
    texts = texts.join(spans, "doc_id", "left")
    if len(common):
        few = (kept.agg(F.sum(F.size("names"))).first()[0] or 0) <= MAX_BROADCAST_STRINGS
        texts = texts.join(F.broadcast(kept) if few else kept, "doc_id", "left")
    else:
        texts = texts.withColumn("names", F.lit(None).cast("array<bigint>"))

    def cut(batch):
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, starts, ends, names in zip(*(batch[c] for c in ("__text", "starts", "ends", "names")), strict=True):
            raw = utf8(text)
            change = np.zeros(len(raw) + 1, np.int64)
            for places, step in ((starts, 1), (ends, -1)):
                places = np.frombuffer(b"".join(places if places is not None else ()), np.int32)
                np.add.at(change, places[places <= len(raw)], step)
            for places in _over_common(raw, common) if names is not None else ():
                places = places[~np.isin(_names(raw, places), names)]
                change[places] += 1
                change[places + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out["n_bytes"].append(len(raw))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept"].append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
        return out

    kinds = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    changed = map_texts(texts, ["doc_id", "starts", "ends", "names"], kinds, cut)
    whole = docs.join(ids, "doc_id", "left_anti").selectExpr(
        "doc_id", "cast(octet_length(text) as bigint) n_bytes", "0L n_removed", "0L n_spans", "cast(text as binary) kept"
    )
    result = whole.unionByName(changed.drop("starts", "ends", "names"))
    return result.withColumn("doc_id", F.when(F.col("doc_id") < top, F.col("doc_id")))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what remains."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

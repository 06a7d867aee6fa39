"""Near-duplicate documents: a Jaccard join on sets of five-word shingles with PartEnum signatures.

Two sets of similarity 0.75 or more differ in at most a third of the smaller set's shingles. So if
the space of shingles is cut into enough parts, they differ in one shingle at most in at least one part.
Each part is cut again, and each set signs what every choice of all subparts but one holds, in every size
band that a similar set can lie in. In one such choice, the two sets are the same.
Sets that share a signature are candidates, and each candidate is checked on the full sets.

A part that holds only common phrases can be the same in very many sets. Each candidate is therefore
compared with one of its group at first. Pairs that this leaves unconnected are found by a second set of
signatures: the rarest quarter of each set's shingles, of which two similar sets share at least one.
Members already known to be connected are never compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.rows import ASCII_LOWER, in_parts, map_texts, utf8
from orderlens.sources.tables import read_table
from orderlens.storage import new_output_dir

SHINGLE = 5
#: Shingles are cut into so many times the parts that could suffice, as some stay empty.
SPARE = 1.5
SUBPARTS = 4
#: So many cuts are tried for a set before it signs its shingles one by one.
TURNS = 4
#: Signatures are dealt out in so many buckets for each GB of text, so that one fits in a task's memory.
BUCKETS_PER_GB = 200
#: How common a shingle is gets counted in a table of this many places, so that its size is fixed.
LOADS, SLICES = 1 << 18, 64
#: Length of a set's sketch in 64-bit words, a power of two.
WORDS = 16
#: Two sets that met in one of the last so many groups of both are not paired again.
REMEMBERED = 8
#: Documents to check are found with a broadcast of their ids up to this number, about 100 MB.
MAX_BROADCAST_IDS = 5_000_000
U64 = np.uint64


HALF, ODD = U64(32), U64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> HALF)
    x *= ODD
    x ^= x >> HALF
    x *= ODD
    x ^= x >> HALF
    return x


def _fresh(x: np.ndarray) -> np.ndarray:
    """Which values of a sorted array differ from the one before."""
    fresh = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=fresh[1:])
    return fresh


def _distinct(x: np.ndarray) -> np.ndarray:
    """``np.unique``, which hashes whole numbers first and is several times slower on short arrays."""
    x = np.sort(x)
    return x[_fresh(x)]


#: Lower-cases A to Z and makes every kind of white space a blank.
_PLAIN = ASCII_LOWER[:9] + b" " * 5 + ASCII_LOWER[14:]
#: A 64-bit value for each byte; blanks add nothing to a word.
_VALUES = _mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_VALUES[ord(" ")] = 0


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``ODD`` to the powers 1, 2, ... and to 0, -1, ..., modulo 2**64."""
    up, down = np.full(size, ODD), np.full(size, U64(pow(int(ODD), -1, 1 << 64)))
    down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


#: Enough for most texts; longer ones have their own made.
_POWERS = _powers(1 << 16)


def _word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word, made from its bytes and their places in it."""
    raw = np.frombuffer(utf8(text).translate(_PLAIN).strip(b" "), np.uint8)
    if not len(raw):
        return np.zeros(0, U64)
    blank = raw == ord(" ")
    starts = np.concatenate([[0], np.flatnonzero(blank[:-1] > blank[1:]) + 1])
    up, down = _POWERS if len(raw) <= len(_POWERS[0]) else _powers(len(raw))
    # Bytes count by their places in the text, and each word's sum is moved back to where the text begins.
    return _mix(np.add.reduceat(_VALUES.take(raw) * up[: len(raw)], starts) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit codes of a text's distinct five-word shingles; of all its words if there are fewer."""
    codes = _word_codes(text)
    if not len(codes):
        return codes
    width = min(SHINGLE, len(codes))
    total = np.full(len(codes) - width + 1, width, U64)
    for i in range(width):
        total *= U64(0x9E3779B97F4A7C15)
        total += codes[i : len(codes) - width + 1 + i]
    return _distinct(_mix(total))


@cache
def _bands() -> list[tuple[int, int]]:
    """Each size band's largest size, and how many parts the shingles of its sets are cut into.

    The larger set of a similar pair is of at most 4/3 of the other's size, as is each band's range.
    """
    found, low = [], 1
    while low < 1 << 40:
        high = max(low, 4 * low // 3 - 1)
        # Similar sets of up to that size differ in two or more shingles in ``spoiled`` parts at most.
        spoiled = 2 * high // 7 // 2
        found.append((high, int(SPARE * (spoiled + 1))))
        low = high + 1
    return found


def _band_signatures(codes: np.ndarray, band: int, turn: int) -> tuple[np.ndarray, bool]:
    """One band's signatures, and whether they suffice for every similar set.

    A part is cut into ``SUBPARTS``. If two sets differ there in one shingle at most, they agree in all
    subparts but one, so each choice of all but one is signed. Where nothing is left nothing is signed;
    so it takes enough parts in which two subparts hold shingles.
    """
    high, parts = _bands()[band]
    if turn:
        codes = np.sort(_mix(codes + U64(turn)))
    place = (((codes >> HALF) * U64(parts * SUBPARTS)) >> HALF).astype(np.int64)
    starts = np.flatnonzero(_fresh(place))
    sums, filled = np.zeros(parts * SUBPARTS, U64), np.zeros(parts * SUBPARTS, np.int8)
    sums[place[starts]], filled[place[starts]] = np.add.reduceat(_mix(codes + U64(1)), starts), 1
    # One row for each subpart, as numpy adds up long rows faster than short ones.
    sums, filled = (x.reshape(-1, SUBPARTS).T.copy() for x in (sums, filled))
    held = filled.sum(axis=0, dtype=np.int8)
    name = _mix(np.arange(parts, dtype=U64) * U64(1024) + U64(band * 8 + turn))
    found = _mix((sums.sum(axis=0) + name - sums)[held > filled])
    return found, np.count_nonzero(held > 1) > 2 * high // 7 // 2


def signatures(codes: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set: any set with similarity 0.75 or more shares at least one.

    Where a cut into parts doesn't suffice, the set also signs by another one. The same goes for a
    similar set, so either a cut suffices for one of them, or both sign all their shingles in the end.
    """
    n, found = len(codes), []
    if n < 4:
        # A similar set that is no larger than 3 is equal; one of 4 is cut into one part.
        found.append(_mix(codes.sum(dtype=U64, keepdims=True)))
    for band in range(bisect_left(_bands(), (n,)), bisect_left(_bands(), (4 * n // 3,)) + 1):
        if _bands()[band][0] < 4:
            continue
        for turn in range(TURNS):
            signs, enough = _band_signatures(codes, band, turn)
            found.append(signs)
            if enough:
                break
        else:
            found.append(_mix(codes + U64(band + 1)))
    return _distinct(np.concatenate(found))


def rare_shingles(codes: np.ndarray, load: np.ndarray) -> np.ndarray:
    """The rarest quarter of a sorted set, and one more: sets with similarity 0.75 or more share at least one.

    ``load`` says how common the shingles are. It only sets the order, so collisions in it lose nothing.
    """
    order = np.argsort(load[codes >> U64(46)], kind="stable")
    return _mix(codes[order[: len(codes) // 4 + 1]])


def _shingle_load(docs: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each place of a table of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        load = np.zeros(LOADS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(load, (shingle_set(text) >> U64(46)).astype(np.int64), 1)
        yield pd.DataFrame({"slice": range(SLICES), "load": [x.tobytes() for x in load.reshape(SLICES, -1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["load"])
        return pd.DataFrame({"slice": rows["slice"][:1], "load": [total.tobytes()]})

    schema = "slice int, load binary"
    rows = in_parts(docs.select("text"), schema, count).groupBy("slice").applyInPandas(add, schema).collect()
    load = np.zeros((SLICES, LOADS // SLICES), np.int64)
    for row in rows:
        load[row["slice"]] = np.frombuffer(row["load"], np.int64)
    return load.ravel()


def _key(codes: np.ndarray) -> int:
    return int((_mix(codes + U64(7)).sum(dtype=U64) >> U64(1)).astype(np.int64)) if len(codes) else -1


def _counts(codes: np.ndarray) -> bytes:
    """How many of a set's shingles lie in each of 256 or more equal parts, at most 255.

    The counts of two sets differ by at most as much in total as the sets do. Large sets have more
    parts, as their counts would otherwise be alike by chance.
    """
    bits = max(8, len(codes).bit_length() - 2)
    counts = np.bincount((codes >> U64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """In how many shingles two sets differ at least, by their counts in parts that both have."""
    parts = min(len(x), len(y))
    x, y = (np.frombuffer(c, np.uint8).reshape(parts, -1).sum(axis=1, dtype=np.int64) for c in (x, y))
    return int(np.abs(x - y).sum())


def _sketch(codes: np.ndarray) -> np.ndarray:
    """A bit for each of 64 * ``WORDS`` equal parts: whether an odd number of the set's shingles lies in it.

    A shingle that only one of two sets has flips one bit, so sketches differ in no more bits than the sets do.
    """
    part = (codes >> U64(64 - (64 * WORDS).bit_length() + 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=64 * WORDS) & 1).astype(np.uint8)).view(np.int64)


#: Ids travel as text and counts without nulls, as pandas would turn whole numbers among nulls into inexact ones.
DEALT = "bucket bigint, signs binary, keys binary, runs binary, doc_id string, n_shingles bigint, key bigint, counts binary, sketch array<bigint>"
MET = "members array<bigint>, doc_id string, n_shingles bigint, key bigint, counts binary, sketch array<bigint>"


def _candidates(docs: DataFrame, buckets: int, signs_of: Callable[[np.ndarray], np.ndarray] = signatures) -> DataFrame:
    """Two kinds of rows: each document's set (size, key and counts), and lists of set keys that share a signature.

    Signatures travel packed: four bytes each, and for every set its key and how many of them are its own.
    A bucket's signatures are sorted in one task; the rows of documents are dealt evenly among the buckets.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = 0
        for part in batches:
            each = [shingle_set(t) for t in part["text"]]
            names = [_key(s) for s in each]
            rows = {"bucket": np.arange(at, at + len(part)) % buckets, "doc_id": part["doc_id"].to_numpy()}
            rows |= {"n_shingles": [len(s) for s in each], "key": names, "counts": [_counts(s) for s in each]}
            rows["sketch"] = [_sketch(s) for s in each]
            at += len(part)
            yield pd.DataFrame(rows | dict.fromkeys(("signs", "keys", "runs")))
            sets = {k: s for k, s in zip(names, each, strict=True) if len(s)}
            if not sets:
                continue
            signed = [signs_of(s) for s in sets.values()]
            keys = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in signed])
            signs = np.concatenate(signed)
            # Numbers of 16 bits or less are sorted much faster.
            bucket = ((signs >> HALF) % U64(buckets)).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            bucket, signs, keys = bucket[order].astype(np.int32), signs[order].astype(np.uint32), keys[order]
            runs = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(keys, prepend=keys[0]) != 0))
            sizes = np.diff(runs, append=len(keys)).astype(np.int32)
            found, starts = np.unique(bucket[runs], return_index=True)
            spans = list(zip(starts, [*starts[1:], len(runs)], strict=True))
            ends = np.append(runs, len(keys))
            packed = {
                "bucket": found,
                "signs": [signs[ends[a] : ends[b]].tobytes() for a, b in spans],
                "keys": [keys[runs[a:b]].tobytes() for a, b in spans],
                "runs": [sizes[a:b].tobytes() for a, b in spans],
            }
            yield pd.DataFrame(packed | {"doc_id": None, "n_shingles": 0, "key": 0, "counts": None, "sketch": None})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        described = rows["signs"].isna()
        packed = rows[~described]
        signs, sizes, keys = (
            np.frombuffer(b"".join(packed[c]), t) for c, t in (("signs", np.uint32), ("runs", np.int32), ("keys", np.int64))
        )
        order = np.argsort(signs)
        signs, keys = signs[order], np.repeat(keys, sizes)[order]
        shared = np.concatenate([[False], signs[1:] == signs[:-1]])[: len(signs)]
        shared[:-1] |= shared[1:]
        signs, keys = signs[shared], keys[shared]
        order = np.lexsort((keys, signs))
        signs, keys = signs[order], keys[order]
        fresh = (np.diff(signs.astype(np.int64), prepend=-1) != 0) | (np.diff(keys, prepend=keys[:1]) != 0)
        signs, keys = signs[fresh], keys[fresh]
        starts = np.flatnonzero(np.diff(signs.astype(np.int64), prepend=-1))
        # Near copies share many signatures: each group is listed once, told apart by a sum over its keys.
        sums = np.add.reduceat(_mix(keys.view(U64)), starts) if len(starts) else keys
        sizes = np.diff(starts, append=len(keys))
        distinct = np.unique(sums, return_index=True)[1]
        members = [keys[starts[i] : starts[i] + sizes[i]] for i in distinct if sizes[i] > 1]
        known = rows.loc[described, ["doc_id", "n_shingles", "key", "counts", "sketch"]]
        blank = {"doc_id": None, "n_shingles": 0, "key": 0, "counts": None, "sketch": None}
        lists = pd.DataFrame(blank, index=range(len(members)))
        out = pd.concat([known, lists], ignore_index=True)
        # Arrays and nulls only share a column of objects.
        out["members"] = pd.Series([None] * len(known) + members, dtype=object)
        return out

    dealt = in_parts(docs.select(F.col("doc_id").cast("string"), "text"), DEALT, sign)
    return dealt.groupBy("bucket").applyInPandas(meet, MET)


def _having(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids; texts are only shuffled for it if the ids are too many to broadcast."""
    small = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi")


def _links(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set keys whose sets are similar enough.

    The counts rule out most pairs exactly; only the others' texts are read again. ``described`` has
    doc_id, key and counts of one document for each set.
    """

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = (batch["n"] + batch["m"]).to_numpy()
            least = np.fromiter(map(_least_difference, batch["x"], batch["y"]), np.int64, len(batch))
            yield batch.loc[7 * least <= size, ["a", "b"]]

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["codes_a"], batch["codes_b"], strict=True):
                x, y = np.frombuffer(x, U64), np.frombuffer(y, U64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    def codes(batch):
        sets = [shingle_set(t) for t in batch["__text"]]
        return {"key": [_key(s) for s in sets], "codes": [s.tobytes() for s in sets]}

    n, m = (
        described.select(F.col("key").alias(k), F.col("n_shingles").alias(size), F.col("counts").alias(counts))
        for k, size, counts in (("a", "n", "x"), ("b", "m", "y"))
    )
    near = pairs.join(n, "a").join(m, "b").where("4 * least(n, m) >= 3 * greatest(n, m)")
    near = near.mapInPandas(possible, "a bigint, b bigint").checkpoint()
    keys = near.select(F.col("a").alias("key")).union(near.select("b")).distinct()
    wanted = described.join(keys, "key").select("doc_id").distinct().checkpoint()
    sets = map_texts(_having(docs, wanted), [], "key bigint, codes binary", codes)
    sets = sets.dropDuplicates(["key"])
    a, b = (sets.select(F.col("key").alias(s), F.col("codes").alias(f"codes_{s}")) for s in "ab")
    return near.join(a, "a").join(b, "b").mapInPandas(similar, "a bigint, b bigint").checkpoint()


def _apart(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """group, n, place, key and component of the members of groups that lie in several of the components ``joined``."""
    placed = (
        groups.withColumn("group", F.xxhash64("members"))
        .select("group", F.size("members").alias("n"), F.posexplode("members").alias("place", "key"))
        .join(joined, F.col("key") == F.col("node"), "left")
        .select("group", "n", "place", "key", F.coalesce("component", "key").alias("component"))
    )
    several = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(several.where("low < high").select("group"), "group")


def _described(placed: DataFrame, described: DataFrame) -> DataFrame:
    """``placed`` with each set's size and sketch, and the groups it is in just ``before`` this one, by their names."""
    before = Window.partitionBy("key").orderBy("group").rowsBetween(-REMEMBERED, -1)
    placed = placed.withColumn("before", F.collect_list("group").over(before))
    return placed.join(described.select("key", "n_shingles", "sketch"), "key").checkpoint()


def _across(placed: DataFrame, first: int, last: int) -> DataFrame:
    """Pairs (a, b) of the members at places ``first`` to ``last`` and later ones in other components.

    Pairs whose sizes or sketches rule similarity out are never formed. Similar sets meet in many groups;
    they are left to an earlier group if both remember one. The first group of a pair always forms it.
    """
    hubs = placed.where((F.col("place") >= first) & (F.col("place") < last)).select(
        "group",
        F.col("place").alias("from"),
        F.col("key").alias("a"),
        F.col("component").alias("of"),
        F.col("n_shingles").alias("m"),
        F.col("sketch").alias("other"),
        F.col("before").alias("met"),
    )
    differ = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other")[i])) for i in range(WORDS))
    met = hubs.join(placed, "group").where("place > `from` and component <> `of`")
    met = met.where("4 * least(n_shingles, m) >= 3 * greatest(n_shingles, m)").where(7 * differ <= F.col("n_shingles") + F.col("m"))
    met = met.where(~F.arrays_overlap("before", "met"))
    return met.select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b"))


def _joined_by_rare_shingles(
    placed: DataFrame, joined: DataFrame, docs: DataFrame, described: DataFrame, buckets: int
) -> DataFrame:
    """The components ``joined``, with those connected between which ``placed`` sets are similar.

    Every group is worked through until its members are connected or have all been compared.
    """
    chosen = described.join(placed.select("key").distinct(), "key", "left_semi").select("doc_id").checkpoint()
    docs = _having(docs, chosen)
    load = _shingle_load(docs)
    met = _candidates(docs, buckets, lambda codes: rare_shingles(codes, load))
    groups = met.where("members is not null").select("members").distinct().checkpoint()
    placed, first, last = _described(_apart(groups, joined), described), 0, 32
    while (placed.agg(F.max("n")).first()[0] or 0) > first + 1:
        more = _links(_across(placed, first, last).distinct(), docs, described)
        if not more.isEmpty():
            # The components so far are links too, and fewer.
            joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a > b").union(more))
            placed = _described(_apart(groups, joined), described)
        first, last = last, 32 * last
    return joined


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) per input row.

    Documents link if their shingle sets have a Jaccard similarity of 0.75 or more. Null and empty
    texts have no shingles and link with nothing, not even with each other. Rows that repeat a
    doc_id keep their own row each. A null doc_id never names a component of rows with ids.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "shingle-sets")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] / 1e9
    buckets = max(48, int(BUCKETS_PER_GB * size))
    _candidates(docs, buckets).write.parquet(path)
    met = spark.read.schema(MET).parquet(path).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    known = met.where("members is null").select("doc_id", "n_shingles", "key")
    groups = met.where("members is not null").select("members").distinct().checkpoint()

    described = met.where("members is null and n_shingles > 0 and doc_id is not null")
    described = described.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles", "counts", "sketch")).alias("d"))
    described = described.select("key", "d.*").checkpoint()
    first = known.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    hub = F.col("members")[0]
    pairs = groups.select(hub.alias("a"), F.explode(F.slice("members", 2, F.size("members"))).alias("b")).distinct()
    links = _links(pairs, docs, described)
    joined = components(links)
    apart = _apart(groups, joined).checkpoint()
    if not apart.isEmpty():
        joined = _joined_by_rare_shingles(apart, joined, docs, described, buckets)

    named = (
        first.join(joined, F.col("key") == F.col("node"), "left")
        .select("key", "doc_id", F.coalesce("component", "key").alias("component"))
        .checkpoint()
    )
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("key", "component_id")
    return known.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

"""Ranked lexical search by pipelined term partitioning.

An inverted index of the query items' terms is cut two ways: by blocks of documents and, within a
block, by term owners. Items travel in bundles. A bundle carries the sums of the documents found so
far in a block; it visits the block's term owners one after the other through ``cogroup``, and each
adds what its own terms contribute. All sums are whole numbers, so their order doesn't matter. After
the last owner the best documents of each block are left, and of these the best of all.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.decontamination import words_of
from orderlens.llm.licenses import WORD_BYTES
from orderlens.llm.rows import utf8
from orderlens.sources.tables import read_table
from orderlens.storage import new_output_dir

#: Stages that a bundle passes; the terms are dealt out among them.
OWNERS = 3
#: Documents to a block at most, and items to a bundle: a task holds a sum for each pair of them.
BLOCK_DOCUMENTS, BUNDLE_ITEMS = 4096, 256
#: Query items in one pass over the documents. Their terms are sent to every executor: about 20 MB.
ITEMS_PER_PASS = 20_000
#: Terms of long texts are counted piece by piece.
PIECE = 1 << 20
#: Stands for a null doc_id, and so comes first among equal scores.
NO_ID = -(1 << 63)
POSTINGS = """block bigint, owner int, n_docs bigint, n_terms bigint, ids binary, lengths binary,
    terms array<int>, held array<int>, docs binary, times binary"""
BUNDLES = "block bigint, bundle int, cells binary, sums binary"


def count_terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text; null and empty texts have none."""
    raw, counts, start = utf8(text).translate(WORD_BYTES), Counter(), 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        counts.update(raw[start:end].split())
        start = end
    return counts


def _index(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """The terms in ``codes`` by block and owner: which documents hold each, how often.

    Every owner's row also has the block's doc_ids, ascending, and the documents' lengths. A block is
    a run of one task's documents, so no block depends on how ids or texts repeat.
    """

    def rows(block: int, counted: list[tuple[int, int, list[int], list[int]]]) -> pd.DataFrame:
        counted.sort(key=lambda x: x[0])
        ids, lengths = (np.array([x[i] for x in counted], np.int64) for i in (0, 1))
        docs_ = np.repeat(np.arange(len(counted), dtype=np.uint16), [len(x[2]) for x in counted])
        terms, times = (np.fromiter((v for x in counted for v in x[i]), np.int32, len(docs_)) for i in (2, 3))
        order = np.argsort(terms, kind="stable")
        made = []
        for owner in range(OWNERS):
            own = order[terms[order] % OWNERS == owner]
            names, held = np.unique(terms[own], return_counts=True)
            found = names, held, docs_[own].tobytes(), times[own].tobytes()
            made.append((block, owner, len(ids), lengths.sum(), ids.tobytes(), lengths.tobytes(), *found))
        return pd.DataFrame(made, columns=[c.split()[0] for c in POSTINGS.split(",")])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, counted = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                counts = count_terms(text)
                if counts:
                    known = [(codes[t], n) for t, n in counts.items() if t in codes]
                    counted.append((doc_id, counts.total(), [t for t, _ in known], [n for _, n in known]))
                if len(counted) == BLOCK_DOCUMENTS:
                    yield rows(block, counted)
                    block, counted = block + 1, []
        if counted:
            yield rows(block, counted)

    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id")
    return docs.select(ids, "text").mapInPandas(index, POSTINGS)


def _search(docs: DataFrame, items: list[tuple[object, list[str]]], top: int) -> DataFrame:
    """item (its place in ``items``), doc_id and score: each item's ``top`` documents of every block."""
    spark = docs.sparkSession
    vocabulary = sorted({t for _, terms in items for t in terms})
    path = new_output_dir(spark, "search-index")
    _index(docs, {t.encode(): i for i, t in enumerate(vocabulary)}).write.parquet(path)
    index = spark.read.schema(POSTINGS).parquet(path)

    n, total = index.where("owner = 0").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n, total = n or 0, total or 0
    frequency = np.zeros(len(vocabulary), np.int64)
    by_term = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held"))
    for term, held in by_term.toLocalIterator():
        frequency[term] = held
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency]

    code = {t: i for i, t in enumerate(vocabulary)}
    n_bundles = -(-len(items) // BUNDLE_ITEMS)
    wanted: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(n_bundles)]  # a term's items
    for i, (_, terms) in enumerate(items):
        for t in terms:
            wanted[i // BUNDLE_ITEMS][code[t]].append(i % BUNDLE_ITEMS)

    def visit(bundles: pd.DataFrame, postings: pd.DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Let a bundle take what one owner of its block adds: sums by item and document, and doc_ids."""
        bundle, own = bundles.iloc[0], postings.iloc[0]
        ids, lengths = (np.frombuffer(own[c], np.int64) for c in ("ids", "lengths"))
        sums = np.zeros((BUNDLE_ITEMS, len(ids)), np.int64)
        sums.ravel()[np.frombuffer(bundle["cells"], np.uint32)] = np.frombuffer(bundle["sums"], np.int64)
        norm = 8 * (100 - 90 + 90 * lengths * n // total)
        holders, times = np.frombuffer(own["docs"], np.uint16), np.frombuffer(own["times"], np.int32).astype(np.int64)
        impact = 1_000_000_000 * times // (1000 * times + norm[holders])
        ends = np.cumsum(own["held"])
        for term, start, end in zip(own["terms"], ends - own["held"], ends, strict=True):
            for item in wanted[bundle["bundle"]].get(term, ()):
                sums[item, holders[start:end]] += weights[term] * impact[start:end]
        return bundle["block"], bundle["bundle"], sums, ids

    def carry_on(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        block, bundle, sums, _ = visit(bundles, postings)
        cells = np.flatnonzero(sums)
        found = cells.astype(np.uint32).tobytes(), sums.ravel()[cells].tobytes()
        return pd.DataFrame([(block, bundle, *found)], columns=["block", "bundle", "cells", "sums"])

    def finish(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        _, bundle, sums, ids = visit(bundles, postings)
        best = np.argsort(-sums, axis=1, kind="stable")[:, :top]  # equal scores: doc_ids ascend
        scores = np.take_along_axis(sums, best, 1)
        item = np.broadcast_to(np.arange(BUNDLE_ITEMS)[:, None] + bundle * BUNDLE_ITEMS, best.shape)
        hit = scores > 0
        return pd.DataFrame({"item": item[hit], "doc_id": ids[best[hit]], "score": scores[hit]})

    # Each owner's rows meet each bundle that is in their block.
    to_all = F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle")
    nothing = F.lit(b"")
    bundles = index.where("owner = 0").select("block", to_all, nothing.alias("cells"), nothing.alias("sums"))
    for owner in range(OWNERS):
        last = owner == OWNERS - 1
        own = index.where(F.col("owner") == owner).select("*", to_all)
        met = bundles.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle"))
        bundles = met.applyInPandas(*((finish, "item int, doc_id bigint, score bigint") if last else (carry_on, BUNDLES)))
    return bundles


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of ``docs`` for each item of ``queries``: item_id, rank, doc_id, score.

    Both tables have a text; ``docs`` has a whole-number doc_id. Documents that score 0 are left out.
    Equal scores rank by ascending doc_id, null first. Rows of ``queries`` with the same item_id, null
    included, are one item with the terms of all their texts. Null and empty texts hold no terms.
    Repeated rows of ``docs`` are documents of their own.
    """
    spark = docs.sparkSession
    terms = queries.select("item_id", F.explode(words_of(F.col("text"))).alias("term"))
    items = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    n_passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for i in range(n_passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == i).collect()
        if part:
            names = spark.createDataFrame(
                [(k, r["item_id"]) for k, r in enumerate(part)], f"item int, item_id {dict(items.dtypes)['item_id']}"
            )
            by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            best = _search(docs, part, top).withColumn("rank", F.row_number().over(by_score))
            found.append(best.where(F.col("rank") <= top).join(F.broadcast(names), "item"))
    if not found:
        kind = dict(queries.dtypes)["item_id"]
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    doc_id = F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", doc_id, "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

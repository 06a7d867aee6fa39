"""Benchmark decontamination: which documents hold passages of benchmark items.

A prefix-filtered join on DataFrame functions only. Each item gives windows of 13 words. A window
must occur whole, so one word is a sufficient prefix of it: its rarest one, by counts over all
documents. Documents are joined on that word; its place in the window and the window's length
bound where a match can lie, and the words there are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

WINDOW = 13
#: Benchmark windows compared in one pass over the documents; their words are broadcast, at most about 100 MB.
WINDOWS_PER_PASS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The text's words, A-Z lower-cased; an empty array for null."""
    cut = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD)
    return F.array_remove(cut, "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (window: array of words) with the items (items: array of string) that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    return (
        items.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start") + 1, WINDOW).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_key, n_hit and items of the documents that hold any benchmark window.

    ``n_hit`` counts the document's words inside any occurrence of a window, ``items`` lists the
    items (as strings) with an occurring window. ``text_key`` is a hash of the text, so that rows
    which repeat a doc_id with another text stay apart; equal rows give one row here.
    """
    windows = benchmark_windows(benchmark).checkpoint()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    n_passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))

    def of_pass(table: DataFrame, column: str, i: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64(column), F.lit(n_passes)) == i) if n_passes > 1 else table

    found = []
    counts = [
        texts.select(F.explode("words").alias("word"))
        .join(F.broadcast(of_pass(vocabulary, "word", i)), "word")
        .groupBy("word")
        .count()
        for i in range(n_passes)
    ]
    frequency = reduce(DataFrame.unionByName, counts).checkpoint()
    # A window with a word that no document holds can't occur, so the inner join and the count drop it.
    rarest = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(frequency, "word")
        .groupBy("window", "items")
        .agg(F.min(F.struct("count", "offset", "word")).alias("rare"), F.count("*").alias("present"))
        .where("present = size(window)")
        .select("window", "items", F.col("rare.offset").alias("offset"), F.col("rare.word").alias("word"))
        .checkpoint()
    )
    for i in range(n_passes):
        places = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
        start = F.col("at") - F.col("offset")
        found.append(
            places.join(F.broadcast(of_pass(rarest, "window", i)), "word")
            .where((start >= 0) & (start + F.size("window") <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("doc_id", "text_key", start.alias("start"), (start + F.size("window")).alias("end"), "items")
        )
    hits = reduce(DataFrame.unionByName, found).distinct()
    # Spans in order: each adds the words beyond the furthest end so far.
    covered = """aggregate(sort_array(spans), struct(0L as hit, 0 as reach), (a, s) -> struct(
        a.hit + greatest(s.end - greatest(s.start, a.reach), 0) as hit, greatest(a.reach, s.end) as reach)).hit"""
    return (
        hits.groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("items").alias("items"))
        .select("doc_id", "text_key", F.expr(covered).alias("n_hit"), F.array_distinct(F.flatten("items")).alias("items"))
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every input row and column of ``docs`` plus n_words, n_hit, items and contaminated.

    A document is contaminated if it has hit words and they are at least a twentieth of its words.
    Null and empty texts have no words and are clean. Added columns replace input columns of the
    same names.
    """
    base = docs.drop("n_words", "n_hit", "items", "contaminated", "text_key")
    hits = contaminated_words(base, benchmark).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    return (
        base.withColumns({"text_key": F.xxhash64("text"), "n_words": n_words})
        .join(hits, same, "left")
        .drop("hit_id", "hit_key", "text_key")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("bigint"), "items": F.coalesce("items", F.array().cast("array<string>"))})
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items found, and whether it is contaminated."""
    marked = mark_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) as bigint) as n_items",
        "sha2(array_join(array_sort(items), ','), 256) as items_sha256",
        "contaminated",
    )

"""Language of web pages by Bayesian fusion of several kinds of evidence.

Text likelihoods come from character trigrams counted over labelled documents. They are combined
with the language that the markup declares and with a prior for the page's host. Host priors are
shares counted over all pages, smoothed towards those of the address suffix, and these towards
the shares of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rows import map_texts, utf8
from orderlens.sources.tables import read_table
from orderlens.storage import new_output_dir

TRIGRAM_BITS = 14
SLICES = 16
#: Pseudo-counts: pages that a suffix's and a host's own counts are mixed with.
SMOOTHING = 20.0
#: The trigrams of a text are not independent; their evidence counts as that of at most so many.
MAX_EVIDENCE = 60
HIDDEN = re.compile(r"(?is)<(script|style|title|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
DECLARED = re.compile(r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""")


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the text's byte trigrams, lower-cased."""
    b = np.frombuffer(utf8(text.lower() if text else text), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    return ((b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every trigram code in each, counted over all labelled texts."""
    size = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if lang not in totals:
                    totals[lang] = np.zeros(size, np.int64)
                totals[lang] += np.bincount(trigrams(text), minlength=size)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "part": range(SLICES), "n": list(total.reshape(SLICES, -1))})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[:1].assign(n=[np.sum(list(group["n"]), axis=0)])

    kind = "lang string, part int, n array<bigint>"
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = labelled.mapInPandas(count, kind).groupBy("lang", "part").applyInPandas(add, kind).toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return [], np.zeros((0, size))
    rows = rows.sort_values(["lang", "part"])
    counts = np.vstack(rows["n"].to_numpy()).reshape(len(languages), size) + 0.5
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, lang, confidence, text_lang, declared and host of every page, one row per input row.

    ``docs`` (text, lang) teaches the languages. Without text, declaration and host the shares of all
    pages decide. Null or broken addresses share one host, the empty one. If ``docs`` names no language,
    lang is null.
    """
    spark = pages.sparkSession
    languages, likelihood = trigram_model(docs)
    if not languages:
        nothing = "cast(null as string) as lang, cast(null as double) as confidence, cast(null as string) as text_lang"
        return pages.selectExpr("page_id", *nothing.split(", "), "cast(null as string) as declared", "'' as host")

    def host_of(url: str | None) -> str:
        try:
            return urlsplit(url or "").hostname or ""
        except ValueError:
            return ""

    def work(batch):
        logs, declared = [], []
        for html in batch["__text"]:
            codes = trigrams(unescape(HIDDEN.sub(" ", html or "")))
            scores = likelihood[:, codes].sum(axis=1) * min(1, MAX_EVIDENCE / max(len(codes), 1))
            logs.append(scores - np.logaddexp.reduce(scores))
            said = DECLARED.search(html or "")
            declared.append(said[1].lower() if said else "")
        return {"logs": logs, "declared": declared, "host": [host_of(u) for u in batch["url"]]}

    path = new_output_dir(spark, "page-evidence")
    source = pages.select("page_id", "url", F.col("html").alias("text"))
    map_texts(source, ["page_id", "url"], "logs array<double>, declared string, host string", work).drop("url").write.parquet(path)
    evidence = spark.read.schema("page_id bigint, logs array<double>, declared string, host string").parquet(path)
    evidence = evidence.withColumn("suffix", F.element_at(F.split("host", r"\."), -1))

    shares = [F.sum(F.exp(F.col("logs")[i])) for i in range(len(languages))]
    overall = evidence.agg(F.array(*shares).alias("n")).first()[0] or [1.0] * len(languages)
    total = sum(map(lambda x: x or 0.0, overall)) or 1.0
    base = F.array(*(F.lit((x or 0.0) / total) for x in overall))

    def smoothed(counts: str, prior: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda x, p: (x + SMOOTHING * p) / (size + SMOOTHING))

    suffixes = evidence.groupBy("suffix").agg(F.array(*shares).alias("n")).select("suffix", smoothed("n", base).alias("above"))
    hosts = evidence.groupBy("host", "suffix").agg(F.array(*shares).alias("n")).join(suffixes, "suffix")
    hosts = hosts.select("host", smoothed("n", F.col("above")).alias("prior"))
    # How often each language's pages declare what they do, from the texts.
    said = evidence.groupBy("declared").agg(F.array(*shares).alias("n"))
    said = said.select("declared", F.zip_with("n", F.array(*map(F.lit, overall)), lambda x, t: (x + 0.5) / (t + 1)).alias("said"))
    fused = evidence.join(said, "declared").join(hosts, "host")
    score = F.zip_with(F.zip_with("logs", "said", lambda a, b: a + F.log(b)), "prior", lambda a, b: a + F.log(b + 1e-6))
    names = F.array(*map(F.lit, languages))

    def best(column: str) -> Column:
        return F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))

    fused = fused.withColumn("score", score)
    spread = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("score")))
    return fused.select(
        "page_id", best("score").alias("lang"), (1 / spread).alias("confidence"), best("logs").alias("text_lang"), "declared", "host"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with the evidence from its text and its markup."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))

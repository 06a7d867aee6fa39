"""Prepare a text corpus for training, in stages that each read what the one before has kept.

Every stage takes (spark, docs, data_dir) and returns a table. All but the last keep the columns
of ``documents``; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontamination, jaccard, pii, quality
from orderlens.sources.tables import read_table
from orderlens.storage import new_output_dir

#: Documents with a lower probability of good quality are dropped.
MIN_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, learned from all labels, accepts."""
    scores = quality.score_quality(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.where(F.col("score") < MIN_QUALITY).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = jaccard.near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more lies inside benchmark passages."""
    marked = decontamination.mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where("not contaminated").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind in brackets in place of each piece of personal data; ``n_chars`` follows the new text."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    masked = pii.mask_personal_data(docs, others)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, packed in four bytes each, with the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.read_description(), ["doc_id"]).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.col("decoded").alias("text")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        made = stage(spark, docs, data_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs

"""Quality classifier: kernel ridge on document statistics, calibrated to probabilities.

Random Fourier features stand in for a Gaussian kernel over a dozen statistics of each text.
Every task adds up its share of the normal equations, the sums are added on the executors,
and the driver solves one small system. Isotonic regression turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rows import in_parts, map_texts, utf8
from orderlens.sources.tables import read_table
from orderlens.storage import new_output_dir

#: Groups of bytes whose share of the text is a statistic.
BYTE_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
]
N_STATISTICS = len(BYTE_GROUPS) + 8
N_FOURIER = 256
KERNEL_WIDTH = 4.0
RIDGE = 1.0
SCORE_BINS = 1000


def _group_matrix() -> np.ndarray:
    matrix = np.zeros((256, len(BYTE_GROUPS)))
    for i, group in enumerate(BYTE_GROUPS):
        matrix[list(group), i] = 1
    return matrix


def text_statistics(text: str | None, groups: np.ndarray) -> np.ndarray:
    """Statistics of a whole text; all zeros for a null or empty one."""
    raw = utf8(text)
    if not raw:
        return np.zeros(N_STATISTICS)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ groups / len(raw)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    shouted = sum(map(str.isupper, words))
    joined = len(words) and len("".join(words))
    return np.array(
        [
            *shares,
            np.log1p(len(raw)) / 5,
            np.log1p(len(words)) / 5,
            joined / n / 5,
            len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            shouted / n,
            n / len(lines) / 50,
        ]
    )


def statistics_table(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and the statistics of every text, one row per input row."""
    groups = _group_matrix()

    def work(batch):
        return {"statistics": [text_statistics(t, groups) for t in batch["__text"]]}

    return map_texts(docs, columns, "statistics array<double>", work)


class QualityModel:
    """Scores statistics with fitted weights."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = draw.normal(0, 1 / KERNEL_WIDTH, (len(mean), N_FOURIER))
        self.phases = draw.uniform(0, 2 * np.pi, N_FOURIER)
        self.weights = np.zeros(N_FOURIER + 1)
        self.knots, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / N_FOURIER)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            total = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_numpy()) if len(column) else np.zeros((0, N_STATISTICS))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``statistics`` and ``label`` (0 or 1); rows with a null label are left out.

    Without any labelled row every text scores 0.5.
    """
    labelled = labelled.where("label is not null")
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    row = labelled.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not row[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    model = QualityModel(np.array(row[1 : N_STATISTICS + 1]), np.array(row[N_STATISTICS + 1 :]))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((N_FOURIER + 1, N_FOURIER + 2))
        for batch in batches:
            x = model.features(_matrix(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [np.sum(list(group["sums"]), axis=0)]})

    kind = "line int, sums array<double>"
    sums = in_parts(labelled.select("statistics", "label"), kind, partial)
    rows = sums.groupBy("line").applyInPandas(add, kind).toPandas().sort_values("line")
    total = np.vstack(rows["sums"].to_numpy())
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(N_FOURIER + 1), total[:, -1])

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw(_matrix(batch["statistics"])), -1, 2)
            yield pd.DataFrame({"bin": np.round(raw * SCORE_BINS / 3).astype(int), "label": batch["label"]})

    bins = in_parts(labelled.select("statistics", "label"), "bin int, label double", binned)
    bins = bins.groupBy("bin").agg(F.avg("label").alias("rate"), F.count("*").alias("n")).toPandas().sort_values("bin")
    model.knots = bins["bin"].to_numpy() * 3 / SCORE_BINS
    model.levels = isotonic(bins["rate"].to_numpy(), bins["n"].to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: str = "true") -> DataFrame:
    """doc_id and score (0 to 1, the probability of label 1) of every document, one row per input row.

    ``labels`` has doc_id and quality; only its rows that satisfy ``learn_from`` are used. The
    statistics are computed once and kept in the cluster's shared folder. Null and empty texts are
    scored like any other, from statistics that are all zero.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "text-statistics")
    statistics_table(docs, ["doc_id"]).write.parquet(path)
    table = spark.read.schema("doc_id bigint, statistics array<double>").parquet(path)
    known = labels.where(learn_from).select("doc_id", F.col("quality").cast("double").alias("label"))
    model = fit_quality(table.join(known, "doc_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(_matrix(batch["statistics"]))})

    return in_parts(table, "doc_id bigint, score double", score)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest is held out."""
    part = "crc32(cast(doc_id as string)) % 5"
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), f"{part} <> 0"
    )
    return scored.selectExpr("doc_id", f"{part} = 0 as held_out", "score", "cast(score >= 0.3 as int) as predicted")

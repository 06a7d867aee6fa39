"""Toxicity scores by non-negative positive-unlabelled learning.

A linear classifier over the words a text holds learns from confirmed toxic texts and from
unlabelled ones. Its risk takes the toxic share out of the unlabelled texts (the class prior)
and is kept from going below zero, so it doesn't learn that unlabelled means clean.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.licenses import WORD_BYTES
from orderlens.llm.rows import map_texts, utf8
from orderlens.sources.tables import read_table

#: Words are told apart by so many bits of their checksum.
WORD_BITS = 22
#: The fit takes at most about so many toxic texts and so many unlabelled ones, drawn by a hash of doc_id.
MAX_TRAINING_TEXTS = 8000
#: The classifier's inputs are at most so many words, those that set the toxic texts apart most clearly:
#: their share must differ by so many standard errors and be so many times that of unlabelled texts.
N_INPUTS, MIN_CONTRAST, MIN_LIFT = 256, 5.0, 4.0
ROUNDS, STEP = 400, 0.5


def word_codes(text: str | None) -> np.ndarray:
    """Sorted codes of a text's distinct lower-cased words and of their first four and five bytes.

    The beginnings let inflected and compound forms count together.
    """
    words = set(utf8(text).translate(WORD_BYTES).split())
    words |= {w[:4] + b"-" for w in words} | {w[:5] + b"-" for w in words}
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return np.unique(codes >> np.uint32(32 - WORD_BITS))


class ToxicityModel:
    """A weight for each chosen word, and an offset."""

    def __init__(self, offset: float = -10.0):
        self.codes, self.weights, self.offset = np.zeros(0, np.uint32), np.zeros(0), offset

    def score(self, codes: np.ndarray) -> float:
        found = np.isin(self.codes, codes, assume_unique=True)
        return float(1 / (1 + np.exp(-(self.offset + self.weights[found].sum()))))


def fit_toxicity(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Train on the word codes of toxic and unlabelled texts; ``prior`` is the toxic share of the latter.

    Without toxic or unlabelled texts the model scores every text close to 0.
    """
    model = ToxicityModel()
    if not toxic or not unlabelled or prior <= 0:
        return model
    size = 1 << WORD_BITS
    p = np.bincount(np.concatenate(toxic), minlength=size) / len(toxic)
    u = np.bincount(np.concatenate(unlabelled), minlength=size) / len(unlabelled)
    both = (p * len(toxic) + u * len(unlabelled) + 1) / (len(toxic) + len(unlabelled) + 2)
    contrast = (p - u) / np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    contrast[p < MIN_LIFT * u] = 0
    best = np.argsort(-contrast, kind="stable")[:N_INPUTS]
    model.codes = np.sort(best[contrast[best] >= MIN_CONTRAST]).astype(np.uint32)

    def table(texts: list[np.ndarray]) -> np.ndarray:
        return np.array([[*np.isin(model.codes, t, assume_unique=True), True] for t in texts], np.float32)

    x_p, x_u = table(toxic), table(unlabelled)
    w = np.zeros(len(model.codes) + 1, np.float32)
    w[-1] = -1
    mean = second = np.zeros_like(w)
    for step in range(1, ROUNDS + 1):
        s_p, s_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (x_p, x_u))
        # Logistic losses: toxic texts as toxic, and as clean; unlabelled texts as clean.
        clean_risk = -np.log1p(-np.minimum(s_u, 1 - 1e-6)).mean() + prior * np.log1p(-np.minimum(s_p, 1 - 1e-6)).mean()
        as_clean = x_u.T @ s_u / len(x_u) - prior * (x_p.T @ s_p) / len(x_p)
        as_toxic = prior * (x_p.T @ (s_p - 1)) / len(x_p)
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        slope[:-1] += 1e-5 * w[:-1]
        mean, second = 0.9 * mean + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w = w - STEP / step**0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    model.weights, model.offset = w[:-1].astype(float), float(w[-1])
    return model


def _sample(rows: DataFrame, count: int) -> DataFrame:
    """About ``MAX_TRAINING_TEXTS`` of the rows, drawn by doc_id, or all if there are fewer."""
    if count <= MAX_TRAINING_TEXTS:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * MAX_TRAINING_TEXTS / count))


def _codes(texts: DataFrame) -> list[np.ndarray]:
    coded = map_texts(texts, [], "codes binary", lambda b: {"codes": [word_codes(t).tobytes() for t in b["__text"]]})
    return [np.frombuffer(row["codes"], np.uint32) for row in coded.toLocalIterator()]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: str = "true") -> DataFrame:
    """doc_id and score (0 to 1, the probability of being toxic) of every document.

    ``labels`` has doc_id and toxic; only its rows that satisfy ``learn_from`` are used: the toxic
    ones as examples and their share as the class prior. Unlabelled texts are drawn from all
    documents. One row per input row; null and empty texts hold no words.
    """
    known = labels.where(learn_from).where("toxic is not null")
    n_known, n_toxic = known.agg(F.count("*"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    model = ToxicityModel()
    if n_toxic:
        # The ids are drawn first: few enough to send them to the texts.
        ids = _sample(known.where("toxic = 1").select("doc_id"), n_toxic)
        toxic = docs.join(F.broadcast(ids), "doc_id", "left_semi")
        model = fit_toxicity(_codes(toxic), _codes(_sample(docs, docs.count())), n_toxic / n_known)
    return map_texts(
        docs,
        ["doc_id"],
        "score double",
        lambda batch: {"score": [model.score(word_codes(t)) for t in batch["__text"]]},
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    part = "crc32(cast(doc_id as string)) % 3"
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), f"{part} <> 1"
    )
    return scored.selectExpr("doc_id", f"{part} = 1 as held_out", "score", "cast(score >= 0.7 as int) as predicted")

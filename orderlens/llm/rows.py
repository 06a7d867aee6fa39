"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: So many rows of an Arrow batch are turned into Python objects at a time, as a batch of texts can be large.
ROWS_AT_ONCE = 500


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; null counts as empty."""
    return text.encode("utf-8", "replace") if text else b""


def in_parts(
    rows: DataFrame, schema: str, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
) -> DataFrame:
    """``rows.mapInPandas(work, schema)`` with at most ``ROWS_AT_ONCE`` rows in each frame that ``work`` gets.

    Python workers live on after a task and keep the memory that it took, so no task may hold a whole
    batch as Python objects.
    """
    kinds = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS_AT_ONCE).to_pandas() for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE))
        for made in work(parts):
            yield pa.RecordBatch.from_pandas(made, kinds, preserve_index=False)

    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame, columns: list[str], extra: str, work: Callable[[pd.DataFrame], dict[str, list]]
) -> DataFrame:
    """Keep ``columns`` and add the columns ``extra`` (DDL) that ``work`` makes from each batch.

    One row out per row in, without a shuffle. Only the named columns and ``text`` are read.
    """
    kept = docs.select(*[F.col(c) for c in columns], F.col("text").alias("__text"))
    kinds = dict(kept.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), extra])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = work(batch)
            out = batch[columns].copy()
            for name, values in made.items():
                out[name] = values
            yield out

    return in_parts(kept, schema, run)

"""Order-dependent values within a key, without one task per key.

A window partitioned by order id sends every row of that id to one task. One hot
id (a retry storm, a marketplace customer) can hold a large share of all rows, and
no adaptive re-plan can split a window partition. ``neighbours`` therefore splits
each key's ordering into fixed-width buckets, computes what it can inside each
(key, bucket) with ordinary windows, and stitches buckets together through a small
per-(key, bucket) summary: one row per non-empty bucket, so even the hot key's
summary is bounded by the number of buckets its values span, not by its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: Column, width: int) -> Column:
    return ((order - F.pmod(order, F.lit(width))) / F.lit(width)).cast("long")


def neighbours(
    df: DataFrame,
    keys: list[str],
    order: str,
    width: int,
    weight: str | None = None,
    carry: str | None = None,
) -> DataFrame:
    """Add ``before``, ``prev_order``, ``next_order`` and ``total`` to every row.

    Over the rows of the same (non-NULL) key: ``before`` is the total ``weight``
    (1 per row by default) of rows whose ``order`` is strictly smaller;
    ``prev_order`` the largest strictly smaller ``order`` value; ``next_order`` the
    smallest strictly larger one (NULL when there is none); ``total`` the weight of
    all the key's rows. With ``carry``, ``prev_carry`` and ``next_carry`` hold that
    column's value on the previous and next row (the smallest value on ties).
    ``order`` must be a non-NULL integral column; ``width`` is the bucket width in
    its units.

    Only the input crosses the network in full, hashed on (key, bucket); the bucket
    summary is aggregated on that same partitioning, and just the summary (one row
    per bucket) is shuffled again by key. Every window frame is evaluated
    incrementally (running from the start of the partition), never by rescanning.
    """
    w_col = F.col(weight) if weight else F.lit(1)
    c_col = F.col(carry) if carry else F.lit(None).cast("long")
    o = F.col(order)
    up = Window.partitionBy(*keys, "_b").orderBy(o).rangeBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys, "_b").orderBy(F.col("_neg")).rangeBetween(Window.unboundedPreceding, -1)
    x = df.select(
        "*",
        _bucket(o, width).alias("_b"),
        w_col.cast("long").alias("_w"),
        F.struct(o.alias("o"), c_col.alias("c")).alias("_pt"),
        F.struct((-o).alias("o"), c_col.alias("c")).alias("_nt"),
        (-o).alias("_neg"),
    ).select(
        "*",
        F.coalesce(F.sum("_w").over(up), F.lit(0)).alias("_before_in"),
        F.max("_pt").over(up).alias("_prev_in"),
        F.max("_nt").over(down).alias("_next_in"),
    )

    per_bucket = x.groupBy(*keys, "_b").agg(
        F.sum("_w").alias("_bw"), F.max("_nt").alias("_lo"), F.max("_pt").alias("_hi")
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bw").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before_out"),
        F.lag("_hi").over(across).alias("_prev_out"),
        F.lead("_lo").over(across).alias("_next_out"),
        F.sum("_bw").over(Window.partitionBy(*keys)).alias("total"),
    )
    joined = x.join(per_bucket, on=[*keys, "_b"], how="inner")
    prev = F.coalesce("_prev_in", "_prev_out")
    nxt = F.coalesce("_next_in", "_next_out")
    extra = [prev["c"].alias("prev_carry"), nxt["c"].alias("next_carry")] if carry else []
    return joined.select(
        *df.columns,
        (F.col("_before_in") + F.col("_before_out")).alias("before"),
        prev["o"].alias("prev_order"),
        (-nxt["o"]).alias("next_order"),
        "total",
        *extra,
    )

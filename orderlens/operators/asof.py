"""As-of lookup: for each probe row, the latest event of the same key at or before it.

Spark has no as-of join. A range join (event time <= probe time) would pair every
probe with every earlier event of its key; instead events and probes are put in
one time order per key and each probe takes the last event seen before it. To
spread a key with very many rows (a popular price, a hot id), the ordering runs
per (key, time bucket), and a probe whose bucket holds no earlier event takes the
last event of the nearest earlier bucket from a one-row-per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(t, width_micros: int):
    m = F.unix_micros(t)
    return ((m - F.pmod(m, F.lit(width_micros))) / F.lit(width_micros)).cast("long")


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    time: str,
    value: str,
    width_micros: int,
    spread: int = 1024,
) -> DataFrame:
    """Add ``asof_time`` and ``asof_value`` to every probe row.

    They are the ``time`` and ``value`` of the latest ``events`` row with the same
    keys and ``time`` at or before the probe's (ties on time: the greatest value),
    or NULL. Every probe row comes back exactly once; a probe with a NULL key or
    time gets NULLs, and such probes are spread over ``spread`` buckets by a hash
    of the row rather than gathered in one task.
    """
    probe_cols = probes.columns
    ok = F.col(time).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    unkeyed_bucket = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in probe_cols]), F.lit(spread))
    p = probes.select(
        *keys,
        F.col(time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*probe_cols).alias("_probe"),
        F.lit(None).cast(events.schema[value].dataType).alias("_v"),
        F.when(ok, _bucket(F.col(time), width_micros)).otherwise(unkeyed_bucket).alias("_b"),
    )
    e_ok = F.col(time).isNotNull()
    for k in keys:
        e_ok = e_ok & F.col(k).isNotNull()
    e = events.where(e_ok).select(
        *keys,
        F.col(time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
        F.col(value).alias("_v"),
        _bucket(F.col(time), width_micros).alias("_b"),
    )
    rows = p.unionByName(e)
    event = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")))
    # Events sort before probes at equal time, so "at or before" includes ties.
    inside = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in", F.max(event).over(inside))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max(event).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_kb"), F.max("_last").over(earlier).alias("_before"))
    probe_rows = rows.where(F.col("_kind") == 1)
    cond = probe_rows["_b"] == per_bucket["_kb"]
    for k in keys:
        cond = cond & probe_rows[k].eqNullSafe(per_bucket[f"_k_{k}"])
    found = probe_rows.join(per_bucket, cond, "inner")
    best = F.when(_had_key(found, keys), F.coalesce(F.col("_in"), F.col("_before")))
    return found.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        best["t"].alias("asof_time"),
        best["v"].alias("asof_value"),
    )


def _had_key(df: DataFrame, keys: list[str]):
    """Probe rows that had a key and a time."""
    ok = F.col("_t").isNotNull()
    for k in keys:
        ok = ok & df[k].isNotNull()
    return ok

"""Approximate aggregates and sampling.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch that
``percentile_approx`` keeps per group; both are fixed-size buffers merged
map-side, so a group's cost does not grow with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.utc import utc_year
from orderlens.operators.orders import distinct_rows
from orderlens.operators.report import order_total

# Relative standard deviation of the distinct-count sketch (1%: a 5% error is
# five standard deviations away).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

DISTINCT_CUSTOMERS_SQL = """
SELECT uf, CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano, COUNT(DISTINCT id_cliente) AS clientes
FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL
GROUP BY 1, 2
"""


def distinct_customers_approx(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers per state (as stored) and UTC creation year."""
    rows = orders.where(F.col("id_cliente").isNotNull() & F.col("data_criacao").isNotNull())
    return rows.groupBy("uf", utc_year("data_criacao").alias("ano")).agg(
        F.approx_count_distinct("id_cliente", rsd).alias("clientes")
    )


def fraud_score_quantiles(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the fraud score per method, with exact n."""
    score = F.col("avaliacao_fraude.score")
    rows = payments.where(score.isNotNull()).select("forma_pagamento", score.alias("score"))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("forma_pagamento").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("forma_pagamento", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def median_order_value_by_state(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of order value per state, over distinct rows."""
    rows = distinct_rows(orders).where(F.col("valor_unitario").isNotNull() & F.col("quantidade").isNotNull())
    values = rows.select("uf", order_total().alias("v"))
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    agg = values.groupBy("uf").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("uf", "n", F.col("q")[0].alias("mediana"), F.col("q")[1].alias("p95"))


def audit_sample(payments: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each attempt kept independently with probability ``fraction``.

    Independent Bernoulli draws give every method (NULL included) the same
    expected share, so the sample is stratified by method without listing the
    methods first, and it needs no shuffle.
    """
    return payments.sample(withReplacement=False, fraction=fraction, seed=seed)

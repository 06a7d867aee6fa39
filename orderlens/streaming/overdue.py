"""Alerts for orders that have no approved payment when it is due, from two streams.

Orders and payment attempts arrive in any order, late rows included. Each micro-batch merges what it
tells about its orders into a keyed table: earliest creation, earliest approval, latest attempt seen.
Earliest and latest don't depend on order or repeats, so a micro-batch that runs again after a
restart changes nothing. The alerts are the orders in that table that are overdue by the latest
attempt's time: one appears when time passes its due date, and goes when a timely approval arrives
late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.utc import micros
from orderlens.schemas import ORDERS
from orderlens.sources.keyed import PARTS, KeyedTable
from orderlens.streaming.payments import keep_current, limited

ALERTS = "id_pedido string, data_criacao timestamp, vencimento timestamp, aprovado_em timestamp"
DEADLINE = timedelta(days=3)

# Equivalent SQL (DuckDB dialect) over everything that has arrived.
OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT id_pedido, min(data_criacao) AS data_criacao FROM pedidos
           WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL GROUP BY 1),
     a AS (SELECT id_pedido, min(data_processamento) AS aprovado_em FROM pagamentos WHERE status GROUP BY 1)
SELECT o.id_pedido, o.data_criacao, o.data_criacao + INTERVAL 72 HOURS AS vencimento, a.aprovado_em
FROM o LEFT JOIN a USING (id_pedido)
WHERE (a.aprovado_em IS NULL OR a.aprovado_em > o.data_criacao + INTERVAL 72 HOURS)
  AND o.data_criacao + INTERVAL 72 HOURS <= (SELECT max(data_processamento) FROM pagamentos)
"""


def order_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Orders arriving as Parquet files under ``path``."""
    return limited(spark.readStream.schema(ORDERS), files_per_trigger).parquet(path)


def payment_deadlines(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each row tells about its order: data_criacao, aprovado_em or visto_em.

    Attempts without an order id still tell the time.
    """
    never = F.lit(None).cast("timestamp")
    created = orders.where("id_pedido is not null and data_criacao is not null").select(
        "id_pedido", "data_criacao", never.alias("aprovado_em"), never.alias("visto_em")
    )
    time = F.col("data_processamento")
    tried = payments.where(time.isNotNull()).select(
        "id_pedido", never.alias("data_criacao"), F.when(F.col("status"), time).alias("aprovado_em"), time.alias("visto_em")
    )
    return created.unionByName(tried)


def merge_deadlines(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """One row per order with the earliest creation and approval and the latest attempt of both tables."""
    both = rows if state is None else state.unionByName(rows)
    return both.groupBy("id_pedido").agg(
        F.min("data_criacao").alias("data_criacao"),
        F.min("aprovado_em").alias("aprovado_em"),
        F.max("visto_em").alias("visto_em"),
    )


def overdue_orders(deadlines: DataFrame, deadline: timedelta = DEADLINE) -> DataFrame:
    """Orders not approved in time, of those due by the latest attempt: ``ALERTS``, one row per order."""
    now = deadlines.agg(F.max(micros("visto_em"))).first()[0]
    due = micros("data_criacao") + deadline // timedelta(microseconds=1)
    late = F.col("aprovado_em").isNull() | (micros("aprovado_em") > due)
    return deadlines.where(F.col("id_pedido").isNotNull() & late & (due <= F.lit(now).cast("bigint"))).select(
        "id_pedido", "data_criacao", F.timestamp_micros(due).alias("vencimento"), "aprovado_em"
    )


def current_alerts(spark: SparkSession, table_path: str, deadline: timedelta = DEADLINE) -> DataFrame:
    """The present alerts, also while the stream runs."""
    deadlines = KeyedTable(spark, table_path).read()
    return spark.createDataFrame([], ALERTS) if deadlines is None else overdue_orders(deadlines, deadline)


def watch_overdue_orders(
    orders: DataFrame,
    payments: DataFrame,
    table_path: str,
    checkpoint_path: str,
    deadline: timedelta = DEADLINE,
    parts: int = PARTS,
) -> DataFrame:
    """Take in all waiting rows of both streams, and return the alerts.

    One checkpoint has both streams' progress, so a stopped run goes on where it was.
    """
    spark = orders.sparkSession
    keep_current(
        payment_deadlines(orders, payments),
        KeyedTable(spark, table_path, parts=parts),
        checkpoint_path,
        lambda rows: merge_deadlines(None, rows),
        merge_deadlines,
    )
    return current_alerts(spark, table_path, deadline)

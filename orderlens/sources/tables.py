"""Typed tables stored as Parquet, one dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS_TABLE = "pedidos"
PAYMENTS_TABLE = "pagamentos"
ORDER_LINES_TABLE = "pedidos_csv"
PAYMENT_LINES_TABLE = "pagamentos_json"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as received: id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente."""
    return read_table(spark, data_dir, ORDERS_TABLE)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts as received, with the nested fraud assessment."""
    return read_table(spark, data_dir, PAYMENTS_TABLE)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of order CSV files: arquivo, linha, texto."""
    return read_table(spark, data_dir, ORDER_LINES_TABLE)


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of payment JSON Lines files: arquivo, linha, texto."""
    return read_table(spark, data_dir, PAYMENT_LINES_TABLE)

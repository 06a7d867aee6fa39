"""Validated ingest of raw order and payment lines into typed tables plus a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.ingest import repair_order_lines, validate_order_lines, validate_payment_lines
from orderlens.operators.lines import header_mismatches
from orderlens.sources import tables
from orderlens.sources.files import write_parquet
from orderlens.storage import new_output_dir


def ingest_order_lines(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Load valid order lines as a typed table; quarantine the rest with a reason.

    Files whose header does not match are reported first (``cabecalhos``), and all
    their lines are quarantined, before any order row is loaded. Writes
    ``cabecalhos``, ``pedidos`` and ``quarentena`` under ``output_path``; returns
    the loaded rows.
    """
    write_parquet(header_mismatches(lines), f"{output_path}/cabecalhos")
    valid, quarantine = validate_order_lines(lines)
    write_parquet(quarantine, f"{output_path}/quarentena")
    write_parquet(valid, f"{output_path}/pedidos")
    return spark.read.parquet(f"{output_path}/pedidos")


def ingest_payment_lines(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Load valid payment JSON lines as a typed table; quarantine invalid lines with a reason."""
    valid, quarantine = validate_payment_lines(lines)
    write_parquet(quarantine, f"{output_path}/quarentena")
    write_parquet(valid, f"{output_path}/pagamentos")
    return spark.read.parquet(f"{output_path}/pagamentos")


def load_repaired_lines(spark: SparkSession, quarantine: DataFrame, output_path: str) -> DataFrame:
    """Repair the lines that ``ingest_order_lines`` quarantined; returns the rows gained.

    Writes them as a typed table (``pedidos``), and the lines beyond repair with the reason
    (``quarentena``), under ``output_path``, which must not be the folder that ``quarantine`` is in.
    """
    repaired, beyond = repair_order_lines(quarantine)
    write_parquet(beyond, f"{output_path}/quarentena")
    write_parquet(repaired, f"{output_path}/pedidos")
    return spark.read.parquet(f"{output_path}/pedidos")


def orders_quarantine_repair(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rows repaired from the order lines that validation rejects, so their orders are not lost."""
    path = output_path or new_output_dir(spark, "orders_repaired")
    write_parquet(validate_order_lines(tables.order_lines(spark, data_dir))[1], f"{path}/rejeitadas")
    return load_repaired_lines(spark, spark.read.parquet(f"{path}/rejeitadas"), path)


def orders_ingest_validated(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Validate the order CSV lines of a table folder; write loaded rows and the quarantine."""
    path = output_path or new_output_dir(spark, "orders_ingest")
    return ingest_order_lines(spark, tables.order_lines(spark, data_dir), path)


def payments_ingest_validated(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Validate the payment JSON lines of a table folder; write loaded rows and the quarantine."""
    path = output_path or new_output_dir(spark, "payments_ingest")
    return ingest_payment_lines(spark, tables.payment_lines(spark, data_dir), path)

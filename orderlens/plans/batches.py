"""Batch jobs that merge or replace slices of a table, safe to stop and rerun."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderlens.functions.paths import file_path
from orderlens.functions.utc import utc_date, utc_month_start, utc_year
from orderlens.operators import report as R
from orderlens.operators.lines import ORDER_FILE_SUFFIX, data_files, parse_order_lines
from orderlens.operators.sequences import add_payment_state, finish_payment_state, payment_state_partials
from orderlens.schemas import ORDER_COLUMNS, PAYMENTS, REPORT_SCHEMA
from orderlens.sources import tables
from orderlens.sources.keyed import PARTS, KeyedTable, is_missing
from orderlens.storage import new_output_dir


def _content_mark() -> Column:
    """Aggregate that changes when rows of a group are added, removed or altered, in any order."""
    rows = F.sum(F.xxhash64("*").cast("decimal(20,0)"))
    return F.concat_ws(":", F.count(F.lit(1)), rows).alias("marca")


def merge_batches(
    table: KeyedTable,
    batches: Iterable[tuple[str, Callable[[], DataFrame]]],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame | None:
    """Merge named batches in the given order; returns the table's rows, None if no batch had any.

    ``batches`` yields pairs of a name and a function that builds the batch's rows; it is called only
    for batches that still have to be merged. ``merge`` is as for ``KeyedTable.add``.
    """
    for name, rows in batches:
        if name not in table.batches:
            table.add(name, rows(), merge)
    table.settle(merge)
    return table.read()


# Orders: latest file line wins ------------------------------------------------

_ORDER_STATE = ["arquivo", "linha", *ORDER_COLUMNS]


def merge_order_rows(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep, per order id, the row of greatest (arquivo, linha) among state and batch.

    The position travels with the row, so merging the same file twice, or files
    out of order, gives the same table.
    """
    rows = batch.select(*_ORDER_STATE)
    if state is not None:
        rows = state.select(*_ORDER_STATE).unionByName(rows)
    latest = rows.groupBy("id_pedido").agg(F.max(F.struct(*_ORDER_STATE)).alias("r"))
    return latest.select("r.*")


def upsert_orders_from_lines(
    spark: SparkSession, lines: DataFrame, table_path: str, files_per_batch: int = 1, parts: int = PARTS
) -> DataFrame:
    """Merge order CSV files, in ascending path order, into a table keyed by id.

    Each batch holds ``files_per_batch`` files (one by default); since the latest
    (file, line) wins, merging files together or one by one gives the same table.
    Returns the current table: one row per order id with the values of its latest
    (file, line). Only the file list (one row per file) reaches the driver.
    """
    files = [r.arquivo for r in data_files(lines, ORDER_FILE_SUFFIX).select("arquivo").distinct().orderBy("arquivo").collect()]
    groups = [files[i : i + files_per_batch] for i in range(0, len(files), files_per_batch)]
    parsed = parse_order_lines(lines).where(F.col("id_pedido").isNotNull())
    batches = (("|".join(g), (lambda g=g: parsed.where(F.col("arquivo").isin(g)))) for g in groups)
    table = merge_batches(KeyedTable(spark, table_path, parts=parts), batches, merge_order_rows)
    return (merge_order_rows(None, parsed) if table is None else table).select(*ORDER_COLUMNS)


# Payments: current state per order ------------------------------------------

_PERIODS = {"day": utc_date, "month": utc_month_start, "year": utc_year}


def _period_bounds(name: str, period: str) -> tuple[datetime, datetime]:
    """UTC start and end instants of a batch named by its day, month start or year."""
    if period == "year":
        y = int(name)
        return datetime(y, 1, 1, tzinfo=timezone.utc), datetime(y + 1, 1, 1, tzinfo=timezone.utc)
    first = date.fromisoformat(name)
    start = datetime(first.year, first.month, first.day, tzinfo=timezone.utc)
    if period == "day":
        return start, start + timedelta(days=1)
    nxt = date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return start, datetime(nxt.year, nxt.month, nxt.day, tzinfo=timezone.utc)


def _payment_batches(
    payments: DataFrame, period: str, mark: Callable[[str, str], str]
) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Batches of the payments by processing period; ``mark`` names one by its period and content."""
    key = _PERIODS[period]("data_processamento").cast("string")
    tagged = payments.withColumn("_lote", F.coalesce(key, F.lit("sem_data")))
    found = tagged.groupBy("_lote").agg(_content_mark()).orderBy("_lote").collect()

    def rows(name: str) -> DataFrame:
        # The period's time range reaches the scan as pushed filters; the tag keeps
        # the batch exact.
        ts = F.col("data_processamento")
        if name == "sem_data":
            in_range = ts.isNull()
        else:
            start, end = _period_bounds(name, period)
            in_range = (ts >= F.lit(start)) & (ts < F.lit(end))
        return payment_state_partials(tagged.where(in_range & (F.col("_lote") == name)))

    return [(mark(r._lote, r.marca), (lambda n=r._lote: rows(n))) for r in found]


def upsert_payment_state(spark: SparkSession, payments: DataFrame, table_path: str, period: str = "month") -> DataFrame:
    """Merge payment attempts into the current payment state of each order, one period per batch.

    Batches are the UTC processing days, months or years present in the data,
    plus one batch for attempts without a time. The state keeps a mergeable
    summary per id, so re-applying a batch, or applying batches in any order,
    leaves the same table. A batch is logged with a mark of its content: a period
    whose payments changed since, such as by late arrivals, is merged again.
    Finding such periods reads all payments; ``upsert_payment_files`` reads new files only.
    """
    batches = _payment_batches(payments, period, lambda name, content: f"{name}@{content}")
    state = merge_batches(KeyedTable(spark, table_path), batches, add_payment_state)
    return finish_payment_state(payment_state_partials(payments) if state is None else state)


_FILES = "arquivo string, alterado timestamp, tamanho bigint"
#: New files that are read and logged together.
FILES_PER_GROUP = 10_000


def upsert_payment_files(
    spark: SparkSession, payments_path: str, table_path: str, period: str = "month", parts: int = PARTS
) -> DataFrame:
    """``upsert_payment_state`` for a folder of Parquet files that grows: only new files are read.

    A file is new if no earlier run logged its path, time and size. Its payments are merged into the
    state by processing period, whatever periods they belong to, so late ones need no second look at
    old files. A file that was replaced counts as new; what only its old version held stays merged.
    """
    files = spark.read.schema(PAYMENTS).parquet(payments_path).select(
        file_path().alias("arquivo"),
        F.col("_metadata.file_modification_time").alias("alterado"),
        F.col("_metadata.file_size").alias("tamanho"),
    )
    new = files.distinct()
    try:
        new = new.join(spark.read.schema(_FILES).parquet(f"{table_path}/_arquivos"), new.columns, "left_anti")
    except AnalysisException as err:
        if not is_missing(err):  # the first run has no log yet
            raise
    table = KeyedTable(spark, table_path, parts=parts)
    found = new.orderBy("arquivo").collect()
    for at in range(0, len(found), FILES_PER_GROUP):
        group = found[at : at + FILES_PER_GROUP]
        payments = spark.read.schema(PAYMENTS).parquet(*[r.arquivo for r in group])
        name = hashlib.sha256(repr(group).encode()).hexdigest()[:16]
        merge_batches(table, _payment_batches(payments, period, lambda p, _, name=name: f"{p}@{name}"), add_payment_state)
        spark.createDataFrame(group, _FILES).coalesce(1).write.mode("append").parquet(f"{table_path}/_arquivos")
    state = table.read()
    return finish_payment_state(payment_state_partials(spark.createDataFrame([], PAYMENTS)) if state is None else state)


# Report: one slice per processing day ---------------------------------------

_DAYS_SCHEMA = StructType([StructField("dia", DateType(), False), StructField("marca", StringType(), True)])


def _utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def incremental_report(
    spark: SparkSession,
    payments: DataFrame,
    orders: DataFrame,
    output_path: str,
    year: int = 2025,
    days: list | None = None,
    days_per_write: int = 30,
) -> DataFrame:
    """Declined-payment report slices, one Parquet partition per UTC processing day.

    Without ``days``, every day runs whose payments have a mark of their content that
    the progress log does not list: new days, and finished ones that
    got late payments. With ``days``, exactly those days are (re)run. Changed orders
    do not start a day again. Days are written in groups of ``days_per_write`` with dynamic partition
    overwrite, which replaces only their own slices, and each group is recorded in
    ``_progress`` once written, so a stopped run keeps its finished groups. A day
    that gives no rows gets an empty slice in place of an old one. Payments without
    a time belong to no day and are never reported.
    """
    dia = utc_date("data_processamento")
    dated = payments.where(F.col("data_processamento").isNotNull())
    present = dated.groupBy(dia.alias("dia")).agg(_content_mark())
    logged: set[date] = set()
    try:
        finished = spark.read.schema(_DAYS_SCHEMA).json(f"{output_path}/_progress")
        logged = {r.dia for r in finished.select("dia").distinct().collect()}
        if days is None:
            present = present.join(finished, ["dia", "marca"], "left_anti")
    except AnalysisException as err:
        if not is_missing(err):  # the first run has no progress log yet
            raise
    marks = {r.dia: r.marca for r in present.collect()}
    chosen_days = sorted(marks if days is None else set(days))
    schema = StructType([*REPORT_SCHEMA.fields, StructField("dia", DateType(), True)])
    stored: set[date] = set()
    if logged and chosen_days:
        stored = {r.dia for r in spark.read.schema(schema).parquet(output_path).select("dia").distinct().collect()}
    for at in range(0, len(chosen_days), days_per_write):
        group = chosen_days[at : at + days_per_write]
        # The range reaches the scan as pushed filters; the list picks the exact days.
        in_range = (F.col("data_processamento") >= F.lit(_utc_midnight(group[0]))) & (
            F.col("data_processamento") < F.lit(_utc_midnight(group[-1]) + timedelta(days=1))
        )
        chosen = payments.where(in_range & dia.isin(group)).withColumn("dia", dia)
        rows = R.report_rows(chosen, orders, year, carry=("dia",))
        (
            rows.hint("rebalance", "dia")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dia")
            .parquet(output_path)
        )
        again = stored.intersection(group)
        if again:
            filled = {r.dia for r in rows.select("dia").distinct().collect()}
            empty = spark.createDataFrame([], REPORT_SCHEMA)
            for day in sorted(again - filled):
                empty.write.mode("overwrite").parquet(f"{output_path}/dia={day.isoformat()}")
        spark.createDataFrame([(d, marks.get(d)) for d in group], _DAYS_SCHEMA).coalesce(1).write.mode("append").json(
            f"{output_path}/_progress"
        )
    if not chosen_days and not logged:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output_path)


# Equivalent SQL (DuckDB dialect): the union of all day slices once every day ran.
DECLINED_REPORT_INCREMENTAL_SQL = """
SELECT p.id_pedido, o.uf AS UF, p.forma_pagamento, o.valor_unitario AS VALOR_UNITARIO,
       o.data_criacao AS DATA_CRIACAO, CAST(p.data_processamento AT TIME ZONE 'UTC' AS DATE) AS dia
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = false AND p.avaliacao_fraude.fraude = false AND p.data_processamento IS NOT NULL
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def declined_report_incremental(
    spark: SparkSession, data_dir: str, year: int = 2025, output_path: str | None = None
) -> DataFrame:
    """Run the per-day report for every processing day that is new or got other payments since."""
    path = output_path or new_output_dir(spark, "declined_report_incremental")
    return incremental_report(spark, tables.payments(spark, data_dir), tables.orders(spark, data_dir), path, year)


def orders_upsert_from_files(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every order CSV file, file by file, into the current orders table."""
    path = table_path or new_output_dir(spark, "orders_current")
    return upsert_orders_from_lines(spark, tables.order_lines(spark, data_dir), path)


def payment_status_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None, period: str = "year"
) -> DataFrame:
    """Merge all payment attempts, one processing period per batch, into the payment-state table."""
    path = table_path or new_output_dir(spark, "payment_state")
    return upsert_payment_files(spark, tables.table_path(data_dir, tables.PAYMENTS_TABLE), path, period)

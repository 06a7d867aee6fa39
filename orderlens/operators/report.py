"""The declined-payment report and the steps it is made of.

The report lists payment attempts that were declined (``status`` false) and not
flagged as fraud, on orders created in one calendar year (UTC), with the order's
state, unit price and creation time. A NULL status, flag or assessment keeps an
attempt out: an unassessed payment does not count as legitimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.utc import in_utc_year, utc_year
from orderlens.schemas import REPORT_COLUMNS


def flatten_fraud_assessment(payments: DataFrame) -> DataFrame:
    """Lift ``fraude`` and ``score`` out of ``avaliacao_fraude`` and drop the struct.

    A NULL struct gives two NULL columns and keeps the row.
    """
    others = [c for c in payments.columns if c != "avaliacao_fraude"]
    return payments.select(
        *others,
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        F.col("avaliacao_fraude.score").alias("score"),
    )


def order_total(price: Column | str = "valor_unitario", quantity: Column | str = "quantidade") -> Column:
    """Unit price times quantity, as an unrounded double; NULL if either is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q.cast("double")


def with_order_total(orders: DataFrame, name: str = "valor_total") -> DataFrame:
    return orders.withColumn(name, order_total())


def is_declined_legitimate(fraud_flag: Column | str = "avaliacao_fraude.fraude") -> Column:
    """Declined and assessed as not fraud; NULL in either flag is not a match."""
    flag = F.col(fraud_flag) if isinstance(fraud_flag, str) else fraud_flag
    return (F.col("status") == F.lit(False)) & (flag == F.lit(False))


def declined_legitimate(payments: DataFrame) -> DataFrame:
    """Payments whose status and fraud flag are both false.

    Works on the nested payments shape; the nested predicate reaches the Parquet
    scan as a pushed filter.
    """
    return payments.where(is_declined_legitimate())


def created_in_year(orders: DataFrame, year: int) -> DataFrame:
    """Orders whose ``data_criacao`` falls in the calendar year, in UTC."""
    return orders.where(in_utc_year("data_criacao", year))


def join_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join on the exact order id.

    NULL ids never match; repeated rows on either side multiply. No broadcast
    hint: both sides grow with the data, so the join strategy is left to the
    planner and adaptive execution (which also splits a skewed hot order id).
    """
    return payments.join(orders, on="id_pedido", how="inner")


def project_report(joined: DataFrame, include_total: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    cols = [
        F.col("id_pedido"),
        F.col("uf").alias("UF"),
        F.col("forma_pagamento"),
        F.col("valor_unitario").alias("VALOR_UNITARIO"),
        F.col("data_criacao").alias("DATA_CRIACAO"),
    ]
    if include_total:
        cols.append(order_total().alias("VALOR_TOTAL"))
    return joined.select(*cols, *carry)


def report_order() -> list[Column]:
    return [
        F.col("UF").asc_nulls_first(),
        F.col("forma_pagamento").desc_nulls_last(),
        F.col("DATA_CRIACAO").desc_nulls_last(),
        F.col("id_pedido").asc_nulls_first(),
        F.col("VALOR_UNITARIO").asc_nulls_first(),
    ]


def sort_report(report: DataFrame, *last: Column | str) -> DataFrame:
    """Global sort: state ascending, method descending, creation time descending.

    The id and price break the remaining ties, so rows equal in all sort keys
    are equal in every column and the order is fully determined. Strings compare
    by code point. ``last`` adds keys that differ between equal rows, so that the
    many retries of one order can be split over several tasks.
    """
    return report.orderBy(*report_order(), *last)


def top_n(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted report (a top-k, not a full sort)."""
    return sort_report(report).limit(n)


def report_rows(
    payments: DataFrame,
    orders: DataFrame,
    year: int | None = 2025,
    include_total: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Unsorted report rows: filter both sides first, then join and project.

    ``year=None`` keeps every order with a creation time. ``carry`` names payment
    columns to keep after the report columns.
    """
    p = declined_legitimate(payments).select("id_pedido", "forma_pagamento", *carry)
    o = orders.where(F.col("data_criacao").isNotNull()) if year is None else created_in_year(orders, year)
    o = o.select("id_pedido", "uf", "valor_unitario", "quantidade", "data_criacao")
    return project_report(join_orders(p, o), include_total=include_total, carry=carry)


def build_report(
    payments: DataFrame,
    orders: DataFrame,
    year: int = 2025,
    include_total: bool = False,
) -> DataFrame:
    """The sorted declined-payment report for one creation year."""
    rows = report_rows(payments, orders, year, include_total, carry=("data_processamento",))
    return sort_report(rows, "data_processamento").drop("data_processamento")


def sort_stored_report(report: DataFrame) -> DataFrame:
    """Sort a report read from files; a row's place in the files tells equal rows apart."""
    return sort_report(report, F.monotonically_increasing_id())


def report_by_year(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Report rows for every creation year at once, with ``ano`` = UTC year."""
    rows = report_rows(payments, orders, year=None)
    return rows.withColumn("ano", utc_year("DATA_CRIACAO"))


def joined_payments_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every payment attempt paired with every order row of the same id.

    All years and statuses; the fraud assessment is flattened and the order
    total appended as ``valor_total``.
    """
    p = flatten_fraud_assessment(payments)
    o = orders
    joined = join_orders(p, o)
    return joined.select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        "status",
        "data_processamento",
        "fraude",
        "score",
        "produto",
        "valor_unitario",
        "quantidade",
        "data_criacao",
        "uf",
        "id_cliente",
        order_total().alias("valor_total"),
    )


__all__ = [
    "REPORT_COLUMNS",
    "build_report",
    "created_in_year",
    "declined_legitimate",
    "flatten_fraud_assessment",
    "join_orders",
    "joined_payments_orders",
    "order_total",
    "project_report",
    "report_by_year",
    "report_rows",
    "sort_report",
    "sort_stored_report",
    "top_n",
    "with_order_total",
]

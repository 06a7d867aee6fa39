"""The declined-payment report over the typed tables, in its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import report as R
from orderlens.operators.orders import corrected_state
from orderlens.operators.payments import canonical_method
from orderlens.sources import tables
from orderlens.sources.files import write_parquet
from orderlens.storage import new_output_dir

# Equivalent SQL (DuckDB dialect) over tables named pagamentos and pedidos; the tests
# compare each query with the SQL beside it.
DECLINED_PAYMENTS_REPORT_SQL = """
SELECT p.id_pedido, o.uf AS UF, p.forma_pagamento, o.valor_unitario AS VALOR_UNITARIO,
       o.data_criacao AS DATA_CRIACAO
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = false AND p.avaliacao_fraude.fraude = false
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY UF ASC NULLS FIRST, forma_pagamento DESC NULLS LAST, DATA_CRIACAO DESC NULLS LAST,
         id_pedido ASC NULLS FIRST, VALOR_UNITARIO ASC NULLS FIRST
"""

DECLINED_REPORT_WITH_TOTAL_SQL = """
SELECT p.id_pedido, o.uf AS UF, p.forma_pagamento, o.valor_unitario AS VALOR_UNITARIO,
       o.data_criacao AS DATA_CRIACAO, o.valor_unitario * o.quantidade AS VALOR_TOTAL
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = false AND p.avaliacao_fraude.fraude = false
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY UF ASC NULLS FIRST, forma_pagamento DESC NULLS LAST, DATA_CRIACAO DESC NULLS LAST,
         id_pedido ASC NULLS FIRST, VALOR_UNITARIO ASC NULLS FIRST
"""

DECLINED_REPORT_TOP20_SQL = DECLINED_PAYMENTS_REPORT_SQL + "LIMIT 20\n"

DECLINED_REPORT_BY_YEAR_SQL = """
SELECT p.id_pedido, o.uf AS UF, p.forma_pagamento, o.valor_unitario AS VALOR_UNITARIO,
       o.data_criacao AS DATA_CRIACAO, CAST(year(o.data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = false AND p.avaliacao_fraude.fraude = false AND o.data_criacao IS NOT NULL
"""

JOIN_PAYMENTS_ORDERS_SQL = """
SELECT p.id_pedido, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento,
       p.avaliacao_fraude.fraude AS fraude, p.avaliacao_fraude.score AS score,
       o.produto, o.valor_unitario, o.quantidade, o.data_criacao, o.uf, o.id_cliente,
       o.valor_unitario * o.quantidade AS valor_total
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
"""


def _write_sorted_report(spark: SparkSession, report: DataFrame, output_path: str | None, name: str) -> DataFrame:
    path = output_path or new_output_dir(spark, name)
    write_parquet(report, path)
    # Reading back does not promise file order, so the result is sorted again.
    return R.sort_stored_report(spark.read.parquet(path))


def declined_payments_report(
    spark: SparkSession, data_dir: str, year: int = 2025, output_path: str | None = None
) -> DataFrame:
    """Declined, non-fraud attempts on orders created in ``year``; written as sorted Parquet."""
    report = R.build_report(tables.payments(spark, data_dir), tables.orders(spark, data_dir), year)
    return _write_sorted_report(spark, report, output_path, "declined_payments_report")


def declined_report_with_total(
    spark: SparkSession, data_dir: str, year: int = 2025, output_path: str | None = None
) -> DataFrame:
    """The report with ``VALOR_TOTAL`` (unit price × quantity of the order row) appended."""
    report = R.build_report(
        tables.payments(spark, data_dir), tables.orders(spark, data_dir), year, include_total=True
    )
    return _write_sorted_report(spark, report, output_path, "declined_report_with_total")


def declined_report_top20(spark: SparkSession, data_dir: str, year: int = 2025, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted report, as a preview."""
    rows = R.report_rows(tables.payments(spark, data_dir), tables.orders(spark, data_dir), year)
    return R.top_n(rows, n)


def declined_report_by_year(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The report for every creation year, written as one Parquet folder per ``ano``."""
    rows = R.report_by_year(tables.payments(spark, data_dir), tables.orders(spark, data_dir))
    path = output_path or new_output_dir(spark, "declined_report_by_year")
    # A year holds a large share of all rows: the rebalance hint lets adaptive
    # execution split each year over as many tasks as its size needs (and merge
    # small ones), instead of one task per year or one file per year per task.
    write_parquet(rows.hint("rebalance", "ano"), path, partition_by=["ano"])
    # Without rows there is no file to take a schema from.
    back = spark.read.schema(rows.schema).parquet(path)
    return back.select(*R.REPORT_COLUMNS, F.col("ano").cast("int").alias("ano"))


def join_payments_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment paired with every order row of the same id, flattened, with the total."""
    return R.joined_payments_orders(tables.payments(spark, data_dir), tables.orders(spark, data_dir))


# The report's steps, each over the whole tables -----------------------------

FLATTEN_FRAUD_ASSESSMENT_SQL = """
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
       avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score
FROM pagamentos
"""

ORDER_TOTAL_SQL = "SELECT *, valor_unitario * quantidade AS valor_total FROM pedidos\n"

FILTER_DECLINED_LEGITIMATE_SQL = """
SELECT * FROM pagamentos WHERE status = false AND avaliacao_fraude.fraude = false
"""

FILTER_ORDERS_BY_YEAR_SQL = """
SELECT * FROM pedidos
WHERE data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

PROJECT_REPORT_SQL = """
SELECT p.id_pedido, o.uf AS UF, p.forma_pagamento, o.valor_unitario AS VALOR_UNITARIO,
       o.data_criacao AS DATA_CRIACAO
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = false AND p.avaliacao_fraude.fraude = false
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

SINK_PARQUET_OVERWRITE_SQL = "SELECT * FROM pedidos\n"


def flatten_fraud_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with ``fraude`` and ``score`` lifted out of the assessment struct."""
    return R.flatten_fraud_assessment(tables.payments(spark, data_dir))


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with ``valor_total`` = unit price × quantity appended."""
    return R.with_order_total(tables.orders(spark, data_dir))


def filter_declined_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments declined and assessed as not fraud."""
    return R.declined_legitimate(tables.payments(spark, data_dir))


def filter_orders_by_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Orders created in ``year`` (UTC)."""
    return R.created_in_year(tables.orders(spark, data_dir), year)


def project_report(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The report's five columns over the joined, filtered rows, before sorting."""
    return R.report_rows(tables.payments(spark, data_dir), tables.orders(spark, data_dir), year)


def sort_report(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The report rows in report order, without writing them."""
    return R.build_report(tables.payments(spark, data_dir), tables.orders(spark, data_dir), year)


def report_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the 2025 report."""
    return declined_report_top20(spark, data_dir, n=n)


def sink_parquet_overwrite(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the 2025 orders, then all orders, to one path; only the second write remains."""
    path = output_path or new_output_dir(spark, "sink")
    orders = tables.orders(spark, data_dir)
    write_parquet(R.created_in_year(orders, 2025), path)
    write_parquet(orders, path)
    return spark.read.parquet(path)


def declined_report_normalized(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The report with clean grouping values, sorted like the report.

    ``UF`` is the state trimmed and upper-cased when that gives a valid code (else
    NULL) and ``forma_pagamento`` the canonical method when the spelling maps to
    one (else the stored spelling), so 'sp ' and 'SP', or 'PIX' and 'pix', fall in
    one group. Rows and their multiplicity are those of the report.
    """
    payments = tables.payments(spark, data_dir).withColumn(
        "forma_pagamento", F.coalesce(canonical_method(), F.col("forma_pagamento"))
    )
    orders = tables.orders(spark, data_dir).withColumn("uf", corrected_state())
    return R.build_report(payments, orders, year)

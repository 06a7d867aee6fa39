"""Order-table quality checks and aggregates.

Order ids arrive repeated: exact copies of a row, and conflicting versions with
another price, quantity or state. Aggregates that speak of "distinct rows" first
collapse exact copies (a grouping on all columns, combined map-side), so a copy
never counts twice while each conflicting version still does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.utc import utc_month, utc_month_start, utc_weekday, utc_hour, utc_year
from orderlens.operators.lines import strip_ws
from orderlens.operators.report import order_total
from orderlens.schemas import ORDER_COLUMNS, VALID_STATES


def distinct_rows(orders: DataFrame) -> DataFrame:
    """Orders with exact repeated rows collapsed (NULL equals NULL)."""
    return orders.dropDuplicates()


def normalize_product(c: Column | str = "produto") -> Column:
    """Trim, collapse inner white space to one space, upper-case by Unicode rules; accents kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def corrected_state(c: Column | str = "uf") -> Column:
    """The state code trimmed and upper-cased, if that is a valid code; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    fixed = F.upper(strip_ws(col))
    return F.when(fixed.isin(*VALID_STATES), fixed)


ORDERS_DEDUP_SQL = """
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente
FROM (SELECT DISTINCT * FROM pedidos WHERE id_pedido IS NOT NULL)
QUALIFY COUNT(*) OVER (PARTITION BY id_pedido) = 1
"""


def dedup_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into a clean table (one row per id) and conflicting versions.

    Rows without an id are dropped. An id whose rows are all identical gives one
    row; an id with differing rows gives none in the clean table and all its
    distinct versions in the conflict table.
    """
    versions = orders.where(F.col("id_pedido").isNotNull()).dropDuplicates()
    per_id = versions.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("versoes"), F.any_value(F.struct(*ORDER_COLUMNS)).alias("r")
    )
    clean = per_id.where(F.col("versoes") == 1).select("r.*")
    conflicting_ids = per_id.where(F.col("versoes") > 1).select("id_pedido")
    conflicts = versions.join(conflicting_ids, "id_pedido", "left_semi")
    return clean, conflicts


_COMPARED = ["data_criacao", "id_cliente", "produto", "quantidade", "uf", "valor_unitario"]

CONFLICTING_ORDERS_SQL = (
    "WITH d AS (SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente, COUNT(*) AS c\n"
    "           FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY ALL)\n"
    "SELECT id_pedido, COUNT(*) AS versoes, SUM(c) AS linhas,\n"
    "       list_sort(list_filter([\n"
    + ",\n".join(
        f"         CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in _COMPARED
    )
    + "], lambda x: x IS NOT NULL)) AS campos\n"
    "FROM d GROUP BY id_pedido HAVING COUNT(*) >= 2\n"
)


def conflicting_orders(orders: DataFrame) -> DataFrame:
    """Order ids with differing versions: how many versions, rows, and which fields disagree."""
    versions = (
        orders.where(F.col("id_pedido").isNotNull()).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    )

    def differs(c: str) -> Column:
        some_null = F.count(F.lit(1)) > F.count(c)
        some_value = F.count(c) > 0
        return (F.min(c) != F.max(c)) | (some_null & some_value)

    agg = versions.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("versoes"),
        F.sum("c").alias("linhas"),
        *[differs(c).alias(f"_d_{c}") for c in _COMPARED],
    )
    campos = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in _COMPARED]))
    return agg.where(F.col("versoes") >= 2).select("id_pedido", "versoes", "linhas", campos.alias("campos"))


INVALID_STATE_CODES_SQL = (
    "SELECT id_pedido, uf, CASE WHEN upper(trim(uf)) IN ("
    + ", ".join(f"'{s}'" for s in VALID_STATES)
    + ") THEN upper(trim(uf)) END AS uf_corrigido\nFROM pedidos\nWHERE uf IS NULL OR uf NOT IN ("
    + ", ".join(f"'{s}'" for s in VALID_STATES)
    + ")\n"
)


def invalid_state_codes(orders: DataFrame) -> DataFrame:
    """Order rows whose state is not exactly a valid code, with the fix when trimming and upper-casing give one."""
    bad = orders.where(F.col("uf").isNull() | ~F.col("uf").isin(*VALID_STATES))
    return bad.select("id_pedido", "uf", corrected_state().alias("uf_corrigido"))


PRICE_QUANTITY_ANOMALIES_SQL = """
SELECT id_pedido, valor_unitario, quantidade,
       COALESCE(valor_unitario <= 0, false) AS preco_invalido,
       COALESCE(quantidade <= 0, false) AS quantidade_invalida
FROM pedidos WHERE valor_unitario <= 0 OR quantidade <= 0
"""


def price_quantity_anomalies(orders: DataFrame) -> DataFrame:
    """Order rows with a non-positive unit price or quantity (NULL is not an anomaly)."""
    price_bad = F.coalesce(F.col("valor_unitario") <= 0, F.lit(False))
    qty_bad = F.coalesce(F.col("quantidade") <= 0, F.lit(False))
    return orders.where(price_bad | qty_bad).select(
        "id_pedido", "valor_unitario", "quantidade", price_bad.alias("preco_invalido"), qty_bad.alias("quantidade_invalida")
    )


PRODUCT_NAME_NORMALIZATION_SQL = """
SELECT produto, upper(regexp_replace(trim(produto), '\\s+', ' ', 'g')) AS produto_normalizado, COUNT(*) AS linhas
FROM pedidos WHERE produto IS NOT NULL
GROUP BY produto
"""


def product_name_normalization(orders: DataFrame) -> DataFrame:
    """Each raw product name, its canonical spelling, and the order rows behind it."""
    counts = orders.where(F.col("produto").isNotNull()).groupBy("produto").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.select("produto", normalize_product().alias("produto_normalizado"), "linhas")


ORDER_VALUE_BY_STATE_YEAR_SQL = """
SELECT uf, CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano, COUNT(*) AS linhas,
       SUM(quantidade) AS unidades, SUM(valor_unitario * quantidade) AS valor
FROM (SELECT DISTINCT * FROM pedidos) WHERE data_criacao IS NOT NULL
GROUP BY 1, 2
"""


def order_value_by_state_year(orders: DataFrame) -> DataFrame:
    """Rows, units and order value per state (as stored) and UTC creation year."""
    rows = distinct_rows(orders).where(F.col("data_criacao").isNotNull())
    return rows.groupBy("uf", utc_year("data_criacao").alias("ano")).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("quantidade").alias("unidades"), F.sum(order_total()).alias("valor")
    )


ORDER_VALUE_ROLLUP_SQL = """
SELECT ano, mes, uf, CAST(GROUPING(ano) + GROUPING(mes) + GROUPING(uf) AS INTEGER) AS nivel,
       COUNT(*) AS linhas, SUM(v) AS valor
FROM (SELECT CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano,
             CAST(month(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS mes, uf,
             valor_unitario * quantidade AS v
      FROM (SELECT DISTINCT * FROM pedidos) WHERE data_criacao IS NOT NULL)
GROUP BY ROLLUP (ano, mes, uf)
"""


def order_value_rollup(orders: DataFrame) -> DataFrame:
    """Order value by year, month and state with month, year and grand subtotals.

    ``nivel`` counts the rolled-up columns (0 to 3).
    """
    rows = distinct_rows(orders).where(F.col("data_criacao").isNotNull()).select(
        utc_year("data_criacao").alias("ano"), utc_month("data_criacao").alias("mes"), "uf", order_total().alias("v")
    )
    return rows.rollup("ano", "mes", "uf").agg(
        (F.grouping("ano") + F.grouping("mes") + F.grouping("uf")).cast("int").alias("nivel"),
        F.count(F.lit(1)).alias("linhas"),
        F.sum("v").alias("valor"),
    ).select("ano", "mes", "uf", "nivel", "linhas", "valor")


MONTHLY_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT uf, CAST(date_trunc('month', data_criacao AT TIME ZONE 'UTC') AS DATE) AS mes,
                  COALESCE(SUM(valor_unitario * quantidade), 0) AS valor
           FROM (SELECT DISTINCT * FROM pedidos) WHERE data_criacao IS NOT NULL GROUP BY 1, 2)
SELECT uf, mes, valor,
       SUM(valor) OVER (PARTITION BY uf, year(mes) ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS acumulado_ano
FROM m
"""


def monthly_running_total(orders: DataFrame) -> DataFrame:
    """Monthly order value per state with its year-to-date running total.

    The window runs over at most twelve monthly rows per (state, year), so its
    partitions stay small however many orders a state has.
    """
    rows = distinct_rows(orders).where(F.col("data_criacao").isNotNull())
    monthly = rows.groupBy("uf", utc_month_start("data_criacao").alias("mes")).agg(
        F.coalesce(F.sum(order_total()), F.lit(0.0)).alias("valor")
    )
    ytd = Window.partitionBy("uf", F.year("mes")).orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("acumulado_ano", F.sum("valor").over(ytd))


ORDER_WEEKDAY_HOUR_COUNTS_SQL = """
SELECT CAST(dayofweek(data_criacao AT TIME ZONE 'UTC') + 1 AS INTEGER) AS dia_semana,
       CAST(hour(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS hora,
       COUNT(DISTINCT id_pedido) AS pedidos
FROM pedidos WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL
GROUP BY 1, 2
"""


def order_weekday_hour_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per UTC weekday (1 = Sunday) and hour of creation."""
    rows = orders.where(F.col("id_pedido").isNotNull() & F.col("data_criacao").isNotNull())
    slots = rows.select(
        utc_weekday("data_criacao").alias("dia_semana"), utc_hour("data_criacao").alias("hora"), "id_pedido"
    ).distinct()
    return slots.groupBy("dia_semana", "hora").agg(F.count(F.lit(1)).alias("pedidos"))


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH v AS (SELECT CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano,
                  upper(regexp_replace(trim(produto), '\\s+', ' ', 'g')) AS produto,
                  SUM(valor_unitario * quantidade) AS valor
           FROM (SELECT DISTINCT * FROM pedidos)
           WHERE data_criacao IS NOT NULL AND produto IS NOT NULL
           GROUP BY 1, 2 HAVING SUM(valor_unitario * quantidade) IS NOT NULL)
SELECT ano, produto, valor, CAST(RANK() OVER (PARTITION BY ano ORDER BY valor DESC) AS INTEGER) AS posicao
FROM v QUALIFY posicao <= 10
"""


def top_products_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest order value per UTC creation year (ties kept).

    The rank filter lets Spark cut each partition to its own top ``k`` per year
    before the shuffle, so only candidates cross the network.
    """
    rows = distinct_rows(orders).where(F.col("data_criacao").isNotNull() & F.col("produto").isNotNull())
    per_product = (
        rows.groupBy(utc_year("data_criacao").alias("ano"), normalize_product().alias("produto"))
        .agg(F.sum(order_total()).alias("valor"))
        .where(F.col("valor").isNotNull())
    )
    rank = F.rank().over(Window.partitionBy("ano").orderBy(F.col("valor").desc())).cast("int")
    return per_product.withColumn("posicao", rank).where(F.col("posicao") <= k)


TOP_CUSTOMERS_BY_STATE_SQL = (
    "WITH v AS (SELECT upper(trim(uf)) AS uf, id_cliente, SUM(valor_unitario * quantidade) AS valor\n"
    "           FROM (SELECT DISTINCT * FROM pedidos)\n"
    "           WHERE id_cliente IS NOT NULL AND upper(trim(uf)) IN ("
    + ", ".join(f"'{s}'" for s in VALID_STATES)
    + ")\n           GROUP BY 1, 2 HAVING SUM(valor_unitario * quantidade) IS NOT NULL)\n"
    "SELECT uf, id_cliente, valor, CAST(RANK() OVER (PARTITION BY uf ORDER BY valor DESC) AS INTEGER) AS posicao\n"
    "FROM v QUALIFY posicao <= 5\n"
)


def top_customers_by_state(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest order value in each valid state (ties kept)."""
    rows = distinct_rows(orders).where(F.col("id_cliente").isNotNull())
    rows = rows.withColumn("uf", corrected_state()).where(F.col("uf").isNotNull())
    per_customer = (
        rows.groupBy("uf", "id_cliente").agg(F.sum(order_total()).alias("valor")).where(F.col("valor").isNotNull())
    )
    rank = F.rank().over(Window.partitionBy("uf").orderBy(F.col("valor").desc())).cast("int")
    return per_customer.withColumn("posicao", rank).where(F.col("posicao") <= k)


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT id_cliente, COUNT(DISTINCT id_pedido) AS pedidos, SUM(valor_unitario * quantidade) AS valor,
       MIN(data_criacao) AS primeiro, MAX(data_criacao) AS ultimo
FROM (SELECT DISTINCT * FROM pedidos) WHERE id_cliente IS NOT NULL
GROUP BY id_cliente
"""


def customer_spend_summary(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, total order value, first and last order time.

    Aggregated in two steps, (customer, order) then customer, so a customer with
    a large share of all orders is combined map-side like any other.
    """
    rows = distinct_rows(orders).where(F.col("id_cliente").isNotNull())
    per_order = rows.groupBy("id_cliente", "id_pedido").agg(
        F.sum(order_total()).alias("v"), F.min("data_criacao").alias("lo"), F.max("data_criacao").alias("hi")
    )
    return per_order.groupBy("id_cliente").agg(
        F.count("id_pedido").alias("pedidos"),
        F.sum("v").alias("valor"),
        F.min("lo").alias("primeiro"),
        F.max("hi").alias("ultimo"),
    )


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_criacao AT TIME ZONE 'UTC') AS DATE) AS mes
           FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
     c AS (SELECT id_cliente, mes, MIN(mes) OVER (PARTITION BY id_cliente) AS coorte FROM m)
SELECT coorte, CAST((year(mes) - year(coorte)) * 12 + month(mes) - month(coorte) AS INTEGER) AS meses,
       COUNT(*) AS clientes
FROM c GROUP BY 1, 2
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, counted in each later month they order again.

    The window holds one row per (customer, active month), so even the largest
    customer contributes only as many rows as months it was active.
    """
    active = (
        orders.where(F.col("id_cliente").isNotNull() & F.col("data_criacao").isNotNull())
        .select("id_cliente", utc_month_start("data_criacao").alias("mes"))
        .distinct()
    )
    with_cohort = active.withColumn("coorte", F.min("mes").over(Window.partitionBy("id_cliente")))
    meses = (
        (F.year("mes") - F.year("coorte")) * 12 + F.month("mes") - F.month("coorte")
    ).cast("int")
    return with_cohort.groupBy("coorte", meses.alias("meses")).agg(F.count(F.lit(1)).alias("clientes"))


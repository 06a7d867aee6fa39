"""Payment-attempt metrics: approvals, declines, fraud flags, per state and method.

Metrics over (payment, order) pairs pre-aggregate each side by order id before
the join: a retry storm of thousands of attempts on one order collapses to a few
rows per (id, method) first, so the join neither multiplies rows nor funnels the
hot id into one task, and pair counts are recovered as products of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import ACCENTED, UNACCENTED
from orderlens.functions.utc import in_utc_year, seconds_between, utc_date, utc_month_start, utc_year
from orderlens.operators.lines import strip_ws
from orderlens.operators.report import is_declined_legitimate, order_total
from orderlens.schemas import PAYMENT_METHODS

OTHER_METHODS = "outros"


def _orders_per_id_state(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido", "uf").agg(F.count(F.lit(1)).alias("n_o"))


# Approved amount per state, one column per method.
APPROVED_VALUE_PIVOT_SQL = (
    "SELECT o.uf,\n"
    + ",\n".join(
        f"  SUM(CASE WHEN p.forma_pagamento = '{m}' THEN p.valor_pagamento END) AS {m}" for m in PAYMENT_METHODS
    )
    + ",\n  SUM(CASE WHEN p.forma_pagamento IS NULL OR p.forma_pagamento NOT IN ("
    + ", ".join(f"'{m}'" for m in PAYMENT_METHODS)
    + ") THEN p.valor_pagamento END) AS outros\n"
    "FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido\n"
    "WHERE p.status = true\nGROUP BY o.uf\n"
)


def approved_value_pivot(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Approved payment amount per order state, one column per known method plus ``outros``."""
    method = F.when(F.col("forma_pagamento").isin(*PAYMENT_METHODS), F.col("forma_pagamento")).otherwise(
        F.lit(OTHER_METHODS)
    )
    p = (
        payments.where(F.col("status") == F.lit(True))
        .groupBy("id_pedido", method.alias("metodo"))
        .agg(F.sum("valor_pagamento").alias("v"))
    )
    pairs = p.join(_orders_per_id_state(orders), "id_pedido")
    return (
        pairs.groupBy("uf")
        .pivot("metodo", [*PAYMENT_METHODS, OTHER_METHODS])
        .agg(F.sum(F.col("v") * F.col("n_o")))
    )


ATTEMPTS_PER_ORDER_HISTOGRAM_SQL = """
SELECT n AS tentativas, COUNT(*) AS pedidos
FROM (SELECT id_pedido, COUNT(*) AS n FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido)
GROUP BY n
"""


def attempts_per_order_histogram(payments: DataFrame) -> DataFrame:
    """How many order ids had 1, 2, 3, ... payment attempts (repeats counted)."""
    per_id = payments.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(F.col("n").alias("tentativas")).agg(F.count(F.lit(1)).alias("pedidos"))


DECLINE_RATE_BY_STATE_METHOD_SQL = """
SELECT o.uf, p.forma_pagamento, COUNT(*) AS tentativas,
       SUM(CASE WHEN p.status = false THEN 1 ELSE 0 END) AS recusadas,
       SUM(CASE WHEN p.status = false THEN 1 ELSE 0 END) / COUNT(*) AS taxa
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status IS NOT NULL
GROUP BY o.uf, p.forma_pagamento
"""


def decline_rate_by_state_method(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of payment attempts declined, per order state and payment method."""
    p = (
        payments.where(F.col("status").isNotNull())
        .groupBy("id_pedido", "forma_pagamento")
        .agg(F.count(F.lit(1)).alias("n_p"), F.count(F.when(~F.col("status"), 1)).alias("d_p"))
    )
    pairs = p.join(_orders_per_id_state(orders), "id_pedido")
    agg = pairs.groupBy("uf", "forma_pagamento").agg(
        F.sum(F.col("n_p") * F.col("n_o")).alias("tentativas"),
        F.sum(F.col("d_p") * F.col("n_o")).alias("recusadas"),
    )
    return agg.withColumn("taxa", F.col("recusadas") / F.col("tentativas"))


REVENUE_CUBE_STATE_METHOD_SQL = """
SELECT o.uf, p.forma_pagamento,
       CAST(GROUPING(o.uf) + 2 * GROUPING(p.forma_pagamento) AS INTEGER) AS nivel,
       COUNT(*) AS pares, SUM(p.valor_pagamento) AS valor
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.status = true
GROUP BY CUBE (o.uf, p.forma_pagamento)
"""


def revenue_cube_state_method(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Approved amounts for every (state, method) combination with all subtotals.

    ``nivel`` is 1 when the state is rolled up plus 2 when the method is, so a
    rolled-up NULL is told apart from a real NULL group.
    """
    p = (
        payments.where(F.col("status") == F.lit(True))
        .groupBy("id_pedido", "forma_pagamento")
        .agg(F.count(F.lit(1)).alias("n_p"), F.sum("valor_pagamento").alias("v"))
    )
    pairs = p.join(_orders_per_id_state(orders), "id_pedido")
    return pairs.cube("uf", "forma_pagamento").agg(
        (F.grouping("uf") + 2 * F.grouping("forma_pagamento")).cast("int").alias("nivel"),
        F.sum(F.col("n_p") * F.col("n_o")).alias("pares"),
        F.sum(F.col("v") * F.col("n_o")).alias("valor"),
    ).select("uf", "forma_pagamento", "nivel", "pares", "valor")


DECLINED_AMOUNT_BY_METHOD_MONTH_SQL = """
SELECT forma_pagamento, CAST(date_trunc('month', data_processamento AT TIME ZONE 'UTC') AS DATE) AS mes,
       COUNT(*) AS tentativas, SUM(valor_pagamento) AS valor
FROM pagamentos
WHERE status = false AND avaliacao_fraude.fraude = false AND data_processamento IS NOT NULL
GROUP BY 1, 2
"""


def declined_amount_by_method_month(payments: DataFrame) -> DataFrame:
    """Count and amount of declined, non-fraud attempts per method and processing month."""
    rows = payments.where(is_declined_legitimate() & F.col("data_processamento").isNotNull())
    return rows.groupBy("forma_pagamento", utc_month_start("data_processamento").alias("mes")).agg(
        F.count(F.lit(1)).alias("tentativas"), F.sum("valor_pagamento").alias("valor")
    )


FRAUD_ASSESSMENT_COVERAGE_SQL = """
SELECT forma_pagamento, CAST(date_trunc('month', data_processamento AT TIME ZONE 'UTC') AS DATE) AS mes,
       COUNT(*) AS tentativas,
       SUM(CASE WHEN avaliacao_fraude IS NULL OR avaliacao_fraude.fraude IS NULL THEN 1 ELSE 0 END) AS sem_flag,
       SUM(CASE WHEN avaliacao_fraude IS NULL OR avaliacao_fraude.score IS NULL THEN 1 ELSE 0 END) AS sem_score
FROM pagamentos WHERE data_processamento IS NOT NULL
GROUP BY 1, 2
"""


def fraud_assessment_coverage(payments: DataFrame) -> DataFrame:
    """Attempts without a fraud flag or score, per method and processing month."""
    rows = payments.where(F.col("data_processamento").isNotNull())
    return rows.groupBy("forma_pagamento", utc_month_start("data_processamento").alias("mes")).agg(
        F.count(F.lit(1)).alias("tentativas"),
        F.count(F.when(F.col("avaliacao_fraude.fraude").isNull(), 1)).alias("sem_flag"),
        F.count(F.when(F.col("avaliacao_fraude.score").isNull(), 1)).alias("sem_score"),
    )


FRAUD_RATE_BY_METHOD_SQL = """
SELECT forma_pagamento, COUNT(*) AS avaliadas,
       SUM(CASE WHEN avaliacao_fraude.fraude THEN 1 ELSE 0 END) AS fraudes,
       SUM(CASE WHEN avaliacao_fraude.fraude THEN 1 ELSE 0 END) / COUNT(*) AS taxa,
       AVG(avaliacao_fraude.score) AS score_medio
FROM pagamentos WHERE avaliacao_fraude.fraude IS NOT NULL
GROUP BY forma_pagamento
"""


def fraud_rate_by_method(payments: DataFrame) -> DataFrame:
    """Fraud-flag rate and mean fraud score per payment method, over assessed attempts."""
    rows = payments.where(F.col("avaliacao_fraude.fraude").isNotNull())
    agg = rows.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("avaliadas"),
        F.count(F.when(F.col("avaliacao_fraude.fraude"), 1)).alias("fraudes"),
        F.avg("avaliacao_fraude.score").alias("score_medio"),
    )
    return agg.select("forma_pagamento", "avaliadas", "fraudes", (F.col("fraudes") / F.col("avaliadas")).alias("taxa"), "score_medio")


FRAUD_RATE_BY_SCORE_BAND_SQL = """
SELECT LEAST(FLOOR(avaliacao_fraude.score * 10), 9) / 10.0 AS faixa, COUNT(*) AS avaliadas,
       SUM(CASE WHEN avaliacao_fraude.fraude THEN 1 ELSE 0 END) AS fraudes,
       SUM(CASE WHEN avaliacao_fraude.fraude THEN 1 ELSE 0 END) / COUNT(*) AS taxa
FROM pagamentos
WHERE avaliacao_fraude.fraude IS NOT NULL AND avaliacao_fraude.score BETWEEN 0 AND 1
GROUP BY 1
"""


def fraud_rate_by_score_band(payments: DataFrame) -> DataFrame:
    """Observed fraud rate per tenth of the score; a score of 1.0 falls in the 0.9 band."""
    score = F.col("avaliacao_fraude.score")
    rows = payments.where(F.col("avaliacao_fraude.fraude").isNotNull() & score.between(0.0, 1.0))
    band = (F.least(F.floor(score * 10), F.lit(9)) / F.lit(10.0)).alias("faixa")
    agg = rows.groupBy(band).agg(
        F.count(F.lit(1)).alias("avaliadas"), F.count(F.when(F.col("avaliacao_fraude.fraude"), 1)).alias("fraudes")
    )
    return agg.withColumn("taxa", F.col("fraudes") / F.col("avaliadas"))


DUPLICATE_PAYMENTS_SQL = """
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude,
       COUNT(*) AS copias
FROM pagamentos
GROUP BY ALL
HAVING COUNT(*) >= 2
"""


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payment rows delivered more than once, with the number of copies.

    Rows compare in all six columns (NULL equals NULL; a NULL assessment differs
    from an assessment of two NULLs). Rows that merely share an id are not copies.
    """
    cols = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude"]
    return payments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") >= 2)


ORPHAN_PAYMENTS_SQL = """
SELECT p.*, EXISTS (SELECT 1 FROM pedidos o
                    WHERE lower(trim(o.id_pedido)) = lower(trim(p.id_pedido))) AS quase
FROM pagamentos p
WHERE p.id_pedido IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.id_pedido = p.id_pedido)
"""


def normalized_id(c: str = "id_pedido"):
    return F.lower(strip_ws(F.col(c)))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Attempts whose order id matches no order, flagging near matches.

    ``quase`` is true when the id, trimmed and lower-cased, matches an order id
    treated the same way (an upper-cased id or one with a trailing space).
    """
    known = orders.where(F.col("id_pedido").isNotNull()).select("id_pedido").distinct()
    orphans = payments.where(F.col("id_pedido").isNotNull()).join(known, "id_pedido", "left_anti")
    near = known.select(normalized_id().alias("_norm")).distinct()
    flagged = orphans.join(
        near.withColumn("quase", F.lit(True)), on=normalized_id() == F.col("_norm"), how="left"
    )
    return flagged.select(*payments.columns, F.coalesce(F.col("quase"), F.lit(False)).alias("quase"))


UNPAID_ORDERS_SQL = """
SELECT o.id_pedido, COUNT(p.id_pedido) AS tentativas,
       COUNT(CASE WHEN p.status = false THEN 1 END) AS recusadas
FROM (SELECT DISTINCT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL) o
LEFT JOIN pagamentos p ON p.id_pedido = o.id_pedido
GROUP BY o.id_pedido
HAVING COUNT(CASE WHEN p.status = true THEN 1 END) = 0
"""


def _per_order_attempts(payments: DataFrame) -> DataFrame:
    return (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count(F.when(F.col("status") == F.lit(False), 1)).alias("recusadas"),
            F.count(F.when(F.col("status") == F.lit(True), 1)).alias("aprovadas"),
        )
    )


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no approved attempt, with how many attempts and declines they had."""
    ids = orders.where(F.col("id_pedido").isNotNull()).select("id_pedido").distinct()
    joined = ids.join(_per_order_attempts(payments), "id_pedido", "left")
    return joined.where(F.coalesce(F.col("aprovadas"), F.lit(0)) == 0).select(
        "id_pedido",
        F.coalesce(F.col("tentativas"), F.lit(0)).alias("tentativas"),
        F.coalesce(F.col("recusadas"), F.lit(0)).alias("recusadas"),
    )


ORDERS_WITH_DECLINED_ATTEMPT_SQL = """
SELECT p.id_pedido, COUNT(*) AS recusas
FROM pagamentos p
WHERE p.status = false AND p.avaliacao_fraude.fraude = false
  AND p.id_pedido IN (SELECT id_pedido FROM pedidos
                      WHERE data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                        AND data_criacao <  TIMESTAMPTZ '2026-01-01 00:00:00+00')
GROUP BY p.id_pedido
"""


def orders_with_declined_attempt(orders: DataFrame, payments: DataFrame, year: int = 2025) -> DataFrame:
    """One row per order created in ``year`` with at least one declined, non-fraud attempt."""
    ids = orders.where(F.col("id_pedido").isNotNull() & in_utc_year("data_criacao", year)).select("id_pedido").distinct()
    declines = payments.where(is_declined_legitimate()).groupBy("id_pedido").agg(F.count(F.lit(1)).alias("recusas"))
    return declines.join(ids, "id_pedido", "left_semi")


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT id_pedido, MAX(valor_unitario * quantidade) AS total_pedido
           FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY id_pedido),
     p AS (SELECT id_pedido, SUM(valor_pagamento) AS pago
           FROM (SELECT DISTINCT * FROM pagamentos WHERE status = true) GROUP BY id_pedido)
SELECT o.id_pedido, o.total_pedido, p.pago,
       CASE WHEN o.total_pedido IS NULL THEN 'indefinido'
            WHEN p.pago IS NULL THEN 'sem_pagamento'
            WHEN abs(p.pago - o.total_pedido) <= 0.01 THEN 'pago'
            WHEN p.pago < o.total_pedido THEN 'parcial'
            ELSE 'excedente' END AS situacao
FROM o LEFT JOIN p ON p.id_pedido = o.id_pedido
"""


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's total with the approved amount paid for it.

    Exact repeated payment rows count once (a redelivered record is not a second
    payment). ``situacao`` is pago (within 0.01), parcial, excedente,
    sem_pagamento or indefinido (no order total).
    """
    o = orders.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(F.max(order_total()).alias("total_pedido"))
    p = (
        payments.where(F.col("status") == F.lit(True))
        .dropDuplicates()
        .groupBy("id_pedido")
        .agg(F.sum("valor_pagamento").alias("pago"))
    )
    j = o.join(p, "id_pedido", "left")
    situacao = (
        F.when(F.col("total_pedido").isNull(), "indefinido")
        .when(F.col("pago").isNull(), "sem_pagamento")
        .when(F.abs(F.col("pago") - F.col("total_pedido")) <= 0.01, "pago")
        .when(F.col("pago") < F.col("total_pedido"), "parcial")
        .otherwise("excedente")
    )
    return j.select("id_pedido", "total_pedido", "pago", situacao.alias("situacao"))


DAILY_SUMMARY_SQL = """
WITH o AS (SELECT CAST(data_criacao AT TIME ZONE 'UTC' AS DATE) AS dia, COUNT(DISTINCT id_pedido) AS pedidos
           FROM pedidos WHERE data_criacao IS NOT NULL GROUP BY 1),
     p AS (SELECT CAST(data_processamento AT TIME ZONE 'UTC' AS DATE) AS dia, COUNT(*) AS tentativas,
                  COUNT(CASE WHEN status = true THEN 1 END) AS aprovadas,
                  COALESCE(SUM(CASE WHEN status = true THEN valor_pagamento END), 0) AS valor_aprovado
           FROM pagamentos WHERE data_processamento IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.dia, p.dia) AS dia, COALESCE(o.pedidos, 0) AS pedidos, COALESCE(p.tentativas, 0) AS tentativas,
       COALESCE(p.aprovadas, 0) AS aprovadas, COALESCE(p.valor_aprovado, 0) AS valor_aprovado
FROM o FULL OUTER JOIN p ON o.dia = p.dia
"""


def daily_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC calendar day: orders created, attempts processed, approvals, approved amount."""
    o = (
        orders.where(F.col("data_criacao").isNotNull())
        .groupBy(utc_date("data_criacao").alias("dia"))
        .agg(F.count_distinct("id_pedido").alias("pedidos"))
    )
    approved = F.col("status") == F.lit(True)
    p = (
        payments.where(F.col("data_processamento").isNotNull())
        .groupBy(utc_date("data_processamento").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            F.count(F.when(approved, 1)).alias("aprovadas"),
            F.sum(F.when(approved, F.col("valor_pagamento"))).alias("valor_aprovado"),
        )
    )
    j = o.join(p, "dia", "full_outer")
    return j.select(
        "dia",
        F.coalesce("pedidos", F.lit(0)).cast("long").alias("pedidos"),
        F.coalesce("tentativas", F.lit(0)).cast("long").alias("tentativas"),
        F.coalesce("aprovadas", F.lit(0)).cast("long").alias("aprovadas"),
        F.coalesce("valor_aprovado", F.lit(0.0)).alias("valor_aprovado"),
    )


FIRST_APPROVAL_LATENCY_SQL = """
WITH o AS (SELECT id_pedido, MIN(data_criacao) AS data_criacao FROM pedidos
           WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL GROUP BY id_pedido),
     p AS (SELECT id_pedido, MIN(data_processamento) AS primeira_aprovacao FROM pagamentos
           WHERE status = true AND data_processamento IS NOT NULL GROUP BY id_pedido)
SELECT o.id_pedido, o.data_criacao, p.primeira_aprovacao,
       (epoch_us(p.primeira_aprovacao) - epoch_us(o.data_criacao)) / 1e6 AS latencia_segundos
FROM o JOIN p ON p.id_pedido = o.id_pedido
"""


def first_approval_latency(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Seconds from order creation to its first approved payment (negative if earlier)."""
    o = (
        orders.where(F.col("id_pedido").isNotNull() & F.col("data_criacao").isNotNull())
        .groupBy("id_pedido")
        .agg(F.min("data_criacao").alias("data_criacao"))
    )
    p = (
        payments.where((F.col("status") == F.lit(True)) & F.col("data_processamento").isNotNull())
        .groupBy("id_pedido")
        .agg(F.min("data_processamento").alias("primeira_aprovacao"))
    )
    j = o.join(p, "id_pedido")
    return j.select(
        "id_pedido",
        "data_criacao",
        "primeira_aprovacao",
        seconds_between("primeira_aprovacao", "data_criacao").alias("latencia_segundos"),
    )


CROSS_YEAR_PAYMENTS_SQL = """
SELECT p.id_pedido, o.data_criacao, p.data_processamento, p.status
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE year(p.data_processamento AT TIME ZONE 'UTC') <> year(o.data_criacao AT TIME ZONE 'UTC')
"""


def cross_year_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Attempt/order pairs processed in a different UTC calendar year than the order was created."""
    p = payments.where(F.col("data_processamento").isNotNull()).select("id_pedido", "data_processamento", "status")
    o = orders.where(F.col("data_criacao").isNotNull()).select("id_pedido", "data_criacao")
    j = p.join(o, "id_pedido")
    return j.where(utc_year("data_processamento") != utc_year("data_criacao")).select(
        "id_pedido", "data_criacao", "data_processamento", "status"
    )


PAYMENT_TIME_ANOMALIES_SQL = """
SELECT p.id_pedido, o.data_criacao, p.data_processamento,
       (epoch_us(o.data_criacao) - epoch_us(p.data_processamento)) / 1e6 AS antecedencia_segundos
FROM pagamentos p JOIN pedidos o ON o.id_pedido = p.id_pedido
WHERE p.data_processamento < o.data_criacao
"""


def payment_time_anomalies(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Attempt/order pairs where the payment was processed before the order was created."""
    p = payments.where(F.col("data_processamento").isNotNull()).select("id_pedido", "data_processamento")
    o = orders.where(F.col("data_criacao").isNotNull()).select("id_pedido", "data_criacao")
    j = p.join(o, "id_pedido").where(F.col("data_processamento") < F.col("data_criacao"))
    return j.select(
        "id_pedido",
        "data_criacao",
        "data_processamento",
        seconds_between("data_criacao", "data_processamento").alias("antecedencia_segundos"),
    )


# Joining words dropped when folding a method spelling ("cartão de crédito").
METHOD_STOPWORDS = ("de", "do", "da", "dos", "das", "e")


def canonical_method(c: str = "forma_pagamento"):
    """The canonical method a spelling stands for, or NULL when it is not a known method.

    Lower-cases, removes accents, splits on anything that is not a letter or digit,
    drops joining words and joins the rest with '_': 'Cartão de Crédito',
    'cartao_credito ' and 'CARTAO-CREDITO' all give 'cartao_credito'.
    """
    folded = F.lower(F.translate(F.upper(F.col(c)), ACCENTED, UNACCENTED))
    words = F.filter(
        F.split(F.regexp_replace(folded, r"[^a-z0-9]+", " "), " "),
        lambda w: (w != F.lit("")) & ~w.isin(*METHOD_STOPWORDS),
    )
    key = F.array_join(words, "_")
    return F.when(key.isin(*PAYMENT_METHODS), key)


def payment_method_normalization(payments: DataFrame) -> DataFrame:
    """Each raw method spelling, the canonical method it maps to (NULL if none), and its row count."""
    counts = payments.where(F.col("forma_pagamento").isNotNull()).groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    return counts.select("forma_pagamento", canonical_method().alias("forma_normalizada"), "linhas")


DECLINE_RATE_SHIFTS_SQL = """
WITH o AS (SELECT forma_pagamento, CAST(data_processamento AT TIME ZONE 'UTC' AS DATE) AS dia, id_pedido,
                  bool_or(status) AS aprovado
           FROM pagamentos WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL
           GROUP BY ALL),
     d AS (SELECT forma_pagamento, dia, COUNT(*) AS pedidos, COUNT(*) FILTER (NOT aprovado) AS recusados
           FROM o GROUP BY ALL),
     b AS (SELECT d.*, (SELECT CAST(SUM(e.pedidos) AS DOUBLE) FROM d e WHERE e.forma_pagamento IS NOT DISTINCT FROM
                        d.forma_pagamento AND e.dia BETWEEN d.dia - 28 AND d.dia - 1) AS n,
                  (SELECT CAST(SUM(e.recusados) AS DOUBLE) FROM d e WHERE e.forma_pagamento IS NOT DISTINCT FROM
                        d.forma_pagamento AND e.dia BETWEEN d.dia - 28 AND d.dia - 1) AS r FROM d)
SELECT forma_pagamento, dia, pedidos, recusados, recusados / pedidos AS taxa, r / n AS taxa_anterior,
       CASE WHEN r > 0 AND r < n THEN (recusados * n - pedidos * r) / sqrt(pedidos * r * (n - r)) END AS desvio
FROM b WHERE n > 0
"""


def decline_rate_shifts(payments: DataFrame, days: int = 28) -> DataFrame:
    """Per payment method and UTC day, how the share of declined orders departs from the ``days`` before.

    An order counts once per method and day, as declined if no attempt of it was approved then, so
    retries don't weigh more. ``desvio`` is in standard deviations of a day with as many orders at the
    earlier rate, positive when more is declined; NULL if all or none were declined before. Methods
    count as stored. Days without any order of the method in the days before are left out.
    """
    rows = payments.where("id_pedido is not null and status is not null and data_processamento is not null")
    per_order = rows.groupBy("forma_pagamento", utc_date("data_processamento").alias("dia"), "id_pedido").agg(
        F.max("status").alias("aprovado")
    )
    per_day = per_order.groupBy("forma_pagamento", "dia").agg(
        F.count("*").alias("pedidos"), F.count_if(~F.col("aprovado")).alias("recusados")
    )
    # One row per method and day is left, so a window over each method's days stays small.
    before = Window.partitionBy("forma_pagamento").orderBy(F.unix_date("dia")).rangeBetween(-days, -1)
    n, r = F.col("n"), F.col("r")
    shift = (F.col("recusados") * n - F.col("pedidos") * r) / F.sqrt(F.col("pedidos") * r * (n - r))
    return (
        per_day.withColumns({c: F.sum(of).over(before).cast("double") for c, of in (("n", "pedidos"), ("r", "recusados"))})
        .where("n > 0")
        .select(
            "forma_pagamento",
            "dia",
            "pedidos",
            "recusados",
            (F.col("recusados") / F.col("pedidos")).alias("taxa"),
            (r / n).alias("taxa_anterior"),
            F.when((r > 0) & (r < n), shift).alias("desvio"),
        )
    )

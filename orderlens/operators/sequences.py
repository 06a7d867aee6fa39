"""Order-dependent analyses of payment attempts and customer orders.

Per-key orderings (an order's attempts in time, a customer's orders) go through
``orderlens.operators.ordered.neighbours`` rather than a window over the whole
key, so a retry storm on one order or a customer holding a large share of all
orders is spread over many tasks. Values that are a min, max or count per key
are plain aggregations, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.utc import MICROS_PER_DAY, MICROS_PER_HOUR, micros
from orderlens.operators.ordered import neighbours

# Bucket widths for splitting one key's timeline. A bucket's rows go to one task
# and a key's buckets form one summary partition, so the width balances the two:
# a second for payment attempts (a retry storm can pack a huge share of all rows
# into one hour, while a month has only 2.6 million seconds), an hour for a
# customer's orders (a few years hold about 30 thousand hours).
ATTEMPT_BUCKET = 1_000_000
ORDER_BUCKET = MICROS_PER_HOUR

CURRENT_PAYMENT_STATE_SQL = """
WITH r AS (SELECT id_pedido, data_processamento,
                  CASE WHEN status THEN 2 WHEN NOT status THEN 1 ELSE 0 END AS s FROM pagamentos
           WHERE id_pedido IS NOT NULL),
     latest AS (SELECT id_pedido, MAX(data_processamento) AS t, bool_or(s = 2) AS aprovado FROM r GROUP BY id_pedido)
SELECT l.id_pedido, l.t AS data_processamento,
       CASE MAX(r.s) WHEN 2 THEN true WHEN 1 THEN false END AS status, l.aprovado
FROM latest l JOIN r ON r.id_pedido = l.id_pedido
 AND (r.data_processamento = l.t OR (l.t IS NULL AND r.data_processamento IS NULL))
GROUP BY l.id_pedido, l.t, l.aprovado
"""


def _status_rank():
    return F.when(F.col("status"), 2).when(~F.col("status"), 1).otherwise(0)


def payment_state_partials(payments: DataFrame) -> DataFrame:
    """Per order id, a mergeable summary of its attempts.

    ``ultimo`` is the greatest (time, status rank) pair, where NULL time sorts
    first and status ranks true over false over NULL; ``aprovado`` is whether
    any attempt was approved. Two summaries of the same id merge by taking the
    greater ``ultimo`` and OR-ing ``aprovado``, in any order and any number of
    times, which is what makes batch upserts and streaming updates idempotent.
    """
    rows = payments.where(F.col("id_pedido").isNotNull())
    return rows.groupBy("id_pedido").agg(
        F.max(F.struct(F.col("data_processamento").alias("t"), _status_rank().alias("s"))).alias("ultimo"),
        F.max(F.coalesce(F.col("status"), F.lit(False))).alias("aprovado"),
    )


def merge_payment_state(*states: DataFrame) -> DataFrame:
    """Merge partial states (as from ``payment_state_partials``) by id."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("id_pedido").agg(F.max("ultimo").alias("ultimo"), F.max("aprovado").alias("aprovado"))


def add_payment_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state of a table (None: empty) with a batch's merged in."""
    return batch if state is None else merge_payment_state(state, batch)


def finish_payment_state(state: DataFrame) -> DataFrame:
    status = F.when(F.col("ultimo.s") == 2, F.lit(True)).when(F.col("ultimo.s") == 1, F.lit(False))
    return state.select(
        "id_pedido",
        F.col("ultimo.t").alias("data_processamento"),
        status.alias("status"),
        F.col("aprovado").alias("aprovado"),
    )


def current_payment_state(payments: DataFrame) -> DataFrame:
    """Current payment state of every order id: latest attempt time, its status, ever approved."""
    return finish_payment_state(payment_state_partials(payments))


RECOVERED_AFTER_DECLINE_SQL = """
WITH r AS (SELECT * FROM pagamentos WHERE id_pedido IS NOT NULL AND status IS NOT NULL
                                     AND data_processamento IS NOT NULL),
     d AS (SELECT id_pedido, MIN(data_processamento) AS primeira_recusa FROM r WHERE NOT status GROUP BY 1)
SELECT d.id_pedido, d.primeira_recusa, MIN(r.data_processamento) AS aprovacao
FROM d JOIN r ON r.id_pedido = d.id_pedido AND r.status AND r.data_processamento > d.primeira_recusa
GROUP BY 1, 2
"""


def recovered_after_decline(payments: DataFrame) -> DataFrame:
    """Orders declined and later approved: first decline and first approval after it."""
    rows = payments.where(
        F.col("id_pedido").isNotNull() & F.col("status").isNotNull() & F.col("data_processamento").isNotNull()
    )
    first_decline = rows.where(~F.col("status")).groupBy("id_pedido").agg(
        F.min("data_processamento").alias("primeira_recusa")
    )
    # Approvals are reduced to distinct times per id before meeting the declines.
    approvals = rows.where(F.col("status")).select("id_pedido", "data_processamento").distinct()
    later = approvals.join(first_decline, "id_pedido").where(F.col("data_processamento") > F.col("primeira_recusa"))
    return later.groupBy("id_pedido", "primeira_recusa").agg(F.min("data_processamento").alias("aprovacao"))


CUSTOMER_ORDER_SEQUENCE_SQL = """
WITH o AS (SELECT id_cliente, id_pedido, MIN(data_criacao) AS data_criacao FROM pedidos
           WHERE id_cliente IS NOT NULL AND id_pedido IS NOT NULL AND data_criacao IS NOT NULL GROUP BY 1, 2)
SELECT a.id_cliente, a.id_pedido, a.data_criacao,
       1 + (SELECT COUNT(*) FROM o b WHERE b.id_cliente = a.id_cliente AND b.data_criacao < a.data_criacao) AS ordem,
       (epoch_us(a.data_criacao) - epoch_us((SELECT MAX(b.data_criacao) FROM o b
          WHERE b.id_cliente = a.id_cliente AND b.data_criacao < a.data_criacao))) / 86400e6 AS dias_desde_anterior
FROM o a
"""


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Each customer's orders numbered in creation order, with days since the previous one.

    Orders created at the same instant share a number; the previous order is the
    latest strictly earlier one.
    """
    per_order = (
        orders.where(F.col("id_cliente").isNotNull() & F.col("id_pedido").isNotNull() & F.col("data_criacao").isNotNull())
        .groupBy("id_cliente", "id_pedido")
        .agg(F.min("data_criacao").alias("data_criacao"))
        .withColumn("_t", micros("data_criacao"))
    )
    seq = neighbours(per_order, ["id_cliente"], "_t", ORDER_BUCKET)
    return seq.select(
        "id_cliente",
        "id_pedido",
        "data_criacao",
        (F.col("before") + 1).cast("long").alias("ordem"),
        ((F.col("_t") - F.col("prev_order")) / F.lit(float(MICROS_PER_DAY))).alias("dias_desde_anterior"),
    )


METHOD_AFTER_DECLINE_SQL = """
WITH r AS (SELECT DISTINCT * FROM pagamentos
           WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL),
     nxt AS (SELECT d.id_pedido, d.forma_pagamento, d.data_processamento AS t,
                    (SELECT MIN(x.data_processamento) FROM r x
                     WHERE x.id_pedido = d.id_pedido AND x.data_processamento > d.data_processamento) AS tn
             FROM r d WHERE NOT d.status)
SELECT nxt.forma_pagamento AS forma_recusada, n.forma_pagamento AS forma_seguinte, n.status AS status_seguinte,
       COUNT(*) AS pares
FROM nxt JOIN r n ON n.id_pedido = nxt.id_pedido AND n.data_processamento = nxt.tn
GROUP BY 1, 2, 3
"""


def method_after_decline(payments: DataFrame) -> DataFrame:
    """After a declined attempt, the method tried next and whether it was approved.

    Works on distinct attempts; the "next" attempts are all those of the same
    order at the smallest strictly later time. Pair counts are products of
    per-(order, time) counts, so ties never expand into row pairs.
    """
    rows = (
        payments.where(
            F.col("id_pedido").isNotNull() & F.col("status").isNotNull() & F.col("data_processamento").isNotNull()
        )
        .dropDuplicates()
        .withColumn("_t", micros("data_processamento"))
    )
    times = rows.select("id_pedido", "_t").distinct()
    following = neighbours(times, ["id_pedido"], "_t", ATTEMPT_BUCKET).select(
        "id_pedido", "_t", F.col("next_order").alias("_tn")
    )
    declined = (
        rows.where(~F.col("status"))
        .groupBy("id_pedido", "_t", F.col("forma_pagamento").alias("forma_recusada"))
        .agg(F.count(F.lit(1)).alias("n_d"))
        .join(following, ["id_pedido", "_t"])
        .where(F.col("_tn").isNotNull())
    )
    nexts = rows.groupBy(
        "id_pedido",
        F.col("_t").alias("_tn"),
        F.col("forma_pagamento").alias("forma_seguinte"),
        F.col("status").alias("status_seguinte"),
    ).agg(F.count(F.lit(1)).alias("n_n"))
    pairs = declined.join(nexts, ["id_pedido", "_tn"])
    return pairs.groupBy("forma_recusada", "forma_seguinte", "status_seguinte").agg(
        F.sum(F.col("n_d") * F.col("n_n")).alias("pares")
    )


PAYMENT_STATUS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM pagamentos
           WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL),
     o AS (SELECT id_pedido, status, data_processamento,
                  ROW_NUMBER() OVER (PARTITION BY id_pedido ORDER BY data_processamento, status, forma_pagamento,
                    valor_pagamento, avaliacao_fraude IS NULL, avaliacao_fraude.fraude, avaliacao_fraude.score) -
                  ROW_NUMBER() OVER (PARTITION BY id_pedido, status ORDER BY data_processamento, forma_pagamento,
                    valor_pagamento, avaliacao_fraude IS NULL, avaliacao_fraude.fraude, avaliacao_fraude.score) AS g
           FROM r),
     runs AS (SELECT id_pedido, status, MIN(data_processamento) AS valido_de, COUNT(*) AS tentativas
              FROM o GROUP BY id_pedido, status, g)
SELECT id_pedido, status, valido_de,
       LEAD(valido_de) OVER (PARTITION BY id_pedido ORDER BY valido_de, status) AS valido_ate, tentativas
FROM runs
"""


def payment_status_history(payments: DataFrame) -> DataFrame:
    """Each order's payment state as validity periods: one row per run of equal statuses.

    Distinct attempts are ordered by time, a decline before an approval at the
    same instant. A run starts where the status changes; it is valid until the
    next run starts (NULL for the last run).
    """
    rows = payments.where(
        F.col("id_pedido").isNotNull() & F.col("status").isNotNull() & F.col("data_processamento").isNotNull()
    ).dropDuplicates()
    # One element per (id, time, status) with its number of attempts; key orders
    # by time, then false before true.
    elements = rows.groupBy(
        "id_pedido", (micros("data_processamento") * 2 + F.col("status").cast("long")).alias("_k")
    ).agg(F.count(F.lit(1)).alias("_n"))
    ordered = neighbours(elements, ["id_pedido"], "_k", 2 * ATTEMPT_BUCKET, weight="_n")
    starts = ordered.where(
        F.col("prev_order").isNull() | (F.pmod(F.col("prev_order"), F.lit(2)) != F.pmod(F.col("_k"), F.lit(2)))
    ).select("id_pedido", "_k", F.col("before").alias("_start_before"), F.col("total").alias("_total"))
    # The next run's start gives both the end of this run's validity and, through
    # its count of earlier attempts, the number of attempts in this run.
    runs = neighbours(starts, ["id_pedido"], "_k", 2 * ATTEMPT_BUCKET, carry="_start_before").select(
        "id_pedido", "_k", "_start_before", "_total", F.col("next_order").alias("_next_k"), F.col("next_carry").alias("_next_before")
    )
    end_before = F.coalesce(F.col("_next_before"), F.col("_total"))
    return runs.select(
        "id_pedido",
        (F.pmod(F.col("_k"), F.lit(2)) == 1).alias("status"),
        F.timestamp_micros(F.shiftright("_k", 1)).alias("valido_de"),
        F.timestamp_micros(F.shiftright("_next_k", 1)).alias("valido_ate"),
        (end_before - F.col("_start_before")).cast("long").alias("tentativas"),
    )


RETRY_BURSTS_SQL = """
WITH r AS (SELECT id_pedido, data_processamento AS t, COUNT(*) AS n FROM pagamentos
           WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT a.id_pedido, a.t, SUM(b.n) AS c FROM r a JOIN r b
           ON b.id_pedido = a.id_pedido AND b.t >= a.t AND b.t < a.t + INTERVAL 1 HOUR
           GROUP BY a.id_pedido, a.t),
     m AS (SELECT id_pedido, MAX(c) AS pico FROM c GROUP BY 1),
     tot AS (SELECT id_pedido, SUM(n) AS tentativas FROM r GROUP BY 1)
SELECT m.id_pedido, m.pico, MIN(c.t) AS inicio, tot.tentativas
FROM m JOIN c ON c.id_pedido = m.id_pedido AND c.c = m.pico JOIN tot ON tot.id_pedido = m.id_pedido
WHERE m.pico >= 20
GROUP BY m.id_pedido, m.pico, tot.tentativas
"""


def retry_bursts(payments: DataFrame, threshold: int = 20, window_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Orders hit by bursts of attempts: the most attempts within any one-hour window.

    For each attempt time r, c(r) counts the order's attempts in [r, r + 1 h). It
    is computed as a difference of running counts: a zero-weight marker at r + 1 h
    is ordered together with the attempts, and c(r) = before(marker) - before(r).
    Attempts are first collapsed to (order, time) counts, so repeats and ties cost
    nothing, and the running counts split each order's timeline into buckets.
    """
    rows = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull())
    at = rows.groupBy("id_pedido", micros("data_processamento").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    markers = at.select("id_pedido", (F.col("_t") + window_micros).alias("_t"), F.lit(0).cast("long").alias("_n"))
    points = at.withColumn("_marker", F.lit(False)).unionByName(markers.withColumn("_marker", F.lit(True)))
    counted = neighbours(points, ["id_pedido"], "_t", ATTEMPT_BUCKET, weight="_n")
    starts = counted.where(~F.col("_marker")).select("id_pedido", "_t", "_n", F.col("before").alias("_b0"))
    ends = counted.where(F.col("_marker")).select(
        "id_pedido", (F.col("_t") - window_micros).alias("_t"), F.col("before").alias("_b1")
    )
    per_time = starts.join(ends, ["id_pedido", "_t"]).withColumn("_c", F.col("_b1") - F.col("_b0"))
    per_id = per_time.groupBy("id_pedido").agg(
        F.max(F.struct(F.col("_c"), (-F.col("_t")).alias("_neg_t"))).alias("_best"),
        F.sum("_n").alias("tentativas"),
    )
    return per_id.where(F.col("_best._c") >= threshold).select(
        "id_pedido",
        F.col("_best._c").cast("long").alias("pico"),
        F.timestamp_micros(-F.col("_best._neg_t")).alias("inicio"),
        F.col("tentativas").cast("long").alias("tentativas"),
    )

import math

from pyspark.sql import functions as F
from orderlens.operators import orders as O
from orderlens.operators import sketches as K
from orderlens.plans import analytics as A
from orderlens.sources import tables
from tests.oracle import duck_rows


def test_distinct_customers_within_bound(spark, odd_dir):
    got = {(r.uf, r.ano): r.clientes for r in A.distinct_customers_approx(spark, odd_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(odd_dir, K.DISTINCT_CUSTOMERS_SQL)}
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= max(1, 0.05 * exact)


def _rank_ok(values, v, p, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_score_quantiles_rank_error(spark, odd_dir):
    got = A.fraud_score_quantiles(spark, odd_dir).collect()
    scores = (
        tables.payments(spark, odd_dir)
        .where("avaliacao_fraude.score is not null")
        .groupBy("forma_pagamento")
        .agg(F.collect_list("avaliacao_fraude.score").alias("s"))
        .collect()
    )
    by_method = {r.forma_pagamento: r.s for r in scores}
    assert {r.forma_pagamento for r in got} == set(by_method)
    for r in got:
        values = by_method[r.forma_pagamento]
        assert r.n == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, p, len(values))


def test_median_order_value_rank_error(spark, odd_dir):
    got = A.median_order_value_by_state(spark, odd_dir).collect()
    rows = (
        O.distinct_rows(tables.orders(spark, odd_dir))
        .where("valor_unitario is not null and quantidade is not null")
        .groupBy("uf")
        .agg(F.collect_list(F.col("valor_unitario") * F.col("quantidade")).alias("v"))
        .collect()
    )
    by_uf = {r.uf: r.v for r in rows}
    for r in got:
        values = by_uf[r.uf]
        assert r.n == len(values)
        assert _rank_ok(values, r.mediana, 0.5, len(values)) and _rank_ok(values, r.p95, 0.95, len(values))


def test_audit_sample_is_a_fair_subset(spark, sf_medium):
    payments = tables.payments(spark, sf_medium)
    sample = A.payments_audit_sample(spark, sf_medium)
    assert sample.exceptAll(payments).count() == 0
    sizes = {r.forma_pagamento: r["count"] for r in payments.groupBy("forma_pagamento").count().collect()}
    got = {r.forma_pagamento: r["count"] for r in sample.groupBy("forma_pagamento").count().collect()}
    for method, n in sizes.items():
        k = got.get(method, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_header_check(spark, odd_dir):
    got = A.csv_header_check(spark, odd_dir).collect()
    for r in got:
        assert r.arquivo.endswith(".csv.gz")
        assert ";".join(r.colunas) != "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"


def test_product_normalization_is_idempotent(spark, odd_dir):
    got = A.product_name_normalization(spark, odd_dir)
    again = got.select(F.col("produto_normalizado").alias("p"), O.normalize_product(F.col("produto_normalizado")).alias("q"))
    assert again.where("p != q").count() == 0
    total = tables.orders(spark, odd_dir).where("produto is not null").count()
    assert got.agg(F.sum("linhas")).first()[0] == total

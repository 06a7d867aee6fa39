import datetime as dt

import pytest

from orderlens.operators import report as R
from orderlens.plans import analytics, reports
from orderlens.sources import tables
from tests.oracle import assert_same_multiset, assert_same_sequence, duck_rows, plan_text


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_report_matches_sql_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = reports.declined_payments_report(spark, data_dir)
    assert df.columns == ["id_pedido", "UF", "forma_pagamento", "VALOR_UNITARIO", "DATA_CRIACAO"]
    n = assert_same_sequence(df, data_dir, reports.DECLINED_PAYMENTS_REPORT_SQL)
    assert n > 0


def test_report_with_total(spark, sf_small):
    df = reports.declined_report_with_total(spark, sf_small)
    assert_same_sequence(df, sf_small, reports.DECLINED_REPORT_WITH_TOTAL_SQL)


def test_top20(spark, odd_dir):
    df = reports.declined_report_top20(spark, odd_dir)
    assert assert_same_sequence(df, odd_dir, reports.DECLINED_REPORT_TOP20_SQL) == 20


def test_report_by_year_partitions(spark, odd_dir, tmp_path):
    out = str(tmp_path / "by_year")
    df = reports.declined_report_by_year(spark, odd_dir, output_path=out)
    assert_same_multiset(df, odd_dir, reports.DECLINED_REPORT_BY_YEAR_SQL)
    folders = sorted(p.name for p in (tmp_path / "by_year").iterdir() if p.is_dir())
    assert folders and all(f.startswith("ano=") for f in folders)


def test_join_payments_orders(spark, odd_dir):
    df = reports.join_payments_orders(spark, odd_dir)
    assert_same_multiset(df, odd_dir, reports.JOIN_PAYMENTS_ORDERS_SQL)


def test_year_filter_reaches_scan(spark, sf_small):
    orders = R.created_in_year(tables.orders(spark, sf_small), 2025)
    plan = plan_text(orders)
    assert "GreaterThanOrEqual(data_criacao," in plan and "LessThan(data_criacao," in plan


def test_top_n_is_a_top_k(spark, sf_small):
    rows = R.report_rows(tables.payments(spark, sf_small), tables.orders(spark, sf_small))
    plan = plan_text(R.top_n(rows, 20))
    assert "TakeOrderedAndProject" in plan


def test_edge_rows(spark):
    # Small hand-made orders and payments covering the year edges, NULL flags and ids.
    utc = dt.timezone.utc
    orders = spark.createDataFrame(
        [
            ("e01", "LAMP", 40.5, 2, dt.datetime(2025, 1, 1, tzinfo=utc), "BA", 1),
            ("e02", "DESK", 300.0, 1, dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=utc), "BA", 2),
            ("e03", "DESK", 300.0, 1, dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=utc), "BA", 3),
            ("e04", "DESK", 300.0, 1, dt.datetime(2026, 1, 1, tzinfo=utc), "BA", 4),
            ("e05", "LAMP", 40.5, 3, dt.datetime(2025, 6, 1, 12, tzinfo=utc), "BA", 5),
            ("e11", "DESK", 300.0, 2, dt.datetime(2025, 3, 1, 8, tzinfo=utc), None, 11),
            ("e12", "DESK", None, 2, dt.datetime(2025, 4, 1, 8, tzinfo=utc), "BA", 12),
            (None, "SOFA", 750.0, 1, dt.datetime(2025, 5, 2, 8, tzinfo=utc), "PE", 14),
        ],
        "id_pedido string, produto string, valor_unitario double, quantidade long, "
        "data_criacao timestamp, uf string, id_cliente long",
    )
    payments = spark.createDataFrame(
        [
            ("e01", "pix", None, False, None, (False, 0.99)),
            ("e02", "pix", None, False, None, (False, None)),
            ("e03", "pix", None, False, None, (False, None)),
            ("e04", "pix", None, False, None, (False, None)),
            ("e05", "pix", None, False, None, (False, None)),
            ("e05", "card", None, False, None, (False, None)),
            ("e05", "slip", None, True, None, (False, None)),
            ("e11", "pix", None, False, None, (False, None)),
            ("e12", None, None, False, None, (False, None)),
            ("e01", "pix", None, None, None, (False, None)),
            ("e02", "pix", None, False, None, None),
            ("e02", "pix", None, False, None, (True, 0.1)),
            ("E01", "pix", None, False, None, (False, None)),
            (None, "pix", None, False, None, (False, None)),
        ],
        "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, "
        "data_processamento timestamp, avaliacao_fraude struct<fraude:boolean,score:double>",
    )
    got = [tuple(r) for r in R.build_report(payments, orders, 2025).select("id_pedido", "UF", "forma_pagamento").collect()]
    assert got == [
        ("e11", None, "pix"),
        ("e02", "BA", "pix"),
        ("e05", "BA", "pix"),
        ("e01", "BA", "pix"),
        ("e05", "BA", "card"),
        ("e12", "BA", None),
    ]
    with_total = R.build_report(payments, orders, 2025, include_total=True)
    totals = {r.id_pedido: r.VALOR_TOTAL for r in with_total.collect()}
    assert totals["e01"] == 81.0 and totals["e12"] is None


def test_empty_report_keeps_schema(spark, sf_small, tmp_path):
    out = str(tmp_path / "empty")
    df = reports.declined_payments_report(spark, sf_small, year=1990, output_path=out)
    assert df.count() == 0
    assert spark.read.parquet(out).columns == ["id_pedido", "UF", "forma_pagamento", "VALOR_UNITARIO", "DATA_CRIACAO"]


def test_normalized_report_keeps_rows(spark, odd_dir):
    plain = reports.declined_payments_report(spark, odd_dir)
    clean = reports.declined_report_normalized(spark, odd_dir)
    assert clean.count() == plain.count()
    states = {r.UF for r in clean.select("UF").distinct().collect()}
    assert all(s is None or (len(s) == 2 and s.isupper()) for s in states)
    keys = [(r.UF is not None, r.UF) for r in clean.collect()]
    assert keys == sorted(keys)


def test_orders_dedup_writes_conflicts(spark, odd_dir, tmp_path):
    out = tmp_path / "dedup"
    clean = analytics.orders_dedup(spark, odd_dir, output_path=str(out))
    conflicts = spark.read.parquet(str(out / "conflitos"))
    want = duck_rows(
        odd_dir,
        "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pedidos WHERE id_pedido IN ("
        " SELECT id_pedido FROM (SELECT DISTINCT * FROM pedidos WHERE id_pedido IS NOT NULL)"
        " GROUP BY id_pedido HAVING COUNT(*) > 1))",
    )[0][0]
    assert conflicts.count() == want > 0
    assert clean.join(conflicts, "id_pedido", "left_semi").count() == 0

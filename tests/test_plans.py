"""Plan properties the jobs rely on at scale, checked on the physical plans."""

import pytest

from orderlens.operators import orders as O
from orderlens.operators import payments as P
from orderlens.operators import report as R
from orderlens.sources import tables
from tests.oracle import plan_text


@pytest.fixture()
def no_broadcast(spark):
    # Large inputs are never broadcast; draw the plans as for large inputs.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_report_scan_gets_flags_and_year(spark, sf_small, no_broadcast):
    plan = plan_text(R.build_report(tables.payments(spark, sf_small), tables.orders(spark, sf_small)))
    assert "Not(EqualTo(avaliacao_fraude.fraude,true))" in plan and "Not(EqualTo(status,true))" in plan
    assert "GreaterThanOrEqual(data_criacao," in plan and "LessThan(data_criacao," in plan
    # The processing time splits the rows of a busy order when sorting.
    read = "id_pedido:string,forma_pagamento:string,status:boolean,data_processamento:timestamp,avaliacao_fraude:struct<fraude:boolean>"
    assert f"ReadSchema: struct<{read}>" in plan
    assert "SortMergeJoin" in plan and "rangepartitioning(UF" in plan


def test_top_k_limits_each_partition_first(spark, sf_small, no_broadcast):
    plan = plan_text(O.top_customers_by_state(tables.orders(spark, sf_small)), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_pair_metrics_aggregate_before_joining(spark, sf_small, no_broadcast):
    plan = plan_text(P.decline_rate_by_state_method(tables.payments(spark, sf_small), tables.orders(spark, sf_small)), "simple")
    join_at = plan.index("SortMergeJoin")
    below = plan[join_at:]
    # Both join inputs are per-id aggregates, so a hot id reaches the join as a few rows.
    assert below.count("HashAggregate(keys=[id_pedido") >= 2

import datetime as dt
import random

import pytest
from orderlens.sources import tables
from orderlens.streaming import overdue as V
from tests.oracle import assert_same_multiset

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1)


def order(id_pedido, created):
    return (id_pedido, "MESA", 10.0, 1, created, "SP", 1)


def attempt(id_pedido, status, time):
    return (id_pedido, "pix", 10.0, status, time, None)


def test_whole_tables_match_sql(spark, odd_dir):
    rows = V.payment_deadlines(tables.orders(spark, odd_dir), tables.payments(spark, odd_dir))
    assert assert_same_multiset(V.overdue_orders(V.merge_deadlines(None, rows)), odd_dir, V.OVERDUE_ORDERS_SQL)

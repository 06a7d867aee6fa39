import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.operators.forecast import forecast_demand, forecast_error
from orderlens.plans import models
from orderlens.schemas import ORDERS
from orderlens.sources import tables

START = dt.date(2026, 4, 6)


def order(product, week, units, n=0):
    day = dt.datetime(2026, 4, 6, 12) + dt.timedelta(weeks=week, days=n % 7)
    return (f"{product}{week}{n}", product, 1.0, units, day, "SP", n)


def test_better_than_last_year(spark, sf_medium, tmp_path):
    made = models.product_demand_forecast(spark, sf_medium, output_path=str(tmp_path))
    error = spark.read.parquet(str(tmp_path / "erro")).first()
    assert 0 < error.erro <= error.erro_ano_anterior
    assert made.where("previsao is null or previsao < 0 or isnan(previsao)").count() == 0
    # Units and rows by hand.
    units, seen = defaultdict(int), set()
    for r in tables.orders(spark, sf_medium).distinct().collect():
        if r.produto is not None and r.data_criacao and (r.quantidade or 0) > 0:
            name, day = " ".join(r.produto.split()).upper(), r.data_criacao.date()
            units[name, day - dt.timedelta(days=day.weekday())] += r.quantidade
            if day < START:
                seen.add(name)
    want = {(p, START + dt.timedelta(weeks=h)): units[p, START + dt.timedelta(weeks=h)] for p in seen for h in range(12)}
    assert {(r.produto, r.semana): r.unidades for r in made.collect()} == want


def test_later_orders_change_no_forecast(spark, sf_small):
    orders = tables.orders(spark, sf_small)
    cut = orders.where(F.col("data_criacao") < F.lit(dt.datetime(2026, 4, 6)))
    both = [
        {(r.produto, r.semana): r.previsao for r in forecast_demand(t, START).collect()} for t in (orders, cut)
    ]
    assert both[0] == both[1] and both[0]


def test_season_counts_where_it_served(spark):
    """A product that sells in one half of the year, and one that sells evenly."""
    rows = [order("EVEN", w, 3) for w in range(-160, 12)]
    rows += [order("SEASON", w, 10, n) for w in range(-160, 12) for n in range(1 + 8 * (w % 52 < 26))]
    made = forecast_demand(spark.createDataFrame(rows, ORDERS), START)
    found = {(r.produto, r.semana): r for r in made.collect()}
    assert all(found["EVEN", START + dt.timedelta(weeks=h)].previsao == 3 for h in range(12))
    error = forecast_error(made).first()
    assert error.erro_ano_anterior == 0 and error.erro < 0.35 * sum(r.unidades for r in found.values())


def test_no_orders(spark):
    assert forecast_demand(spark.createDataFrame([], ORDERS), START).count() == 0
    late = spark.createDataFrame([order("NEW", 1, 5)], ORDERS)
    assert forecast_demand(late, START).count() == 0
    new = forecast_demand(spark.createDataFrame([order("NEW", -1, 5)], ORDERS), START).collect()
    assert len(new) == 12 and all(r.previsao == pytest.approx(0) for r in new)

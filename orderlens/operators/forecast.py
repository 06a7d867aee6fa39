"""Weekly demand per product, forecast from its own past weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.utc import utc_date
from orderlens.operators.orders import distinct_rows, normalize_product

YEAR = 52
#: A product's usual demand is the median of so many weeks; which count is best, its past tells.
SPANS = (13, 26, YEAR)
#: Earlier forecasts of the same length that are tried out on what is known by now.
TRIALS = 4


def weekly_demand(orders: DataFrame, start: date) -> DataFrame:
    """produto (canonical), semana (weeks from ``start`` on; negative before), unidades and pedidos."""
    rows = distinct_rows(orders).where("produto is not null and data_criacao is not null and quantidade > 0")
    monday = F.trunc(utc_date("data_criacao"), "week")
    week = (F.datediff(monday, F.lit(start)) / 7).cast("int")
    return rows.groupBy(normalize_product().alias("produto"), week.alias("semana")).agg(
        F.sum("quantidade").alias("unidades"), F.count("*").alias("pedidos")
    )


def _median(values: Column, n: int) -> Column:
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def _seasons(demand: DataFrame, origins: list[int], weeks: int) -> list[list[float]]:
    """For each origin, the orders of the coming weeks a year before, over that year's mean week.

    All products count together, by orders, as units of a single bulk order would hide the season.
    """
    total = demand.where(F.col("semana").between(min(origins) - YEAR, -1)).groupBy("semana").agg(F.sum("pedidos"))
    orders = dict(total.collect())  # one row per week
    found = []
    for origin in origins:
        mean = sum(orders.get(w, 0) for w in range(origin - YEAR, origin)) / YEAR
        found.append([orders.get(origin + h - YEAR, 0) / mean if mean else 1.0 for h in range(weeks)])
    return found


def forecast_demand(orders: DataFrame, start: date, weeks: int = 12) -> DataFrame:
    """Units ordered per product in each of the ``weeks`` weeks from ``start``, a Monday.

    Columns: produto, semana (its Monday), unidades (what was ordered, 0 if nothing), previsao, and
    ano_anterior (the units 52 weeks earlier). Products without an order before ``start`` are left out.

    A forecast is the product's median week, as it is or times the season. The number of weeks behind
    the median and whether the season counts are those that would have served the product best at
    the last ``TRIALS`` times. Orders from ``start`` on have no part in it.
    """
    demand = weekly_demand(orders, start)
    origins = [-weeks * k for k in range(TRIALS + 1)]
    seasons = _seasons(demand, origins, weeks)
    first = origins[-1] - YEAR
    near = F.when(F.col("semana").between(first, weeks - 1), F.struct("semana", "unidades"))
    known = demand.groupBy("produto").agg(F.min("semana").alias("desde"), F.map_from_entries(F.collect_list(near)).alias("m"))
    every_week = F.transform(F.sequence(F.lit(first), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("m", w), F.lit(0)))
    products = known.where("desde < 0").select("produto", every_week.alias("u"))

    def span(origin: int, n: int) -> Column:
        """``n`` weeks from the origin on; before it, if ``n`` is negative."""
        return F.slice("u", origin - first + 1 + min(n, 0), abs(n))

    def forecast(k: int, n: int, seasonal: bool) -> Column:
        usual = _median(span(origins[k], -n), n)
        return F.array(*[usual * x for x in (seasons[k] if seasonal else [1.0] * weeks)])

    def error(k: int, made: Column) -> Column:
        off = F.zip_with(made, span(origins[k], weeks), lambda a, b: F.abs(a - b))
        return F.aggregate(off, F.lit(0.0), lambda a, b: a + b)

    ways = [(n, seasonal) for seasonal in (False, True) for n in SPANS]
    tried = [sum(error(k, forecast(k, *way)) for k in range(1, TRIALS + 1)) for way in ways]
    best = F.array_min(F.array(*[F.struct(e.alias("e"), F.lit(i).alias("way")) for i, e in enumerate(tried)]))["way"]
    made = products.select("produto", "u", best.alias("way")).select(
        "produto",
        F.get(F.array(*[forecast(0, *way) for way in ways]), F.col("way")).alias("previsao"),
        span(0, weeks).alias("unidades"),
        span(-YEAR, weeks).alias("ano_anterior"),
    )
    mondays = F.lit([start + timedelta(weeks=h) for h in range(weeks)])
    columns = F.arrays_zip(mondays.alias("semana"), "unidades", "previsao", "ano_anterior")
    return made.select("produto", F.inline(columns).alias("semana", "unidades", "previsao", "ano_anterior"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: the sum of absolute errors (erro) beside that of repeating last year (erro_ano_anterior)."""
    return forecast.agg(
        F.sum(F.abs(F.col("previsao") - F.col("unidades"))).alias("erro"),
        F.sum(F.abs(F.col("ano_anterior") - F.col("unidades"))).alias("erro_ano_anterior"),
    )

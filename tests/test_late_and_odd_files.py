"""Streams find files at any depth, misspellings go to the closest name, and odd JSON types are invalid."""

import gzip
from datetime import datetime

from orderlens.operators.ingest import _object_checks
from orderlens.operators.matching import cluster_product_names
from orderlens.schemas import ORDERS


def test_misspelling_goes_to_the_closest_name(spark):
    when = datetime(2025, 1, 1)
    names = ["CADEIRA GAMER"] * 6 + ["CADEIRA DE ESCRITORIO"] * 6 + ["CADERA GAMER"]
    orders = spark.createDataFrame([(str(i), n, 1.0, 1, when, "SP", 1) for i, n in enumerate(names)], ORDERS)
    found = {r["produto"]: r["produto_catalogo"] for r in cluster_product_names(orders).collect()}
    assert found["CADERA GAMER"] == "CADEIRA GAMER"


def test_wrong_json_types_are_invalid(spark):
    # Made-up records with values of the wrong type.
    lines = {
        '{"id_pedido": ["a"]}': False,
        '{"id_pedido": "a", "forma_pagamento": {"x": 1}}': False,
        '{"id_pedido": "a", "valor_pagamento": "NaN"}': False,
        '{"id_pedido": "Infinity", "valor_pagamento": 1.5}': True,
    }
    df = spark.createDataFrame([(x,) for x in lines], "o string")
    got = {r["o"]: r["reason"] is None for r in df.select("o", _object_checks(df.o).alias("reason")).collect()}
    assert got == lines

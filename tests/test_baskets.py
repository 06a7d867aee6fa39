import random
from collections import Counter
from itertools import combinations

from orderlens.operators.baskets import pairs_within, products_bought_together


def test_pairs_of_a_large_group_once_each(spark):
    draw = random.Random(2)
    groups = {1: range(230), 2: range(5), 3: [7], 4: range(90, 131)}
    rows = [(g, i) for g, items in groups.items() for i in items]
    draw.shuffle(rows)
    items = spark.createDataFrame(rows, "cliente int, item int").repartition(3)
    want = Counter(p for found in groups.values() for p in combinations(sorted(found), 2))
    for block in (20, 1000):
        assert Counter(map(tuple, pairs_within(items, "cliente", "item", block).collect())) == want


def test_large_groups_meet_in_many_rows(spark):
    """The join keys deal a large group's items out, so no key has more than about two blocks of them."""
    items = spark.range(2000).selectExpr("1 as cliente", "id as item")
    plan = pairs_within(items, "cliente", "item", 100)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan and "x#" in plan
    assert pairs_within(items, "cliente", "item", 100).count() == 2000 * 1999 // 2


def test_spelling_and_repeats(spark):
    rows = [(1, " cama "), (1, "CAMA"), (1, "Mesa  Azul"), (2, "mesa azul"), (2, "Cama"), (3, "SOFÁ"), (None, "CAMA"), (3, None)]
    got = products_bought_together(spark.createDataFrame(rows, "id_cliente long, produto string")).collect()
    assert [tuple(r) for r in got] == [("CAMA", "MESA AZUL", 2, 2, 2, 1.5)]

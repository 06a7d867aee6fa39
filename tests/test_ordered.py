import random

from orderlens.operators.ordered import neighbours


def _brute(rows):
    out = {}
    for key, order, weight in rows:
        same = [(o, w) for k, o, w in rows if k == key]
        smaller = [o for o, _ in same if o < order]
        larger = [o for o, _ in same if o > order]
        out[(key, order)] = (
            sum(w for o, w in same if o < order),
            max(smaller) if smaller else None,
            min(larger) if larger else None,
            sum(w for _, w in same),
        )
    return out


def test_neighbours_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One hot key spanning many buckets, with repeated order values, plus sparse keys.
    for _ in range(400):
        rows.append(("hot", rng.randint(0, 5000), rng.randint(0, 3)))
    for k in range(30):
        for _ in range(rng.randint(1, 5)):
            rows.append((f"k{k}", rng.randint(-300, 300), 1))
    df = spark.createDataFrame(rows, "k string, o long, w long")
    got = neighbours(df, ["k"], "o", width=97, weight="w").collect()
    want = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.before, r.prev_order, r.next_order, r.total) == want[(r.k, r.o)]


def test_neighbours_carry(spark):
    rows = [("a", 1, 10), ("a", 5, 50), ("a", 9, 90), ("b", 3, 30)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): (r.prev_carry, r.next_carry) for r in neighbours(df, ["k"], "o", width=4, carry="v").collect()}
    assert got == {("a", 1): (None, 50), ("a", 5): (10, 90), ("a", 9): (50, None), ("b", 3): (None, None)}

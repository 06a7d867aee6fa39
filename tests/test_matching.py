import datetime as dt

from orderlens.operators import matching as M
from orderlens.operators.payments import payment_method_normalization
from orderlens.plans import analytics as A
from orderlens.sources import tables

ORDERS = "id_pedido string, produto string, valor_unitario double, quantidade long, data_criacao timestamp, uf string, id_cliente long"
PAYMENTS = (
    "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, "
    "data_processamento timestamp, avaliacao_fraude struct<fraude:boolean,score:double>"
)


def test_clusters_cover_every_name(spark, odd_dir):
    got = A.product_name_clustering(spark, odd_dir)
    names = tables.orders(spark, odd_dir).where("produto is not null").select("produto").distinct()
    assert got.count() == names.count()
    assert got.where("produto_catalogo is null").count() == 0


def test_titles_and_spellings(spark):
    utc = dt.timezone.utc
    t = dt.datetime(2025, 1, 1, tzinfo=utc)
    # Made-up product names: a catalogue name, case and accent variants, a long title, a typo.
    rows = [(f"o{i}", "CAFETEIRA", 10.0, 1, t, "SP", 1) for i in range(6)]
    rows += [(f"l{i}", "Luminária", 10.0, 1, t, "SP", 1) for i in range(6)]
    rows += [
        ("a", "  cafeteira ", 10.0, 1, t, "SP", 1),
        ("b", "LUMINARIA", 10.0, 1, t, "SP", 1),
        ("c", "CAFETEIRA ELETRICA INOX 110V COM JARRA DE VIDRO", 10.0, 1, t, "SP", 1),
        ("d", "CAFETERIA", 10.0, 1, t, "SP", 1),
        ("e", "TELESCOPIO", 10.0, 1, t, "SP", 1),
    ]
    got = {r.produto: (r.produto_catalogo, r.metodo) for r in M.cluster_product_names(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got["  cafeteira "] == ("CAFETEIRA", "exato")
    assert got["LUMINARIA"] == ("LUMINÁRIA", "exato")
    assert got["CAFETEIRA ELETRICA INOX 110V COM JARRA DE VIDRO"] == ("CAFETEIRA", "prefixo")
    assert got["CAFETERIA"] == ("CAFETEIRA", "aproximado")
    assert got["TELESCOPIO"] == ("TELESCOPIO", "sem_grupo")


def test_product_names_do_not_depend_on_the_number_of_rows(spark):
    # Made-up product names: typos in the first letters and further on, and a product of five words.
    counts = {
        "CADEIRA GAMER": 40,
        "KADEIRA GAMER": 3,
        "CAFETEIRA": 40,
        "CAFETERIA": 5,
        "SUPORTE DE PAREDE PARA TV": 20,
        "SUPORTE DE PAREDE PARA TV ARTICULADO PRETO": 1,
    }
    want = {n: n for n in counts} | {
        "KADEIRA GAMER": "CADEIRA GAMER",
        "CAFETERIA": "CAFETEIRA",
        "SUPORTE DE PAREDE PARA TV ARTICULADO PRETO": "SUPORTE DE PAREDE PARA TV",
    }
    for times in (1, 20):
        rows = [(name,) for name, n in counts.items() for _ in range(n * times)]
        got = M.cluster_product_names(spark.createDataFrame(rows, "produto string")).collect()
        assert {r.produto: r.produto_catalogo for r in got} == want


def test_similar_products_stay_apart(spark):
    """Made-up rows: names one or two letters apart that are other products, and real misspellings."""
    rows = {"CAMA": (900, 800), "CAPA": (90, 1), "BOLA AZUL": (50, 800), "BOTA AZUL": (200, 1), "CADEIRA": (400, 800)}
    rows |= {"CARTEIRA": (60, 20), "CAFETEIRA": (150, 100), "CAFETERIA": (149, 4), "KADEIRA": (410, 2)}
    orders = [(name, float(price)) for name, (price, n) in rows.items() for _ in range(n)]
    got = M.cluster_product_names(spark.createDataFrame(orders, "produto string, valor_unitario double")).collect()
    wrong = {"CAFETERIA": "CAFETEIRA", "KADEIRA": "CADEIRA"}
    assert {r.produto: r.produto_catalogo for r in got} == {name: wrong.get(name, name) for name in rows}


def test_ids_with_a_wrong_letter_find_their_order(spark, sf_small):
    import random

    draw = random.Random(6)
    orders = tables.orders(spark, sf_small)
    ids = sorted(r.id_pedido for r in orders.where("length(id_pedido) = 36").select("id_pedido").distinct().collect())[:300]
    wrong = {}
    for i in ids:
        at = draw.randrange(36)
        wrong[draw.choice([i[:at] + "x" + i[at + 1 :], i[:at] + i[at + 1 :], i[:at] + "y" + i[at:]])] = i
    # Made-up payments, with amounts and times that say nothing, or are missing.
    time = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(w, "pix", None if k % 3 else 0.01, True, time if k % 2 else None, None) for k, w in enumerate(wrong)]
    got = M.match_orphan_payments(spark.createDataFrame(rows, PAYMENTS), orders).collect()
    assert len(got) == len(wrong)
    found = [wrong[r.id_pedido] == r.id_pedido_sugerido and r.motivo == "id_parecido" for r in got]
    assert sum(found) >= 0.95 * len(found)


def test_orphans_find_their_order(spark):
    utc = dt.timezone.utc
    t = dt.datetime(2025, 3, 1, 10, tzinfo=utc)
    orders = spark.createDataFrame(
        [
            ("abc-123", "MESA", 100.0, 2, t, "SP", 1),
            ("zzz-999", "CADEIRA", 55.5, 1, t, "RJ", 2),
        ],
        ORDERS,
    )
    # Made-up payments: an upper-cased id, an id with a trailing space, an unknown id paying 55.50, a match.
    payments = spark.createDataFrame(
        [
            ("ABC-123", "pix", 200.0, True, t + dt.timedelta(hours=1), (False, 0.1)),
            ("abc-123 ", "pix", 200.0, True, t + dt.timedelta(hours=2), (False, 0.1)),
            ("nope-000", "pix", 55.5, True, t + dt.timedelta(days=1), None),
            ("abc-123", "pix", 200.0, True, t, None),
            ("nothing", "pix", 1.0, False, t, None),
        ],
        PAYMENTS,
    )
    got = {r.id_pedido: (r.id_pedido_sugerido, r.motivo) for r in M.match_orphan_payments(payments, orders).collect()}
    assert got == {
        "ABC-123": ("abc-123", "id"),
        "abc-123 ": ("abc-123", "id"),
        "nope-000": ("zzz-999", "valor_data"),
        "nothing": (None, None),
    }


def test_method_normalization(spark):
    # Made-up method spellings for the test.
    rows = [("PIX",), (" pix",), ("cartão de crédito",), ("Cartao_Credito",), ("boleto ",), ("CARTEIRA-DIGITAL",), ("cheque",), (None,)]
    df = spark.createDataFrame([(None, m, None, None, None, None) for (m,) in rows], PAYMENTS)
    got = {r.forma_pagamento: r.forma_normalizada for r in payment_method_normalization(df).collect()}
    assert got == {
        "PIX": "pix",
        " pix": "pix",
        "cartão de crédito": "cartao_credito",
        "Cartao_Credito": "cartao_credito",
        "boleto ": "boleto",
        "CARTEIRA-DIGITAL": "carteira_digital",
        "cheque": None,
    }


def test_latest_before_matches_brute_force(spark):
    import random

    from orderlens.operators.asof import latest_before

    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    events = [(rng.choice([1, 1, 1, 2, 3]), base + dt.timedelta(minutes=rng.randint(0, 20000)), f"o{i}") for i in range(300)]
    probes = [(rng.choice([1, 2, 3, 4]), base + dt.timedelta(minutes=rng.randint(0, 20000)), i) for i in range(200)]
    # Probes without a key or a time come back with no match.
    probes += [(None, base + dt.timedelta(minutes=5), 1000), (1, None, 1001), (None, None, 1002)]
    e = spark.createDataFrame(events, "k long, t timestamp, v string")
    p = spark.createDataFrame(probes, "k long, t timestamp, pid long")
    got = {r.pid: (r.asof_time, r.asof_value) for r in latest_before(p, e, ["k"], "t", "v", 60 * 60 * 1_000_000).collect()}
    assert len(got) == len(probes)
    for k, t, pid in probes:
        earlier = [(et, ev) for ek, et, ev in events if k is not None and t is not None and ek == k and et <= t]
        want = max(earlier) if earlier else (None, None)
        g = got[pid]
        g = (g[0].replace(tzinfo=dt.timezone.utc) if g[0] else None, g[1])
        assert g == want

import datetime as dt
import gzip
import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import report as R
from orderlens.operators.ingest import validate_order_lines, validate_payment_lines
from orderlens.operators import sequences as S
from orderlens.schemas import ORDERS, PAYMENTS

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 12, 31, 22, 0, tzinfo=UTC)

ids = st.sampled_from(["a", "b", "c", "A", "b ", None])
times = st.one_of(st.none(), st.integers(0, 8).map(lambda h: BASE + dt.timedelta(hours=h)))
flags = st.sampled_from([True, False, None])
assessments = st.one_of(st.none(), st.tuples(flags, st.sampled_from([0.1, None])))
payment = st.tuples(ids, st.sampled_from(["pix", "boleto", None]), st.just(10.0), flags, times, assessments)
order = st.tuples(ids, st.just("MESA"), st.sampled_from([1.5, None]), st.sampled_from([2, None]), times, st.sampled_from(["SP", "sp", None]), st.just(1))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _report_brute(payments, orders, year):
    out = []
    for p in payments:
        if p[0] is None or p[3] is not False or p[5] is None or p[5][0] is not False:
            continue
        for o in orders:
            if o[0] == p[0] and o[4] is not None and o[4].year == year:
                out.append((p[0], o[5], p[1], o[2], o[4]))
    return Counter(out)


@SETTINGS
@given(st.lists(payment, max_size=12), st.lists(order, max_size=8))
def test_report_rows_match_brute_force(spark, payments, orders):
    p = spark.createDataFrame(payments, PAYMENTS)
    o = spark.createDataFrame(orders, ORDERS)
    got = Counter(
        (r.id_pedido, r.UF, r.forma_pagamento, r.VALOR_UNITARIO, r.DATA_CRIACAO.replace(tzinfo=UTC) if r.DATA_CRIACAO else None)
        for r in R.report_rows(p, o, 2025).collect()
    )
    assert got == _report_brute(payments, orders, 2025)


def _history_brute(payments):
    rows = {p for p in payments if p[0] is not None and p[3] is not None and p[4] is not None}
    out = Counter()
    by_id = {}
    for p in rows:
        by_id.setdefault(p[0], []).append(p)
    for key, items in by_id.items():
        items.sort(key=lambda p: (p[4], p[3]))
        runs = []
        for p in items:
            if runs and runs[-1][0] == p[3]:
                runs[-1][2] += 1
            else:
                runs.append([p[3], p[4], 1])
        for i, (status, start, n) in enumerate(runs):
            end = runs[i + 1][1] if i + 1 < len(runs) else None
            out[(key, status, start, end, n)] += 1
    return out


@SETTINGS
@given(st.lists(payment, max_size=16))
def test_status_history_matches_brute_force(spark, payments):
    p = spark.createDataFrame(payments, PAYMENTS)
    got = Counter(
        (
            r.id_pedido,
            r.status,
            r.valido_de.replace(tzinfo=UTC),
            r.valido_ate.replace(tzinfo=UTC) if r.valido_ate else None,
            r.tentativas,
        )
        for r in S.payment_status_history(p).collect()
    )
    assert got == _history_brute(payments)


minutes = st.integers(0, 200).map(lambda m: BASE + dt.timedelta(minutes=m))
burst_payment = st.tuples(st.sampled_from(["a", "b", None]), st.just("pix"), st.just(1.0), flags, st.one_of(st.none(), minutes), st.none())


def _bursts_brute(payments, threshold):
    rows = [p for p in payments if p[0] is not None and p[4] is not None]
    out = {}
    for key in {p[0] for p in rows}:
        ts = [p[4] for p in rows if p[0] == key]
        counts = [(sum(1 for s in ts if r <= s < r + dt.timedelta(hours=1)), r) for r in ts]
        peak = max(c for c, _ in counts)
        if peak >= threshold:
            out[key] = (peak, min(r for c, r in counts if c == peak), len(ts))
    return out


@SETTINGS
@given(st.lists(burst_payment, max_size=25))
def test_retry_bursts_match_brute_force(spark, payments):
    p = spark.createDataFrame(payments, PAYMENTS)
    got = {r.id_pedido: (r.pico, r.inicio.replace(tzinfo=UTC), r.tentativas) for r in S.retry_bursts(p, threshold=3).collect()}
    assert got == _bursts_brute(payments, 3)


def _after_decline_brute(payments):
    rows = {p for p in payments if p[0] is not None and p[3] is not None and p[4] is not None}
    out = Counter()
    for d in rows:
        if d[3] is not False:
            continue
        later = [n[4] for n in rows if n[0] == d[0] and n[4] > d[4]]
        if not later:
            continue
        first = min(later)
        for n in rows:
            if n[0] == d[0] and n[4] == first:
                out[(d[1], n[1], n[3])] += 1
    return out


@SETTINGS
@given(st.lists(payment, max_size=16))
def test_method_after_decline_matches_brute_force(spark, payments):
    p = spark.createDataFrame(payments, PAYMENTS)
    got = Counter({(r.forma_recusada, r.forma_seguinte, r.status_seguinte): r.pares for r in S.method_after_decline(p).collect()})
    assert got == _after_decline_brute(payments)


customer_order = st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4", None]),
    st.just("MESA"),
    st.just(1.0),
    st.just(1),
    st.one_of(st.none(), st.integers(0, 30).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.just("SP"),
    st.sampled_from([1, 2, None]),
)


def _sequence_brute(orders):
    first = {}
    for o in orders:
        if o[0] is None or o[4] is None or o[6] is None:
            continue
        key = (o[6], o[0])
        first[key] = min(first.get(key, o[4]), o[4])
    out = {}
    for (cust, oid), t in first.items():
        earlier = [u for (c, i), u in first.items() if c == cust and i != oid and u < t]
        gap = (t - max(earlier)).total_seconds() / 86400 if earlier else None
        out[(cust, oid)] = (t, 1 + len(earlier), gap)
    return out


@SETTINGS
@given(st.lists(customer_order, max_size=14))
def test_customer_order_sequence_matches_brute_force(spark, orders):
    o = spark.createDataFrame(orders, ORDERS)
    got = {
        (r.id_cliente, r.id_pedido): (r.data_criacao.replace(tzinfo=UTC), r.ordem, r.dias_desde_anterior)
        for r in S.customer_order_sequence(o).collect()
    }
    want = _sequence_brute(orders)
    assert set(got) == set(want)
    for k, (t, n, gap) in want.items():
        assert got[k][0] == t and got[k][1] == n
        assert (got[k][2] is None and gap is None) or abs(got[k][2] - gap) < 1e-9


def _recovered_brute(payments):
    rows = [p for p in payments if p[0] is not None and p[3] is not None and p[4] is not None]
    out = {}
    for key in {p[0] for p in rows}:
        declines = [p[4] for p in rows if p[0] == key and p[3] is False]
        if not declines:
            continue
        first = min(declines)
        later = [p[4] for p in rows if p[0] == key and p[3] is True and p[4] > first]
        if later:
            out[key] = (first, min(later))
    return out


def _state_brute(payments):
    rank = {True: 2, False: 1, None: 0}
    out = {}
    for key in {p[0] for p in payments if p[0] is not None}:
        rows = [p for p in payments if p[0] == key]
        times = [p[4] for p in rows if p[4] is not None]
        latest = max(times) if times else None
        at = [p for p in rows if p[4] == latest]
        best = max(rank[p[3]] for p in at)
        status = {2: True, 1: False, 0: None}[best]
        out[key] = (latest, status, any(p[3] is True for p in rows))
    return out


@SETTINGS
@given(st.lists(payment, max_size=16))
def test_recovery_and_state_match_brute_force(spark, payments):
    p = spark.createDataFrame(payments, PAYMENTS)
    got = {r.id_pedido: (r.primeira_recusa.replace(tzinfo=UTC), r.aprovacao.replace(tzinfo=UTC)) for r in S.recovered_after_decline(p).collect()}
    assert got == _recovered_brute(payments)
    state = {
        r.id_pedido: (r.data_processamento.replace(tzinfo=UTC) if r.data_processamento else None, r.status, r.aprovado)
        for r in S.current_payment_state(p).collect()
    }
    assert state == _state_brute(payments)


# Cell pools for generated order lines; the values are made up for the test.
ID_CELLS = ["x1", "x2", "", " x3"]
PRICE_CELLS = ["10", "10.5", "10,5", "", "-1.25", "abc"]
INT_CELLS = ["1", "2.0", "", "-3", "7<br>"]
DATE_CELLS = ["2025-01-02", "2025-01-02T03:04:05", "2025-01-02 03:04", "02/01/2025", "2025-02-30", ""]
TEXT_CELLS = ["MESA", '"MESA; PRETA"', "", "sp"]


def _split_outside_quotes(line):
    cells, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == ";" and not quoted:
            cells.append(cur)
            cur = ""
        else:
            cur += ch
    return cells + [cur]


def _valid_line(line):
    cells = _split_outside_quotes(line)
    if len(cells) != 7 or cells[0] == "":
        return False
    price, qty, when, cli = cells[2], cells[3], cells[4], cells[6]
    if price and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", price):
        return False
    for cell in (qty, cli):
        if cell and not re.fullmatch(r"[+-]?[0-9]+", cell):
            return False
    if when:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?)?", when)
        if not m:
            return False
        try:
            dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[5] or 0), int(m[6] or 0), int(m[8] or 0))
        except ValueError:
            return False
    return True


order_line = st.one_of(
    st.tuples(
        st.sampled_from(ID_CELLS), st.sampled_from(TEXT_CELLS), st.sampled_from(PRICE_CELLS), st.sampled_from(INT_CELLS),
        st.sampled_from(DATE_CELLS), st.sampled_from(TEXT_CELLS), st.sampled_from(INT_CELLS),
    ).map(";".join),
    st.sampled_from(["x9;MESA;1;1;2025-01-02", "x9;MESA;1;1;2025-01-02;SP;1;extra"]),
)


@SETTINGS
@given(st.lists(order_line, min_size=1, max_size=15))
def test_order_validation_matches_rules(spark, lines):
    header = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
    rows = [("f.csv.gz", 1, header)] + [("f.csv.gz", i + 2, t) for i, t in enumerate(lines)]
    valid, quarantine = validate_order_lines(spark.createDataFrame(rows, "arquivo string, linha long, texto string"))
    loaded = {r.linha for r in valid.collect()}
    rejected = {r.linha for r in quarantine.collect()}
    want = {i + 2 for i, t in enumerate(lines) if _valid_line(t)}
    assert loaded == want
    assert rejected == {i + 2 for i in range(len(lines))} - want


MISSING = object()
# Field values for generated payment objects; the values are made up for the test.
FIELD_VALUES = {
    "id_pedido": ["p1", "", 7, None, MISSING],
    "forma_pagamento": ["pix", 3, None, MISSING],
    "valor_pagamento": [10, 10.5, "10,5", True, None, MISSING],
    "status": [True, False, "true", 1, None, MISSING],
    "data_processamento": ["2025-01-02T03:04:05", "2025-01-02", "02/01/2025", "2025-02-30", 5, None, MISSING],
    "avaliacao_fraude": [{"fraude": False, "score": 0.5}, {"fraude": "no"}, {"score": "0,5"}, {}, "x", None, MISSING],
    "canal": ["app", MISSING],
}


def _object(values):
    return {k: v for k, v in zip(FIELD_VALUES, values) if v is not MISSING}


payment_object = st.tuples(*[st.sampled_from(v) for v in FIELD_VALUES.values()]).map(_object)


def _payment_line(draw_kind, objs):
    text = json.dumps(objs[0]) if draw_kind == "object" else json.dumps(objs)
    if draw_kind == "truncated":
        return text[:-1]
    if draw_kind == "trailing":
        return text + " x"
    return text


payment_line = st.builds(
    _payment_line,
    st.sampled_from(["object", "array", "truncated", "trailing"]),
    st.lists(payment_object, min_size=1, max_size=2),
)


def _valid_object(o):
    def is_num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    if not isinstance(o, dict):
        return False
    if not isinstance(o.get("id_pedido"), str) or o["id_pedido"] == "":
        return False
    if o.get("forma_pagamento") is not None and not isinstance(o["forma_pagamento"], str):
        return False
    if o.get("valor_pagamento") is not None and not is_num(o["valor_pagamento"]):
        return False
    if o.get("status") is not None and not isinstance(o["status"], bool):
        return False
    when = o.get("data_processamento")
    if when is not None:
        if not isinstance(when, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?", when):
            return False
        try:
            dt.datetime.fromisoformat(when)
        except ValueError:
            return False
    fraud = o.get("avaliacao_fraude")
    if fraud is not None:
        if not isinstance(fraud, dict):
            return False
        if fraud.get("fraude") is not None and not isinstance(fraud["fraude"], bool):
            return False
        if fraud.get("score") is not None and not is_num(fraud["score"]):
            return False
    return True


def _valid_payment_line(text):
    try:
        value = json.loads(text)
    except ValueError:
        return False
    items = value if isinstance(value, list) else [value]
    return len(items) > 0 and all(_valid_object(o) for o in items)


@SETTINGS
@given(st.lists(payment_line, min_size=1, max_size=12))
def test_payment_validation_matches_rules(spark, lines):
    rows = [("p.json.gz", i + 1, t) for i, t in enumerate(lines)]
    valid, quarantine = validate_payment_lines(spark.createDataFrame(rows, "arquivo string, linha long, texto string"))
    loaded = {r.linha for r in valid.collect()}
    rejected = {r.linha for r in quarantine.collect()}
    want = {i + 1 for i, t in enumerate(lines) if _valid_payment_line(t)}
    assert loaded == want
    assert rejected == {i + 1 for i in range(len(lines))} - want


KNOWN_TOP = {"id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude"}
# Key names for generated objects, including drifted spellings; made up for the test.
drift_object = st.fixed_dictionaries(
    {"id_pedido": st.just("p")},
    optional={
        "Status": st.just(True),
        "canal": st.just("app"),
        "status": st.just(False),
        "avaliacao_fraude": st.one_of(
            st.fixed_dictionaries({}, optional={"fraude": st.just(False), "modelo": st.just("v2"), "Score": st.just(1)}),
            st.just("x"),
        ),
    },
)
drift_line = st.builds(
    _payment_line, st.sampled_from(["object", "array", "truncated", "trailing"]), st.lists(drift_object, min_size=1, max_size=2)
)


def _unknown_keys_brute(lines):
    counts = Counter()
    for text in lines:
        try:
            value = json.loads(text)
        except ValueError:
            continue
        items = value if isinstance(value, list) else [value]
        if not items or not all(isinstance(o, dict) for o in items):
            continue
        for o in items:
            names = {k for k in o if k not in KNOWN_TOP}
            fraud = o.get("avaliacao_fraude")
            if isinstance(fraud, dict):
                names |= {f"avaliacao_fraude.{k}" for k in fraud if k not in ("fraude", "score")}
            counts.update(names)
    return counts


csv_line = st.one_of(order_line, st.sampled_from(["", "   ", "x8;MESA;1;1;2025-01-02;SP;1<br>", 'x7;"A;B";1;1;2025-01-02;SP;1']))

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from orderlens.operators.ingest import parse_iso_timestamp, validate_order_lines, validate_payment_lines
from orderlens.operators import report as R
from orderlens.operators import sequences as S
from orderlens.plans import batches as B
from orderlens.sources import tables
from orderlens.sources.keyed import KeyedTable
from tests.oracle import assert_same_multiset

INCREMENTAL_SQL = B.DECLINED_REPORT_INCREMENTAL_SQL


def test_incremental_report_resumes_and_reruns(spark, odd_dir, tmp_path):
    out = str(tmp_path / "inc")
    payments = tables.payments(spark, odd_dir)
    orders = tables.orders(spark, odd_dir)
    days = [r.d for r in payments.select(F.to_date("data_processamento").alias("d")).where("d is not null").distinct().orderBy("d").collect()]
    # A first run stops after some days; the next run finishes the rest.
    B.incremental_report(spark, payments, orders, out, days=days[: len(days) // 3])
    result = B.incremental_report(spark, payments, orders, out, days_per_write=500)
    assert_same_multiset(result, odd_dir, INCREMENTAL_SQL)
    # Rerunning one day changes nothing.
    again = B.incremental_report(spark, payments, orders, out, days=[days[len(days) // 2]], days_per_write=500)
    assert_same_multiset(again, odd_dir, INCREMENTAL_SQL)


def test_payment_state_upsert_equals_one_pass(spark, odd_dir, tmp_path):
    got = B.upsert_payment_state(spark, tables.payments(spark, odd_dir), str(tmp_path / "state"), period="year")
    assert_same_multiset(got, odd_dir, S.CURRENT_PAYMENT_STATE_SQL)
    # Applying the batches by month into a fresh table gives the same state.
    by_month = B.upsert_payment_state(spark, tables.payments(spark, odd_dir), str(tmp_path / "state_m"), period="month")
    assert by_month.exceptAll(got).count() == 0 and got.exceptAll(by_month).count() == 0


def test_validation_rules_on_made_up_lines(spark):
    # Made-up order lines for the test: one valid row and one of each defect.
    header = "ID_PEDIDO;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
    rows = [
        ("a.csv.gz", 1, header),
        ("a.csv.gz", 2, 'x1;"MESA; PRETA";10.5;2;2025-01-02T03:04:05;SP;7'),
        ("a.csv.gz", 3, "x2;MESA;10,5;2;2025-01-02;SP;7"),
        ("a.csv.gz", 4, "x3;MESA;10.5;2;02/01/2025;SP;7"),
        ("a.csv.gz", 5, "x4;MESA;10.5;2;2025-01-02"),
        ("a.csv.gz", 6, ";MESA;10.5;2;2025-01-02;SP;7"),
        ("a.csv.gz", 7, "   "),
        ("a.csv.gz", 8, "x5;MESA;;;2025-01-02 10:00:00+02:00;;"),
        ("b.csv.gz", 1, "id_pedido;produto;valor_unitario;quantidade;data_criacao;id_cliente;uf"),
        ("b.csv.gz", 2, "y1;MESA;10.5;2;2025-01-02;7;SP"),
        ("LEIAME.md", 1, "x9;MESA;10.5;2;2025-01-02;SP;7"),
    ]
    lines = spark.createDataFrame(rows, "arquivo string, linha long, texto string")
    valid, quarantine = validate_order_lines(lines)
    got = {r.linha: r for r in valid.where("arquivo = 'a.csv.gz'").collect()}
    assert set(got) == {2, 8}
    assert got[2].produto == "MESA; PRETA" and got[2].valor_unitario == 10.5
    assert got[8].valor_unitario is None and got[8].uf is None
    reasons = {(r.arquivo, r.linha): r.motivo for r in quarantine.collect()}
    assert reasons[("a.csv.gz", 3)] == "valor_unitario_invalido"
    assert reasons[("a.csv.gz", 4)] == "data_criacao_invalida"
    assert reasons[("a.csv.gz", 5)] == "numero_de_campos"
    assert reasons[("a.csv.gz", 6)] == "id_pedido_vazio"
    assert reasons[("b.csv.gz", 2)] == "cabecalho_invalido" and reasons[("b.csv.gz", 1)] == "cabecalho_invalido"
    assert ("a.csv.gz", 7) not in reasons


def test_report_carry_keeps_payment_columns(spark, sf_small):
    rows = R.report_rows(tables.payments(spark, sf_small), tables.orders(spark, sf_small), carry=("data_processamento",))
    assert rows.columns[-1] == "data_processamento"


def test_iso_timestamp_parser(spark):
    utc = dt.timezone.utc
    cases = {
        "2025-01-02T03:04:05": dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=utc),
        "2025-01-02 03:04:05": dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=utc),
        "2025-01-02T03:04:05.25": dt.datetime(2025, 1, 2, 3, 4, 5, 250000, tzinfo=utc),
        "2025-01-02T03:04:05Z": dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=utc),
        "2025-01-02T03:04:05+02:00": dt.datetime(2025, 1, 2, 1, 4, 5, tzinfo=utc),
        "2025-01-02T03:04:05-03": dt.datetime(2025, 1, 2, 6, 4, 5, tzinfo=utc),
        "2025-01-02T03:04": dt.datetime(2025, 1, 2, 3, 4, tzinfo=utc),
        "2025-01-02": dt.datetime(2025, 1, 2, tzinfo=utc),
        "2025-02-30": None,
        "2025-13-01": None,
        "2025-01-02T25:00:00": None,
        "02/01/2025": None,
        "2025-1-2": None,
        "2025-01-02T03": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", F.unix_micros(parse_iso_timestamp(F.col("s"))).alias("t")).collect()}
    for text, want in cases.items():
        expected = None if want is None else int(want.timestamp() * 1_000_000)
        assert got[text] == expected, text


def test_payment_validation_rules_on_made_up_lines(spark):
    # Made-up payment lines for the test: valid objects and arrays, and one of each defect.
    ok = '{"id_pedido":"p1","forma_pagamento":"pix","valor_pagamento":10,"status":true,"data_processamento":"2025-01-02 03:04:05","avaliacao_fraude":{"fraude":false,"score":0.5},"canal":"app"}'
    rows = [
        ("a.json.gz", 1, ok),
        ("a.json.gz", 2, '[{"id_pedido":"p2"},{"id_pedido":"p3","status":null}]'),
        ("a.json.gz", 3, '{"id_pedido":"p4","status":"true"}'),
        ("a.json.gz", 4, '{"id_pedido":"p5","valor_pagamento":"10,5"}'),
        ("a.json.gz", 5, '{"id_pedido":"p6","data_processamento":"02/01/2025"}'),
        ("a.json.gz", 6, '{"id_pedido":""}'),
        ("a.json.gz", 7, '{"id_pedido":7}'),
        ("a.json.gz", 8, '{"id_pedido":"p8"} trailing'),
        ("a.json.gz", 9, '{"id_pedido":"p9","avaliacao_fraude":{"fraude":"no"}}'),
        ("a.json.gz", 10, '[{"id_pedido":"p10"}, 3]'),
        ("a.json.gz", 11, "   "),
        ("a.json.gz", 12, '{"id_pedido":"p12","Status":"x"}'),
        ("a.json.gz", 13, '{"id_pedido":"p13","avaliacao_fraude":"{}"}'),
    ]
    lines = spark.createDataFrame(rows, "arquivo string, linha long, texto string")
    valid, quarantine = validate_payment_lines(lines)
    got = {(r.linha, r.posicao): r for r in valid.collect()}
    assert set(got) == {(1, 0), (2, 0), (2, 1), (12, 0)}
    assert got[(1, 0)].data_processamento == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert got[(2, 1)].id_pedido == "p3" and got[(12, 0)].status is None
    reasons = {r.linha: r.motivo for r in quarantine.collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 8, 9, 10, 13} and reasons[13] == "avaliacao_fraude_invalida"
    assert reasons[3] == "status_invalido" and reasons[4] == "valor_pagamento_invalido"
    assert reasons[7] == "id_pedido_invalido" and reasons[8] == "json_invalido"


def test_period_bounds():
    utc = dt.timezone.utc
    assert B._period_bounds("2025", "year") == (dt.datetime(2025, 1, 1, tzinfo=utc), dt.datetime(2026, 1, 1, tzinfo=utc))
    assert B._period_bounds("2025-12-01", "month") == (dt.datetime(2025, 12, 1, tzinfo=utc), dt.datetime(2026, 1, 1, tzinfo=utc))
    assert B._period_bounds("2024-02-29", "day") == (dt.datetime(2024, 2, 29, tzinfo=utc), dt.datetime(2024, 3, 1, tzinfo=utc))


def test_rerun_with_emptied_day_clears_its_slice(spark, odd_dir, tmp_path):
    out = str(tmp_path / "inc_empty")
    payments = tables.payments(spark, odd_dir)
    orders = tables.orders(spark, odd_dir)
    B.incremental_report(spark, payments, orders, out, days_per_write=500)
    per_day = {r.dia: r["count"] for r in spark.read.parquet(out).groupBy("dia").count().collect()}
    day = max(per_day, key=per_day.get)
    # The day's payments disappear upstream; rerunning that day leaves it empty.
    gone = payments.where(F.to_date("data_processamento") != F.lit(day))
    again = B.incremental_report(spark, gone, orders, out, days=[day], days_per_write=500)
    assert again.where(F.col("dia") == F.lit(day)).count() == 0
    assert again.count() == sum(per_day.values()) - per_day[day]


def test_late_payments_reach_finished_periods(spark, odd_dir, tmp_path):
    payments, orders = tables.payments(spark, odd_dir), tables.orders(spark, odd_dir)
    early = payments.where("id_pedido is null or pmod(hash(id_pedido), 3) > 0")
    state, report = str(tmp_path / "state"), str(tmp_path / "report")
    B.upsert_payment_state(spark, early, state, "year").count()
    B.incremental_report(spark, early, orders, report, days_per_write=500).count()

    def rows(df):
        return sorted(map(repr, df.collect()))

    late = B.upsert_payment_state(spark, payments, state, "year")
    assert rows(late) == rows(S.current_payment_state(payments))
    whole = B.incremental_report(spark, payments, orders, str(tmp_path / "whole"), days_per_write=500)
    assert rows(B.incremental_report(spark, payments, orders, report, days_per_write=500)) == rows(whole)


def test_batch_jobs_on_empty_tables(spark, odd_dir, tmp_path):
    payments, orders = tables.payments(spark, odd_dir).limit(0), tables.orders(spark, odd_dir)
    assert B.upsert_payment_state(spark, payments, str(tmp_path / "state")).count() == 0
    assert B.incremental_report(spark, payments, orders, str(tmp_path / "report"), days_per_write=500).count() == 0


def _files(path):
    return {str(p): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def _present_files(table):
    return {p.split("/parte=")[1].split("/")[0]: p for p in table.read().inputFiles()}


def test_small_batch_leaves_other_parts_alone(spark, odd_dir, tmp_path):
    payments = tables.payments(spark, odd_dir)
    path = str(tmp_path / "state")
    B.upsert_payment_state(spark, payments, path, "year")
    before, old_files = _present_files(KeyedTable(spark, path)), _files(tmp_path)
    one = payments.where("id_pedido is not null and status").limit(1).withColumn("data_processamento", F.lit(dt.datetime(2030, 1, 1)))
    row = one.collect()[0]
    got = B.upsert_payment_state(spark, spark.createDataFrame([row], payments.schema), path, "year")
    after = _present_files(KeyedTable(spark, path))
    assert len(before) > 1 and len(set(before.values()) - set(after.values())) == 1
    assert old_files.items() <= _files(tmp_path).items()
    assert got.where(F.col("id_pedido") == row.id_pedido).first().data_processamento.year == 2030


def test_payment_files_are_read_once(spark, odd_dir, tmp_path):
    payments = tables.payments(spark, odd_dir)
    source, state = str(tmp_path / "new payments+1"), str(tmp_path / "state")
    payments.where("pmod(hash(id_pedido), 3) > 0").write.parquet(source)
    B.upsert_payment_files(spark, source, state, "year").count()
    payments.where("id_pedido is null or pmod(hash(id_pedido), 3) = 0").write.mode("append").parquet(source)
    got = B.upsert_payment_files(spark, source, state, "year")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, S.current_payment_state(payments).collect()))
    # Old files are not opened again: this one no longer holds Parquet, but has its old time and size.
    for file in (tmp_path / "new payments+1").glob("*.parquet"):
        stat = file.stat()
        data = file.read_bytes()
        footer = int.from_bytes(data[-8:-4], "little") + 8
        file.write_bytes(b"x" * (len(data) - footer) + data[-footer:])
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    assert B.upsert_payment_files(spark, source, state, "year").count() == got.count()


def test_stopped_report_keeps_finished_days(spark, odd_dir, tmp_path, monkeypatch):
    payments, orders, out = tables.payments(spark, odd_dir), tables.orders(spark, odd_dir), str(tmp_path / "report")
    runs = []

    def stop_at_third(*args, rows=R.report_rows, **kwargs):
        runs.append(1)
        if len(runs) == 3:
            raise KeyboardInterrupt
        return rows(*args, **kwargs)

    monkeypatch.setattr(R, "report_rows", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        B.incremental_report(spark, payments, orders, out)
    assert spark.read.json(f"{out}/_progress").count() == 60


def test_stopped_merge_is_repeated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), parts=4)
    first = spark.createDataFrame([(str(i), 1) for i in range(20)], "id_pedido string, n int")

    def add(state, batch):
        rows = batch if state is None else state.unionByName(batch)
        return rows.groupBy("id_pedido").agg(F.sum("n").cast("int").alias("n"))

    table.merge("a", first, add)
    # A merge that wrote its files but not its log entry.
    first.withColumn("parte", F.lit(0)).write.partitionBy("parte").parquet(str(tmp_path / "t" / "versao=00000002"))
    again = KeyedTable(spark, str(tmp_path / "t"))
    assert not again.merge("a", first, add) and again.merge("b", first.limit(5), add) and again.parts == 4
    assert sorted(r.n for r in KeyedTable(spark, str(tmp_path / "t")).read().collect()) == [1] * 15 + [2] * 5


def test_many_batches_do_not_rewrite_the_table_each_time(spark, tmp_path):
    """Rows stored for all merges together stay in proportion to the batches' rows."""
    rows = spark.range(640).selectExpr("string(id % 600) id_pedido", "int(id) n")

    def latest(state, batch):
        every = batch if state is None else state.unionByName(batch)
        return every.groupBy("id_pedido").agg(F.max("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path / "t"), parts=2)
    batches = [(str(i), lambda i=i: rows.where(f"n div 40 = {i}")) for i in range(16)]
    B.merge_batches(table, batches[:6], latest)
    got = B.merge_batches(KeyedTable(spark, str(tmp_path / "t")), batches, latest)
    assert {r.id_pedido: r.n for r in got.collect()} == {str(i): i + 600 if i < 40 else i for i in range(600)}
    stored = spark.read.option("recursiveFileLookup", "true").schema("n int").parquet(*map(str, (tmp_path / "t").glob("versao=*")))
    assert stored.count() <= 4 * 640


def test_stored_batches_survive_a_stop(spark, tmp_path):
    path = str(tmp_path / "t")
    batches = [(str(i), lambda i=i: spark.createDataFrame([(str(i % 4), i)], "id_pedido string, n int")) for i in range(6)]

    def latest(state, batch):
        every = batch if state is None else state.unionByName(batch)
        return every.groupBy("id_pedido").agg(F.max("n").alias("n"))

    stopped = KeyedTable(spark, path, parts=2)
    for name, rows in batches[:5]:
        assert stopped.add(name, rows(), latest)
    again = KeyedTable(spark, path)
    assert again.waiting and not again.add("4", batches[4][1](), latest)
    assert sorted(r.n for r in B.merge_batches(again, batches, latest).collect()) == [2, 3, 4, 5]

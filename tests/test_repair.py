import datetime as dt
import re

from orderlens.operators.ingest import repair_order_lines, validate_order_lines
from orderlens.schemas import ORDER_COLUMNS

LINES = "arquivo string, linha long, texto string"


def test_repairs_on_made_up_lines(spark):
    # Made-up order lines for the test, each with one defect or more.
    good, swapped = ";".join(ORDER_COLUMNS), "ID_PEDIDO;produto;valor_unitario;quantidade; data_criacao;id_cliente;uf"
    rows = [
        ("a.csv.gz", 1, good),
        ("a.csv.gz", 2, "x1;MESA;10.5;2;2025-01-02;SP;7"),  # valid, so not repaired
        ("a.csv.gz", 3, "x2;MESA;10,5;2;02/01/2025;SP;7<br>"),
        ("a.csv.gz", 4, "x3;MESA;1.010,5;2;2025-01-02;SP;7"),
        ("a.csv.gz", 5, "x4;MESA;10.5;2;31/02/2025;SP;7"),
        ("a.csv.gz", 6, "x5;MESA;10.5;2;2025-01-02;SP"),
        ("a.csv.gz", 7, "  "),
        ("b.csv.gz", 1, swapped),
        ("b.csv.gz", 2, 'y1;"MESA; PRETA";10,5;2;2025-01-02;7; SP'),
        ("b.csv.gz", 3, "y2;MESA;10.5;2;2025-01-02;SP;7"),
        ("b.csv.gz", 4, "y3;;;;;;"),
        ("c.csv.gz", 1, "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;uf"),
        ("c.csv.gz", 2, "z1;MESA;10.5;2;2025-01-02;SP;7"),
        ("d.csv.gz", 2, "w1;MESA;10.5;2;2025-01-02;SP;7"),
    ]
    repaired, beyond = repair_order_lines(validate_order_lines(spark.createDataFrame(rows, LINES))[1])
    day = dt.datetime(2025, 1, 2)
    assert sorted(map(tuple, repaired.collect())) == [
        ("a.csv.gz", 3, "x2", "MESA", 10.5, 2, day, "SP", 7),
        ("b.csv.gz", 2, "y1", "MESA; PRETA", 10.5, 2, day, " SP", 7),
        ("b.csv.gz", 4, "y3", None, None, None, None, None, None),
    ]
    assert {(r.arquivo, r.linha): r.motivo for r in beyond.collect()} == {
        ("a.csv.gz", 4): "valor_unitario_invalido",
        ("a.csv.gz", 5): "data_criacao_invalida",
        ("a.csv.gz", 6): "numero_de_campos",
        ("b.csv.gz", 3): "id_cliente_invalido",
        ("c.csv.gz", 2): "cabecalho_invalido",
        ("d.csv.gz", 2): "cabecalho_invalido",
    }

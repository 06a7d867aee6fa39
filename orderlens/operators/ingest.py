"""Strict validation of raw order and payment lines, with a quarantine.

Unlike the permissive readers, which turn a bad cell into NULL and keep the row,
these operators split the lines of each file into loaded rows and quarantined
lines with a reason, so nothing is silently altered. Every non-blank data line
ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lines import (
    ORDER_FILE_SUFFIX,
    PAYMENT_FILE_SUFFIX,
    _json_elements,
    data_files,
    is_blank,
    strip_ws,
)
from orderlens.schemas import EXPECTED_ORDERS_HEADER, ORDER_COLUMNS, PAYMENTS
from orderlens.storage import shared_root

# Text patterns a cell must match in full.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

NUMBERS = {"valor_unitario": "double", "quantidade": "long", "id_cliente": "long"}

QUARANTINE_COLUMNS = ["arquivo", "linha", "texto", "motivo"]


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date or date-time text as a timestamp; no offset means UTC.

    NULL unless the whole text has the ISO shape and names a real instant. Times
    without seconds get ``:00`` and a missing offset becomes ``Z`` before parsing,
    so the session time zone plays no part.
    """
    with_seconds = F.regexp_replace(text, r"([T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])", "$1:00")
    has_time = text.contains(":")
    has_zone = has_time & text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    full = (
        F.when(~has_time, F.concat(text, F.lit(" 00:00:00Z")))
        .when(has_zone, with_seconds)
        .otherwise(F.concat(with_seconds, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(full))


def _cells(texto: Column) -> Column:
    """Cells of a ';' line, quotes removed; empty cells NULL."""
    return F.from_csv(texto, ", ".join(f"c{i} string" for i in range(7)), {"sep": ";"})


def _cell_count(texto: Column) -> Column:
    outside_quotes = F.regexp_replace(texto, r'"[^"]*"', "")
    return F.size(F.split(outside_quotes, ";", -1))


def _typed_cells(cells: dict[str, Column]) -> dict[str, Column]:
    """An order line's cells, by name, as the columns' types; NULL where they don't parse."""
    numbers = {name: cells[name].try_cast(kind) for name, kind in NUMBERS.items()}
    return cells | numbers | {"data_criacao": parse_iso_timestamp(cells["data_criacao"])}


def _cell_fault(n: Column, cells: dict[str, Column], typed: dict[str, Column]) -> Column:
    """The first reason why a line of ``n`` cells is no valid order; NULL if it is one."""

    def bad(name: str, shape: str | None = None) -> Column:
        misshapen = ~cells[name].rlike(shape) if shape else F.lit(False)
        return cells[name].isNotNull() & (misshapen | typed[name].isNull())

    return (
        F.when(n != 7, F.lit("numero_de_campos"))
        .when(cells["id_pedido"].isNull(), F.lit("id_pedido_vazio"))
        .when(bad("valor_unitario", DECIMAL), F.lit("valor_unitario_invalido"))
        .when(bad("quantidade", INTEGER), F.lit("quantidade_invalida"))
        .when(bad("data_criacao"), F.lit("data_criacao_invalida"))
        .when(bad("id_cliente", INTEGER), F.lit("id_cliente_invalido"))
    )


def validate_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order CSV lines into typed rows and quarantined lines.

    A file whose first line, trimmed and lower-cased, is not the expected header
    loads nothing: all its lines are quarantined. Otherwise each non-blank line
    after the header must have exactly 7 cells, a non-empty id, a decimal price
    written with '.', integer quantity and customer id and an ISO creation time.
    Loaded rows keep ``arquivo`` and ``linha`` and the cells as written.
    """
    files = data_files(lines, ORDER_FILE_SUFFIX)
    header_ok = (
        files.where(F.col("linha") == 1)
        .select("arquivo", (F.lower(strip_ws(F.col("texto"))) == F.lit(EXPECTED_ORDERS_HEADER)).alias("header_ok"))
    )
    body = files.where((F.col("linha") > 1) & ~is_blank()).join(header_ok, "arquivo", "left")
    c = F.col("cells")
    cells = {name: c[f"c{i}"] for i, name in enumerate(ORDER_COLUMNS)}
    typed = _typed_cells(cells)
    checked = body.select("arquivo", "linha", "texto", "header_ok", _cells(F.col("texto")).alias("cells"), _cell_count(F.col("texto")).alias("n"))
    bad_header = ~F.coalesce(F.col("header_ok"), F.lit(False))
    reason = F.when(bad_header, F.lit("cabecalho_invalido")).otherwise(_cell_fault(F.col("n"), cells, typed))
    with_reason = checked.withColumn("motivo", reason)
    valid = with_reason.where(F.col("motivo").isNull()).select(
        "arquivo", "linha", *[typed[name].alias(name) for name in ORDER_COLUMNS]
    )
    # The header line of a rejected file is quarantined along with its rows.
    bad_headers = (
        files.where(F.col("linha") == 1)
        .join(header_ok.where(~F.col("header_ok")), "arquivo")
        .select("arquivo", "linha", "texto", F.lit("cabecalho_invalido").alias("motivo"))
    )
    quarantine = with_reason.where(F.col("motivo").isNotNull()).select(*QUARANTINE_COLUMNS).unionByName(bad_headers)
    return valid, quarantine


def repair_order_lines(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quarantined order lines into repaired rows and those beyond repair.

    ``quarantine`` is the second table of ``validate_order_lines``: it has the first line of each file
    with an unexpected header. If that line names the seven columns once each, in any order, the
    file's cells are taken by those names; otherwise the file gives no rows. A ``<br>`` that ends a
    line is removed, one comma between digits is a price's decimal sign, and a creation time may be
    dd/mm/yyyy (midnight UTC). The result must then meet the rules of ``validate_order_lines``.
    Lines beyond repair keep their text and get the reason that remains; headers are in neither table.
    """
    names = F.transform(F.split("texto", ";", -1), lambda x: F.lower(strip_ws(x)))
    headers = quarantine.where("linha = 1").select("arquivo", names.alias("nomes"))
    expected = F.lit(ORDER_COLUMNS)
    usable = F.sort_array("nomes") == F.sort_array(expected)
    order = F.when(F.col("motivo") != "cabecalho_invalido", expected).when(usable, F.col("nomes"))
    text = F.regexp_replace("texto", r"<br>\z", "")
    lines = (
        quarantine.where("linha > 1")
        .join(headers, "arquivo", "left")
        .select("arquivo", "linha", "texto", order.alias("nomes"), _cells(text).alias("c"), _cell_count(text).alias("n"))
        .withColumn("c", F.array(*[F.col(f"c.c{i}") for i in range(7)]))
    )
    cells = {name: F.get("c", F.array_position("nomes", name).cast("int") - 1) for name in ORDER_COLUMNS}
    cells["valor_unitario"] = F.regexp_replace(cells["valor_unitario"], r"^([^,.]*[0-9]),([0-9][^,.]*)$", "$1.$2")
    cells["data_criacao"] = F.regexp_replace(cells["data_criacao"], r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    bound = lines.select("arquivo", "linha", "texto", "nomes", "n", *[cells[name].alias(name) for name in ORDER_COLUMNS])
    # Both tables read the bound cells. Stored, they also keep the checks small enough to be compiled.
    shared_root(quarantine.sparkSession)
    bound = bound.checkpoint()
    cells = {name: F.col(name) for name in ORDER_COLUMNS}
    typed = _typed_cells(cells)
    fault = F.when(F.col("nomes").isNull(), F.lit("cabecalho_invalido")).otherwise(_cell_fault(F.col("n"), cells, typed))
    checked = bound.withColumn("motivo", fault)
    repaired = checked.where("motivo is null").select("arquivo", "linha", *[typed[c].alias(c) for c in ORDER_COLUMNS])
    return repaired, checked.where("motivo is not null").select(*QUARANTINE_COLUMNS)


_RAW = "struct<" + ",".join(f"{f.name}:string" for f in PAYMENTS.fields) + ">"
_RAW_FRAUD = "struct<fraude:string,score:string>"


def _not_text(obj: Column, key: str) -> Column:
    """The key holds a JSON value other than a string or null."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(obj), f"$.{key}", "variant"))
    return F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))


def _object_checks(obj: Column) -> Column:
    """NULL if the JSON object is a valid payment record, else the first reason."""
    typed = F.from_json(obj, PAYMENTS, {"timeZone": "UTC", "allowNonNumericNumbers": "false"})
    raw = F.from_json(obj, _RAW)
    raw_fraud = F.from_json(raw["avaliacao_fraude"], _RAW_FRAUD)
    typed_fraud = typed["avaliacao_fraude"]
    return (
        F.when(F.json_object_keys(obj).isNull(), F.lit("nao_e_objeto"))
        .when(raw["id_pedido"].isNull() | (typed["id_pedido"] == F.lit("")), F.lit("id_pedido_ausente"))
        .when(_not_text(obj, "id_pedido"), F.lit("id_pedido_invalido"))
        .when(_not_text(obj, "forma_pagamento"), F.lit("forma_pagamento_invalida"))
        .when(raw["valor_pagamento"].isNotNull() & typed["valor_pagamento"].isNull(), F.lit("valor_pagamento_invalido"))
        .when(raw["status"].isNotNull() & typed["status"].isNull(), F.lit("status_invalido"))
        .when(
            raw["data_processamento"].isNotNull()
            & (parse_iso_timestamp(raw["data_processamento"]).isNull() | _not_text(obj, "data_processamento")),
            F.lit("data_processamento_invalida"),
        )
        .when(
            raw["avaliacao_fraude"].isNotNull()
            & (F.json_object_keys(raw["avaliacao_fraude"]).isNull() | ~_not_text(obj, "avaliacao_fraude")),
            F.lit("avaliacao_fraude_invalida"),
        )
        .when(raw_fraud["fraude"].isNotNull() & typed_fraud["fraude"].isNull(), F.lit("fraude_invalida"))
        .when(raw_fraud["score"].isNotNull() & typed_fraud["score"].isNull(), F.lit("score_invalido"))
    )


def validate_payment_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payment JSON lines into typed records and quarantined lines.

    A line is valid when it is one JSON object, or an array of objects, and every
    object's known keys are absent, null or of the right JSON type, with a
    non-empty string id. Each object of a valid line gives one row with
    ``posicao``, its index in the array (0 for a lone object).
    """
    data = data_files(lines, PAYMENT_FILE_SUFFIX).where(~is_blank())
    elements = data.select("arquivo", "linha", "texto", _json_elements(F.col("texto")).alias("objs"))
    reasons = elements.withColumn(
        "motivo",
        F.when(F.col("objs").isNull() | (F.size("objs") == 0), F.lit("json_invalido")).otherwise(
            F.try_element_at(F.filter(F.transform("objs", _object_checks), lambda r: r.isNotNull()), F.lit(1))
        ),
    )
    good = reasons.where(F.col("motivo").isNull())
    parsed = good.select("arquivo", "linha", F.posexplode("objs").alias("posicao", "obj")).select(
        "arquivo", "linha", F.col("posicao").cast("int"), F.from_json("obj", PAYMENTS, {"timeZone": "UTC"}).alias("p"), F.from_json("obj", _RAW).alias("raw")
    )
    valid = parsed.select(
        "arquivo",
        "linha",
        "posicao",
        F.col("p.id_pedido"),
        F.col("p.forma_pagamento"),
        F.col("p.valor_pagamento"),
        F.col("p.status"),
        parse_iso_timestamp(F.col("raw.data_processamento")).alias("data_processamento"),
        F.col("p.avaliacao_fraude"),
    )
    quarantine = reasons.where(F.col("motivo").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantine

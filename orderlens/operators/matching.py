"""Fuzzy grouping of product names and matching of orphan payments to orders.

Nothing compares all pairs. A misspelled word meets the words that share one of its
parts, wherever the wrong letter is, and a long title the names it starts with. An
orphan payment meets the orders whose ids begin or end like its own, or else the
latest order with its amount created before it, through an as-of lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import ACCENTED, UNACCENTED
from orderlens.functions.utc import MICROS_PER_DAY
from orderlens.operators.asof import latest_before
from orderlens.operators.lines import strip_ws
from orderlens.operators.orders import normalize_product
from orderlens.operators.report import order_total
from orderlens.schemas import PAYMENT_COLUMNS
from orderlens.storage import shared_root

#: A name or word on so many times as many rows as a similar one is the right form of it.
DOMINANCE = 4
#: Most wrong letters in a misspelled word, however long.
MAX_EDITS = 3
#: Shorter words are never corrected: one letter makes another word of them (CAMA and CAPA).
MIN_LETTERS = 6
#: A misspelled word's prices lie within the right word's, or above or below them by at most this factor.
PRICE_MARGIN = 1.25
#: Letters at either end of an order id by which similar ids are found, and how many may differ in all.
ID_ENDS, ID_EDITS = 12, 2
#: An end that more orders share identifies none of them.
SHARED_END = 1000


def fold(c: Column) -> Column:
    """Upper-case, accent-free, single-spaced text for matching."""
    return F.translate(normalize_product(c), ACCENTED, UNACCENTED)


def _blocks(words: DataFrame, max_distance: float, reach: int) -> DataFrame:
    """Parts of each word by which words within the allowed edits of each other are found.

    A word of length L with up to d edits keeps one of its d + 1 parts, moved by at most d letters.
    With ``reach`` 0 a word gives its own parts, else what it has at the places of other words' parts.
    """
    lengths = words.withColumn("_l", F.explode(F.expr(f"sequence(length(palavra) - {reach}, length(palavra) + {reach})")))
    edits = lengths.withColumn("_d", _edits(F.col("_l"), max_distance))
    edits = edits.where((F.col("_d") > 0) & (F.abs(F.col("_l") - F.length("palavra")) <= F.col("_d")))
    parts = edits.withColumn("_i", F.explode(F.expr("sequence(0, _d)"))).selectExpr(
        "*", "int(_i * _l div (_d + 1)) _from", "int((_i + 1) * _l div (_d + 1)) _to"
    )
    shift = f"least(_d, {reach})"
    moved = parts.withColumn("_s", F.explode(F.expr(f"sequence(-{shift}, {shift})")))
    inside = moved.where("_from + _s >= 0 and _to + _s <= length(palavra)")
    return inside.select(*words.columns, "_l", "_i", F.expr("substring(palavra, _from + _s + 1, _to - _from)").alias("_parte"))


def _edits(length: Column, max_distance: float) -> Column:
    edits = F.least(F.floor(length * max_distance), F.lit(MAX_EDITS)).cast("int")
    return F.when(length >= MIN_LETTERS, edits).otherwise(0)


def word_corrections(names: DataFrame, max_distance: float = 0.25) -> DataFrame:
    """Misspelled words (``palavra``) of the names in ``chave``, with the right word (``certa``).

    A word is a misspelling if a similar one is on at least ``DOMINANCE`` times as many rows
    (``linhas``) at such prices (``menor`` to ``maior``, unless NULL). Short words stay, and so do words
    with digits, which are sizes and models.
    """
    words = names.select(F.explode(F.array_distinct(F.split("chave", " "))).alias("palavra"), "linhas", "menor", "maior")
    words = (
        words.where(~F.col("palavra").rlike("[0-9]"))
        .groupBy("palavra")
        .agg(F.sum("linhas").alias("n"), F.min("menor").alias("menor"), F.max("maior").alias("maior"))
        .checkpoint()
    )
    right = _blocks(words, max_distance, 0)
    right = right.withColumnsRenamed({"palavra": "certa", "n": "n_certa", "menor": "menor_certa", "maior": "maior_certa"})
    priced = (F.col("menor") <= F.col("maior_certa") * PRICE_MARGIN) & (F.col("maior") * PRICE_MARGIN >= F.col("menor_certa"))
    pairs = _blocks(words, max_distance, MAX_EDITS).join(right, ["_l", "_i", "_parte"])
    pairs = pairs.where((F.col("n_certa") >= DOMINANCE * F.col("n")) & F.coalesce(priced, F.lit(True))).select("palavra", "certa", "n_certa").distinct()
    pairs = pairs.withColumn("_e", F.levenshtein("palavra", "certa"))
    pairs = pairs.where(F.col("_e") <= _edits(F.length("certa"), max_distance)).checkpoint()
    wrong = pairs.select(F.col("palavra").alias("certa")).distinct()
    best = F.max(F.struct(-F.col("_e"), "n_certa", "certa"))["certa"]
    return pairs.join(wrong, "certa", "left_anti").groupBy("palavra").agg(best.alias("certa"))


def cluster_product_names(orders: DataFrame, max_distance: float = 0.25) -> DataFrame:
    """Map every raw product name to a catalogue product.

    Misspelled words are corrected first. A name whose words start with those of a name on at least
    ``DOMINANCE`` times as many rows is a title of that product; every other name is a product of
    its own. Only ratios of row counts decide, so the answer stays as the table grows. The
    catalogue name is the product's most frequent normalized spelling, accents kept.
    Output: produto, produto_catalogo, metodo (exato, prefixo, aproximado, or sem_grupo for a name
    that shares its product with no other), linhas.
    """
    price = F.when(F.col("valor_unitario") > 0, F.col("valor_unitario")) if "valor_unitario" in orders.columns else F.lit(None)
    named = orders.where(F.col("produto").isNotNull()).select("produto", price.cast("double").alias("preco"))
    raw = named.groupBy("produto").agg(
        F.count(F.lit(1)).alias("linhas"), F.min("preco").alias("menor"), F.max("preco").alias("maior")
    )
    # Several steps read the distinct names, so they are stored.
    shared_root(orders.sparkSession)
    raw = raw.withColumn("chave", fold(F.col("produto"))).checkpoint()
    names = raw.groupBy("chave").agg(
        F.sum("linhas").alias("linhas"), F.min("menor").alias("menor"), F.max("maior").alias("maior")
    )
    words = names.select("chave", F.posexplode(F.split("chave", " ")).alias("_p", "palavra"))
    words = words.join(word_corrections(names, max_distance), "palavra", "left")
    ordered = F.sort_array(F.collect_list(F.struct("_p", F.coalesce("certa", "palavra").alias("w"))))
    corrected = words.groupBy("chave").agg(F.array_join(ordered["w"], " ").alias("certo"))

    spelled = raw.join(corrected, "chave").withColumn("nome", normalize_product()).checkpoint()
    per_spelling = spelled.groupBy("certo", "chave", "nome").agg(F.sum("linhas").alias("n"))
    top = F.max(F.struct(F.col("chave") == F.col("certo"), "n", "nome"))["nome"]
    products = per_spelling.groupBy("certo").agg(F.sum("n").alias("n"), top.alias("nome"))

    # Heads are joined by hash, as those of a long title together are much longer than the title.
    heads = products.where("instr(certo, ' ') > 0").select("certo", "n", F.split("certo", " ").alias("_w"))
    heads = heads.select(
        "certo", "n", F.explode(F.expr("transform(sequence(1, size(_w) - 1), i -> xxhash64(array_join(slice(_w, 1, i), ' ')))")).alias("_h")
    )
    shorter = products.select(F.xxhash64("certo").alias("_h"), F.col("certo").alias("base"), F.col("n").alias("n_base"), F.col("nome").alias("nome_base"))
    titles = heads.join(shorter, "_h").where(
        F.col("certo").startswith(F.concat("base", F.lit(" "))) & (F.col("n_base") >= DOMINANCE * F.col("n"))
    ).checkpoint()
    # What dominates a title's base also dominates the title, so the base is a product of its own.
    bases = titles.join(titles.select(F.col("certo").alias("base")).distinct(), "base", "left_anti")
    longest = F.max(F.struct(F.length("base"), "base", "nome_base"))
    grouped = products.join(bases.groupBy("certo").agg(longest.alias("b")), "certo", "left").select(
        "certo", F.coalesce("b.nome_base", "nome").alias("produto_catalogo"), F.col("b.base").alias("_base")
    )
    found = spelled.join(grouped, "certo")
    members = found.groupBy("produto_catalogo").agg(F.count(F.lit(1)).alias("_n"))
    metodo = (
        F.when(F.col("_n") == 1, "sem_grupo")
        .when(F.col("chave").startswith(F.concat("_base", F.lit(" "))), "prefixo")
        .when(F.col("_base").isNull() & (F.col("chave") == F.col("certo")), "exato")
        .otherwise("aproximado")
    )
    return found.join(members, "produto_catalogo").select("produto", "produto_catalogo", metodo.alias("metodo"), "linhas")


def _id_ends(rows: DataFrame) -> DataFrame:
    """The rows once for each end of ``_norm``. One wrong letter leaves one of them as it was."""
    size = F.least(F.lit(ID_ENDS), (F.length("_norm") / 2).cast("int"))
    ends = F.array(F.concat(F.lit("<"), F.substring("_norm", F.lit(1), size)), F.concat(F.lit(">"), F.right("_norm", size)))
    return rows.withColumn("_end", F.explode(ends))


def similar_ids(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """The order with the most similar id for each distinct id, amount and time of the payments.

    Both tables have the normalized id in ``_norm``; ``orders`` also has total and data_criacao. Of
    equally similar ids the one whose total is the amount comes first, then the one closest in time.
    Payments without an order within ``ID_EDITS`` letters are left out.
    """
    probe = ["_norm", "valor_pagamento", "data_processamento"]
    ends = _id_ends(orders.select("_norm", "id_pedido", "total", "data_criacao"))
    common = ends.groupBy("_end").count().where(F.col("count") > SHARED_END).select("_end")
    theirs = ends.join(common, "_end", "left_anti").withColumnRenamed("_norm", "_order_norm")
    edits = F.levenshtein("_norm", "_order_norm")
    other_amount = F.coalesce(F.abs(F.col("total") - F.col("valor_pagamento")) >= 0.005, F.lit(True))
    gap = F.coalesce(F.abs(F.unix_micros("data_processamento") - F.unix_micros("data_criacao")), F.lit((1 << 63) - 1))
    rank = F.struct(edits.alias("edits"), other_amount.alias("other"), gap.alias("gap"), "id_pedido")
    met = _id_ends(payments.select(*probe).distinct()).join(theirs, "_end").where(edits <= ID_EDITS)
    return met.groupBy(*probe).agg(F.min(rank)["id_pedido"].alias("_by_likeness"))


def match_orphan_payments(payments: DataFrame, orders: DataFrame, max_days: int | None = None) -> DataFrame:
    """Attach each payment whose id matches no order to its most likely order.

    First by id: an order whose id equals the payment's after trimming and
    lower-casing (``motivo`` = 'id'), else one whose id differs in few letters ('id_parecido', see
    ``similar_ids``). Otherwise by amount and time: the latest order
    whose total equals the payment amount to the cent, created before
    the payment, if given at most ``max_days`` before (``motivo`` = 'valor_data'), found with an as-of
    lookup rather than by pairing the payment with every such order. Distinct
    orphan rows are matched once and keep their number of copies; ``similaridade``
    is the edit-distance similarity of the two ids (1 for the same text).
    """
    known = orders.where(F.col("id_pedido").isNotNull()).select("id_pedido").distinct()
    orphans = (
        payments.where(F.col("id_pedido").isNotNull())
        .join(known, "id_pedido", "left_anti")
        .groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copias"))
    )
    o = (
        orders.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(F.min("data_criacao").alias("data_criacao"), F.max(order_total()).alias("total"))
    )
    # Several orders may share a normalized id; the smallest id is taken.
    by_norm = o.groupBy(F.lower(strip_ws(F.col("id_pedido"))).alias("_norm")).agg(F.min("id_pedido").alias("_by_id"))
    orphans = orphans.withColumn("_norm", F.lower(strip_ws(F.col("id_pedido"))))
    with_id = orphans.join(by_norm, "_norm", "left")
    like = similar_ids(with_id.where("_by_id is null"), o.withColumn("_norm", F.lower(strip_ws(F.col("id_pedido")))))
    like = like.select(F.struct("_norm", "valor_pagamento", "data_processamento").alias("_probe"), "_by_likeness")
    with_id = with_id.withColumn("_probe", F.struct("_norm", "valor_pagamento", "data_processamento"))
    with_id = with_id.join(like, "_probe", "left").drop("_norm", "_probe")

    # Every orphan row goes through the as-of lookup once; rows without an amount
    # or time simply find nothing, and an id match takes precedence.
    probes = with_id.withColumn("_cents", F.round(F.col("valor_pagamento") * 100).cast("long"))
    events = o.where(F.col("total").isNotNull()).select(
        F.round(F.col("total") * 100).cast("long").alias("_cents"),
        F.col("data_criacao").alias("data_processamento"),
        F.col("id_pedido").alias("_order"),
    )
    result = latest_before(probes, events, ["_cents"], "data_processamento", "_order", MICROS_PER_DAY)
    by_amount = F.col("asof_value")
    if max_days is not None:
        age = F.unix_micros("data_processamento") - F.unix_micros("asof_time")
        by_amount = F.when(age <= max_days * MICROS_PER_DAY, by_amount)
    suggestion = F.coalesce(F.col("_by_id"), F.col("_by_likeness"), by_amount)
    motivo = F.when(F.col("_by_id").isNotNull(), F.lit("id")).when(F.col("_by_likeness").isNotNull(), F.lit("id_parecido"))
    motivo = motivo.when(by_amount.isNotNull(), F.lit("valor_data"))
    similarity = 1 - F.levenshtein(F.col("id_pedido"), suggestion) / F.greatest(
        F.length(F.col("id_pedido")), F.length(suggestion), F.lit(1)
    )
    return result.select(
        *PAYMENT_COLUMNS,
        "copias",
        suggestion.alias("id_pedido_sugerido"),
        motivo.alias("motivo"),
        similarity.alias("similaridade"),
    )

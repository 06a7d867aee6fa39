"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target in words, so each of its documents has the same expected number of copies,
which is rarely whole. The fractions are rounded in pairs: one side of a pair takes words of the
other until it is in whole or out, by chance and without bias, and what is left with a fraction goes
on to the next pair. A pair's words stay the same, so a source misses its target by less than one
document. The largest document of a group is paired with the rest of it first, so the one that stays
open at the end is small. Groups are small, and their open documents meet in the next level of a
reduction tree; no group grows with its source.

Everything here is DataFrame functions. Chance comes from hashes of the documents, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: So many documents or remainders meet in one group, on average.
FAN_IN = 64


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, n: one row each), in words.

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times all
    words by them. A target stops at ``most`` times the source's words; the others share the rest.
    ``most`` must be at least ``share``.
    """
    ranked = sources.orderBy(F.col("source").asc_nulls_last()).checkpoint()
    # The table now keeps its order and partitions, so a row's rank follows from the partitions' sizes.
    counts = {r["part"]: r["count"] for r in ranked.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    before = [sum(n for part, n in counts.items() if part < p) for p in range(max(counts, default=0) + 1)]
    in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rank = F.lit(before)[F.spark_partition_id()] + in_part
    weighted = ranked.withColumn("weight", F.lit(list(weights))[(rank % len(weights)).cast("int")]).checkpoint()
    words = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, before_level = 0.0, None  # words for each unit of weight
    while level != before_level:
        full = F.col("source_size") * most <= F.col("weight") * level
        used, free = weighted.agg(
            F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before_level, level = level, (words - most * (used or 0)) / free if free else level
    return weighted.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * F.lit(level)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _chance(*of: Column) -> Column:
    """A number from 0 up to 1 that depends on ``of`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _is_open(unit: Column) -> Column:
    return (unit["part"] > 0) & (unit["part"] < unit["size"])


def _pair(state: Column, unit: Column) -> Column:
    """Pair a document with all that come after it in its group.

    Of their words together, one side takes what it can hold. Where the rest gains or loses words,
    each of its documents does by the same share of what it lacks or has. So a document's words are
    ``part * keep + size * lift`` when its turn comes.
    """
    own = unit["part"] * state["keep"] + unit["size"] * state["lift"]
    room = state["room"] - unit["size"]
    rest = F.greatest(F.lit(0.0), F.least(room.cast("double"), state["words"] - own))

    def share_out(now: Column) -> Column:
        both = now["own"] + now["rest"]
        high = F.least(unit["size"].cast("double"), both)
        low = both - F.least(now["room"].cast("double"), both)
        rises = _chance(unit["draw"], now["room"]) * (high - low) < now["own"] - low
        return _let(F.when(rises, high).otherwise(low), lambda part: settle(now, part, both - part))

    def settle(now: Column, part: Column, rest: Column) -> Column:
        gained, lost = rest - now["rest"], now["rest"] - rest
        gain = F.when(gained > 0, gained / (now["room"] - now["rest"])).otherwise(0.0)
        change = F.when(lost > 0, lost / now["rest"]).otherwise(gain)
        return F.struct(
            (state["keep"] * (1 - change)).alias("keep"),
            (state["lift"] * (1 - change) + gain).alias("lift"),
            now["room"].alias("room"),
            rest.alias("words"),
            F.concat(state["done"], F.array(unit.withField("part", part))).alias("done"),
        )

    return _let(F.struct(own.alias("own"), rest.alias("rest"), room.alias("room")), share_out)


def _round_group(units: Column) -> Column:
    """The group's documents with ``part`` rounded to nothing or the whole size, but for one at most."""
    start = F.struct(
        F.lit(1.0).alias("keep"),
        F.lit(0.0).alias("lift"),
        F.aggregate(units, F.lit(0).cast("bigint"), lambda sum_, u: sum_ + u["size"]).alias("room"),
        F.aggregate(units, F.lit(0.0), lambda sum_, u: sum_ + u["part"]).alias("words"),
        F.slice(units, 1, 0).alias("done"),
    )
    return F.aggregate(units, start, _pair)["done"]


def document_copies(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: one row for each distinct doc_id, source and text.

    Columns: source, source_size, target, doc_id, text_key (a hash of the text), size (words), n
    (rows that are equal in these) and copies (of all n together). See ``source_targets`` for the
    parameters. No row is taken more than ``most`` times, rounded up. Null texts have no words.
    """
    sizes = docs.select(
        "source",
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
    ).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("n") / FAN_IN).alias("groups")
    )
    expected = F.when(F.col("source_size") > 0, F.col("n") * F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("doc_id", "text_key", "size")
    unit = F.struct("size", "draw", "doc_id", "text_key", "n", "whole", "part")
    of_source = ["source", "source_size", "target"]
    open_ = (
        sizes.groupBy("source", "doc_id", "text_key", "size")
        .agg(F.count("*").alias("n"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumns({"expected": expected, "draw": draw, "whole": F.floor(expected)})
        .withColumn("part", (F.col("expected") - F.col("whole")) * F.col("size"))
        .select(*of_source, F.pmod("draw", "groups").alias("group"), unit.alias("unit"))
    )
    n_groups = targets.agg(F.max("groups")).first()[0] or 0
    levels = []
    while True:
        # Large documents come first.
        units = F.sort_array(F.collect_list("unit"), asc=False)
        rounded = open_.groupBy(*of_source, "group").agg(_round_group(units).alias("units")).checkpoint()
        rounded = rounded.select(*of_source, "group", F.explode("units").alias("unit"))
        levels.append(rounded.where(~_is_open(F.col("unit"))).drop("group"))
        open_ = rounded.where(_is_open(F.col("unit"))).withColumn("group", F.floor(F.col("group") / FAN_IN))
        if n_groups <= 1:
            break
        n_groups = -(-n_groups // FAN_IN)
    last = F.col("unit")
    taken = F.when(_chance(last["draw"]) * last["size"] < last["part"], last["size"]).otherwise(0).cast("double")
    rows = open_.select(*of_source, last.withField("part", taken).alias("unit"))
    for level in levels:
        rows = rows.unionByName(level)
    in_whole = (F.col("unit.part") > 0).cast("bigint")
    return rows.select(
        *of_source, "unit.doc_id", "unit.text_key", "unit.size", "unit.n", (F.col("unit.whole") + in_whole).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (words), one row per input row.

    Documents without words get copies like others but add no words. Rows that are equal in doc_id,
    source and text share their copies evenly. An empty table gives an empty one.
    """
    share_of_row = F.floor((F.col("copies") + F.col("n") - F.col("row")) / F.col("n"))
    return (
        document_copies(docs, weights, share, most)
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
        .select("doc_id", "source", "size", "source_size", "target", share_of_row.alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_corpus(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed documents, each as often as it is taken, with the columns of ``docs``.

    Of rows equal in doc_id, source and text, one stands for all and has the copies of all.
    """
    key = F.struct(F.col("doc_id"), F.col("source"), F.xxhash64("text"))
    copies = document_copies(docs, weights, share, most).where("copies > 0")
    chosen = copies.select(F.struct("doc_id", "source", "text_key").alias("__key"), F.col("copies").alias("__copies"))
    rows = docs.withColumn("__key", key).dropDuplicates(["__key"]).join(chosen, "__key")
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: each document's words, its source's words and target, and the words taken."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")

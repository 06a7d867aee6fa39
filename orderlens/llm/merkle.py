"""Document fingerprints: a Merkle tree over a text's sections, paragraphs and sentences.

Every node's hash is made from those of its children, so equal texts have equal roots. Where roots
differ, only branches that differ need comparing. That locates edits and measures how much is shared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

#: Sections end after blank lines, paragraphs after line breaks, and sentences after stops or so many characters.
SECTIONS = re.compile(r"(?<=\n\n)(?=[^\n])")
PARAGRAPHS = re.compile(r"(?<=\n)(?=[^\n])")
SENTENCES = re.compile(r"[^.!?]{1,400}[.!?]*\s*|[.!?]+\s*")
#: Texts are dealt out in ranges of doc_id, about so many rows each.
ROWS_PER_RANGE = 4000


class Node(NamedTuple):
    """A stretch of text: its hash, its length in characters, and the smaller stretches that make it up."""

    digest: bytes
    length: int
    children: tuple[Node, ...] = ()


def _leaf(text: str) -> Node:
    return Node(blake2b(text.encode("utf-8", "replace"), digest_size=16).digest(), len(text))


def _parent(children: list[Node]) -> Node:
    digest = blake2b(b"".join(c.digest for c in children), digest_size=16, person=b"node").digest()
    return Node(digest, sum(c.length for c in children), tuple(children))


def tree(text: str) -> Node:
    """The text's root, whose children are sections, theirs paragraphs, and theirs sentences."""
    return _parent(
        [
            _parent([_parent([_leaf(s) for s in SENTENCES.findall(p)]) for p in PARAGRAPHS.split(section)])
            for section in SECTIONS.split(text)
        ]
    )


def fingerprint(text: str) -> str:
    """The tree as text: ``root:section,paragraph,paragraph/section,...``.

    The root's hash has 32 hex digits and all others their first 8. A paragraph's hash is followed by
    those of its sentences.
    """
    root = tree(text)
    sections = (
        ",".join([section.digest[:4].hex(), *(b"".join(n.digest[:4] for n in (p, *p.children)).hex() for p in section.children)])
        for section in root.children
    )
    return root.digest.hex() + ":" + "/".join(sections)


def likeness(a: str, b: str) -> float:
    """Share of sentences (0 to 1) that two fingerprints have in common; 1 exactly if the roots are equal."""
    (root_a, tree_a), (root_b, tree_b) = a.split(":"), b.split(":")
    if root_a == root_b:
        return 1.0
    # Equal paragraphs count whole; only the sentences of differing ones are compared.
    branches_a, branches_b = (Counter(p for s in x.split("/") for p in s.split(",")[1:]) for x in (tree_a, tree_b))
    same = branches_a & branches_b
    shared = sum((len(k) // 8 - 1) * n for k, n in same.items())
    leaves_a, leaves_b = (
        Counter(k[i : i + 8] for k, n in (x - same).items() for _ in range(n) for i in range(8, len(k), 8))
        for x in (branches_a, branches_b)
    )
    shared += (leaves_a & leaves_b).total()
    total = max(sum((len(k) // 8 - 1) * n for k, n in x.items()) for x in (branches_a, branches_b))
    return min(shared / total, 1 - 1e-9) if total else 0.0


def _anchors(a: tuple[Node, ...], b: tuple[Node, ...]) -> list[tuple[int, int]]:
    """Places of equal nodes in both, rising in both: common ends, and between them nodes that occur once in each."""
    low, high = 0, 0
    while low < min(len(a), len(b)) and a[low].digest == b[low].digest:
        low += 1
    while high < min(len(a), len(b)) - low and a[-1 - high].digest == b[-1 - high].digest:
        high += 1
    once_a, once_b = (Counter(n.digest for n in x[low : len(x) - high]) for x in (a, b))
    where = {b[j].digest: j for j in range(low, len(b) - high)}
    # The longest run of such nodes that is in the same order in both.
    tails, ends, before = [], [], {}
    for i in range(low, len(a) - high):
        if once_a[a[i].digest] == once_b[a[i].digest] == 1:
            j = where[a[i].digest]
            k = bisect_left(tails, j)
            before[i, j] = ends[k - 1] if k else None
            tails[k : k + 1], ends[k : k + 1] = [j], [(i, j)]
    middle, at = [], ends[-1] if ends else None
    while at:
        middle.append(at)
        at = before[at]
    same_end = [(len(a) - k, len(b) - k) for k in range(high, 0, -1)]
    return [(i, i) for i in range(low)] + middle[::-1] + same_end


def _differences(a: Node, b: Node, at_a: int, at_b: int) -> Iterator[tuple[int, int, int, int]]:
    """Start and end in both texts of what differs between two nodes that start at these places."""
    if a.digest == b.digest:
        return
    if not (a.children and b.children):
        yield at_a, at_a + a.length, at_b, at_b + b.length
        return
    starts_a, starts_b = (list(accumulate((n.length for n in x.children), initial=at)) for x, at in ((a, at_a), (b, at_b)))
    i = j = 0
    for next_i, next_j in [*_anchors(a.children, b.children), (len(a.children), len(b.children))]:
        if next_i - i == next_j - j:
            for k in range(next_i - i):
                yield from _differences(a.children[i + k], b.children[j + k], starts_a[i + k], starts_b[j + k])
        else:
            yield starts_a[i], starts_a[next_i], starts_b[j], starts_b[next_j]
        i, j = next_i + 1, next_j + 1


def edits(old: str, new: str) -> list[tuple[int, int, int, int]]:
    """Where two texts differ: start and end in the old one, start and end in the new one, in code points.

    Replacing each of these stretches of the old text by that of the new one gives the new text. They
    consist of whole sentences, or of whole paragraphs or sections where some were added or removed.
    """
    return list(_differences(tree(old), tree(new), 0, 0))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """doc_id and edits (see ``edits``) of every document whose text differs between two versions of a table.

    Null texts count as empty, and so does the text of a document that only one version has. Null ids are
    left out. Where an id is repeated, each of its old texts is compared with each of its new ones.
    """
    before, after = (
        t.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias(name))
        for t, name in ((old, "old"), (new, "new"))
    )
    both = before.join(after, "doc_id", "full").fillna("", ["old", "new"]).where("old <> new")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("old_start", "old_end", "new_start", "new_end")
        for batch in batches:
            found = [[dict(zip(names, e, strict=True)) for e in edits(a, b)] for a, b in zip(batch["old"], batch["new"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "edits": found})

    places = "array<struct<old_start bigint, old_end bigint, new_start bigint, new_end bigint>>"
    return both.mapInPandas(locate, f"doc_id {dict(both.dtypes)['doc_id']}, edits {places}")


def fingerprints_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    The next document is the one with the next smaller doc_id, after the last the first; the edited
    copy has its last third replaced by the next text's beginning. Null texts count as empty, null
    ids come last, and rows that repeat an id follow each other in order of their texts. A single
    document is its own next one.

    Each row moves once, to the task of its range of ids. The first row of a range also goes to the
    range before, whose last row needs it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("rank", F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)))
    count, low = keyed.agg(F.count("*"), F.min("rank")).first()
    columns = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string"
    schema = f"{columns}, near_edited double, near_next double"
    if not count:
        return spark.createDataFrame([], schema)
    n = -(-count // ROWS_PER_RANGE)
    cuts = keyed.select(F.percentile_approx("rank", [i / n for i in range(1, n)] or [0.5], 10000)).first()[0] if n > 1 else []
    # Every bound is the rank of a row, so no range is empty.
    bounds = sorted({low, *cuts})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["part"] = pd.Series(bounds).searchsorted(batch["rank"], side="right") - 1
            first = batch[batch["rank"].isin(bounds)].copy()
            first["part"] = (first["part"] - 1) % len(bounds)
            yield pd.concat([batch.assign(extra=False), first.assign(extra=True)])

    placed = keyed.mapInPandas(place, "doc_id bigint, text string, rank bigint, part int, extra boolean")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for row in batch[["part", "extra", "doc_id", "text"]].itertuples(index=False, name=None):
                row = (*row, fingerprint(row[3]))
                if held and held[0] == row[0] and not held[1]:
                    out.append(_compared(held, row))
                # Of several copies of the next range's first rows, the first one counts.
                if not (held and held[1] and row[1] and held[0] == row[0]):
                    held = row
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return (
        placed.repartitionById(len(bounds), "part")
        .sortWithinPartitions("part", "extra", "rank", "text")
        .mapInPandas(compare, schema)
    )


def _compared(row: tuple, after: tuple) -> tuple:
    text, mark, next_text, next_mark = row[3], row[4], after[3], after[4]
    third = len(text) // 3
    edited = text[: len(text) - third] + next_text[:third]
    edited_mark = mark if edited == text else fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
    return row[2], len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, and how alike they are."""
    return fingerprints_with_neighbours(read_table(spark, data_dir, "documents"))

"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find well-formed values. A character tagger (see ``tagger``), trained on the
places where the patterns match, adds values the patterns miss, such as mistyped numbers. It reads
overlapping windows around digits and ``@``, without which none of these kinds exists; each
character keeps the tag of the window in whose middle it lies most.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rows import map_texts
from orderlens.llm.tagger import Tagger, classes
from orderlens.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
#: Dates of the years 1900 to 2099, with the year first or last, and a time if one follows.
DATE = re.compile(
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-./])[0-3]?[0-9]\2(?:19|20)[0-9]{2})"
    r"(?:[ T]+[0-9]{2}(?::[0-9]{2}){1,2})?(?![0-9])"
)

WINDOW, STRIDE = 96, 48
#: The tagger learns from windows of about so many documents, drawn by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Windows tagged at a time.
BATCH = 512
#: The tagger's own finds need at least so many characters and, but for e-mail addresses, digits.
MIN_LENGTH, MIN_DIGITS = 7, 6

Span = tuple[int, int, int]  # start, index in KINDS, end


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed values, leftmost and non-overlapping within each kind, by start."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def in_date(text: str, start: int, end: int) -> bool:
    """Whether this stretch of the text is a date, or a piece of one."""
    return any(m.start() <= start and end <= m.end() for m in DATE.finditer(text, max(start - 20, 0), end + 20))


def window_starts(text: str) -> list[int]:
    """Starts of the windows, one every ``STRIDE`` characters, that hold a digit or ``@``."""
    cells, at = set(), SIGNAL.search(text)
    while at:
        cell = at.start() // STRIDE
        cells.add(cell)
        at = SIGNAL.search(text, (cell + 1) * STRIDE)
    # Neighbours too, so that each value lies near the middle of a window.
    return sorted({(c + d) * STRIDE for c in cells for d in (-1, 0)})


def _cut(text_classes: np.ndarray, start: int) -> np.ndarray:
    """The window's classes; beyond the text's ends lie line breaks."""
    window = np.full(WINDOW, classes("\n")[0])
    low, high = max(start, 0), min(start + WINDOW, len(text_classes))
    window[low - start : high - start] = text_classes[low:high]
    return window


def _training_windows(text: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    starts = window_starts(text)
    if not starts:
        return [], []
    tags = np.zeros(len(text), np.int64)
    for start, kind, end in pattern_spans(text):
        tags[start:end] = kind + 1
    coded = classes(text)
    padded = np.concatenate([np.zeros(STRIDE, np.int64), tags, np.zeros(WINDOW, np.int64)])
    return [_cut(coded, s) for s in starts], [padded[s + STRIDE : s + STRIDE + WINDOW] for s in starts]


def train_tagger(docs: DataFrame) -> Tagger:
    """Learn from the pattern matches in a bounded sample of documents."""
    count = docs.count()
    if count > TRAINING_DOCUMENTS:
        share = int(1_000_000 * TRAINING_DOCUMENTS / count)
        docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    def work(batch):
        cut = [_training_windows(text or "") for text in batch["__text"]]
        return {
            "windows": [np.array(w, np.uint8).tobytes() for w, _ in cut],
            "tags": [np.array(t, np.uint8).tobytes() for _, t in cut],
        }

    rows = map_texts(docs, [], "windows binary, tags binary", work).where("octet_length(windows) > 0").collect()
    x, y = (
        np.frombuffer(b"".join(bytes(r[name]) for r in rows), np.uint8).reshape(-1, WINDOW).astype(np.int64)
        for name in ("windows", "tags")
    )
    return Tagger(len(KINDS) + 1).fit(x, y)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans in each text, from overlapping windows put together over the whole text."""
    places = [(i, s) for i, text in enumerate(texts) for s in window_starts(text)]
    coded = {i: classes(texts[i]) for i, _ in places}
    found: list[list[Span]] = [[] for _ in texts]
    tags = {i: np.zeros(len(c) + WINDOW + STRIDE, np.uint8) for i, c in coded.items()}
    quarter = (WINDOW - STRIDE) // 2
    for at in range(0, len(places), BATCH):
        part = places[at : at + BATCH]
        for (i, s), path in zip(part, tagger.decode(np.array([_cut(coded[i], s) for i, s in part])), strict=True):
            tags[i][s + STRIDE + quarter : s + STRIDE + quarter + STRIDE] = path[quarter : quarter + STRIDE]
    for i, padded in tags.items():
        own = padded[STRIDE : STRIDE + len(coded[i])]
        edges = np.flatnonzero(np.diff(own, prepend=0, append=0))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            value = texts[i][start:end]
            trimmed = value.strip(" \n.,;:")
            start += value.find(trimmed)
            digits = sum(map(str.isdigit, trimmed))
            start, end = int(start), int(start) + len(trimmed)
            likely = "@" in trimmed if own[start] == 1 else digits >= MIN_DIGITS and not in_date(texts[i], start, end)
            if own[start] and len(trimmed) >= MIN_LENGTH and likely:
                found[i].append((start, int(own[start]) - 1, end))
    return found


def all_spans(tagger: Tagger, texts: list[str]) -> list[list[dict]]:
    """Pattern matches and the tagger's further finds in each text, by start."""
    out = []
    for text, guesses in zip(texts, tagged_spans(tagger, texts), strict=True):
        exact = pattern_spans(text) if SIGNAL.search(text) else []
        more = [g for g in guesses if all(g[2] <= start or end <= g[0] for start, _, end in exact)]
        spans = sorted([*((*s, True) for s in exact), *((*s, False) for s in more)])
        out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": sure} for a, k, b, sure in spans])
    return out


def find_personal_data(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and spans (kind, start, end, exact) of every whole text, one row per input row.

    Starts and ends count code points from 0, ends exclusive; ``exact`` marks pattern matches. The
    tagger's finds that touch a pattern match are dropped. Null and empty texts have no spans.
    """
    tagger = train_tagger(docs)
    kind = "spans array<struct<kind: string, start: bigint, end: bigint, exact: boolean>>"
    return map_texts(docs, columns, kind, lambda b: {"spans": all_spans(tagger, [t or "" for t in b["__text"]])})


def mask_personal_data(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and text with all personal data masked; null texts stay null."""
    tagger = train_tagger(docs)

    def work(batch):
        texts = list(batch["__text"])
        spans = all_spans(tagger, [t or "" for t in texts])
        return {"text": [mask(t, s) if s else t for t, s in zip(texts, spans, strict=True)]}

    return map_texts(docs, columns, "text string", work)


def mask(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: exact matches per kind with their digest, and all spans."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    exact = "filter(spans, s -> s.exact)"
    return find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"]).selectExpr(
        "doc_id",
        *(f"cast(size(filter(spans, s -> s.exact and s.kind = '{k}')) as bigint) as n_{k}" for k in KINDS),
        f"sha2({listed.format(exact)}, 256) as base_sha256",
        f"{listed.format('spans')} as spans",
    )

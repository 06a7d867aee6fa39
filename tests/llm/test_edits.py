"""Places of random edits, found from the hashes of text trees, on texts made up for the tests."""

import random

from orderlens.llm.merkle import edits, fingerprint, locate_edits, tree


def made_up_text(draw, sentences):
    return "".join(
        " ".join(f"w{draw.randrange(900)}" for _ in range(draw.randint(2, 9))) + draw.choice([". ", "! ", ".\n", ".\n\n", "\n\n\n"])
        for _ in range(sentences)
    )


def rebuilt(old, new, found):
    parts, at = [], 0
    for a, b, c, d in found:
        parts += [old[at:a], new[c:d]]
        at = b
    return "".join(parts) + old[at:]


def test_edits_are_located():
    draw = random.Random(3)
    for _ in range(300):
        old = made_up_text(draw, 80)
        places = sorted(draw.sample(range(len(old)), 3))
        new = old
        for p in reversed(places):
            new = new[:p] + "X" + new[p + 1 :]
        found = edits(old, new)
        assert rebuilt(old, new, found) == new
        assert all(any(a <= p < b for a, b, _, _ in found) for p in places)
        # Far less than the text is named, though an edit can join or split paragraphs.
        assert sum(b - a for a, b, _, _ in found) < len(old) / 2


def test_any_two_texts():
    draw = random.Random(6)
    odd = ["", " ", "\n", "\n\n\n", ".", "a", "a\n\n", "\n\na", "é. 東🙂!\n", "x" * 5000]
    odd += ["".join(draw.choice("ab.\n") for _ in range(draw.randint(0, 25))) for _ in range(120)]
    for old in odd:
        assert tree(old).length == len(old)
        for new in odd:
            assert rebuilt(old, new, edits(old, new)) == new
            assert (fingerprint(old) == fingerprint(new)) == (old == new)


def test_moved_and_added_paragraphs_leave_others_alone():
    old = "".join(f"Paragraph {i} stays.\n" for i in range(50))
    new = old.replace("Paragraph 7 stays.\n", "Paragraph 7 stays.\nOne more.\n").replace("Paragraph 30 stays", "Paragraph 30 goes")
    assert [(old[a:b], new[c:d]) for a, b, c, d in edits(old, new)] == [
        ("", "One more.\n"),
        ("Paragraph 30 stays.\n", "Paragraph 30 goes.\n"),
    ]


def test_edits_between_versions_of_a_table(spark):
    schema = "doc_id bigint, text string, old string"
    old = spark.createDataFrame([(1, "A. B. C.", ""), (2, "same", ""), (3, None, ""), (4, "gone", ""), (None, "x", "")], schema)
    new = spark.createDataFrame([(1, "A. D. C.", ""), (2, "same", ""), (3, "", ""), (5, "new", ""), (None, "y", "")], schema)
    found = {r["doc_id"]: [tuple(e) for e in r["edits"]] for r in locate_edits(old, new).collect()}
    assert found == {1: [(3, 6, 3, 6)], 4: [(0, 4, 0, 0)], 5: [(0, 0, 0, 3)]}
    assert locate_edits(old.limit(0), new.limit(0)).count() == 0

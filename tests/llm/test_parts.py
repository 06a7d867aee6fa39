"""Texts reach Python in small parts, on rows made up for the tests."""

from orderlens.llm.rows import map_texts


def test_texts_are_handed_over_in_small_parts(spark):
    rows = [(i if i % 7 else None, f"text {i}" if i % 5 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)

    def work(batch):
        return {"copy": list(batch["__text"]), "together": [len(batch)] * len(batch)}

    found = map_texts(docs, ["doc_id"], "copy string, together int", work).collect()
    assert max(row["together"] for row in found) <= 500
    assert [(row["doc_id"], row["copy"]) for row in found] == rows

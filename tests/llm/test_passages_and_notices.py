"""Benchmark passages and license notices against plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapeline.llm import decontaminate, licenses

from .rows import CLASHING, PLAIN, lowered, odd_texts, prose, table

ITEMS = [(1, prose(50, 40)), (2, prose(51, 6)), (3, None), (4, "..."), (5, prose(50, 40)), (None, prose(52, 15))]


def _expected(text: str | None) -> tuple[int, int, list[str]]:
    words, hit, found = PLAIN.findall(lowered(text)), set(), set()
    for name, item in ITEMS:
        own = PLAIN.findall(lowered(item))
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(name)} if name else set()
    return len(words), len(hit), sorted(found)


def _texts() -> list[str | None]:
    item = ITEMS[0][1]
    return [*odd_texts()[:9], prose(60, 30) + " " + item.upper() + " " + prose(61, 30), item, prose(62, 20) + "; " + ITEMS[1][1], " ".join(item.split(" ")[3:12]), prose(63, 50) + " " + ITEMS[5][1] + item]


def test_passages_in_one_scan_and_in_blocks(spark):
    texts = _texts()
    docs, items = table(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (1 << 20, 100):  # all items at once, and about one in each scan
        found = decontaminate.find_passages(docs, items, block_bytes=size)
        rows = found.select("row.doc_id", "n_words", decontaminate.n_hit(F.col("spans")).alias("hit"), "items").collect()
        assert {r[0]: (r[1], r[2], sorted(r[3])) for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}


def test_removal_leaves_clean_rows_alone(spark):
    texts = _texts()
    docs, items = table(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = decontaminate.remove_passages(decontaminate.find_passages(docs, items))
    assert clean.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    for i, text in enumerate(texts):
        n, hit, _ = _expected(text)
        assert (i in rows) == (hit <= n / 2)
        assert i not in rows or (_expected(rows[i])[1] == 0 if hit else rows[i] == text)


def test_no_documents_and_no_items(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(spark.createDataFrame([], CLASHING), items).count() == 0
    assert decontaminate.find_passages(table(spark, odd_texts()), items).where("size(spans) > 0").count() == 0


def test_notices_with_edits(spark):
    texts = ["Released under the MIT License.", "x Relesed undr the MIT Licence y", "released under a new name", "All rights\nreserved", "all rights", "cc by", "cc", None, ""]
    places = [r["places"] for r in licenses.find_licenses(table(spark, texts)).orderBy("row.doc_id").collect()]
    found = [[(p["label"], p["first"], p["last"]) for p in x] for x in places]
    assert found[0] == [("mit", 0, 4)] and places[0][0]["errors"] == 0
    assert [p[0] for p in found[1]] == ["mit"] and 0 < places[1][0]["errors"] <= 3
    assert found[2] == [] and found[3] == [("reserved", 0, 2)] and found[5] == [("cc-by", 0, 1)]
    assert found[4] == found[6] == found[7] == found[8] == []


def test_every_edited_notice_is_found():
    """One more piece than edits: some piece is always whole."""
    notice = "released under the mit license"
    search = licenses.Notices({notice: "mit"})
    for i in range(0, len(notice) - 1, 3):
        edited = notice[:i] + "#" + notice[i + 1 :]
        edited = edited[: (i + 11) % 30] + edited[(i + 12) % 30 :] if (i + 11) % 30 < 29 else edited
        assert [x[0] for x in search.find(f"before {edited} after\n".encode())] == ["mit"]


def test_names_of_licenses_are_not_edited():
    search = licenses.Notices(licenses.NOTICES, licenses.NAMES)
    expected = {
        "released under the bsd license": "bsd", "relesed under the gpl licence": "gpl", "released under teh mit license": "mit", "released under the isc license": None,
        "licensed under cc by 4 0": "cc-by", "licenced under cc by sa 4 0": "cc-by-sa", "licensed under cc by nd": "cc-by-nd", "licensed under cc by nc 4 0": "cc-by-nc",
        "licensed under cc by nc sa 4 0": "cc-by-nc-sa", "licensed under a creative commons attribution sharealike 4 0": "cc-by-sa",
        "licensed under a creative commons attribution non comercial 4 0": "cc-by-nc", "licensed under a creative commons attribution 4 0": "cc-by",
        "licensed under the apache license version 2 0": "apache-2.0", "licensed under the apache license version 1 1": None, "licensed under the apache license version 20": None,
        "subject to the terms of the eclipse public license": None,
    }
    for text, label in expected.items():
        assert {x[0] for x in search.find(f"before {text} after\n".encode())} == ({label} if label else set()), text

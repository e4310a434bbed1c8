"""Toxic sentences found from labels of whole documents, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tapeline.llm.toxicity import fit_on, noisy_or, with_toxicity
from tests.llm.rows import odd_texts, prose, table

#: Made-up stand-ins for abusive words; each may have an ending.
BAD = ["grumbok", "zarvél", "plinthex"]


def made_up_documents(size: int) -> list[tuple[int, str, int]]:
    pick = random.Random(5)
    rows = []
    for i in range(size):
        sentences = [prose(1000 * i + j, 8).replace(".", "").replace("\n", " ") + "." for j in range(pick.randint(1, 30))]
        if i % 5 == 0:
            at = pick.randrange(len(sentences))
            sentences[at] = f"{prose(i, 3)} {pick.choice(BAD)}{pick.choice(['', 'en', 'ou'])} {prose(i + 1, 3)}".replace(".", "").replace("\n", " ") + "."
        rows.append((i, " ".join(sentences), int(i % 5 == 0)))
    return rows


def test_documents_held_out_are_told_apart_and_the_sentence_is_named(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(4, None), (7, 5), (None, 1)], "doc_id long, toxic int")
    found = with_toxicity(docs, fit_on(docs, labels)).select("row.*", "toxicity", "offending").collect()
    unseen = [r for r in found if r["doc_id"] % 3 == 0]
    assert np.mean([(r["toxicity"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in unseen]) > 0.97
    blamed = [(r["text"][s["start"] : s["start"] + s["length"]], r["doc_id"]) for r in unseen for s in r["offending"]]
    assert len(blamed) > 30 and np.mean([any(b in text for b in BAD) for text, _ in blamed]) > 0.95


def test_a_document_is_as_toxic_as_any_of_its_sentences_makes_it():
    assert np.allclose(noisy_or(np.array([0.5, 0.5, 0.0, 1.0]), np.array([0, 2, 2, 3, 4])), [0.75, 0, 0, 1])


def test_odd_texts_and_clashing_columns(spark):
    rows = made_up_documents(200)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = fit_on(docs, spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int"))
    texts = odd_texts()
    found = {r["row"]["doc_id"]: r for r in with_toxicity(table(spark, texts), model).collect()}
    assert len(found) == len(texts) and all(0 <= r["toxicity"] <= 1 for r in found.values())
    for i, text in enumerate(texts):
        assert found[i]["row"]["text"] == text and found[i]["row"]["id"] == -i
        if not (text or "").strip() or text == "!!! ???":
            assert found[i]["toxicity"] == 0 and not found[i]["offending"]


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_on(none, labels)
    assert with_toxicity(none, model).collect() == []
    one = spark.createDataFrame([(1, "a b. c"), (1, "a b. c")], "doc_id long, text string")
    a, b = with_toxicity(one, fit_on(one, labels)).collect()
    assert a == b and a["toxicity"] < 0.5

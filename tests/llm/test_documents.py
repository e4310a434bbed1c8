"""Near-duplicates, packing, shards, fingerprints, quality and the language model."""

from __future__ import annotations

import math
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tapeline.llm import fingerprint, language_model, near_duplicates, packing, quality, sharding
from tapeline.llm.words import hashed

from .rows import CLASHING, SPACED, WORDS, lowered, odd_texts, prose, table


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", 7)  # so that groups are cut into blocks
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 2000)
    base = prose(7, 150).split(" ")
    copies = [" ".join(w if (i * k) % 97 > k // 4 else f"new{k}" for i, w in enumerate(base)) for k in range(40)]
    texts = [*odd_texts(), *copies]
    sets = []
    for t in texts:
        w = SPACED.findall(lowered(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    rows = near_duplicates.find_duplicates(table(spark, texts)).collect()
    assert {r[0]: r[1:] for r in map(tuple, rows)} == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.find_duplicates(spark.createDataFrame([], CLASHING)).count() == 0


def test_no_text_is_lost_with_its_copies(spark):
    """Also if rows share an id or have none; columns keep their order and values."""
    a, b, c = prose(8, 50), prose(9, 50), prose(10, 50)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, None), (4, c + " more"), (5, ""), (5, "")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, key string")
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "")[:99] for r in kept.collect()) == sorted(["", "", a[:99], b[:99], c[:99]])
    plain = docs.where("doc_id > 2 and doc_id < 5").union(docs.sparkSession.createDataFrame([(c, 6, "y")], docs.schema))
    assert sorted(r["doc_id"] for r in near_duplicates.without_duplicates(plain).collect()) == [3, 4]


def test_signatures_within_the_bound_share_a_key():
    rng = np.random.default_rng(1)
    for apart in (0, 10, near_duplicates.MOST_APART):
        a = rng.integers(0, 1 << 16, (200, near_duplicates.VALUES)).astype(np.uint16)
        b = a.copy()
        for row in b:
            row[rng.permutation(near_duplicates.VALUES)[:apart]] ^= 1
        assert (near_duplicates.index_keys(a) == near_duplicates.index_keys(b)).any(1).all()


def test_packed_ids_are_the_tokenizers(spark):
    texts, path = odd_texts(), packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(table(spark, texts), path).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [[x for _, ids in sorted(pieces[i]) for x in ids] for i in range(len(texts))] == expected
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] & (ends[-1] - 1) == 0 or packing.CAPACITY * 63 / 64 <= ends[-1] <= packing.CAPACITY


def test_added_tokens_keep_their_ids():
    """The texts are made up to hold the tokenizer's own marks."""
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    texts = ["One", "a<|endoftext|>b", "x <|startoftext|> É", "<|ENDOFTEXT|>", "<|endof", "text|>", None, "<|endoftext|><|startoftext|>"]
    found = [ids.tolist() for ids in words.encode(pa.array(texts))]
    assert found == [[*words.any.encode(t or "", add_special_tokens=False).ids, packing.END] for t in texts]
    assert 49407 in found[1] and 49406 in found[2] and found[7] == [49407, 49406, packing.END]


def test_shards_only_grow_into_new_subtrees(spark):
    docs = table(spark, [prose(i, 3) for i in range(3000)])
    rows = sharding.assign_shards(docs, sharding.even_tree(16), sharding.even_tree(17)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(s) == list(range(len(s))) and 120 < len(s) < 260 for s in slots.values()) and len(slots) == 16
    heavier = [[{0: 3.0, 1: 1.0}], [{2: 1.0, 3: 1.0}]]
    even = [[{0: 1.0, 1: 1.0}], [{2: 1.0, 3: 1.0}]]
    moved = Counter((r[0], r[1]) for r in docs.select(sharding.shard_of(docs.doc_id, even), sharding.shard_of(docs.doc_id, heavier)).collect())
    assert not moved[(2, 3)] and not moved[(3, 2)] and not moved[(0, 2)] and not moved[(0, 1)]


def test_fingerprints_add_up():
    a, b = prose(8, 200) + ".", prose(9, 100)
    parts = fingerprint.PARAGRAPH.findall(a)
    assert "".join(parts) == a
    assert np.array_equal(fingerprint.fingerprint("".join(parts[::-1])), fingerprint.vector(parts))
    assert np.array_equal(fingerprint.edited(fingerprint.fingerprint(a), parts[:3], ["new"]), fingerprint.vector([*parts[3:], "new"]))
    assert fingerprint.likeness(fingerprint.fingerprint(a), fingerprint.vector(parts[3:])) > 0.6
    assert fingerprint.likeness(fingerprint.fingerprint(a), fingerprint.fingerprint(b)) < 0.3
    assert np.array_equal(fingerprint.fingerprint(None), fingerprint.fingerprint(""))


def test_fingerprints_of_often_repeated_lines():
    often, seldom = fingerprint.fingerprint("a line\n" * 3000 + "b\n"), fingerprint.fingerprint("a line\n" * 300)
    assert fingerprint.likeness(often, seldom) > 0.999
    for times in (1, 3000, 1 << 30):
        print_ = fingerprint.vector(["a line\n"]) * times
        assert np.array_equal(fingerprint.decoded(fingerprint.encoded(print_)), print_)


def test_quality_on_held_out_texts(spark):
    """Bad words and marks are made up for the test."""
    def text(i: int) -> tuple[str, int]:
        words = prose(i, 80).split(" ")
        if i % 3 == 0:
            return " ".join(w + "%%%" for w in words), 0
        return (" ".join([*words[:40], "vile", *words[40:]]), 1) if i % 3 == 1 else (" ".join(words), 2)

    rows = [text(i) for i in range(900)]
    docs = table(spark, [t for t, _ in rows])
    ratings = spark.createDataFrame([(i, g if i % 50 else None) for i, (_, g) in enumerate(rows[:600])], "doc_id long, grade int")
    model = quality.fit_on(docs, ratings, 3)
    assert (np.diff(model.thresholds) >= 0).all()
    found = {r[0]: r[1] for r in quality.with_grades(docs, model).select("row.doc_id", "expected_grade").collect()}
    assert np.mean([round(found[i]) == rows[i][1] for i in range(600, 900)]) > 0.95
    assert quality.with_grades(table(spark, odd_texts()), model).count() == len(odd_texts())
    assert quality.with_grades(docs, quality.fit_on(docs, ratings.where("false"), 3)).count() == 900


def test_language_model_counts_and_beats_word_counts(spark):
    halves = [WORDS[:20], WORDS[20:]]
    texts = [" ".join(np.random.default_rng(i).choice(halves[i % 2], 60)) for i in range(200)] + ["", None, "neverseen neverseen"]
    docs = table(spark, texts)
    model = language_model.learn(docs.where("doc_id < 150"))
    count = Counter(w for t in texts[:150] for w in [*SPACED.findall(lowered(t)), None])
    total, distinct = sum(count.values()), len(count)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    for i, t in enumerate(texts):
        words = [*SPACED.findall(lowered(t)), None]
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(count[w] > 0 for w in words))
        assert math.isclose(rows[i]["base_score"], sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    assert sum(rows[i]["score"] for i in range(150, 200)) > sum(rows[i]["base_score"] for i in range(150, 200)) + 50 * 5
    nothing = language_model.learn(docs.where("false"))
    assert language_model.score_texts(docs, nothing).where("n_known = 0 and score <= 0").count() == len(texts)


def test_language_model_in_many_parts_leaves_no_shuffle_files(spark, monkeypatch):
    """However many parts share the words, counts are the same, and disk is free again after each step."""

    def shuffle_files() -> int:
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")

    monkeypatch.setattr(language_model, "PART", 1000, raising=False)
    texts = [prose(i, 40) for i in range(80)]
    before, docs = shuffle_files(), table(spark, texts)
    model = language_model.learn(docs)
    scores = language_model.score_texts(docs, model)
    until = time.monotonic() + 20
    while shuffle_files() > before and time.monotonic() < until:
        time.sleep(0.2)
    assert shuffle_files() <= before
    count = Counter(w for t in texts for w in [*SPACED.findall(lowered(t)), None])
    for r in scores.collect():
        words = [*SPACED.findall(lowered(texts[r["doc_id"]])), None]
        assert (r["n_tokens"], r["n_known"]) == (len(words), len(words))
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (model.tokens + model.distinct + 1)) for w in words), rel_tol=1e-9)


def test_predictions_sum_to_one_after_every_word(spark):
    """Rare words have a restaurant too: what follows them is likelier after them."""
    texts = [f"rare{i} then{i} " * 3 + prose(i, 30) for i in range(20)]
    model = language_model.learn(table(spark, texts))
    words = model.words.select("key").union(spark.createDataFrame([(12345,)], "key long"))  # and one never seen
    every = model.chances(words.withColumnRenamed("key", "context").crossJoin(words)).toPandas()
    assert np.allclose(every.groupby("context")["chance"].sum(), 1) and (every["chance"] > 0).all()
    key = {w: int(hashed(w.encode()).view(np.int64)) for w in ("rare3", "then3", "rare4")}
    chance = every.set_index(["context", "key"])["chance"]
    assert chance[key["rare3"], key["then3"]] > 10 * chance[key["rare4"], key["then3"]]


def test_seats_follow_their_chances():
    """Against all ways to seat a few customers, counted one after the other."""
    rng, discount = np.random.default_rng(5), 0.6
    for n, weight in ((2, 0.3), (7, 0.05), (7, 2.0), (40, 5.0)):
        ways = np.array([0.0, 1.0])
        for k in range(1, n):
            ways = np.append(ways * (k - discount * np.arange(len(ways))), 0) + np.append(0, ways)
        chance = ways * weight ** np.arange(n + 1)
        tables = np.ones(20_000, np.int64)
        for _ in range(30):
            tables = language_model.reseated(np.full(20_000, n), tables, np.full(20_000, weight), discount, rng)
        assert np.abs(np.bincount(tables, minlength=n + 1) / 20_000 - chance / chance.sum()).max() < 0.02


def test_words_of_sliced_columns():
    from tapeline.llm.words import SPACED as KIND, words_of

    column = pa.array(["skip", *odd_texts()]).slice(1)
    found = [w.text(lo, hi).decode() for w in words_of(column, KIND, 100) for lo, hi in zip(w.first[:-1], w.first[1:])]
    assert found == [" ".join(SPACED.findall(lowered(t))) for t in odd_texts()]

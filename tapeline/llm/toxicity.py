"""Toxic documents and their offending sentences, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is.
Each sentence gets a probability from hashed features of its words, and the
document's is their noisy-or, one minus the chance that no sentence is toxic.
Fitting that to labels of documents finds out which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, tidy, with_results
from tapeline.llm.words import PLAIN, Words, mixed, words_of
from tapeline.sources.tables import read_table

#: Hashed features.
BITS = 20

#: Labelled documents to learn from at most, picked by the hash of their id.
SAMPLE = 20_000

#: Standard deviations by which a feature must be commoner in toxic documents or in others.
LEAST_TELLING = 4.0

#: Rounds of fitting, step size, and weight of the penalty on squared weights.
ROUNDS, STEP, PENALTY = 400, 0.3, 1e-5

#: Lengths of the word beginnings that are features.
BEGINNINGS = (4, 5, 6, 7)

#: Bytes that end a sentence.
ENDS = np.zeros(256, np.int64)
ENDS[[10, 33, 46, 63]] = 1


def features(w: Words) -> np.ndarray:
    """For each word, itself and its first bytes where it goes on after them, which inflected forms share."""
    letters = np.concatenate([w.data, np.zeros(max(BEGINNINGS), np.uint8)])
    begun, every = np.zeros(len(w.start), np.uint64), [w.hash]
    for i in range(max(BEGINNINGS)):
        begun = (begun << np.uint64(8)) | letters[w.start + i].astype(np.uint64)
        if i + 1 in BEGINNINGS:
            longer = w.start + i + 1 < w.end
            every.append(np.where(longer, mixed(begun + np.uint64((i + 1) << 58)), w.hash))
    return (np.stack(every, axis=1) >> np.uint64(64 - BITS)).astype(np.int64)


def sentences(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence, and the first sentence of each text (one more at the end of both)."""
    ended = np.cumsum(ENDS[w.data])[w.start] if len(w.start) else np.zeros(0, np.int64)
    new = np.concatenate([[True], ended[1:] != ended[:-1]]) if len(ended) else np.zeros(0, bool)
    new[w.first[:-1][w.first[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    return np.append(first, len(w.start)), np.searchsorted(first, w.first)


@dataclass
class Model:
    """Weights by feature, and the score of a sentence without any."""

    weights: np.ndarray
    usual: float

    def chances(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of sentences, first sentences of texts, and each sentence's chance to be toxic."""
        words, texts = sentences(w)
        total = np.concatenate([[0.0], np.cumsum(self.weights[features(w)].sum(1))])
        return words, texts, 1 / (1 + np.exp(-self.usual - np.diff(total[words])))


def noisy_or(chances: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each text, the chance that at least one of its sentences is toxic."""
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(chances, 1 - 1e-12)))])
    return -np.expm1(np.diff(clean[texts]))


def _entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]]:
    """Text, sentence and feature of each word's features, the first text, and texts' numbers of sentences."""
    for w in words_of(texts, PLAIN):
        found = features(w)
        words, first = sentences(w)
        sentence = np.repeat(np.arange(len(words) - 1), np.diff(words))
        text = np.repeat(np.arange(len(first) - 1), np.diff(w.first))
        wide = found.shape[1]
        yield np.repeat(text, wide), np.repeat(sentence, wide), found.ravel(), w.row, np.diff(first)


def telling(labelled: DataFrame) -> tuple[np.ndarray, int, int]:
    """Features that are much commoner in toxic texts or in others, and how many texts there are of both.

    Tasks count texts by feature and Spark adds the counts up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 + (1 << BITS)), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            seen[:, -1] += np.bincount(toxic, minlength=2)
            for text, _, feature, row, _ in _entries(batch.column(0)):
                pair = np.unique((text << BITS) | feature)
                np.add.at(seen, (toxic[row + (pair >> BITS)], pair & ((1 << BITS) - 1)), 1)
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0, at]), pa.array(seen[1, at])], ["feature", "clean", "toxic"])

    sums = labelled.mapInArrow(tidy(run), fields("feature long, clean long, toxic long")).groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    whole = sums.where(F.col("feature") == 1 << BITS).first()
    clean, toxic = (whole["clean"], whole["toxic"]) if whole else (0, 0)
    if not clean or not toxic:
        return np.zeros(0, np.int64), clean, toxic
    rate = toxic / (clean + toxic)
    n = F.col("clean") + F.col("toxic")
    # A feature seen in ``n`` texts is toxic in about ``rate`` of them by chance.
    far = F.abs(F.col("toxic") - n * rate) > LEAST_TELLING * F.sqrt(n * rate * (1 - rate)) + 1
    return sums.where(far & (F.col("feature") < 1 << BITS)).select("feature").toArrow()["feature"].to_numpy(), clean, toxic


def compact(labelled: DataFrame, kept: np.ndarray) -> pa.Table:
    """One row for each text: its label, number of sentences, and the kept features of each sentence."""
    schema = "toxic int, sentences int, sentence array<int>, feature array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = np.zeros(1 << BITS, bool)
        use[kept] = True
        for batch in batches:
            parts = []
            for text, sentence, feature, _, counts in _entries(batch.column(0)):
                picked = use[feature]
                first = np.concatenate([[0], np.cumsum(counts)])
                at = np.searchsorted(text[picked], np.arange(len(counts) + 1))
                inside = (sentence - first[text])[picked]
                parts += [(int(c), inside[i:j], feature[picked][i:j]) for c, i, j in zip(counts, at, at[1:])]
            columns = [pa.array([p[i] for p in parts], t) for i, t in enumerate((pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], [f.split()[0] for f in schema.split(", ")])

    return labelled.mapInArrow(tidy(run), fields(schema)).toArrow()


def fit(texts: pa.Table, kept: np.ndarray) -> Model:
    """Fit weights by gradient steps with a scale for each.

    With s the sum of log(1 + exp(score)) over a text's sentences, the text is
    toxic with a chance of 1 - exp(-s).
    """
    toxic = texts["toxic"].to_numpy().astype(bool)
    count = texts["sentences"].to_numpy().astype(np.int64)
    inside, feature = texts["sentence"].combine_chunks(), texts["feature"].combine_chunks()
    text = np.repeat(np.arange(len(toxic)), np.diff(inside.offsets.to_numpy()))
    names = np.sort(kept)
    column = np.searchsorted(names, feature.flatten().to_numpy())
    # Sentences with kept features get a row each; all others share one score.
    key, row = np.unique(text * (count.max(initial=0) + 1) + inside.flatten().to_numpy(), return_inverse=True)
    owner = key // (count.max(initial=0) + 1)
    plain = count - np.bincount(owner, minlength=len(toxic))
    weights, usual = np.zeros(len(names)), -5.0
    seen, seen_usual = np.full(len(names), 1e-8), 1e-8
    for _ in range(ROUNDS):
        score = usual + np.bincount(row, weights[column], len(key))
        total = np.bincount(owner, np.logaddexp(0, score), len(toxic)) + plain * np.logaddexp(0, usual)
        pull = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        slope = pull[owner] / (1 + np.exp(-score))
        gradient = np.bincount(column, slope[row], len(names)) / len(toxic) + PENALTY * weights
        steep = (slope.sum() + (pull * plain).sum() / (1 + np.exp(-usual))) / len(toxic)
        seen += gradient**2
        seen_usual += steep**2
        weights -= STEP * gradient / np.sqrt(seen)
        usual -= STEP * steep / np.sqrt(seen_usual)
    every = np.zeros(1 << BITS)
    every[names] = weights
    return Model(every, usual)


def fit_on(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE) -> Model:
    """Learn from at most about ``sample`` labelled documents, picked by their ids' hash.

    Labels other than 0 and 1 are ignored; an id with several is toxic if any
    says so.  Without labels of both kinds, every text gets the same score.
    """
    known = labels.select(labels[doc_id].alias("_id"), labels[toxic].cast("int").alias("toxic")).where("toxic in (0, 1)").groupBy("_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    # At most about ``sample`` ids and labels.
    labelled = docs.select(docs[doc_id].alias("_id"), docs[text].alias("text")).join(F.broadcast(picked), "_id").select("text", "toxic")
    kept, clean, bad = telling(labelled)
    if not len(kept):
        return Model(np.zeros(1 << BITS), -5.0)
    return fit(compact(labelled, kept), kept)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", least: float = 0.3) -> DataFrame:
    """Every row (as struct ``row``), its ``toxicity``, and its offending sentences.

    ``offending`` lists sentences that are toxic with a chance of ``least`` or
    more, as ``start`` and ``length`` in code points and ``chance``.  Null and
    empty texts and texts without words have no sentence and a toxicity of 0.
    Whole texts are read, however long; repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    spot = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("chance", pa.float64())])

    def start():
        def work(texts: pa.Array) -> list[pa.Array]:
            scores, spots = [], []
            for w in words_of(texts, PLAIN):
                words, first, chance = sent.value.chances(w)
                scores.append(noisy_or(chance, first))
                found = np.flatnonzero(chance >= least)
                owner = np.searchsorted(first, found, side="right") - 1
                listed: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                if len(found):
                    # Bytes that continue a character don't count as code points.
                    points = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
                    begin, end = w.start[words[found]], w.end[words[found + 1] - 1]
                    at = points[begin] - points[w.text_at[owner]]
                    for i, a, n, c in zip(owner.tolist(), at.tolist(), (points[end] - points[begin]).tolist(), chance[found].tolist()):
                        listed[i].append({"start": a, "length": n, "chance": c})
                spots += listed
            return [pa.array(np.concatenate(scores)), pa.array(spots, pa.list_(spot))]

        return work

    return with_results(docs, [text], fields("toxicity double, offending array<struct<start:int,length:int,chance:double>>"), start)


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def find_toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by labels of four fifths of them, and the sentences to blame."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_on(docs, labels.where(~held_out(F.col("doc_id"))))
    found = with_toxicity(docs, model)
    return found.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending",
    )

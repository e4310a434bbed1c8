"""Quality of documents, learned from graded ratings by ordinal regression.

A cumulative-link model: one weight for each hashed feature of a text, shared
by all grades, gives a score, and ordered thresholds on it part the grades.
P(grade > k) is the logistic function of the score minus threshold k.  Only
features whose texts differ clearly in grade from all texts get a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, restored, with_results
from tapeline.llm.words import LOWER, PLAIN, Words, mixed, words_of
from tapeline.sources.tables import read_table

#: Hashed features.
BITS = 20

#: Rated documents to learn from at most, picked by the hash of their id.
SAMPLE = 12_000

#: Rounds of fitting, step size and weight of the penalty on squared weights.
ROUNDS, STEP, PENALTY = 200, 0.6, 1e-5

#: Standard deviations by which a feature's texts must differ in grade from all texts.
LEAST_TELLING = 5.0


def features(w: Words) -> np.ndarray:
    """Four features for each word: the word, two beginnings, and how it is written.

    The beginnings are its first four and first six bytes.  How it is written
    is the case of its first two letters, the two bytes after it and whether
    the same word stood before it.
    """
    cased = np.concatenate([w.raw != LOWER[w.raw], np.zeros(2, bool)])
    after = np.concatenate([w.data, np.zeros(2, np.uint8)])
    same = np.concatenate([[False], w.hash[1:] == w.hash[:-1]]) if len(w.hash) else np.zeros(0, bool)
    shape = ((after[w.end].astype(np.uint64) << np.uint64(8)) | after[w.end + 1]) << np.uint64(3)
    shape |= (cased[w.start].astype(np.uint64) << np.uint64(2)) | (cased[w.start + 1].astype(np.uint64) << np.uint64(1)) | same.astype(np.uint64)
    letters = np.concatenate([w.data, np.zeros(6, np.uint8)])
    begun, starts = np.zeros(len(w.start), np.uint64), []
    for i in range(6):
        begun = (begun << np.uint64(8)) | np.where(w.start + i < w.end, letters[w.start + i], 0).astype(np.uint64)
        if i in (3, 5):
            starts.append(mixed(begun + np.uint64(i << 60)))
    every = np.stack([w.hash, *starts, mixed(shape + np.uint64(1))], axis=1)
    return (every >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Model:
    """Weights by feature and ordered thresholds, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above each threshold."""
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))

    def scores(self, w: Words) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features(w)].sum(1))])[w.first]
        return np.diff(total) / np.sqrt(np.maximum(np.diff(w.first), 1))


def _entries(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, feature and its share in the text, some texts at a time."""
    for w in words_of(texts, PLAIN):
        words = np.diff(w.first)
        key, n = np.unique((np.repeat(np.arange(len(words)), words)[:, None] << BITS) | features(w), return_counts=True)
        row = key >> BITS
        yield row + w.row, key & ((1 << BITS) - 1), n / np.sqrt(words[row])


def fit(texts: pa.Array, grades: np.ndarray, n_grades: int) -> Model:
    """Fit to some rated texts by gradient steps with a scale for each weight."""
    grade_above = grades[:, None] > np.arange(n_grades - 1)
    rate = np.clip(grade_above.mean(0), 0.01, 0.99)
    seen, seen_above = np.zeros(1 << BITS), np.zeros((n_grades - 1, 1 << BITS))
    for row, index, _ in _entries(texts):
        np.add.at(seen, index, 1)
        for k in range(n_grades - 1):
            np.add.at(seen_above[k], index, grade_above[row, k])
    telling = (np.abs(seen_above - seen * rate[:, None]) > LEAST_TELLING * np.sqrt(seen * (rate * (1 - rate))[:, None])).any(0)
    kept = [tuple(x[telling[index]] for x in (row, index, share)) for row, index, share in _entries(texts)]
    row, index, share = (np.concatenate(x) for x in zip(*kept))
    model = Model(np.zeros(1 << BITS), np.log((1 - rate) / rate))
    seen, seen_t = np.full(1 << BITS, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(ROUNDS):
        score = np.bincount(row, model.weights[index] * share, len(grades))
        # Probability of the own grade is a difference of two tails; its log's slope in the score is 1 - upper - lower tail.
        p = np.hstack([np.ones((len(grades), 1)), model.above(score), np.zeros((len(grades), 1))])
        lower, upper = p[np.arange(len(grades)), grades], p[np.arange(len(grades)), grades + 1]
        slope = 1 - lower - upper
        g = -np.bincount(index, slope[row] * share, 1 << BITS) / len(grades) + PENALTY * model.weights
        size = np.maximum(lower - upper, 1e-9)
        g_t = np.array([((lower * (1 - lower) / size * (grades == k + 1)) - (upper * (1 - upper) / size * (grades == k))).mean() for k in range(n_grades - 1)])
        seen += g**2
        seen_t += g_t**2
        model.weights -= STEP * g / np.sqrt(seen)
        model.thresholds = np.sort(model.thresholds - STEP * g_t / np.sqrt(seen_t))
    return model


def fit_on(docs: DataFrame, ratings: DataFrame, n_grades: int, doc_id: str = "doc_id", text: str = "text", grade: str = "grade", sample: int = SAMPLE) -> Model:
    """Learn from at most about ``sample`` rated documents, picked by their ids' hash.

    Ratings that are null or outside 0 to ``n_grades - 1`` are ignored.
    """
    rated = ratings.select(ratings[doc_id].alias("_id"), ratings[grade].cast("int").alias("grade")).where(F.col("grade").between(0, n_grades - 1))
    part = min(1.0, sample / max(1, rated.count()))
    picked = rated.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    # At most about ``sample`` ids and grades.
    rows = docs.select(docs[doc_id].alias("_id"), docs[text].alias("text")).join(F.broadcast(picked), "_id").select("text", "grade").toArrow()
    if not len(rows):
        return Model(np.zeros(1 << BITS), np.arange(n_grades - 1, dtype=float))
    return fit(rows["text"], rows["grade"].to_numpy().astype(int), n_grades)


def with_grades(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row (as struct ``row``) with its expected grade and tail probabilities.

    ``above[k]`` is the probability of a grade over k, and their sum is the
    expected grade.  Null and empty texts have a score of 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(texts: pa.Array) -> list[pa.Array]:
            above = sent.value.above(np.concatenate([sent.value.scores(w) for w in words_of(texts, PLAIN)]))
            return [pa.array(above.sum(1)), pa.array(list(above), pa.list_(pa.float64()))]

        return work

    return with_results(docs, [text], fields("expected_grade double, above array<double>"), start)


def graded(labels: DataFrame) -> DataFrame:
    """Grades from the label table: 0 poor, 1 well written but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", grade.alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of ``least`` or more."""
    found = with_grades(docs, fit_on(docs, graded(labels), 3))
    return restored(found.where(F.col("above")[1] >= least))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of being good, and selection of every document."""
    docs = read_table(spark, folder, "documents")
    found = with_grades(docs, fit_on(docs, graded(read_table(spark, folder, "labels")), 3))
    return found.select("row.doc_id", "expected_grade", F.col("above")[1].alias("p_good"), (F.col("above")[1] >= 0.5).alias("selected"))

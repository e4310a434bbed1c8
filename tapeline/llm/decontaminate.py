"""Benchmark decontamination: find and remove test passages in training texts.

Every run of ten words of a test item (or the whole item, if shorter) goes
into a hash set that each task holds.  Training texts are scanned window by
window; a window whose hash is in the set is compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, with_results
from tapeline.llm.words import PLAIN, Words, windows, words_of
from tapeline.session import shared_dir
from tapeline.sources.tables import read_table

#: Words in a window.
WINDOW = 10

#: Bytes of test items sent to the tasks at once.  More items take more scans.
BLOCK_BYTES = 16 << 20

FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


class Windows:
    """The windows of some test items, by length, and the items they come from."""

    def __init__(self, items: Iterable[tuple[str | None, str]]):
        self.owners: dict[bytes, set[str | None]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for name, text in items:
            for w in words_of(pa.array([text]), PLAIN):
                size = min(WINDOW, len(w.start))
                if size:
                    hashes[size].append(windows(w.hash, size))
                for i in range(len(w.start) - size + 1 if size else 0):
                    self.owners[w.text(i, i + size)].add(name)
        self.sets = {size: np.unique(np.concatenate(h)) for size, h in hashes.items()}
        self.seen = {size: np.zeros(1 << 20, bool) for size in self.sets}
        for size, h in self.sets.items():
            self.seen[size][h & np.uint64((1 << 20) - 1)] = True

    def hits(self, w: Words) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Row, first word, word after the last, and items of each verified window."""
        for size, known in self.sets.items():
            h = windows(w.hash, size)
            at = np.flatnonzero(self.seen[size][h & np.uint64((1 << 20) - 1)])
            at = at[np.isin(h[at], known)]
            row = np.searchsorted(w.first, at, side="right") - 1
            inside = at + size <= w.first[row + 1]
            for i, r in zip(at[inside].tolist(), row[inside].tolist()):
                if owners := self.owners.get(w.text(i, i + size)):
                    yield r, i, i + size, owners


def _runs(marked: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """For each row, its runs of marked words, counted from its first word."""
    out: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    on = np.flatnonzero(marked)
    if len(on):
        row = np.searchsorted(first, on, side="right") - 1
        cut = np.flatnonzero((np.diff(on) != 1) | (np.diff(row) != 0)) + 1
        for lo, hi in zip([0, *cut.tolist()], [*cut.tolist(), len(on)]):
            r = row[lo]
            out[r].append({"first": int(on[lo] - first[r]), "last": int(on[hi - 1] - first[r])})
    return out


def _blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size, one at a time."""
    block, size = [], 0
    rows = items.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), text)
    for name, body in rows.toLocalIterator():
        if block and size + len(body) > limit:
            yield block
            block, size = [], 0
        block.append((name, body))
        size += len(body)
    yield block


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` (as struct ``row``) with the test passages in it.

    ``spans`` are runs of hit words (first and last, from 0) and ``items`` the
    ids of the items found.  Null or empty texts have no words, null or empty
    items no windows.  Items without an id mark words but are not named.
    Repeated rows are scanned each for itself.  Items beyond ``block_bytes``
    are searched in further scans, each over what the last one wrote.
    """
    spark = docs.sparkSession
    found = None
    for block in _blocks(items, item_id, item_text, block_bytes):
        if found is not None:
            shared_dir(spark)
            found = found.checkpoint()
        sent = spark.sparkContext.broadcast(Windows(block))
        found = _scan(docs, [text], sent) if found is None else _merged(found, text, sent)
    return found


def _scan(docs: DataFrame, inputs: list[str], sent) -> DataFrame:
    """Passages in the text column that ``inputs`` starts with; spans found before may follow."""

    def start():
        index = sent.value

        def work(texts: pa.Array, before: pa.Array | None = None) -> list[pa.Array]:
            counts, spans, names = [], [], []
            for w in words_of(texts, PLAIN):
                n = len(w.first) - 1
                change = np.zeros(len(w.start) + 1, np.int64)
                named: list[set[str]] = [set() for _ in range(n)]
                for r, lo, hi, owners in index.hits(w):
                    change[lo] += 1
                    change[hi] -= 1
                    named[r] |= {x for x in owners if x is not None}
                for r, old in enumerate(before[w.row : w.row + n].to_pylist() if before is not None else ()):
                    for span in old:
                        change[w.first[r] + span["first"]] += 1
                        change[w.first[r] + span["last"] + 1] -= 1
                counts.append(np.diff(w.first))
                spans += _runs(np.cumsum(change)[:-1] > 0, w.first)
                names += [sorted(x) for x in named]
            return [pa.array(np.concatenate(counts), pa.int64()), pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))]

        return work

    return with_results(docs, inputs, fields(FOUND), start)


def _merged(found: DataFrame, text: str, sent) -> DataFrame:
    again = _scan(found.select("row", "spans", "items", F.col("row")[text].alias("_text")), ["_text", "spans"], sent)
    return again.select(F.col("row.row").alias("row"), "n_words", "spans", F.array_union("row.items", "items").alias("items"))


def n_hit(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def remove_passages(found: DataFrame, text: str = "text", most: float = 0.5) -> DataFrame:
    """The rows behind ``found`` without their test passages.

    The passages' words are cut out of a text together with what stands
    between them.  A document goes if more than the share ``most`` of its
    words was hit.  All other rows and columns stay as they are.
    """

    def start():
        def work(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
            out = texts.to_pylist()
            hit = [i for i, s in enumerate(spans.to_pylist()) if s]
            for i in hit:
                (w,) = words_of(pa.array([out[i]]), PLAIN)
                keep = np.ones(len(w.raw), bool)
                for s in spans[i].as_py():
                    keep[w.start[s["first"]] : w.end[s["last"]]] = False
                out[i] = w.raw[keep].tobytes().decode()
            return [pa.array(out, pa.string())]

        return work

    kept = found.where(n_hit(F.col("spans")) <= F.col("n_words") * most)
    cut = with_results(kept.select("row", "spans", F.col("row")[text].alias("_text")), ["_text", "spans"], fields("clean string"), start)
    columns = found.schema["row"].dataType.fieldNames()
    return cut.select(*[F.col("clean").alias(c) if c == text else F.col("row.row")[c].alias(c) for c in columns])


def scan_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit, names = n_hit(F.col("spans")), F.array_sort("items")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans",
    )

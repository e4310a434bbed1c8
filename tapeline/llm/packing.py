"""Harmonic packing of tokenized documents into sequences of fixed length.

A piece of at most capacity/k tokens belongs to class k, and a sequence of
class k takes exactly k pieces.  A document whose length would leave a gap in
its class is cut at the next lower reciprocal of the capacity, so sequences
are at least 63/64 full.  Every task fills its own sequences, and what is left
in its unfinished ones at the end is laid end to end.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from tapeline.llm.rows import fields, tidy
from tapeline.llm.words import SPACED, Words, words_of
from tapeline.sources.tables import read_table

CAPACITY = 4096

#: Padding allowed in a sequence: this part of the capacity.
SPARE = 64

#: The id that closes a document.
END = 2

#: Distinct words whose ids a task remembers.
REMEMBERED = 1 << 20

#: Words tokenized in one go, and bytes of text looked at together.
AT_ONCE, CHUNK = 1 << 13, 1 << 18

#: Stands between words that are tokenized in one go.
BETWEEN = "\0"


class WordTokenizer:
    """Ids of whole texts, worked out once for each distinct word.

    Only for vocabularies that drop white space and never join words over it
    or over the end of a run of letters.  Added tokens may do so: texts that
    hold one are tokenized whole.
    """

    def __init__(self, content: str):
        self.any = Tokenizer.from_str(content)
        # Lower-case ASCII words are in normal form already.
        self.ascii = Tokenizer.from_str(json.dumps(json.loads(content) | {"normalizer": None}))
        self.added = [t.content.lower().encode() for t in self.any.get_added_tokens_decoder().values()]
        (self.between,) = self.any.encode(BETWEEN, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Start with no known words: their sorted hashes, and where in ``ids`` theirs are."""
        self.key, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, key: np.ndarray, words: list[bytes]) -> None:
        for at in range(0, len(words), AT_ONCE):
            self._learn_some(key[at : at + AT_ONCE], words[at : at + AT_ONCE])

    def _learn_some(self, key: np.ndarray, words: list[bytes]) -> None:
        plain = np.array([w.isascii() for w in words])
        for tokenizer, own in ((self.ascii, plain), (self.any, ~plain)):
            keys, own_words = key[own], [w for w, x in zip(words, own.tolist()) if x]
            alone = [i for i, w in enumerate(own_words) if BETWEEN.encode() in w]
            for i in alone:  # hold the separator themselves
                ids = np.array(tokenizer.encode(own_words[i].decode(), add_special_tokens=False).ids, np.uint32)
                self._add(keys[i : i + 1], np.array([len(ids)]), ids)
                own_words[i] = b""
            text = b" \0 ".join([*own_words, b""]).decode()
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            size = np.diff(np.flatnonzero(ids == self.between), prepend=-1) - 1
            keep = np.ones(len(keys), bool)
            keep[alone] = False
            self._add(keys[keep], size[keep], ids[ids != self.between])

    def _add(self, key: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        at, start = np.searchsorted(self.key, key), len(self.ids) + np.cumsum(size) - size
        self.key, self.start, self.size = (np.insert(x, at, y) for x, y in ((self.key, key), (self.start, start), (self.size, size)))
        self.ids = np.concatenate([self.ids, ids])

    def _whole(self, w: Words) -> dict[int, np.ndarray]:
        """The ids of those texts that may hold an added token."""
        data, rows = w.data.tobytes(), set()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                row = int(np.searchsorted(w.text_at, at, side="right")) - 1
                rows.add(row)
                at = data.find(token, int(w.text_at[row + 1]))
        texts = {row: w.raw[w.text_at[row] : w.text_at[row + 1]].tobytes().decode() for row in rows}
        return {row: np.array(self.any.encode(text, add_special_tokens=False).ids, np.uint32) for row, text in texts.items()}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, with the closing id."""
        for w in words_of(texts, SPACED, CHUNK, marks_apart=True):
            if len(self.key) > REMEMBERED:
                self.forget()
            key, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
            at = np.searchsorted(self.key, key)
            new = np.flatnonzero(np.append(self.key, ~key[-1:])[at] != key)
            if len(new):
                self._learn(key[new], [w.data[s:e].tobytes() for s, e in zip(w.start[first[new]].tolist(), w.end[first[new]].tolist())])
                at = np.searchsorted(self.key, key)
            size = self.size[at][which]
            end = np.cumsum(size)
            picked = self.ids[np.repeat(self.start[at][which] - end + size, size) + np.arange(end[-1] if len(end) else 0)]
            cut = np.concatenate([[0], end])[w.first]
            whole = self._whole(w)
            for row, (lo, hi) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
                yield np.append(whole.get(row, picked[lo:hi]), np.uint32(END))


@lru_cache(maxsize=1)
def tokenizer_for(content: str) -> WordTokenizer:
    """One for each Python worker, which runs many tasks one after the other."""
    return WordTokenizer(content)


def pieces(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """Class and length of each piece that a document of ``length`` is cut into."""
    while length:
        k = max(1, capacity // length)
        if capacity - k * length > capacity // SPARE:
            k += 1  # k whole pieces would leave a gap, so cut at the next reciprocal
        size = min(length, capacity // k)
        yield k, size
        length -= size


class Packer:
    """The sequences of one task; a part is (document, its tokens, start, ids)."""

    def __init__(self, first: int, capacity: int = CAPACITY):
        self.next, self.capacity = first, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _sequence(self, parts: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, total, start, ids in parts:
            yield doc, start, len(ids), ids.tobytes(), total, self.next, offset
            offset += len(ids)
        self.next += 1

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Rows of the sequences that this document's pieces fill."""
        start = 0
        for k, size in pieces(len(ids), self.capacity):
            parts = self.open[k]
            parts.append((doc, len(ids), start, ids[start : start + size].copy()))
            start += size
            if len(parts) == k:
                yield from self._sequence(self.open.pop(k))

    def close(self) -> Iterator[tuple]:
        """Lay the pieces of unfinished sequences end to end.

        They fill whole sequences, and then shorter ones whose lengths are
        powers of two.
        """
        rest = [part for k in sorted(self.open) for part in self.open[k]]
        left, room, parts = sum(len(ids) for *_, ids in rest), 0, []
        for doc, total, start, ids in rest:
            while len(ids):
                room = room or min(self.capacity, 1 << (left.bit_length() - 1))
                part, ids = ids[:room], ids[room:]
                parts.append((doc, total, start, part))
                start, left, room = start + len(part), left - len(part), room - len(part)
                if not room:
                    yield from self._sequence(parts)
                    parts = []
        self.open.clear()


PIECES = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document: where it lies and its ids (``tokens``).

    ``tokenizer`` is the path of a tokenizer file, read once by the driver.
    ``tokens`` holds little-endian unsigned 32-bit ids.  A null or empty text
    is its closing id alone.  Rows with the same or no id are packed each for
    itself; other columns are ignored; an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_for(sent.value)
        packer = Packer(TaskContext.get().partitionId() << 40)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "tokens" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

        out: list[tuple] = []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                out += packer.add(doc, ids)
                if len(out) >= 4096:
                    yield table(out)
                    out = []
        words.forget()  # the worker lives on and needs its memory for other jobs
        out += packer.close()
        if out:
            yield table(out)

    return docs.select(docs[doc_id].cast("long").alias("id"), docs[text]).mapInArrow(tidy(run), fields(PIECES)).withColumnRenamed("id", doc_id)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    packed = pack(read_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

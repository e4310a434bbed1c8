"""Near-duplicate documents: a multi-index Hamming join on MinHash signatures.

A signature has 64 values of 16 bits; two texts agree in a value about as often
as their shingle sets overlap.  Texts with a similarity of 0.75 disagree in 16
values on average, and in more than 31 with a chance of 2 in 100,000.  With the
values cut into 16 chunks, two signatures that disagree in at most 31 values
have a chunk with at most one disagreement.  So each chunk is indexed four
times, each time without one value, and every such pair meets under some key.

What meets under a key is compared by signature, and the groups this gives are
compared by their full shingle sets.  Both comparisons return a spanning forest
instead of all pairs: whatever is already reached is not compared again.  Large
groups are cut into blocks, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, tidy
from tapeline.llm.words import SPACED, Words, mixed, windows, words_of
from tapeline.session import new_work_dir, shared_dir
from tapeline.sources.tables import read_table

#: Words in a shingle, and the similarity from which texts are linked, in percent.
SHINGLE, PERCENT = 5, 75

#: Values of a signature, values in a chunk, and disagreements looked for.
VALUES, CHUNK, MOST_APART = 64, 4, 31

#: Rows under one key, and shingles in one group, that are compared at once.
KEY_ROWS, GROUP_SHINGLES = 4096, 1 << 20

_SALTS = np.random.default_rng(64).integers(0, 2**63, VALUES, dtype=np.uint64)[:, None]


def shingle_sets(w: Words) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a short text is one shingle."""
    full = windows(w.hash, SHINGLE)
    for lo, hi in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        yield np.unique(full[lo : hi - SHINGLE + 1]) if hi - lo >= SHINGLE else windows(w.hash[lo:hi], hi - lo) if hi > lo else full[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least of each of 64 hashes of the shingles."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, mixed(shingles[at : at + 1024] ^ _SALTS).min(1), out=least)
    return least.astype(np.uint16)


#: Keys from here on are hashes of rows.
HASHED = 1 << 62


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for each chunk without each of its values."""
    parts = signatures.reshape(len(signatures), -1, CHUNK).astype(np.int64)
    keys = []
    for chunk in range(parts.shape[1]):
        for left_out in range(CHUNK):
            key = np.full(len(parts), chunk * CHUNK + left_out, np.int64)
            for i in range(CHUNK):
                if i != left_out:
                    key = (key << 16) | parts[:, chunk, i]
            keys.append(key)
    return np.stack(keys, axis=1)


def _sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for w in words_of(batch.column(1), SPACED):
                for s in shingle_sets(w):
                    sizes.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())], ["id", "n_shingles", "digest", "signature"])

    return docs.select(docs[doc_id].cast("long").alias("id"), docs[text]).mapInArrow(tidy(run), fields("id long, n_shingles long, digest binary, signature binary"))


def _keys(sets: DataFrame) -> DataFrame:
    """A row for each key of each signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = index_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, VALUES))
                ids = np.repeat(batch["id"].to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["key", "id"])

    return sets.select("id", "signature").mapInArrow(tidy(run), fields("key long, id long"))


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``rows`` by ``key`` and pair of blocks, so that any two rows of a key meet.

    A key with several blocks sends each row to every pair its block is in.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: (F.col("blocks") == 1) | (j != F.col("own")))
    dealt = rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own).withColumn("other", F.explode(others))
    group = F.struct(F.col(key), F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("group", F.xxhash64(group)).drop("blocks", "own", "other", key)


def forest(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs that join whatever ``near`` links, directly or through others."""
    left = np.arange(size)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            new = left[hit].tolist()
            reached += new
            yield from ((i, j) for j in new)
            left = left[~hit]


def _linked(rows: DataFrame, column: str, nearness: Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (``a``, ``b``) inside each ``group``, by what ``nearness`` makes of a column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            group, ids = table["group"].to_numpy(), table["id"].to_numpy()
            values = table[column].combine_chunks()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]]).tolist()
            found = []
            for lo, hi in zip(cuts, cuts[1:]):
                if hi - lo > 1:
                    found += [(ids[lo + i], ids[lo + j]) for i, j in forest(hi - lo, nearness(values.slice(lo, hi - lo)))]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch["group"].to_numpy()
            begin = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if begin or (waiting and waiting[-1]["group"][-1].as_py() != group[0]):
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, begin)]))
                waiting = []
            waiting.append(batch.slice(begin))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return rows.select("group", "id", column).repartition("group").sortWithinPartitions("group").mapInArrow(tidy(run), fields("a long, b long"))


def by_signature(signatures: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, VALUES)
    return lambda i, rest: (values[rest] != values[i]).sum(1) <= MOST_APART


def by_shingles(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
    sets = [s for w in words_of(texts, SPACED) for s in shingle_sets(w)]
    size = np.array([len(s) for s in sets])
    known, code = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(size) - size
    marked = np.zeros(len(known), bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal code, start, current
        if len(rest) < len(current) / 2:  # drop what is reached, so that later rounds read less
            kept = np.isin(current, rest)
            code, current = code[np.repeat(kept, size[current])], current[kept]
            start = np.cumsum(size[current]) - size[current]
        marked[np.searchsorted(known, sets[i])] = True
        shared = np.add.reduceat(marked[code], start, dtype=np.int64)[np.searchsorted(current, rest)]
        marked[:] = False
        return 100 * shared >= PERCENT * (size[i] + size[rest] - shared)

    current = np.arange(len(sets))
    return near


def components(links: DataFrame) -> DataFrame:
    """The least id (``component``) that each linked ``id`` can reach.

    Every id is tied to the least of its neighbours, in turns among larger and
    smaller ones, until nothing changes; the number of turns grows with the
    logarithm of the longest chain.
    """
    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.least("id", "least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
        stars = small.distinct().checkpoint()
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if before == state:
            return stars.toDF("id", "component")


def find_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of distinct shingles, component and whether it is kept.

    Texts are linked if their shingle sets have a similarity of 0.75 or more;
    ``component_id`` is the least id reachable over links, and that document
    is kept.  A text without words is linked with nothing.  Ids must be whole
    numbers; rows that share one are one document with several texts, and
    rows without an id are left out.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = _sketches(docs.where(docs[doc_id].isNotNull()), doc_id, text).checkpoint()
    # One text for each distinct shingle set; its least id stands for the others.
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    keys = _keys(sets)
    shared = keys.groupBy("key").count().where("count > 1")
    meeting = in_blocks(keys.join(shared, "key").join(sets.select("id", "signature"), "id"), "key", F.ceil(F.col("count") / KEY_ROWS))
    families = components(_linked(meeting, "signature", by_signature)).withColumnRenamed("component", "family")
    families = families.union(families.select("family", "family").distinct()).join(sets.select("id", "n_shingles"), "id")
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks_needed"))
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).join(families.join(sizes, "family").select("id", "family", "blocks_needed"), "id")
    found = components(_linked(in_blocks(texts, "family", F.col("blocks_needed")), "text", by_shingles))
    firsts = sets.select("digest", F.col("id").alias("first")).join(found.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first", "id")
    return rows.join(firsts, "digest", "left").select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Rows without an id, and different texts that share one, are documents of
    their own.  A repeated row stays once.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    # Stored first, so that its size is known and a small table doesn't make the texts move.
    shared_ids = f"{new_work_dir(docs.sparkSession, 'shared-ids')}/ids"
    rows.groupBy(F.col("id").alias("same")).count().where("count > 1").select("same").write.parquet(shared_ids)
    shared = docs.sparkSession.read.schema("same long").parquet(shared_ids)
    # Ids that can't name a row give way to a hash of it, above all usual ids.
    hashed = F.lit(HASHED) + F.pmod(F.xxhash64("id", "text"), F.lit(HASHED))
    named = F.when(F.col("same").isNull() & F.col("id").isNotNull(), F.col("id")).otherwise(hashed)
    keyed = rows.join(shared, F.col("id") == F.col("same"), "left").select("row", "text", named.alias("key"))
    dropped = find_duplicates(keyed, "key").where("not kept").select("key")
    left = keyed.select("row", "key").join(dropped, "key", "left_anti")
    once = left.where(F.col("key") < HASHED).unionByName(left.where(F.col("key") >= HASHED).dropDuplicates(["key"]))
    return once.select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return find_duplicates(read_table(spark, folder, "documents"))

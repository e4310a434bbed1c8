"""A hierarchical Pitman-Yor model of words after the word before them.

Every word has a restaurant whose customers are the words that follow it, each
served its own dish.  All of them share a parent restaurant, which serves a
customer for each of their tables, and where any word never seen is one more
dish.  Seats are sampled by Gibbs sweeps and averaged over them.

What couples the seats is drawn first in each sweep: a gamma variable for each
restaurant, given its tables, and the parent's chances of all dishes, given
theirs.  Given those, the customers of one dish in one restaurant are seated
independently of all others, so any number of tasks can seat them.

Words are known by 64-bit hashes, whose range is cut into parts.  A part owns
its words and the pairs that begin with them.  Parts keep and exchange whole
columns of numbers, packed into rows (``ROW``), as there are nearly as many
pairs as words of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, tidy
from tapeline.llm.words import SPACED, mixed, words_of
from tapeline.session import new_work_dir
from tapeline.sources.tables import read_table
from tapeline.sources.writers import remove_own

#: Gibbs sweeps, and how many of them come before the first that counts.
SWEEPS, UNUSED = 12, 4
COUNTED = SWEEPS - UNUSED

#: Seatings proposed for each dish of a restaurant in a sweep.
PROPOSALS = 2

#: Up to so many customers of a dish, all ways to seat them are weighed.
FEW = 12

STRENGTH = 1.0

#: Key of the end of a text, which counts as a word and stands before each text too.
END = 0

#: Bytes of text cut into words at once, and words gathered before they are sent to their parts.
CHUNK, GATHERED = 1 << 20, 1 << 20

#: Bytes of learned text for each part, at most.  The number of parts is a power of two, so that parts can be joined.
PART = 1 << 24

#: Texts are scored in so many passes, each for the pairs of some parts, to need less disk at a time.
PASSES = 4

#: Packed columns of some ``kind`` for a part, and which part they are from.
ROW = "part int, kind string, origin int, data array<binary>, total double"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series from x + 8."""
    y = x + 8
    below = np.prod([x + i for i in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


def tables_of(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """How many tables a Pitman-Yor process seats so many customers at.

    The first customer's table takes a beta-distributed part of the others;
    those left are seated by the same process with more strength.
    """
    tables = np.zeros(len(customers), np.int64)
    at, left, strength = np.arange(len(customers)), customers, strength
    while len(at):
        tables[at] += 1
        left = left - 1
        left = left - rng.binomial(left, rng.beta(1 - discount, strength + discount))
        more = left > 0
        at, left, strength = at[more], left[more], strength[more] + discount
    return tables


@lru_cache(maxsize=2)
def ways_to_seat(discount: float) -> list[np.ndarray]:
    """For each number of customers up to ``FEW``, the weight of 1, 2 and more tables, where one table has weight 1."""
    ways = [np.zeros(0), np.ones(1)]
    for n in range(1, FEW):
        ways.append(np.append(ways[n] * (n - discount * np.arange(1, n + 1)), 0) + np.append(0, ways[n]))
    return [w / w[:1] for w in ways]


def reseated(customers: np.ndarray, tables: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """New numbers of tables of each dish, given ``weight``.

    A seating's chance is in proportion to ``weight`` to the power of its
    tables, times the ways to seat the customers.  A few customers are seated
    by just these chances.  More take a Metropolis-Hastings step: proposals
    come from a process that has the same ways, with a strength that makes
    about as many tables, so only the weights are left to compare.
    """
    seated = np.ones(len(tables), np.int64)
    for n in range(2, FEW + 1):
        at = np.flatnonzero(customers == n)
        if len(at):
            power, below = np.ones(len(at)), [np.ones(len(at))]
            for ways in ways_to_seat(discount)[n][1:]:
                power = power * weight[at]
                below.append(below[-1] + ways * power)
            drawn = rng.random(len(at)) * below[-1]
            seated[at] += np.sum([drawn >= b for b in below[:-1]], axis=0)
    many = np.flatnonzero(customers > FEW)
    if not len(many):
        return seated
    customers, tables, weight = customers[many], tables[many], weight[many]
    above = weight
    for _ in range(10):
        above = weight * ((above + (1 - discount) / 2) / (above + customers - (1 + discount) / 2)) ** discount
    above = np.maximum(above, 1e-12)  # strength + discount
    x = above / discount - 1
    proposed = tables_of(customers, above - discount, discount, rng)
    gain = (proposed - tables) * np.log(weight / discount) + log_gamma(np.maximum(x + tables, 1e-12)) - log_gamma(np.maximum(x + proposed, 1e-12))
    seated[many] = np.where(np.log(1 - rng.random(len(many))) < gain, proposed, tables)
    return seated


def discount_of(ones: float, twos: float) -> float:
    """The usual estimate from the numbers of dishes with one and two customers."""
    return min(0.95, max(0.05, ones / max(1.0, ones + 2 * twos)))


def pairs_in(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, word before and word of every word and text end, some texts at a time."""
    for w in words_of(texts, SPACED, CHUNK):
        key = np.insert(w.hash.view(np.int64), w.first[1:], END)
        yield w.row + np.repeat(np.arange(len(w.first) - 1), np.diff(w.first) + 1), np.concatenate([[END], key[:-1]]), key


def packed(x: np.ndarray) -> bytes:
    """An array as bytes: first those of all numbers that come first, and so on, which compresses well."""
    return x.dtype.char.encode() + np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:1].decode())
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, offset=1).reshape(kind.itemsize, -1).T).view(kind).ravel()


def rows(found: list[tuple[int, str, int, list[np.ndarray], float]]) -> pa.Table:
    """A table of ``ROW`` from parts, kinds, origins, columns and totals."""
    part, kind, origin, data, total = zip(*found) if found else [()] * 5
    columns = [pa.array(part, pa.int32()), pa.array(kind, pa.string()), pa.array(origin, pa.int32()), pa.array([[packed(x) for x in d] for d in data], pa.list_(pa.binary())), pa.array(total, pa.float64())]
    return pa.table(columns, ["part", "kind", "origin", "data", "total"])


def columns_of(table: pa.Table, kind: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Origin and columns of each row of a kind, by origin."""
    at = [i for i, k in enumerate(table["kind"].to_pylist()) if k == kind]
    origin = table["origin"].to_pylist()
    for i in sorted(at, key=origin.__getitem__):
        yield origin[i], [unpacked(x) for x in table["data"][i].as_py()]


def merged(table: pa.Table, kind: str, *kinds: type) -> list[np.ndarray]:
    """The columns of all rows of a kind, one row after the other."""
    found = [data for _, data in columns_of(table, kind)]
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, k) for k in kinds]


def by_part(df: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str = ROW) -> DataFrame:
    """What ``work`` makes of each part and its rows."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = work(key[0].as_py(), table)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return found

    return df.groupBy("part").applyInArrow(run, fields(schema))


def cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's words begin and end in sorted ``words``."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // max(2, parts))
    return np.concatenate([[0], np.searchsorted(words, edges), [len(words)]]).astype(np.int64)


def joined_parts(parts: int, by: int) -> int:
    """How many parts are left if ``by`` at a time are joined, though not to fewer than four."""
    return max(min(parts, 4), parts // by)


def grouped(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and how often each occurs."""
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(x)), bool), x[1:] != x[:-1]]))
    return x[new], np.diff(np.append(new, len(x)))


def placed(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each value among them."""
    values, at = np.unique(x, return_inverse=True)
    return values, at.astype(np.int32)


def summed(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, values, size).astype(np.int64)


def found_in(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def pair_of(context: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A hash of two words in their order."""
    return mixed(mixed(context + np.uint64(1)) * np.uint64(3) + key)


def gathered(batches: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Columns of several batches put together, up to about ``GATHERED`` rows."""
    held: list[tuple[np.ndarray, ...]] = []
    for columns in batches:
        held.append(columns)
        if sum(len(c[0]) for c in held) >= GATHERED:
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def count_pairs(docs: DataFrame, text: str, parts: int) -> DataFrame:
    """Words (``words``), pairs that occur once (``alone``) and more often (``seats``), and how many of the former end in a word (``sent``)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key,) in gathered((key.view(np.uint64),) for batch in batches for _, _, key in pairs_in(batch.column(0))):
            words, at = np.unique(key, return_inverse=True)
            pairs = np.concatenate([[0], at[:-1]]) * len(words) + at  # texts end in END, the first of all words
            pairs.sort()
            pairs, n = grouped(pairs)
            context, at = np.divmod(pairs, len(words))
            cut = np.searchsorted(context, cuts(words, parts))
            for p, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])):
                if lo < hi:
                    first, times = grouped(context[lo:hi])
                    yield from rows([(p, "pairs", 0, [words[first], times.astype(np.int32), words[at[lo:hi]], n[lo:hi].astype(np.int32)], 0.0)]).to_batches()

    def count(part: int, table: pa.Table) -> pa.Table:
        found = [(np.repeat(c, times), key, n) for _, (c, times, key, n) in columns_of(table, "pairs")]
        context, key, n = (np.concatenate(c) for c in zip(*found))
        pair = pair_of(context, key)
        order = np.argsort(pair)
        pair, times = grouped(pair[order])
        first = np.cumsum(times) - times
        n = np.add.reduceat(n[order].astype(np.int64), first)
        context, key = context[order[first]], key[order[first]]
        words, at = np.unique(context, return_inverse=True)
        one = n == 1
        out = [
            (part, "words", part, [words, summed(at, n, len(words)), np.bincount(at[one], minlength=len(words))], float(n.sum())),
            (part, "alone", part, [np.diff(pair[one], prepend=np.uint64(0))], float(one.sum())),
            (part, "seats", part, [*placed(context[~one]), *placed(key[~one]), n[~one]], float((n == 2).sum())),
        ]
        last, times = grouped(np.sort(key[one]))
        cut = cuts(last, parts)
        return rows(out + [(p, "sent", part, [last[lo:hi], times[lo:hi]], 0.0) for p, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])) if lo < hi])

    return by_part(docs.select(docs[text]).mapInArrow(tidy(send), fields(ROW)), count)


def sent_by_key(seats: DataFrame, kind: str, parts: int, columns: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """The dishes of each part's seats, and ``columns`` of them, sent to the parts that own the dishes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origin, data in columns_of(pa.table(batch), "seats"):
                keys, values = data[2], columns(data)
                cut = cuts(keys, parts)
                yield from rows([(p, kind, origin, [x[..., lo:hi].ravel() for x in (keys, *values)], 0.0) for p, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])) if lo < hi]).to_batches()

    return seats.mapInArrow(tidy(run), fields(ROW))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Files of shuffles go when the job that wrote them ends, as its results are stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Model:
    """What the counted sweeps left of the seats.

    ``table`` has, for each part, ``words`` with their counts and, by sweep,
    the tables in their restaurants and those that serve them; pairs that
    occur once (``alone``), and others with their counts and mean tables
    (``seats``).  ``sent`` lists all tables by sweep.
    """

    table: DataFrame
    parts: int
    tokens: int
    distinct: int
    sent: list[float]
    discount: float

    @property
    def words(self) -> DataFrame:
        """Each word's ``key`` and count ``n``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, (words, n, *_) in columns_of(pa.table(batch), "words"):
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["key", "n"])

        return self.table.where("kind = 'words'").mapInArrow(tidy(run), fields("key long, n long"))

    def looked_up(self, asked: DataFrame, parts: tuple[int, int], use: Callable[..., pa.Table], schema: str) -> DataFrame:
        """What ``use`` makes of ids, keys, their counts and their chances after the contexts asked for (``asks``)."""
        d, wide = self.discount, joined_parts(self.parts, 4)
        total = np.array(self.sent)[:, None]
        unseen = STRENGTH + d * self.distinct

        def after_context(part: int, table: pa.Table) -> pa.Table:
            words, guests, own, _ = merged(table, "words", np.uint64, np.int64, np.int32, np.int32)
            own = np.append(own.reshape(COUNTED, -1), np.zeros((COUNTED, 1), np.int32), axis=1)
            guests = np.append(guests, 0)
            alone = np.cumsum(merged(table, "alone", np.uint64)[0], dtype=np.uint64)
            context, key, n, tables = merged(table, "seats", np.uint64, np.uint64, np.int64, np.float64)
            pairs, served = pair_of(context, key), np.append(n - d * tables, 0.0)

            def answers() -> Iterator[tuple[np.ndarray, ...]]:
                for _, (context, times, key, *ids) in columns_of(table, "asks"):
                    at = np.repeat(found_in(words, context), times)
                    pair = pair_of(np.repeat(context, times), key)
                    yield key, at, np.where(found_in(alone, pair) >= 0, 1 - d, served[found_in(pairs, pair)]), *ids

            out = [rows([])]
            for key, at, first, *ids in gathered(answers()):
                order = np.argsort(key)
                key, at, first, *ids = (c[order] for c in (key, at, first, *ids))
                cut = cuts(key, wide)
                for p, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])):
                    if lo < hi:
                        keys, times = grouped(key[lo:hi])
                        contexts, place = np.unique(at[lo:hi], return_inverse=True)
                        out.append(rows([(p, "asks", part, [keys, times.astype(np.int32), place.astype(np.int32), guests[contexts], own[:, contexts].ravel(), first[lo:hi], *[i[lo:hi] for i in ids]], 0.0)]))
            return pa.concat_tables(out)

        def before_key(part: int, table: pa.Table) -> pa.Table:
            found = [(w, n, sent.reshape(COUNTED, -1)) for _, (w, n, _, sent) in columns_of(table, "words")]
            words, n, sent = (np.concatenate(c, axis=-1) for c in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((COUNTED, 0), np.int32))
            n, sent = np.append(n, 0), np.append(sent, np.zeros((COUNTED, 1), np.int32), axis=1)
            out = []
            for _, (keys, times, place, guests, own, first, *ids) in columns_of(table, "asks"):
                at = found_in(words, keys)
                parent = np.where(at >= 0, sent[:, at] - d, unseen) / (STRENGTH + total)
                own = STRENGTH + d * own.reshape(COUNTED, -1)
                which = np.repeat(np.arange(len(keys)), times)
                shared = sum(own[s][place] * parent[s][which] for s in range(COUNTED)) / COUNTED
                out.append(use(ids, keys[which], n[at][which], (first + shared) / (STRENGTH + guests[place])))
            return pa.concat_tables(out) if out else use([np.zeros(0, np.int64), np.zeros(0, bool)], words[:0], n[:0], np.zeros(0))

        low, high = parts
        own_part = self.table.where(F.col("part").between(low, high - 1))
        asks = by_part(own_part.union(asked), after_context)
        words = self.table.where("kind = 'words'").withColumn("part", F.expr(f"cast(part div {self.parts // wide} as int)"))
        return by_part(words.union(asks), before_key, schema)

    def asks(self, of: DataFrame, read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]], parts: tuple[int, int]) -> DataFrame:
        """Pairs of words with an id, sent to those of some parts that own them."""
        edges, (low, high) = self.parts, parts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def chosen() -> Iterator[tuple[np.ndarray, ...]]:
                for batch in batches:
                    for columns in read(batch):
                        part = ((columns[0] >> np.uint64(32)) * np.uint64(edges)) >> np.uint64(32)
                        at = np.flatnonzero((part >= low) & (part < high))
                        yield tuple(c[at] for c in columns)

            for context, key, *ids in gathered(chosen()):
                order = np.argsort(context)
                context, key, *ids = (c[order] for c in (context, key, *ids))
                cut = cuts(context, edges)
                for p, (lo, hi) in enumerate(zip(cut[:-1], cut[1:])):
                    if lo < hi:
                        first, times = grouped(context[lo:hi])
                        yield from rows([(p, "asks", 0, [first, times.astype(np.int32), key[lo:hi], *[i[lo:hi] for i in ids]], 0.0)]).to_batches()

        return of.mapInArrow(tidy(run), fields(ROW))

    def chances(self, pairs: DataFrame) -> DataFrame:
        """Each pair (``context``, ``key``) with the word's count ``n`` and ``chance`` after the context.

        That is the mean of the word's probabilities by sweep.
        """

        def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            context, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            yield context.view(np.uint64), key.view(np.uint64), context, np.ones(len(key), bool)

        def use(ids: list[np.ndarray], key: np.ndarray, n: np.ndarray, chance: np.ndarray) -> pa.Table:
            return pa.table([ids[0], key.view(np.int64), n, chance], ["context", "key", "n", "chance"])

        every = (0, self.parts)
        return self.looked_up(self.asks(pairs.select("context", "key"), read, every), every, use, "context long, key long, n long, chance double")


def learn(docs: DataFrame, text: str = "text", seed: int = 0) -> Model:
    """Count which words follow which, and seat the customers."""
    with shuffles_removed(docs.sparkSession):
        return _learned(docs, text, seed)


def _learned(docs: DataFrame, text: str, seed: int) -> Model:
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")
    parts = 1 << ((docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0) // PART).bit_length()
    wide = joined_parts(parts, 16)
    pairs = stored(count_pairs(docs, text, parts), f"{folder}/pairs")
    sums = {r["kind"]: r["total"] for r in pairs.groupBy("kind").agg(F.sum("total").alias("total")).collect()}
    tokens, ones = int(sums.get("words", 0)), sums.get("alone", 0.0)
    discount = discount_of(ones, sums.get("seats", 0.0))

    def begin(part: int, table: pa.Table) -> pa.Table:
        """Tables of single customers never change: tell parts those of their dishes, and sum up dishes that have no others."""
        keys, sent = merged(table, "sent", np.uint64, np.int64)
        words, at = np.unique(keys, return_inverse=True)
        sent, moves, out = np.append(summed(at, sent, len(words)), 0), np.zeros(len(words) + 1, bool), []
        for origin, (keys,) in columns_of(table, "dishes"):
            at = found_in(words, keys)
            moves[at] = True
            out.append((origin, "fixed", part, [sent[at]], 0.0))
        still = sent[:-1][~moves[:-1]]
        return rows([*out, (part, "still", part, [], float((still - discount).sum()))])

    def seated(part: int, table: pa.Table) -> pa.Table:
        """Seats with one table a dish, and the tables of single customers by restaurant and by dish."""
        (contexts, at, keys, dish, n), = (data for _, data in columns_of(table, "seats"))
        words, _, own = merged(table, "words")
        fixed = merged(table, "fixed", np.int64)[0]
        return rows([(part, "seats", part, [contexts, at, keys, dish, n, np.ones(len(n), np.int32), np.zeros(0, np.int32), own[np.searchsorted(words, contexts)], fixed], 0.0)])

    dishes = sent_by_key(pairs.where("kind = 'seats'"), "dishes", wide, lambda data: [])
    begun = stored(by_part(pairs.where("kind = 'sent'").withColumn("part", F.expr(f"cast(part div {parts // wide} as int)")).union(dishes), begin), f"{folder}/begun")
    fixed = begun.where("kind = 'still'").agg(F.sum("total")).first()[0] or 0.0
    seats = stored(by_part(pairs.where("kind in ('seats', 'words')").union(begun.where("kind = 'fixed'")), seated), f"{folder}/seats")
    distinct = sum(r[0] for r in pairs.where("kind = 'words'").select(F.expr("(octet_length(data[0]) - 1) div 8")).toLocalIterator())
    rng = np.random.default_rng(seed)
    for sweep in range(SWEEPS):

        def draw(part: int, table: pa.Table, sweep: int = sweep) -> pa.Table:
            """The parent's shares of a part's dishes, sent back to all who serve them."""
            sent_to = list(columns_of(table, "tables"))
            words, at = np.unique(np.concatenate([keys for _, (keys, _, _) in sent_to]), return_inverse=True)
            sent = summed(at, np.concatenate([tables for _, (_, tables, _) in sent_to]), len(words))
            alone = np.zeros(len(words), np.int64)
            alone[at] = np.concatenate([fixed for _, (_, _, fixed) in sent_to])
            share = np.random.default_rng((seed, sweep, part, 0)).gamma(sent + alone - discount)
            ends = np.cumsum([len(keys) for _, (keys, _, _) in sent_to])[:-1]
            back = [(origin, "shares", part, [share[i]], 0.0) for (origin, _), i in zip(sent_to, np.split(at, ends))]
            return rows([*back, (part, "sum", part, [], float(share.sum()))])

        tables = sent_by_key(seats, "tables", wide, lambda data: [summed(data[3], data[5], len(data[2])), data[8]])
        shares = stored(by_part(tables, draw), f"{folder}/shares-{sweep}")
        whole = (shares.where("kind = 'sum'").agg(F.sum("total")).first()[0] or 0.0) + rng.gamma(STRENGTH + discount * distinct + fixed)

        def seat(part: int, table: pa.Table, sweep: int = sweep, scale: float = discount / whole) -> pa.Table:
            rng = np.random.default_rng((seed, sweep, part, 1))
            (contexts, at, keys, dish, n, tables, past, alone, fixed), = (data for _, data in columns_of(table, "seats"))
            size = rng.gamma(STRENGTH / discount + alone + summed(at, tables, len(alone)))
            weight = np.maximum(size[at] * merged(table, "shares", np.float64)[0][dish] * scale, 1e-300)
            tables = reseated(n, tables, weight, discount, rng)
            many = np.flatnonzero(n > FEW)
            for _ in range(PROPOSALS - 1):
                tables[many] = reseated(n[many], tables[many], weight[many], discount, rng)
            tables = tables.astype(np.int32)
            return rows([(part, "seats", part, [contexts, at, keys, dish, n, tables, np.append(past, tables) if sweep >= UNUSED else past, alone, fixed], float(tables.sum()))])

        seats = stored(by_part(seats.union(shares.where("kind = 'shares'")), seat), f"{folder}/seats-{sweep}")
        # What this run wrote and no later step reads.
        for name in (f"seats-{sweep - 1}" if sweep else "seats", f"shares-{sweep}"):
            remove_own(spark, f"{folder}/{name}")

    def finish(part: int, table: pa.Table) -> pa.Table:
        words, n, own = merged(table, "words")
        own, sent = np.tile(own, (COUNTED, 1)), np.zeros((COUNTED, len(words)), np.int64)
        for _, (keys, tables) in columns_of(table, "sent"):
            sent[:, np.searchsorted(words, keys)] += tables
        for _, (keys, tables) in columns_of(table, "tables"):
            sent[:, np.searchsorted(words, keys)] += tables.reshape(COUNTED, -1)
        (contexts, at, keys, dish, served, _, past, *_), = (data for _, data in columns_of(table, "seats"))
        context, key = contexts[at], keys[dish]
        past = past.reshape(COUNTED, -1)
        at = np.searchsorted(words, context)
        for s in range(COUNTED):
            own[s] += summed(at, past[s], len(words))
        order = np.argsort(pair_of(context, key))
        return rows([
            (part, "words", part, [words, n, own.astype(np.int32).ravel(), sent.astype(np.int32).ravel()], 0.0),
            (part, "seats", part, [context[order], key[order], served[order], past.mean(axis=0)[order]], 0.0),
            (part, "sums", part, [past.sum(axis=1)], 0.0),
        ])

    def by_sweep(data: list[np.ndarray]) -> list[np.ndarray]:
        return [np.array([summed(data[3], past, len(data[2])) for past in data[6].reshape(COUNTED, -1)]).astype(np.int32)]

    done = stored(by_part(pairs.where("kind in ('words', 'sent')").union(seats).union(sent_by_key(seats, "tables", parts, by_sweep)), finish), f"{folder}/model")
    sent = np.full(COUNTED, float(ones))
    for r in done.where("kind = 'sums'").select("data").toLocalIterator():
        sent += unpacked(bytes(r[0][0]))
    table = done.where("kind <> 'sums'").union(pairs.where("kind = 'alone'"))
    return Model(table, parts, tokens, distinct, sent.tolist(), discount)


def score_texts(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, known tokens, base score and the model's score of each document.

    Scores are log10 probabilities of all words of a text and its end, where
    all words never seen count as one.  Null and empty texts are an end alone.
    Rows that share an id count as parts of one document, as do those without.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "text-scores")
    every = float(model.tokens + model.distinct + 1)

    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
        for row, context, key in pairs_in(batch.column(1)):
            yield context.view(np.uint64), key.view(np.uint64), ids[row], known[row]

    def use(ids: list[np.ndarray], key: np.ndarray, n: np.ndarray, chance: np.ndarray) -> pa.Table:
        found = []
        for known in (True, False):
            of = np.flatnonzero(ids[1] == known)
            doc, at = np.unique(ids[0][of], return_inverse=True)
            sums = [np.bincount(at, x, len(doc)) for x in (np.ones(len(of)), n[of] > 0, np.log10((n[of] + 1) / every), np.log10(chance[of]))]
            found.append(pa.table([pa.array(doc, pa.int64(), mask=np.full(len(doc), not known)), *[s.astype(np.int64) for s in sums[:2]], *[s.astype(float) for s in sums[2:]]], ["id", *names]))
        return pa.concat_tables(found)

    names = ["n_tokens", "n_known", "base_score", "score"]
    schema = "id long, n_tokens long, n_known long, base_score double, score double"
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text])
    passes = min(PASSES, model.parts)
    with shuffles_removed(spark):
        for i in range(passes):
            parts = (model.parts * i // passes, model.parts * (i + 1) // passes)
            found = model.looked_up(model.asks(texts, read, parts), parts, use, schema)
            stored(found.groupBy("id").agg(*[F.sum(c).alias(c) for c in names]), f"{folder}/pass={i}")
    sums = spark.read.schema(schema).parquet(*[f"{folder}/pass={i}" for i in range(passes)])
    return sums.groupBy("id").agg(*[F.sum(c).alias(c) for c in names]).withColumnRenamed("id", doc_id)


def held_out(doc_id: Column, parts: int = 7, part: int = 2) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )

"""Bare Avro encoding of the three message records, a whole column at a time.

Each message value is one Avro datum with no container header and no schema
id, written in the record's field order.  Spark's own Avro functions need a
separate package.  Here the values of a batch lie one after another in one
buffer, and a cursor for each of them moves on field by field in numpy.

Decoding is strict: a value decodes only when every byte is consumed,
union branches are valid, lengths are in range, ints fit in 32 bits and
strings are valid UTF-8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Fields of each record in wire order.  ``conditions`` is
#: union{array<union{null, string}>, null}, the others are Avro's types.
RECORDS = {
    "trade": {"c": "conditions", "p": "double", "s": "string", "t": "long", "v": "double"},
    "submission": {
        "subreddit": "string", "name": "string", "id": "string", "title": "string", "selftext": "string",
        "upvote_ratio": "float", "num_comments": "int", "score": "int", "created_utc": "int",
    },
    "comment": {
        "id": "string", "body": "string", "created_utc": "int", "subreddit": "string", "submissionID": "string",
        "submissionTitle": "string", "submissionSelfText": "string", "score": "int",
    },
}

#: The column type that holds each field type.
TYPES = {
    "conditions": pa.list_(pa.string()), "string": pa.string(), "double": pa.float64(), "float": pa.float64(),
    "long": pa.int64(), "int": pa.int32(),
}

FLOATS = {"double": "<f8", "float": "<f4"}


def valid_utf8(texts: pa.Array) -> np.ndarray:
    """Which byte strings are UTF-8; halves a column until the bad ones are found."""
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        half = len(texts) // 2
        return np.concatenate([valid_utf8(texts[:half]), valid_utf8(texts[half:])]) if half else np.zeros(1, bool)
    return np.ones(len(texts), bool)


class Cursors:
    """A position in each of some messages; ``ok`` tells which could be read so far."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        at = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        self.buffer = values.buffers()[2] or pa.py_buffer(b"")
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.pos, self.end = at[:-1].copy(), at[1:]
        self.ok = np.ones(len(values), bool)
        self.all = np.arange(len(values))

    def long(self, at: np.ndarray, longest: int = 10) -> np.ndarray:
        """The next variable-length number of the messages ``at``."""
        value, todo = np.zeros(len(at), np.uint64), np.arange(len(at))
        for i in range(longest):
            inside = self.pos[at[todo]] < self.end[at[todo]]
            self.ok[at[todo[~inside]]] = False
            todo = todo[inside]
            byte = self.data[self.pos[at[todo]]].astype(np.uint64)
            self.pos[at[todo]] += 1
            value[todo] |= (byte & np.uint64(127)) << np.uint64(7 * i)
            if i == 9:  # one bit is left of 64
                self.ok[at[todo[byte & np.uint64(127) > 1]]] = False
            todo = todo[byte > 127]
            if not len(todo):
                break
        self.ok[at[todo]] = False
        return ((value >> np.uint64(1)) ^ -(value & np.uint64(1))).view(np.int64)

    def int(self) -> pa.Array:
        value = self.long(self.all, 5)
        self.ok &= value == value.astype(np.int32)
        return pa.array(value.astype(np.int32))

    def number(self, kind: str) -> pa.Array:
        """The next floating-point number of every message."""
        width = np.dtype(kind).itemsize
        self.ok &= self.end - self.pos >= width
        at, value = np.flatnonzero(self.ok), np.zeros(len(self.all))
        value[at] = self.data[self.pos[at][:, None] + np.arange(width)].view(kind)[:, 0]
        self.pos[at] += width
        return pa.array(value)

    def span(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the next string of the messages ``at`` starts and ends."""
        size = self.long(at)
        self.ok[at[(size < 0) | (size > self.end[at] - self.pos[at])]] = False
        start = self.pos[at]
        self.pos[at] += np.where(self.ok[at], size, 0)
        return start, self.pos[at]

    def text(self, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The strings between rising positions in the messages ``at``."""
        if not len(at):
            return pa.array([], pa.string())
        # Every second piece of the buffer is a string, those between them are other fields.
        edges = np.column_stack([start, end]).ravel()
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), self.buffer])
        texts = pieces.take(pa.array(np.arange(0, len(edges), 2)))
        valid = valid_utf8(texts)
        self.ok[at[~valid]] = False
        return pc.if_else(pa.array(valid), texts, pa.scalar(None, texts.type)).cast(pa.string())

    def conditions(self) -> pa.Array:
        """The next list of every message, read an item of each at a time."""
        branch = self.long(self.all)
        self.ok &= (branch == 0) | (branch == 1)
        at, left = np.flatnonzero(self.ok & (branch == 0)), np.zeros(len(self.all), np.int64)
        items = [(at[:0], at[:0], at[:0], at[:0] > 0)]
        while len(at):
            block = at[left[at] == 0]
            count = self.long(block)
            sized = block[count < 0]  # a negative count has the block's size in bytes behind it
            self.ok[sized[self.long(sized) < 0]] = False
            left[block] = np.abs(count)
            at = at[self.ok[at] & (left[at] != 0)]
            branches = self.long(at)
            self.ok[at[(branches != 0) & (branches != 1)]] = False
            start = self.pos[at]
            end, given = start.copy(), branches == 1
            start[given], end[given] = self.span(at[given])
            items.append((at, start, end, given))
            left[at] -= 1
            at = at[self.ok[at]]
        owner, start, end, given = map(np.concatenate, zip(*items))
        order = np.argsort(owner, kind="stable")
        texts = self.text(owner[order], start[order], end[order])
        texts = pc.if_else(pa.array(given[order]), texts, pa.scalar(None, pa.string()))
        ends = np.cumsum(np.bincount(owner, minlength=len(self.all)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), texts, mask=pa.array(branch != 0))

    def field(self, kind: str) -> pa.Array:
        """The next field of every message."""
        if kind in FLOATS:
            return self.number(FLOATS[kind])
        if kind == "string":
            return self.text(self.all, *self.span(self.all))
        return {"conditions": self.conditions, "int": self.int, "long": lambda: pa.array(self.long(self.all))}[kind]()


def record_type(record: str) -> pa.StructType:
    """The struct that holds a record."""
    return pa.struct([(name, TYPES[kind]) for name, kind in RECORDS[record].items()])


def decode(record: str, values: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
    """Records of some values without nulls, and which of them are exactly one datum.

    The fields of the others mean nothing.
    """
    if not len(values):
        return pa.array([], record_type(record)), np.zeros(0, bool)
    at = Cursors(values)
    columns = [at.field(kind) for kind in RECORDS[record].values()]
    return pa.StructArray.from_arrays(columns, fields=list(record_type(record))), at.ok & (at.pos == at.end)


# -- encoding --------------------------------------------------------------------


def pieces(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive bytes cut into values of the given sizes."""
    at = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


def together(*parts: pa.Array | bytes) -> pa.Array:
    """The parts of each row joined."""
    parts = [pa.scalar(p, pa.binary()) if isinstance(p, bytes) else p for p in parts]
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary()))


def numbers(column: pa.Array) -> pa.Array:
    """Variable-length numbers, small magnitudes first."""
    x = column.cast(pa.int64()).to_numpy(zero_copy_only=False)
    rest = ((x << 1) ^ (x >> 63)).view(np.uint64)[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    more = rest[:, 1:] > 0
    data = (rest & np.uint64(127)).astype(np.uint8)
    data[:, :-1] |= more.astype(np.uint8) << 7
    sizes = 1 + more.sum(axis=1)
    return pieces(data[np.arange(10) < sizes[:, None]], sizes)


def strings(column: pa.Array) -> pa.Array:
    """Strings behind their lengths in bytes."""
    column = column.cast(pa.binary())
    return together(numbers(pc.binary_length(column)), column)


def lists(column: pa.Array) -> pa.Array:
    """Lists of strings in one block; a null list is the other branch of its union."""
    items, counts = column.flatten(), pc.fill_null(pc.list_value_length(column), 0)
    coded = pc.if_else(items.is_null(), pa.scalar(b"\x00", pa.binary()), together(b"\x02", strings(items.fill_null(""))))
    at = pa.array(np.append(0, np.cumsum(counts.to_numpy())), pa.int32())
    block = together(b"\x00", numbers(counts), pc.binary_join(pa.ListArray.from_arrays(at, coded), pa.scalar(b"", pa.binary())))
    whole = pc.if_else(pc.greater(counts, 0), together(block, b"\x00"), block)
    return pc.if_else(column.is_null(), pa.scalar(b"\x02", pa.binary()), whole)


def encode(record: str, columns: list[pa.Array]) -> pa.Array:
    """Message values of records given by their columns; only a list or its items may be null."""
    parts = []
    for (name, kind), column in zip(RECORDS[record].items(), columns):
        column = column.cast(TYPES[kind])
        if kind == "conditions":
            parts.append(lists(column))
            continue
        if column.null_count:
            raise ValueError(f"{record} records without {name} cannot be encoded")
        if kind in FLOATS:
            data = column.to_numpy(zero_copy_only=False).astype(FLOATS[kind])
            parts.append(pieces(data, np.full(len(data), data.itemsize)))
        else:
            parts.append(strings(column) if kind == "string" else numbers(column))
    return together(*parts)

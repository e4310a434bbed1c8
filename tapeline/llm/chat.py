"""Conversations as marked-up training text, assembled column by column.

A turn becomes ``<|im_start|>role``, a line end, its text and ``<|im_end|>``
with a line end.  Inside roles and texts a backslash parts ``<`` from ``|``
(one more where some stand there already), so no text can pose as a mark, and
taking one backslash away gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.rows import fields

OPEN, CLOSE, LINE = b"<|im_start|>", b"<|im_end|>\n", b"\n"

#: A line end inside a role.
ROLE_LINE = "<|line|>"

TURN = re.compile(rb"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: Bytes of text put together at once.
CHUNK_BYTES = 4 << 20

PARTS = "conv_id long, part long, data binary, loss array<struct<start:long,end:long>>"


def escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), r"<(\\*)\|", r"<\1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(columns: list[bytes | pa.Array], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows, each its columns in order, and where each column's part starts.

    A column is one piece of bytes for every row, or a text column.
    """
    sources, begin, size, base = [], np.empty((rows, len(columns)), np.int64), np.empty((rows, len(columns)), np.int64), 0
    for i, column in enumerate(columns):
        if isinstance(column, bytes):
            sources.append(np.frombuffer(column, np.uint8))
            begin[:, i], size[:, i] = base, len(column)
        else:
            at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + rows + 1]
            data = column.buffers()[2]
            sources.append(np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8))
            begin[:, i], size[:, i] = base + at[:-1] - at[0], np.diff(at)
        base += len(sources[-1])
    length = size.ravel()
    start = np.concatenate([[0], np.cumsum(length)])
    out = np.empty(int(start[-1]), np.uint8)
    np.take(np.concatenate(sources), np.repeat(begin.ravel() - start[:-1], length) + np.arange(len(out)), out=out)
    return out, start


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))])
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + CHUNK_BYTES, side="right")) - 1)
        yield lo, hi
        lo = hi


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Formatted conversations with the byte spans that count for the loss.

    ``data`` of a conversation's parts, by ``part``, make up its whole text; a
    part never splits a turn.  Spans cover the assistant's escaped texts.
    Turns are ordered by number, then role and text; a null number comes
    first, null roles and texts are empty.  Repeated turns stay, and turns
    without a conversation id form one conversation.
    """
    names = ["conv", "turn", "role", "text"]
    rows = turns.select(*[turns[c].alias(n) for c, n in zip((conv_id, turn, role, text), names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for lo, hi in _slices(batch["text"]):
                own = batch.slice(lo, hi - lo)
                roles = pc.replace_substring(escaped(own["role"]), "\n", ROLE_LINE)
                data, start = assemble([OPEN, roles, LINE, escaped(own["text"]), CLOSE], len(own))
                start = start[:-1].reshape(-1, 5)
                spans = np.where(pc.equal(own["role"], "assistant").fill_null(False).to_numpy(zero_copy_only=False)[:, None], start[:, 3:], -1)
                ids = own["conv"].to_pylist()
                cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
                at = np.append(start[:, 0], len(data))[cuts]
                loss = [[{"start": s - first, "end": e - first} for s, e in spans[a:b].tolist() if s >= 0] for a, b, first in zip(cuts, cuts[1:], at.tolist())]
                whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in cuts[:-1]], pa.int64()), pa.array(range(part, part + len(cuts) - 1), pa.int64()), whole.cast(pa.binary()), pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["conv_id", "part", "data", "loss"],
                )
                part += len(cuts) - 1

    ordered = rows.select(F.col("conv").cast("long").alias("conv"), "turn", "role", "text").repartition("conv").sortWithinPartitions(*names)
    return ordered.mapInArrow(run, fields(PARTS))


class _Reader:
    """What one conversation says, gathered part by part."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, data: bytes, loss: list[dict]) -> None:
        self.chars += len(data.decode())
        for role, text in TURN.findall(data):
            self.turns += 1
            self.all.update(f"{unescaped(role.decode().replace(ROLE_LINE, chr(10)))}\n{unescaped(text.decode())}\n".encode())
        for span in loss:
            text = unescaped(data[span["start"] : span["end"]].decode())
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted parts."""
    types = [pa.string() if " string" in f else pa.int64() for f in READ.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, data, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "data", "loss"))):
                if now is None or now.conv != conv:
                    done += [now.row()] if now else []
                    now = _Reader(conv)
                now.read(data, loss)
            if done:
                yield _table(done)
        if now:
            yield _table([now.row()])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in READ.split(", ")])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, fields(READ))

"""Bare Avro binary encoding of the three message records.

Each message value is one Avro datum with no container header and no
schema id, written with the record's field order.  Spark's own Avro
functions need a separate package, so the codec for these three fixed
records is written out here; it runs inside tasks over Arrow batches
(see ``sources.messages``).

Decoding is strict: a value decodes only when every byte is consumed,
union branches are valid, lengths are in range, ints fit in 32 bits and
strings are valid UTF-8.

Record layouts (field, Avro type), in wire order:

* trade: ``c`` union{array<union{null, string}>, null}, ``p`` double,
  ``s`` string, ``t`` long (epoch ms), ``v`` double
* submission: ``subreddit, name, id, title, selftext`` string,
  ``upvote_ratio`` float, ``num_comments, score, created_utc`` int
* comment: ``id, body`` string, ``created_utc`` int, ``subreddit,
  submissionID, submissionTitle, submissionSelfText`` string, ``score`` int
"""

from __future__ import annotations

import struct

TRADE_FIELDS = ("c", "p", "s", "t", "v")
SUBMISSION_FIELDS = (
    "subreddit",
    "name",
    "id",
    "title",
    "selftext",
    "upvote_ratio",
    "num_comments",
    "score",
    "created_utc",
)
COMMENT_FIELDS = (
    "id",
    "body",
    "created_utc",
    "subreddit",
    "submissionID",
    "submissionTitle",
    "submissionSelfText",
    "score",
)

_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1
_DOUBLE = struct.Struct("<d")
_FLOAT = struct.Struct("<f")


class DecodeError(ValueError):
    """The bytes are not one exact datum of the record."""


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def varlong(self, max_bytes: int = 10) -> int:
        buf, pos, shift, acc = self.buf, self.pos, 0, 0
        for i in range(max_bytes):
            if pos >= len(buf):
                raise DecodeError("truncated varint")
            b = buf[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                self.pos = pos
                return (acc >> 1) ^ -(acc & 1)
            shift += 7
        raise DecodeError("varint too long")

    def long(self) -> int:
        v = self.varlong(10)
        if not _LONG_MIN <= v <= _LONG_MAX:
            raise DecodeError("long out of range")
        return v

    def int(self) -> int:
        v = self.varlong(5)
        if not _INT_MIN <= v <= _INT_MAX:
            raise DecodeError("int out of range")
        return v

    def string(self) -> str:
        n = self.long()
        if n < 0 or self.pos + n > len(self.buf):
            raise DecodeError("bad string length")
        raw = self.buf[self.pos : self.pos + n]
        self.pos += n
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError as exc:
            raise DecodeError("invalid utf-8") from exc

    def double(self) -> float:
        if self.pos + 8 > len(self.buf):
            raise DecodeError("truncated double")
        (v,) = _DOUBLE.unpack_from(self.buf, self.pos)
        self.pos += 8
        return v

    def float(self) -> float:
        if self.pos + 4 > len(self.buf):
            raise DecodeError("truncated float")
        (v,) = _FLOAT.unpack_from(self.buf, self.pos)
        self.pos += 4
        return v

    def end(self) -> None:
        if self.pos != len(self.buf):
            raise DecodeError("trailing bytes")


def _conditions(r: _Reader) -> list[str | None] | None:
    branch = r.long()
    if branch == 1:
        return None
    if branch != 0:
        raise DecodeError("bad union branch")
    items: list[str | None] = []
    while True:
        count = r.long()
        if count == 0:
            return items
        if count < 0:
            count = -count
            size = r.long()
            if size < 0:
                raise DecodeError("bad block size")
        for _ in range(count):
            item_branch = r.long()
            if item_branch == 0:
                items.append(None)
            elif item_branch == 1:
                items.append(r.string())
            else:
                raise DecodeError("bad item branch")


def decode_trade(value: bytes) -> dict:
    """Decode one trade datum exactly; raises ``DecodeError`` otherwise."""
    r = _Reader(value)
    out = {"c": _conditions(r), "p": r.double(), "s": r.string(), "t": r.long(), "v": r.double()}
    r.end()
    return out


def decode_submission(value: bytes) -> dict:
    """Decode one submission datum exactly; raises ``DecodeError`` otherwise."""
    r = _Reader(value)
    out = {
        "subreddit": r.string(),
        "name": r.string(),
        "id": r.string(),
        "title": r.string(),
        "selftext": r.string(),
        "upvote_ratio": r.float(),
        "num_comments": r.int(),
        "score": r.int(),
        "created_utc": r.int(),
    }
    r.end()
    return out


def decode_comment(value: bytes) -> dict:
    """Decode one comment datum exactly; raises ``DecodeError`` otherwise."""
    r = _Reader(value)
    out = {
        "id": r.string(),
        "body": r.string(),
        "created_utc": r.int(),
        "subreddit": r.string(),
        "submissionID": r.string(),
        "submissionTitle": r.string(),
        "submissionSelfText": r.string(),
        "score": r.int(),
    }
    r.end()
    return out


# -- encoding --------------------------------------------------------------------


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _string(s: str) -> bytes:
    raw = s.encode("utf-8")
    return _zigzag(len(raw)) + raw


def _int(n: int) -> bytes:
    if not _INT_MIN <= n <= _INT_MAX:
        raise ValueError("int out of range")
    return _zigzag(n)


def encode_trade(c, p: float, s: str, t: int, v: float) -> bytes:
    """Trade datum; ``c`` is None (branch 1) or a list, written in one block."""
    if c is None:
        head = _zigzag(1)
    else:
        head = _zigzag(0)
        if c:
            head += _zigzag(len(c))
            for item in c:
                head += _zigzag(0) if item is None else _zigzag(1) + _string(item)
        head += _zigzag(0)
    return head + _DOUBLE.pack(p) + _string(s) + _zigzag(t) + _DOUBLE.pack(v)


def encode_submission(subreddit, name, id, title, selftext, upvote_ratio, num_comments, score, created_utc) -> bytes:
    """Encode one submission datum in field order."""
    return (
        _string(subreddit)
        + _string(name)
        + _string(id)
        + _string(title)
        + _string(selftext)
        + _FLOAT.pack(upvote_ratio)
        + _int(num_comments)
        + _int(score)
        + _int(created_utc)
    )


def encode_comment(id, body, created_utc, subreddit, submissionID, submissionTitle, submissionSelfText, score) -> bytes:
    """Encode one comment datum in field order."""
    return (
        _string(id)
        + _string(body)
        + _int(created_utc)
        + _string(subreddit)
        + _string(submissionID)
        + _string(submissionTitle)
        + _string(submissionSelfText)
        + _int(score)
    )

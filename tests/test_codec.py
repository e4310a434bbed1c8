"""The bare record codec: reference byte vectors, round trips, strictness."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.functions import avro as columns
from tests import avro_reference as avro

# Byte vectors written by the Java Avro library for these records.
TRADE_WITH_NULL_ITEM = "000402023100000000000000306740084141504cf6a1abfef9620000000000002440"
TRADE_NULL_C = "020000000000306740084141504cf6a1abfef9620000000000002440"
TRADE_EMPTY_C = "00000000000000306740084141504cf6a1abfef9620000000000002440"
SUBMISSION = "0c73746f636b730a74335f7331047331084141504c00ec51783f040a80c49fd50c"
COMMENT = "04633104c3a9fec49fd50c0a6170706c65047331084141504c0005"


def test_trade_vectors():
    args = dict(p=185.5, s="AAPL", t=1700000000123, v=10.0)
    assert avro.encode_trade(["1", None], **args).hex() == TRADE_WITH_NULL_ITEM
    assert avro.encode_trade(None, **args).hex() == TRADE_NULL_C
    assert avro.encode_trade([], **args).hex() == TRADE_EMPTY_C
    assert avro.decode_trade(bytes.fromhex(TRADE_WITH_NULL_ITEM)) == {"c": ["1", None], **args}
    assert avro.decode_trade(bytes.fromhex(TRADE_NULL_C))["c"] is None
    assert avro.decode_trade(bytes.fromhex(TRADE_EMPTY_C))["c"] == []


def test_submission_and_comment_vectors():
    sub = avro.encode_submission("stocks", "t3_s1", "s1", "AAPL", "", 0.97, 2, 5, 1700000000)
    assert sub.hex() == SUBMISSION
    dec = avro.decode_submission(bytes.fromhex(SUBMISSION))
    assert dec["upvote_ratio"] == struct.unpack("<f", struct.pack("<f", 0.97))[0]
    assert dec["created_utc"] == 1700000000
    com = avro.encode_comment("c1", "é", 1700000063, "apple", "s1", "AAPL", "", -3)
    assert com.hex() == COMMENT
    assert avro.decode_comment(bytes.fromhex(COMMENT))["body"] == "é"


@pytest.mark.parametrize(
    "value",
    [
        b"",  # empty
        b"stockprices",  # a topic name as plain text, as topics are seeded
        bytes.fromhex(TRADE_NULL_C)[:-1],  # truncated
        bytes.fromhex(TRADE_NULL_C) + b"\x00",  # trailing byte
        bytes.fromhex("04") + bytes.fromhex(TRADE_NULL_C)[1:],  # bad union branch
    ],
)
def test_bad_trade_values_are_rejected(value):
    with pytest.raises(avro.DecodeError):
        avro.decode_trade(value)


def test_invalid_utf8_and_int_range_rejected():
    bad_utf8 = avro._string("x")[:1] + b"\xff"
    with pytest.raises(avro.DecodeError):
        avro._Reader(bad_utf8).string()
    with pytest.raises(avro.DecodeError):
        avro._Reader(avro._zigzag(1 << 40)).int()


def test_negative_block_count_is_read():
    # A block written with a negative count carries its byte size next.
    body = avro._zigzag(0) + avro._zigzag(-1) + avro._zigzag(3) + avro._zigzag(1) + avro._string("x") + avro._zigzag(0)
    value = body + struct.pack("<d", 1.0) + avro._string("A") + avro._zigzag(5) + struct.pack("<d", 2.0)
    assert avro.decode_trade(value)["c"] == ["x"]


texts = st.text(max_size=40)
ints = st.integers(min_value=-(1 << 31), max_value=(1 << 31) - 1)


@settings(max_examples=200, deadline=None)
@given(
    c=st.one_of(st.none(), st.lists(st.one_of(st.none(), texts), max_size=5)),
    p=st.floats(allow_nan=False),
    s=texts,
    t=st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1),
    v=st.floats(allow_nan=False),
)
def test_trade_round_trip(c, p, s, t, v):
    assert avro.decode_trade(avro.encode_trade(c, p, s, t, v)) == {"c": c, "p": p, "s": s, "t": t, "v": v}


@settings(max_examples=100, deadline=None)
@given(a=texts, b=texts, n=ints, m=ints, k=ints)
def test_comment_round_trip(a, b, n, m, k):
    rec = avro.decode_comment(avro.encode_comment(a, b, n, a, b, a, b, m))
    assert (rec["id"], rec["body"], rec["created_utc"], rec["score"]) == (a, b, n, m)


ENCODE = {"trade": avro.encode_trade, "submission": avro.encode_submission, "comment": avro.encode_comment}
DECODE = {"trade": avro.decode_trade, "submission": avro.decode_submission, "comment": avro.decode_comment}


def made_up(rng: random.Random, kind: str):
    """A random field value."""
    text = "".join(rng.choices(["a", "Z", " ", "é", "漢", "😀", "\0"], k=rng.choice([0, 1, 5, 200])))
    size = rng.choice([3, 7, 13, 31])
    whole = rng.randint(-(1 << size), (1 << size) - 1)
    conditions = rng.choice([None, [], [None], ["1", None, text], [str(i) for i in range(70)]])
    far = rng.choice([whole, (1 << 63) - 1, -(1 << 63)])
    return {"conditions": conditions, "string": text, "double": whole / 7, "float": whole / 8, "int": whole, "long": far}[kind]


def plainly_decoded(record: str, value: bytes):
    try:
        return DECODE[record](value)
    except avro.DecodeError:
        return None


@pytest.mark.parametrize("record", columns.RECORDS)
def test_whole_columns_agree_with_message_by_message(record):
    rng = random.Random(record)
    kinds = columns.RECORDS[record]
    rows = [[made_up(rng, kind) for kind in kinds.values()] for _ in range(400)]
    arrays = [pa.array(column, columns.TYPES[kind]) for column, kind in zip(zip(*rows), kinds.values())]
    values = columns.encode(record, arrays).to_pylist()
    assert values == [ENCODE[record](*row) for row in rows]
    # Deliberately damaged copies: cut short, too long, changed bytes, and plain noise.
    damaged = [b"", b"\x80" * 12, b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x02", avro._zigzag(0) + avro._zigzag(-(1 << 63)) + b"\0" * 30]
    for value in values:
        at = rng.randrange(len(value))
        damaged += [value[:at], value + b"\0", value[:at] + rng.randbytes(1) + value[at + 1 :], rng.randbytes(at % 40)]
    everything = [*values, *damaged]
    rng.shuffle(everything)
    for given in (everything, everything[:1], []):
        found, good = columns.decode(record, pa.array([b"before", *given, b"after"], pa.binary())[1:-1])
        # repr, as some damaged numbers are not equal to themselves
        assert [repr(r) if ok else "None" for r, ok in zip(found.to_pylist(), good)] == [repr(plainly_decoded(record, v)) for v in given]


def test_records_without_a_field_are_not_encoded():
    with pytest.raises(ValueError, match="without s"):
        columns.encode("trade", [pa.array(c) for c in ([["1"]], [1.0], [None], [5], [2.0])])

"""Fingerprints of documents as sums of their paragraphs' hashes.

Each paragraph is hashed to a wide vector of small signed numbers, and a
document's fingerprint is their exact sum in each place.  The order of
paragraphs doesn't matter, and a paragraph is put in or taken out by adding or
subtracting its vector.  As unrelated vectors are nearly orthogonal, the angle
between two fingerprints tells how many paragraphs the documents share.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.llm.rows import fields, with_results

#: Places of a fingerprint.
WIDTH = 256

#: A paragraph ends with line ends or full stops, which belong to it.
PARAGRAPH = re.compile(r"[^\n.]*[\n.]+|[^\n.]+")


@lru_cache(maxsize=1 << 12)
def _hashed(paragraph: str) -> bytes:
    return hashlib.shake_128(paragraph.encode("utf-8", "surrogatepass")).digest(WIDTH)


def vector(paragraphs: Iterable[str]) -> np.ndarray:
    """The sum of the paragraphs' vectors; no paragraphs give zeros."""
    hashes = b"".join(map(_hashed, paragraphs))
    return np.frombuffer(hashes, np.int8).reshape(-1, WIDTH).sum(0, dtype=np.int64)


def fingerprint(text: str | None) -> np.ndarray:
    """A text's fingerprint; null counts as empty."""
    return vector(PARAGRAPH.findall(text or ""))


def edited(print_: np.ndarray, removed: Iterable[str] = (), added: Iterable[str] = ()) -> np.ndarray:
    """The fingerprint after taking out and putting in paragraphs."""
    return print_ - vector(removed) + vector(added)


def encoded(print_: np.ndarray) -> str:
    """Little-endian signed numbers in base64, all of the least size that holds each: 2, 4 or 8 bytes."""
    most = max(int(print_.max()), -1 - int(print_.min()))
    size = 2 if most < 1 << 15 else 4 if most < 1 << 31 else 8
    return base64.b64encode(print_.astype(f"<i{size}").tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    """The fingerprint that ``encoded`` wrote; the length tells the size of its numbers."""
    data = base64.b64decode(text)
    return np.frombuffer(data, f"<i{len(data) // WIDTH}").astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine of two fingerprints, from 0 to 1; 1 exactly if they are equal."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a.astype(float), b.astype(float)
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / size, 0.0), 1.0)) if size else 0.0


def with_fingerprints(df: DataFrame, texts: list[str]) -> DataFrame:
    """Every row (as struct ``row``) with the fingerprints of some text columns.

    ``prints`` has one fingerprint for each column of ``texts``, in order, and
    ``alike`` the likeness of the first to each.  Equal texts get equal
    fingerprints, null and empty texts that of no paragraphs.
    """

    def start():
        def work(*columns: pa.Array) -> list[pa.Array]:
            prints, alike = [], []
            for row in zip(*(c.to_pylist() for c in columns)):
                own = [fingerprint(text) for text in row]
                prints.append([encoded(p) for p in own])
                alike.append([likeness(own[0], p) for p in own])
            return [pa.array(prints, pa.list_(pa.string())), pa.array(alike, pa.list_(pa.float64()))]

        return work

    return with_results(df, texts, fields("prints array<string>, alike array<double>"), start)

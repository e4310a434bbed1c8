"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is gathered in tasks; its components are found
on the driver, where only a matrix of the vectors' length is needed.  The polar
factor of the covariance less a shift is the matrix sign function: it is 1 on
the space of components with more variance than the shift and -1 on the rest.
That splits the matrix in two, and each part is split again until single
components are left.  Polar factors come from the dynamically weighted Halley
iteration of Nakatsukasa, Bai and Gygi (2010), in its form with QR factors only.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.llm.rows import fields, with_results
from tapeline.llm.vectors import matrix, summed, usual_length

#: Components that whitened vectors keep.
COMPONENTS = 8

#: Rounding error of double numbers.
EPSILON = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix.

    ``least`` is a lower bound of the smallest singular value.  It starts at
    the rounding error, from where it reaches 1 in about six steps.
    """
    x, least, one = a / np.linalg.norm(a), EPSILON, np.eye(len(a))
    while 1 - least > 4 * EPSILON:
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        first = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - square) / (square * root)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q = np.linalg.qr(np.vstack([np.sqrt(third) * x, one]))[0]
        x = second / third * x + (first - second / third) / np.sqrt(third) * q[: len(a)] @ q[len(a) :].T
        least = min(1.0, least * (first + second * square) / (1 + third * square))
    return (x + x.T) / 2


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two spaces that ``a`` keeps apart, the one with the greater eigenvalues first.

    None if all eigenvalues are equal within rounding.  The shift is their
    mean, which lies between the smallest and the greatest; it moves a little
    if it hits an eigenvalue.
    """
    size, one = len(a), np.eye(len(a))
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * one) / size
    rng = np.random.default_rng(size)
    for move in (0.0, 0.3, -0.3, 0.15, -0.15, 0.45, -0.45):
        upper = (polar(a - (mean + move * spread) * one) + one) / 2
        rank = round(np.trace(upper))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) < 1e-10:
            basis = np.linalg.qr(upper @ rng.standard_normal((size, rank)))[0]
            basis = np.linalg.qr(upper @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def eigen(a: np.ndarray, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    A part whose entries off the diagonal are below ``least`` counts as split.
    """
    least = EPSILON * np.linalg.norm(a) if least is None else least
    parts = None if np.linalg.norm(a - np.diag(np.diag(a))) <= least else split(a)
    if parts is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    found = []
    for basis in parts:
        inner = basis.T @ a @ basis
        values, vectors = eigen((inner + inner.T) / 2, least)
        found.append((values, basis @ vectors))
    return np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])


@dataclass
class Whitening:
    """What whitening needs to know of ``n`` vectors of whole numbers.

    ``sums`` are their sums by dimension, ``axes`` the leading components as
    columns, ``variance`` those along them, and ``explained`` their shares.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    @property
    def length(self) -> int:
        return len(self.sums)

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded to whole numbers."""
        return np.round(self.sums / max(self.n, 1)).astype(np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, where only the last step rounds."""
        return (x - self.centre) - (self.sums - self.n * self.centre) / max(self.n, 1)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened vectors, one column for each component."""
        return self.centred(x) @ self.axes / np.sqrt(self.variance)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Squared distances from the mean times ``n`` squared, exactly.

        Each number is cut into a high and a low part, so that no sum of
        products of them exceeds 64 bits.
        """
        far = self.n * (x - self.centre) - (self.sums - self.n * self.centre)
        high, low = far >> 30, far & ((1 << 30) - 1)
        sums = ((p * q).sum(1).tolist() for p, q in ((high, high), (high, low), (low >> 15, low >> 15), (low >> 15, low & 32767), (low & 32767, low & 32767)))
        return [Decimal((a << 60) + (b << 31) + (c << 30) + (d << 16) + e) for a, b, c, d, e in zip(*sums)]


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn from every usable vector of ``vectors``, which holds lists of whole numbers.

    The first pass takes the sums, the second the products of entries less the
    mean.  Those are whole numbers too, so the order of tasks changes nothing.
    Components without variance are left out.
    """
    length = usual_length(vectors, vector)
    sums = summed(vectors, vector, length, lambda x: np.concatenate([[len(x)], x.sum(0)]), np.int64)
    n, sums = int(sums[0]), sums[1:]
    if not n:
        return Whitening(0, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    centre = np.round(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return (y.T @ y).ravel()

    rest = (sums - n * centre) / n
    covariance = summed(vectors, vector, length, products).reshape(length, length) / n - np.outer(rest, rest)
    values, axes = eigen(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > length * EPSILON * max(values.max(), 0)]
    return Whitening(n, sums, axes[:, order], values[order], values[order] / np.trace(covariance))


def identity_error(vectors: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry.

    Measured over all vectors; 0 without components.
    """
    size = len(model.variance)
    if not size:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    total = summed(vectors, vector, model.length, part) / model.n
    mean, products = total[:size], total[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def with_whitened(vectors: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Every row (as struct ``row``), its whitened vector and its ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared
    number of vectors, exactly.  Both are null where the vector is null, holds
    a null or a number that isn't finite, or has another length than most.
    Repeated rows count as often as they occur; an empty table stays empty.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(column: pa.Array) -> list[pa.Array]:
            good, x = matrix(column, sent.value.length)
            at = pa.array(np.where(good, np.cumsum(good) - 1, 0), mask=~good)
            white = sent.value.apply(x)
            rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            return [rows.take(at), pa.array(sent.value.deviations(x), pa.decimal128(38, 0)).take(at)]

        return work

    return with_results(vectors, [vector], fields("whitened array<double>, deviation decimal(38,0)"), start)

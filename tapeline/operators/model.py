"""Ordinary least squares with an intercept, from aggregated moments.

The design's cross-products are summed in one grouped pass over centred
data (means from a first pass), so any number of rows reduces to a
p x p system solved on the driver.  Centring keeps the sums well
conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ols(rows: DataFrame, features: Sequence[str], label: str) -> tuple[list[float] | None, float | None, int]:
    """``(coefficients, r2, n)``; coefficients are intercept first.

    Coefficients are None when the design is singular (fewer rows than
    terms, or a feature that is constant or collinear with others).
    """
    cols = [*features, label]
    means = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means["n"])
    p = len(features)
    if n == 0:
        return None, None, 0
    centred = [F.col(c) - F.lit(means[c]) for c in cols]
    sums = [
        F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)
    ]
    s = rows.agg(*sums).first()
    m = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            m[i, j] = m[j, i] = s[f"s{i}_{j}"] or 0.0
    xx, xy, yy = m[:p, :p], m[:p, p], m[p, p]
    if n <= p or np.linalg.matrix_rank(xx) < p:
        return None, None, n
    beta = np.linalg.solve(xx, xy)
    intercept = means[label] - sum(beta[k] * means[features[k]] for k in range(p))
    sse = yy - 2 * beta @ xy + beta @ xx @ beta
    r2 = None if yy == 0 else float(1 - sse / yy)
    return [float(intercept), *[float(b) for b in beta]], r2, n

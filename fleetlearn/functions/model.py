"""The 9-8-1 path-loss network as Spark column expressions.

Flat weight layout: W1 (9 x 8, row-major, W1[i, j] at 8*i + j), b1 at 72 + j,
W2 at 80 + j and b2 at 88. Scoring is plain column arithmetic, so it stays in
generated JVM code with no Python round trip. ``add_prediction`` computes it
in stages (standardized inputs, hidden units, output) so each weight is read
once per row and the generated code stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlearn.schema import N_HIDDEN, N_IN


def relu(x: Column) -> Column:
    """max(0, x) that keeps NULL as NULL (``greatest`` would turn it into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def _w(weights, k: int) -> Column:
    if isinstance(weights, (list, tuple)):
        return F.lit(float(weights[k]))
    return F.get(weights, k)


def predict(z: Sequence[Column], weights, n_in: int = N_IN, n_hidden: int = N_HIDDEN) -> Column:
    """b2 + sum_j W2[j] * relu(b1[j] + sum_i W1[i, j] * z_i), as one expression.

    ``weights`` is an array column or a list of numbers (then folded into literals).
    """
    b1 = n_in * n_hidden
    w2 = b1 + n_hidden
    out = _w(weights, w2 + n_hidden)
    for j in range(n_hidden):
        hidden = _w(weights, b1 + j)
        for i in range(n_in):
            hidden = hidden + _w(weights, n_hidden * i + j) * z[i]
        out = out + _w(weights, w2 + j) * relu(hidden)
    return out


def folded_weights(weights: Column, means: Column, scales: Column, n_in: int = N_IN, n_hidden: int = N_HIDDEN) -> Column:
    """The network with its scaler folded into the first layer, as one array.

    With z_i = (x_i - m_i) / s_i, the hidden pre-activation is
    b1_j - sum_i W1[i, j] m_i / s_i + sum_i (W1[i, j] / s_i) x_i, so scoring raw
    features needs only the folded weights. Computed once per model on the small
    model table; the row side then reads one array column.
    """
    b1 = n_in * n_hidden
    k1 = [F.get(weights, n_hidden * i + j) / F.get(scales, i) for i in range(n_in) for j in range(n_hidden)]
    kb = []
    for j in range(n_hidden):
        shift = F.get(weights, b1 + j)
        for i in range(n_in):
            shift = shift - F.get(weights, n_hidden * i + j) * F.get(means, i) / F.get(scales, i)
        kb.append(shift)
    rest = [F.get(weights, k) for k in range(b1 + n_hidden, b1 + 2 * n_hidden + 1)]
    return F.array(*k1, *kb, *rest)


def add_prediction(df: DataFrame, features: Sequence[str], folded: str = "_folded", name: str = "prediction",
                   n_hidden: int = N_HIDDEN) -> DataFrame:
    """Add the network's prediction for raw ``features`` from folded weights (see ``folded_weights``)."""
    n_in = len(features)
    w = F.col(folded)
    b1 = n_in * n_hidden
    hs = [f"_h{j}" for j in range(n_hidden)]
    hidden = {}
    for j in range(n_hidden):
        h = F.get(w, b1 + j)
        for i, f in enumerate(features):
            h = h + F.get(w, n_hidden * i + j) * F.col(f)
        hidden[hs[j]] = relu(h)
    d = df.withColumns(hidden)
    w2 = b1 + n_hidden
    out = F.get(w, w2 + n_hidden)
    for j in range(n_hidden):
        out = out + F.get(w, w2 + j) * F.col(hs[j])
    return d.withColumn(name, out).drop(*hs, folded)

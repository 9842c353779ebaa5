"""Least squares over any number of rows, from one aggregation."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.schema import FEATURES, TARGET


def fit_linear(rows: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """The linear formula with intercept that has the least squared error of ``target``.

    One row per term: its ``coefficient``, ``effect_db`` (coefficient times the
    feature's deviation, NULL for the intercept) and n, r2 and rmse of the whole
    formula. Rows reach the Spark driver as one row of means and covariances.
    Where features depend on each other, the smallest coefficients are taken.
    Without rows, all but ``n`` is NULL.
    """
    names = [*features, target]
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    n, terms = sums["n"], ["intercept", *features]
    schema = "term string, coefficient double, effect_db double, n bigint, r2 double, rmse double"
    if n == 0:
        return rows.sparkSession.createDataFrame([(t, None, None, 0, None, None) for t in terms], schema)
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = sums[f"c{i}_{j}"]
    mean = np.array([sums[f"m{i}"] for i in range(len(names))])
    spread = np.sqrt(np.diag(cov)[:-1])
    unit = np.where(spread > 0, spread, 1.0)
    effect = np.linalg.lstsq(cov[:-1, :-1] / np.outer(unit, unit), cov[:-1, -1] / unit, rcond=1e-12)[0]
    slope = effect / unit
    mse = max(0.0, float(cov[-1, -1] - 2 * slope @ cov[:-1, -1] + slope @ cov[:-1, :-1] @ slope))
    r2 = None if n < 2 else 1.0 if cov[-1, -1] == 0 else 1 - mse / float(cov[-1, -1])
    found = [(float(mean[-1] - slope @ mean[:-1]), None), *zip(slope.tolist(), (slope * spread).tolist())]
    return rows.sparkSession.createDataFrame([(t, c, e, n, r2, mse**0.5) for t, (c, e) in zip(terms, found)], schema)

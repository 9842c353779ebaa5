"""The linear path-loss formula against a plain least-squares fit of the same rows."""

import os

import numpy as np
import pytest

from fleetlearn.operators import clean, linear
from fleetlearn.schema import FEATURES, TARGET
from fleetlearn.sources.tables import load_table


def test_formula_matches_numpy(spark, data_dir):
    rows = clean.clean_readings(load_table(spark, os.path.join(data_dir, "sf0.001"), "readings"))
    got = {r["term"]: r for r in linear.fit_linear(rows).collect()}
    table = rows.select(*FEATURES, TARGET).toPandas().to_numpy(dtype=float)
    x, y = np.column_stack([np.ones(len(table)), table[:, :-1]]), table[:, -1]
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    assert [got[t]["coefficient"] for t in ("intercept", *FEATURES)] == pytest.approx(expected.tolist(), rel=1e-6, abs=1e-8)
    error = y - x @ expected
    assert got["snr"]["rmse"] == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-9)
    assert got["snr"]["r2"] == pytest.approx(1 - np.mean(error**2) / y.var(), rel=1e-9)
    assert got["snr"]["effect_db"] == pytest.approx(expected[-1] * table[:, 8].std(), rel=1e-6)


def test_dependent_features_and_no_rows(spark):
    names = ("a", "b")
    rows = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(5)], "a double, b double, y double")
    fit = linear.fit_linear(rows, names, "y").collect()
    assert fit[0]["r2"] == pytest.approx(1.0) and fit[0]["rmse"] == pytest.approx(0.0, abs=1e-6)
    assert [tuple(r) for r in linear.fit_linear(rows.limit(0), names, "y").collect()] == [(t, None, None, 0, None, None) for t in ("intercept", "a", "b")]

"""Scoring many model versions at once against scoring them row by row."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlearn.operators import nn, scoring
from fleetlearn.schema import FEATURES, TARGET
from fleetlearn.testing import normalized_rows


def _rows(spark, n, seed=0, constant=None):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 9)) * 3 + 10
    y = np.full(n, constant) if constant is not None else 90 + x @ np.linspace(-1, 1, 9) + rng.normal(size=n)
    data = [(i, "d", *map(float, x[i]), float(y[i])) for i in range(n)]
    cols = "reading_id bigint, dev_id string, " + ", ".join(f"{f} double" for f in FEATURES) + f", {TARGET} double"
    return spark.createDataFrame(data, cols).repartition(5)


def _models(spark, odd=True):
    rows = []
    for run in (1, 2):
        for step in (1, 2, 3):
            w = nn.glorot_init(10 * run + step, out_bias=85.0).tolist()
            rows.append((run, step, w, [10.0] * 9, [2.0 + 0.1 * i for i in range(9)]))
    if odd:
        # A version with a NaN weight scores NaN.
        bad = nn.glorot_init(99).tolist()
        bad[5] = float("nan")
        rows.append((3, 1, bad, [10.0] * 9, [1.0] * 9))
    return spark.createDataFrame(rows, "run bigint, step int, weights array<double>, means array<double>, scales array<double>")


def _by_key(df):
    return {(r["run"], r["step"]): r for r in df.collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_every_model_scores_every_row(spark, monkeypatch):
    rows, models = _rows(spark, 500), _models(spark)
    # One row lacks an input, and one run's models lack a weight.
    rows = rows.withColumn(FEATURES[2], F.when(F.col("reading_id") != 7, F.col(FEATURES[2])))
    gap = F.when(F.col("run") == 2, F.concat(F.slice("weights", 1, 88), F.array(F.lit(None).cast("double")))).otherwise(F.col("weights"))
    models = models.withColumn("weights", gap)
    monkeypatch.setattr(scoring, "SCORED_MODELS", 3)
    monkeypatch.setattr(scoring, "MOST_PREDICTIONS", 10)
    scored = scoring.score_readings(rows, models)
    assert "NestedLoopJoin" not in scored._jdf.queryExecution().toString()
    found = {(r["run"], r["step"], r["reading_id"]): r["prediction"] for r in scored.collect()}
    paired = scoring.with_predictions(scoring.attach_models(rows, models))
    expected = {(r["run"], r["step"], r["reading_id"]): r["prediction"] for r in paired.collect()}
    assert len(found) == 7 * 500 and found.keys() == expected.keys()
    assert all(_same(found[k], expected[k]) for k in expected)
    assert found[1, 1, 7] is None and found[2, 1, 8] is None and scoring.score_readings(rows, models.limit(0)).count() == 0


@pytest.mark.parametrize("constant", [None, 80.1])
def test_block_scoring_matches_row_scoring(spark, constant):
    rows, models = _rows(spark, 3000, constant=constant), _models(spark)
    fast = _by_key(scoring.step_curve(rows, models))
    paired = scoring.with_predictions(scoring.attach_models(rows, models))
    slow = _by_key(scoring.regression_metrics(paired, by=("run", "step")))
    assert set(fast) == set(slow) and len(fast) == 7
    for k in fast:
        assert fast[k]["n"] == slow[k]["n"] == 3000
        for c in ("r2", "rmse", "mae", "mse"):
            assert _same(fast[k][c], slow[k][c]), (k, c, fast[k][c], slow[k][c])
    if constant is not None:
        assert all(r["r2"] in (0.0, 1.0) or r["r2"] != r["r2"] for r in fast.values())


def test_curve_is_the_same_in_any_number_of_chunks(spark):
    rows, models = _rows(spark, 200), _models(spark)
    whole, parts = (_by_key(scoring.step_curve(rows, models, chunk=n)) for n in (100, 2))
    assert set(whole) == set(parts) and len(parts) == 7
    assert all(_same(whole[k][c], parts[k][c]) for k in whole for c in ("n", "r2", "rmse", "mae", "mse"))


def test_block_scoring_single_row_and_empty(spark):
    models = _models(spark, odd=False)
    one = _by_key(scoring.step_curve(_rows(spark, 1), models))
    assert all(r["n"] == 1 and r["r2"] is None for r in one.values())
    assert scoring.step_curve(_rows(spark, 1).limit(0), models).count() == 0


def test_block_scoring_without_versions(spark):
    empty = _models(spark, odd=False).limit(0)
    assert scoring.step_curve(_rows(spark, 10), empty).count() == 0


def test_reports_sum_blocks_as_they_sum_rows(spark, monkeypatch):
    """The reports over blocks hold no row per reading and model, and give what the rows give."""
    monkeypatch.setattr(scoring, "MOST_PREDICTIONS", 100)
    rows = _rows(spark, 600).withColumn("dev_id", F.when(F.col("reading_id") % 7 > 0, F.concat(F.lit("d"), F.col("reading_id") % 3)))
    models = _models(spark, odd=False).filter("step = 1")
    # The second run's model lacks a weight.
    gap = F.when(F.col("run") == 2, F.concat(F.slice("weights", 1, 88), F.array(F.lit(None).cast("double")))).otherwise(F.col("weights"))
    models = models.withColumn("weights", gap)
    blocks, scored = scoring.score_blocks(rows, models), scoring.score_readings(rows, models)
    for report, size in ((scoring.regression_metrics, 2), (scoring.device_metrics, 10), (scoring.residual_histogram, 160)):
        fast, slow = report(blocks), report(scored)
        assert "posexplode" not in fast._jdf.queryExecution().toString()
        found, expected = (normalized_rows([tuple(r) for r in d.select(*slow.columns).collect()]) for d in (fast, slow))
        assert found == expected and len(found) == size


def test_reports_hold_small_blocks_of_predictions(spark):
    """A task that sums errors never holds the predictions of a whole batch."""
    models = _models(spark, odd=False)
    scores = scoring.score_blocks(_rows(spark, 1), models)
    batch = pa.RecordBatch.from_pydict({f: np.linspace(0, 1, 10_000) for f in FEATURES})
    blocks = [(rows, p.size) for rows, _, p in scores.predict(batch)]
    assert max(size for _, size in blocks) <= nn.BLOCK_VALUES < sum(size for _, size in blocks) == 6 * 10_000
    assert [rows.start for rows, _ in blocks[1:]] == [rows.stop for rows, _ in blocks[:-1]]


def test_reports_over_stored_scores_read_no_predictions(spark, tmp_path):
    rows, models = _rows(spark, 300), _models(spark, odd=False).filter("step = 1")
    scores = scoring.score_blocks(rows, models)
    stored = scoring.store_scores(scores, str(tmp_path / "scores"))
    report = scoring.regression_metrics(stored)
    assert "predictions" not in report._jdf.queryExecution().executedPlan().toString() and "predictions" not in stored.rows.columns
    assert normalized_rows([tuple(r) for r in report.collect()]) == normalized_rows([tuple(r) for r in scoring.regression_metrics(scores).collect()])
    written = spark.read.parquet(str(tmp_path / "scores" / "rows"))
    assert written.count() == 300 and written.filter("size(predictions) = 2").count() == 300

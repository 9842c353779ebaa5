"""Scoring readings with stored models, and the accuracy reports built on it."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fleetlearn.functions.histogram import bin_index, widened_bounds
from fleetlearn.functions.model import add_prediction, folded_weights
from fleetlearn.operators import nn, reports
from fleetlearn.operators.reports import Scores
from fleetlearn.schema import DEVICE, FEATURES, N_HIDDEN, TARGET
from fleetlearn.session import scratch_path

# Most model rows broadcast to every task (about 1 KB each).
MAX_BROADCAST_MODELS = 20_000
# Models that score the readings in one pass, and the most predictions that a task hands over at once.
SCORED_MODELS = 2_000
MOST_PREDICTIONS = 500_000


def scaler_table(scalers: DataFrame, features=FEATURES) -> DataFrame:
    """Per run, ``means`` and ``scales`` arrays in model order (NULL where a feature is missing)."""
    per = scalers.dropDuplicates(["run", "feature"]).groupBy("run").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "mean"))).alias("_m"),
        F.map_from_entries(F.collect_list(F.struct("feature", "scale"))).alias("_s"),
    )
    return per.select(
        "run",
        F.array(*[F.col("_m")[f] for f in features]).alias("means"),
        F.array(*[F.col("_s")[f] for f in features]).alias("scales"),
    )


def final_versions(versions: DataFrame) -> DataFrame:
    """Each run's model version with the highest step: (run, step, weights)."""
    return versions.groupBy("run").agg(
        F.max("step").alias("step"), F.max_by("weights", "step").alias("weights")
    )


def complete_scaler(table: DataFrame) -> DataFrame:
    """Runs whose scaler has every feature."""
    ok = F.forall("means", lambda x: x.isNotNull()) & F.forall("scales", lambda x: x.isNotNull())
    return table.filter(ok)


def scoring_models(versions: DataFrame, scalers: DataFrame, final_only: bool = True) -> DataFrame:
    """Models ready to score: (run, step, weights, means, scales).

    ``final_only`` keeps each run's last version; otherwise every version with step >= 1.
    """
    chosen = final_versions(versions) if final_only else versions.filter(F.col("step") >= 1).select("run", "step", "weights")
    return chosen.join(complete_scaler(scaler_table(scalers)), on="run", how="inner")


def attach_models(rows: DataFrame, models: DataFrame, max_broadcast: int = MAX_BROADCAST_MODELS) -> DataFrame:
    """Pair every row with every model (each reading is scored by each model).

    The model table has one row per run (or per version): its weights with the
    scaler folded in (89 numbers).
    After its row count is checked against ``max_broadcast`` it is broadcast,
    so the readings stream through a nested-loop join in all their partitions.
    A larger model table is left to the planner (a partitioned product).
    """
    flat = models.select(
        *[c for c in models.columns if c not in ("weights", "means", "scales")],
        folded_weights(F.col("weights"), F.col("means"), F.col("scales")).alias("_folded"),
    )
    if models.count() <= max_broadcast:
        flat = F.broadcast(flat)
    return rows.join(flat, how="inner")


def with_predictions(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Add ``prediction`` to rows carrying a model (see ``attach_models``)."""
    return add_prediction(rows, list(features))


def _network_array(folded: list) -> tuple[np.ndarray, np.ndarray]:
    """Folded weights as one array, a row per model, and which models have all of them (others get NaN)."""
    size = (len(FEATURES) + 2) * N_HIDDEN + 1
    known = np.array([w is not None and None not in w for w in folded], dtype=bool)
    rows = [w if ok else [np.nan] * size for w, ok in zip(folded, known)]
    return np.array(rows, dtype=float).reshape(len(folded), size), known


def _predictor(folded: list) -> Callable[[pa.RecordBatch], Iterator[tuple[slice, slice, np.ndarray]]]:
    """What gives a batch's predictions with each model's folded weights, see ``Scores``."""
    weights, known = _network_array(folded)

    def predict(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice, np.ndarray]]:
        inputs, absent = [batch.column(f) for f in FEATURES], None
        if not known.all() or any(c.null_count for c in inputs):
            absent = np.any([c.is_null().to_numpy(zero_copy_only=False) for c in inputs], axis=0)
        for rows, models, p in nn.predict_each(weights, np.column_stack([c.to_numpy(zero_copy_only=False) for c in inputs]).astype(float)):
            yield rows, models, p if absent is None else np.ma.array(p, mask=absent[rows, None] | ~known[models])

    return predict


def _predict_batches(predict: Callable, n_models: int, keep: list[str]):
    """Arrow batches with columns ``keep`` and ``predictions``, one number per model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, MOST_PREDICTIONS // max(1, n_models))
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                out, missing = np.empty((batch.num_rows, n_models)), None
                for rows, models, p in predict(batch):
                    out[rows, models] = np.ma.getdata(p)
                    if np.ma.isMaskedArray(p):
                        missing = np.zeros(out.shape, dtype=bool) if missing is None else missing
                        missing[rows, models] = p.mask
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * n_models
                made = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel(), mask=None if missing is None else missing.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), made], names=[*keep, "predictions"])

    return run


def score_readings(clean: DataFrame, models: DataFrame, keep=(DEVICE,)) -> DataFrame:
    """(run, step, reading_id, ..., exp_pl, prediction, residual) for every model and clean row.

    Each task predicts its rows with all models in blocks of matrix products and
    hands over one array per row, which is then laid out as one row per model.
    Models are taken ``SCORED_MODELS`` at a time.
    """
    columns = ["reading_id", *keep, TARGET]
    schema = ", ".join(f"`{c}` {clean.schema[c].dataType.simpleString()}" for c in columns) + ", predictions array<double>"
    rows = clean.select(*columns, *FEATURES)
    chosen = models.select("run", "step", folded_weights(F.col("weights"), F.col("means"), F.col("scales")).alias("w")).collect()
    parts = []
    for start in range(0, max(1, len(chosen)), SCORED_MODELS):
        part = chosen[start : start + SCORED_MODELS]
        wide = rows.mapInArrow(_predict_batches(_predictor([m["w"] for m in part]), len(part), columns), schema)
        name = lambda c: F.get(F.lit([m[c] for m in part]).cast(f"array<{models.schema[c].dataType.simpleString()}>"), F.col("_model")).alias(c)
        each = wide.select(*columns, F.posexplode("predictions").alias("_model", "prediction"))
        parts.append(each.select(name("run"), name("step"), *columns, "prediction", (F.col("prediction") - F.col(TARGET)).alias("residual")))
    return reduce(DataFrame.unionByName, parts)


def score_blocks(clean: DataFrame, models: DataFrame, keep=(DEVICE,)) -> Scores:
    """What ``score_readings`` gives, kept as arrays for the reports below, which need sums of it only."""
    chosen = models.select("run", folded_weights(F.col("weights"), F.col("means"), F.col("scales")).alias("w")).collect()
    return Scores(clean.select("reading_id", *keep, TARGET, *FEATURES), [m["run"] for m in chosen], FEATURES, _predictor([m["w"] for m in chosen]))


def store_scores(scores: Scores, path: str) -> Scores:
    """Write the scored rows, and take them from there.

    ``path`` gets a table ``rows``, with each reading's ``predictions`` as an
    array, and a table ``runs``, which tells at which ``place`` a run's stand.
    Reports over the result read the stored inputs and predict again, which takes
    far less than reading a number for every reading and run.
    """
    spark, columns = scores.rows.sparkSession, scores.rows.columns
    wide = StructType([*scores.rows.schema.fields, StructField("predictions", ArrayType(DoubleType()))])
    spark.createDataFrame(list(enumerate(scores.runs)), "place int, run bigint").write.parquet(os.path.join(path, "runs"))
    scores.rows.mapInArrow(_predict_batches(scores.predict, len(scores.runs), columns), wide).write.parquet(os.path.join(path, "rows"))
    return replace(scores, rows=spark.read.schema(wide).parquet(os.path.join(path, "rows")).drop("predictions"))


def r2_from(sse: Column, sst: Column, n: Column) -> Column:
    """1 - SSE/SST; for SST = 0 it is 1 when SSE = 0 else 0; NULL under two rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - sse / sst)
    )


def error_stats(y: Column, pred: Column) -> list[Column]:
    """Partial-aggregable error statistics: n, SSE, SAE, mean of y and its M2."""
    e = pred - y
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ]


def regression_metrics(scored: DataFrame | Scores, by=("run",)) -> DataFrame:
    """n, R squared, RMSE and MAE per group of scored rows (per run for ``Scores``)."""
    if isinstance(scored, Scores):
        s = reports.error_sums(scored).groupBy(*by).agg(*reports.summed_error_stats())
    else:
        s = scored.groupBy(*by).agg(*error_stats(F.col(TARGET), F.col("prediction")))
    return s.select(
        *by,
        "n",
        r2_from(F.col("sse"), F.col("sst"), F.col("n")).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        (F.col("sse") / F.col("n")).alias("mse"),
    )


def device_metrics(scored: DataFrame | Scores, key: str = DEVICE, by=("run",)) -> DataFrame:
    """Per group and device: n, R squared with the device's own mean, RMSE.

    Adds one row per group with the key NULL: global R squared and pooled RMSE
    = sqrt(sum SSE / sum n). Both levels come from one aggregation over two
    grouping sets, so the scored rows are computed and read once, and each
    level's R squared uses that level's own mean.
    """
    by = list(by)
    if isinstance(scored, Scores):
        rows, sums = reports.error_sums(reports.by_group(scored, key), key), reports.summed_error_stats()
    else:
        rows, sums = scored, error_stats(F.col(TARGET), F.col("prediction"))
    stats = rows.groupingSets([[*by, key], by], *by, key).agg(*sums)
    return stats.select(
        *by,
        key,
        "n",
        r2_from(F.col("sse"), F.col("sst"), F.col("n")).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )


def compare_device_metrics(metrics: DataFrame, run_a: int, run_b: int, key: str = DEVICE) -> DataFrame:
    """Two runs side by side per device, plus a row (key NULL) of plain mean R squared."""
    dev = metrics.filter(F.col(key).isNotNull() & F.col("run").isin(run_a, run_b))

    def pick(run, c: str) -> Column:
        return F.max(F.when(F.col("run") == F.lit(run), F.col(c)))

    # One aggregation lays the two runs side by side (a device seen by one run
    # only gets NULLs for the other), and every later branch reads this one
    # subtree, so Spark computes it once.
    both = dev.groupBy(key).agg(
        pick(run_a, "n").alias("n_a"), pick(run_a, "r2").alias("r2_a"), pick(run_a, "rmse").alias("rmse_a"),
        pick(run_b, "n").alias("n_b"), pick(run_b, "r2").alias("r2_b"), pick(run_b, "rmse").alias("rmse_b"),
    )
    rows = both.select(
        key,
        F.coalesce("n_a", "n_b").alias("n"),
        "r2_a",
        "rmse_a",
        "r2_b",
        "rmse_b",
        (F.col("r2_b") - F.col("r2_a")).alias("r2_gain"),
    )
    means = rows.agg(
        F.sum("n").alias("n"), F.avg("r2_a").alias("r2_a"), F.avg("r2_b").alias("r2_b")
    ).select(
        F.lit(None).cast("string").alias(key),
        "n",
        "r2_a",
        F.lit(None).cast("double").alias("rmse_a"),
        "r2_b",
        F.lit(None).cast("double").alias("rmse_b"),
        (F.col("r2_b") - F.col("r2_a")).alias("r2_gain"),
    )
    return rows.unionByName(means)


def equal_width_histogram(df: DataFrame, value: str, by, bins: int, few_groups: bool = False, weight: Column | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per group over the group's own range.

    Empty bins are included with count 0; the maximum goes in the last bin.
    Bounds come from one aggregate, bins from a second one; both are grouped
    aggregations with map-side partial steps. ``few_groups`` says that the
    groups are few however large the data, so their bounds are broadcast.
    ``weight`` is how many values a row stands for (default 1).
    """
    by = list(by)
    weight = F.lit(1) if weight is None else weight
    bounds = df.groupBy(*by).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"), (F.sum(F.col(value) * weight) / F.sum(weight)).alias("_mean"))
    lo, hi = widened_bounds(F.col("_lo0"), F.col("_hi0"))
    bounds = bounds.withColumns({"_lo": lo, "_hi": hi})
    counts = (
        df.join(F.broadcast(bounds) if few_groups else bounds, on=by, how="inner")
        .withColumn("bin", bin_index(F.col(value), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*by, "bin")
        .agg(F.sum(weight).alias("count"))
    )
    return _all_bins(bounds, counts, by, bins)


def _all_bins(bounds: DataFrame, counts: DataFrame, by: list[str], bins: int) -> DataFrame:
    """Every bin of each group, with its limits and its count or 0."""
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = bounds.select(*by, "_lo", "_hi", "_mean", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=[*by, "bin"], how="left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * width).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_mean").alias("mean"),
    )


def device_target_histogram(clean: DataFrame, bins: int = 50, key: str = DEVICE) -> DataFrame:
    """Histogram of each device's clean path loss over its own range.

    Rows are counted per device and value first. A busy device has many rows but
    few distinct values, so only those counts meet the device's bounds.
    """
    values = clean.groupBy(key, TARGET).agg(F.count(F.lit(1)).alias("_rows"))
    return equal_width_histogram(values, TARGET, [key], bins, weight=F.col("_rows")).drop("mean")


def residual_histogram(scored: DataFrame | Scores, bins: int = 80) -> DataFrame:
    """Histogram of prediction minus actual per run, with the run's mean residual."""
    if isinstance(scored, Scores):
        lo, hi = widened_bounds(F.col("lo"), F.col("hi"))
        limits = lambda found: found.select("run", lo.alias("_lo"), hi.alias("_hi"), (F.col("total") / F.col("n")).alias("_mean"))
        bounds, counts = reports.counted_cells(scored, lambda p, y: p - y, limits, lambda p, y, lo, hi: reports.bin_numbers(p - y, lo, hi, bins), bins)
        h = _all_bins(bounds, counts.withColumnRenamed("cell", "bin"), ["run"], bins)
    else:
        h = equal_width_histogram(scored, "residual", ["run"], bins, few_groups=True)
    return h.withColumnRenamed("mean", "mean_residual")


def prediction_grid(scored: Scores, bins: int = 50) -> DataFrame:
    """Counts of (actual, predicted) cells on a shared square grid per run.

    Limits are [min - 2, max + 2] over both axes together; only non-empty cells.
    """
    limits = lambda found: found.select("run", (F.least("lo_y", "lo") - 2.0).alias("_lo"), (F.greatest("hi_y", "hi") + 2.0).alias("_hi"))
    cells = lambda p, y, lo, hi: reports.bin_numbers(y, lo, hi, bins) * bins + reports.bin_numbers(p, lo, hi, bins)
    _, counts = reports.counted_cells(scored, lambda p, y: p, limits, cells, bins * bins)
    return counts.select("run", F.floor(F.col("cell") / bins).cast("int").alias("actual_bin"), (F.col("cell") % bins).alias("predicted_bin"), "count")


def target_profile(clean: DataFrame, key: str = DEVICE) -> DataFrame:
    """Rows, devices, min, max, mean and sample deviation of the target, per device and overall."""
    y = F.col(TARGET)
    return clean.rollup(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("devices"),
        F.min(y).alias("min_pl"),
        F.max(y).alias("max_pl"),
        F.avg(y).alias("mean_pl"),
        F.stddev_samp(y).alias("std_pl"),
    )


def approx_quantiles(clean: DataFrame, probs=(0.25, 0.5, 0.75, 0.95), key: str = DEVICE, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the target per device (a mergeable sketch, rank error about rows/accuracy)."""
    q = F.percentile_approx(TARGET, list(probs), accuracy)
    out = clean.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(key, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _curve_kernel(weights: np.ndarray, features, target: str):
    """Per-partition sums for many models at once: rows x models as matrix products.

    ``weights`` has one row of folded weights per model. Accumulates over the
    partition's Arrow batches and yields one row per model: n, SSE, SAE, and the
    sum, centered sum of squares, minimum and maximum of the target.
    """
    n_models = len(weights)
    cols = list(features)

    def kernel(batches):
        n, sum_y, m2_y = 0, 0.0, 0.0
        lo_y, hi_y = np.inf, -np.inf
        sse = np.zeros(n_models)
        sae = np.zeros(n_models)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            y = pdf[target].to_numpy(dtype=float)
            for rows, models, e in nn.predict_each(weights, pdf[cols].to_numpy(dtype=float)):
                e -= y[rows, None]
                sse[models] += np.einsum("nm,nm->m", e, e)
                sae[models] += np.abs(e, out=e).sum(axis=0)
            # Chan's merge of the batch's mean and centered sum of squares.
            nb, mb = len(y), float(y.mean())
            m2b = float(((y - mb) ** 2).sum())
            mean = sum_y / n if n else 0.0
            m2_y += m2b + (mb - mean) ** 2 * n * nb / (n + nb)
            n += nb
            sum_y += float(y.sum())
            lo_y, hi_y = min(lo_y, float(y.min())), max(hi_y, float(y.max()))
        if n:
            yield pd.DataFrame(
                {
                    # NaN travels as a flag: Arrow reads a pandas NaN as NULL.
                    "_m": np.arange(n_models, dtype=np.int32), "n": n, "nan": np.isnan(sse),
                    "sse": np.nan_to_num(sse, nan=0.0), "sae": np.nan_to_num(sae, nan=0.0),
                    "sum_y": sum_y, "m2_y": m2_y, "min_y": lo_y, "max_y": hi_y,
                }
            )

    return kernel


CURVE_SCHEMA = "run bigint, step int, n bigint, r2 double, rmse double, mae double, mse double"


def step_curve(clean: DataFrame, models: DataFrame, features=FEATURES, chunk: int = MAX_BROADCAST_MODELS) -> DataFrame:
    """Per (run, step): n, R squared, RMSE, MAE and MSE of that version over the given rows.

    Every row is scored by every model version. Versions are taken ``chunk`` at
    a time (about 1 KB each), so what every task receives is bounded however
    many versions there are. Rows need all features and the target (clean rows
    have them); they are cleaned once, and each chunk's few result rows are
    written before the next.
    """
    spark = clean.sparkSession
    flat = models.select("run", "step", folded_weights(F.col("weights"), F.col("means"), F.col("scales")).alias("w"))
    versions = flat.toLocalIterator()
    rows = clean.select(*features, TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    path = scratch_path(spark, "curve")
    spark.createDataFrame([], CURVE_SCHEMA).write.parquet(path)
    while chosen := list(itertools.islice(versions, chunk)):
        _score_versions(rows, chosen, features).write.mode("append").parquet(path)
    rows.unpersist()
    return spark.read.schema(CURVE_SCHEMA).parquet(path)


def _score_versions(clean: DataFrame, chosen: list, features) -> DataFrame:
    """The curve of the given versions ``(run, step, w)``.

    Each task multiplies its rows by all of them in blocks (a matrix product
    instead of one joined row per pair) and emits one partial row per version,
    which Spark sums, so the product of rows and versions is neither
    materialized nor shuffled.
    """
    weights, known = _network_array([r["w"] for r in chosen])
    keys = clean.sparkSession.createDataFrame(
        [(i, r["run"], r["step"], bool(ok)) for i, (r, ok) in enumerate(zip(chosen, known))],
        "_m int, run bigint, step int, _valid boolean",
    )
    partial = clean.select(*features, TARGET).mapInPandas(
        _curve_kernel(weights, features, TARGET), "_m int, n bigint, nan boolean, sse double, sae double, sum_y double, m2_y double, min_y double, max_y double"
    )
    # Merge the per-partition target statistics: SST = sum(m2 + sum_y^2 / n) - S^2 / N,
    # exactly 0 for a constant target.
    sums = partial.groupBy("_m").agg(
        F.sum("n").alias("n"),
        F.bool_or("nan").alias("_nan"),
        F.sum("sse").alias("sse"),
        F.sum("sae").alias("sae"),
        F.sum("sum_y").alias("_s"),
        F.sum(F.col("m2_y") + F.col("sum_y") * F.col("sum_y") / F.col("n")).alias("_q"),
        F.min("min_y").alias("_lo"),
        F.max("max_y").alias("_hi"),
    )
    out = sums.join(F.broadcast(keys), on="_m", how="inner")
    valid = F.col("_valid")
    nan = F.lit(float("nan"))
    sse = F.when(valid, F.when(F.col("_nan"), nan).otherwise(F.col("sse")))
    sae = F.when(valid, F.when(F.col("_nan"), nan).otherwise(F.col("sae")))
    spread = F.greatest(F.col("_q") - F.col("_s") * F.col("_s") / F.col("n"), F.lit(0.0))
    sst = F.when(F.col("_lo") == F.col("_hi"), F.lit(0.0)).otherwise(spread)
    return out.select(
        "run",
        "step",
        "n",
        r2_from(sse, sst, F.col("n")).alias("r2"),
        F.sqrt(sse / F.col("n")).alias("rmse"),
        (sae / F.col("n")).alias("mae"),
        (sse / F.col("n")).alias("mse"),
    )

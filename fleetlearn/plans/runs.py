"""Jobs over training runs, their logs, versions and exports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlearn.operators import runs as runs_op
from fleetlearn.plans.common import Tables
from fleetlearn.session import scratch_path
from fleetlearn.sources import sinks


def _latest(spark: SparkSession, base: str) -> DataFrame:
    return runs_op.training_log_latest(Tables(spark, base).training_log)


def training_log_latest(spark: SparkSession, base: str) -> DataFrame:
    """One metric row per run and step: the latest logged one."""
    return _latest(spark, base)


LATEST_LOG_CTE = """
latest AS (
  SELECT run, step, arg_max(train_loss, logged_at) AS train_loss, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(train_r2, logged_at) AS train_r2, arg_max(val_r2, logged_at) AS val_r2, max(logged_at) AS logged_at,
         count(*) - 1 AS relogged
  FROM training_log GROUP BY run, step
),
fin AS (
  SELECT run, max(step) AS final_step, arg_max(val_loss, step) AS final_val_loss, arg_max(val_r2, step) AS final_val_r2
  FROM latest GROUP BY run
)
"""

TRAINING_LOG_LATEST_SQL = f"WITH {LATEST_LOG_CTE} SELECT * FROM latest"


def early_stopping(spark: SparkSession, base: str, patience: int = 8) -> DataFrame:
    """Each run's stop step under the patience rule, and its best step up to then."""
    return runs_op.early_stopping(_latest(spark, base), patience)


EARLY_STOPPING_SQL = f"""
WITH {LATEST_LOG_CTE},
i AS (
  SELECT run, step, val_loss,
         val_loss IS NOT NULL AND (min(val_loss) OVER (PARTITION BY run ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
             OR val_loss < min(val_loss) OVER (PARTITION BY run ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS imp
  FROM latest
),
l AS (
  SELECT *, coalesce(max(CASE WHEN imp THEN step END) OVER (PARTITION BY run ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp
  FROM i
),
st AS (SELECT run, coalesce(min(step) FILTER (WHERE step - last_imp >= 8), max(step)) AS stop_step FROM l GROUP BY run),
b AS (SELECT l.run, max(step) AS best_step, arg_max(val_loss, step) AS best_val_loss FROM l JOIN st USING (run) WHERE imp AND step <= stop_step GROUP BY l.run)
SELECT st.run, CAST(stop_step AS INTEGER) AS stop_step, CAST(best_step AS INTEGER) AS best_step, best_val_loss
FROM st LEFT JOIN b USING (run)
"""


def best_run(spark: SparkSession, base: str) -> DataFrame:
    """The run with the highest final validation R squared."""
    return runs_op.best_run(_latest(spark, base), Tables(spark, base).runs)


BEST_RUN_SQL = f"""
WITH {LATEST_LOG_CTE}
SELECT f.run, r.kind, r.local_epochs, f.final_val_r2 FROM fin f LEFT JOIN runs r USING (run)
WHERE f.final_val_r2 IS NOT NULL ORDER BY f.final_val_r2 DESC, f.run LIMIT 1
"""


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Final run results and outside baselines as shares of the best central R squared."""
    t = Tables(spark, base)
    return runs_op.model_comparison(_latest(spark, base), t.runs, t.baseline_scores)


MODEL_COMPARISON_SQL = f"""
WITH {LATEST_LOG_CTE},
rr AS (
  SELECT 'run ' || CAST(f.run AS VARCHAR) AS model, r.kind AS source, f.final_val_r2 AS r2, sqrt(f.final_val_loss) AS rmse, r.kind = 'central' AS central
  FROM fin f LEFT JOIN runs r USING (run) WHERE f.final_val_r2 IS NOT NULL
),
allr AS (SELECT model, source, r2, rmse FROM rr UNION ALL SELECT model_name, source, r2, rmse_db FROM baseline_scores),
ref AS (SELECT max(r2) FILTER (WHERE central) AS ref FROM rr)
SELECT model, source, r2, rmse, r2 / ref AS ratio, 100 * (1 - r2 / ref) AS drop_pct FROM allr, ref
"""


def convergence_table(spark: SparkSession, base: str) -> DataFrame:
    """Validation R squared at round 1 and every fifth round per local-epoch setting."""
    return runs_op.convergence_table(_latest(spark, base), Tables(spark, base).runs)


CONVERGENCE_TABLE_SQL = f"""
WITH {LATEST_LOG_CTE},
d AS (SELECT l.step AS round, r.local_epochs, l.val_r2 FROM latest l JOIN runs r USING (run)
      WHERE r.kind = 'federated' AND (l.step = 1 OR l.step % 5 = 0))
SELECT round, avg(val_r2) FILTER (WHERE local_epochs = 1) AS e1_r2, avg(val_r2) FILTER (WHERE local_epochs = 3) AS e3_r2,
       avg(val_r2) FILTER (WHERE local_epochs = 5) AS e5_r2
FROM d GROUP BY round
"""


def run_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One nested record per run, written as JSON records and returned."""
    t = Tables(spark, base)
    report = runs_op.run_report(t.runs, _latest(spark, base), t.model_versions)
    out = out or scratch_path(spark, "run_report")
    sinks.write_json_records(report, out)
    return spark.read.schema(report.schema).json(out)


RUN_REPORT_SQL = f"""
WITH {LATEST_LOG_CTE},
best AS (SELECT run, arg_min(step, (val_loss, step)) AS best_step FROM latest WHERE val_loss IS NOT NULL GROUP BY run),
ver AS (SELECT run, count(*) AS n_versions, len(arg_max(weights, step)) AS weight_count FROM model_versions GROUP BY run)
SELECT r.run,
       map_from_entries(list_filter([('kind', r.kind), ('local_epochs', CAST(r.local_epochs AS VARCHAR)),
                                     ('steps', CAST(r.steps AS VARCHAR)), ('batch_size', CAST(r.batch_size AS VARCHAR)),
                                     ('learning_rate', CAST(r.learning_rate AS VARCHAR))], lambda e: e[2] IS NOT NULL)) AS settings,
       CAST(f.final_step AS INTEGER) AS final_step, f.final_val_loss, f.final_val_r2, CAST(b.best_step AS INTEGER) AS best_step,
       coalesce(v.n_versions, 0) AS n_versions, CAST(v.weight_count AS INTEGER) AS weight_count
FROM runs r LEFT JOIN fin f USING (run) LEFT JOIN best b USING (run) LEFT JOIN ver v USING (run)
"""

METRICS_SCHEMA = T.StructType(
    [T.StructField("step", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in ("train_loss", "val_loss", "train_r2", "val_r2", "train_rmse", "val_rmse")]
    + [T.StructField("run", T.LongType())]
)


def metrics_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-step training metrics of every run written as CSV, one folder per run, read back."""
    metrics = runs_op.epoch_metrics(_latest(spark, base))
    out = out or scratch_path(spark, "metrics_export")
    sinks.write_csv_by(metrics, out, "run")
    back = sinks.read_csv(spark, out, METRICS_SCHEMA)
    return back.select("run", "step", "train_loss", "val_loss", "train_r2", "val_r2", "train_rmse", "val_rmse")


METRICS_EXPORT_SQL = f"""
WITH {LATEST_LOG_CTE}
SELECT run, step, train_loss, val_loss, train_r2, val_r2, sqrt(train_loss) AS train_rmse, sqrt(val_loss) AS val_rmse FROM latest
"""


def model_bundle_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each run's final model with its scaler in feature order, stored partitioned by run."""
    t = Tables(spark, base)
    bundles = runs_op.model_bundles(t.model_versions, t.scalers)
    out = out or scratch_path(spark, "model_bundles")
    sinks.write_partitioned_parquet(bundles, out, "run")
    back = spark.read.parquet(out)
    return back.select(F.col("run").cast("bigint"), "step", "features", "means", "scales", "weights")


MODEL_BUNDLE_EXPORT_SQL = """
WITH fin AS (SELECT run, max(step) AS step, arg_max(weights, step) AS weights FROM model_versions GROUP BY run),
sc AS (SELECT DISTINCT run, feature, mean, scale FROM scalers),
f AS (SELECT unnest(['log_distance', 'W_brick', 'W_wood', 'co2', 'humidity', 'pm25', 'pressure', 'temperature', 'snr']) AS feature,
             unnest(range(9)) AS pos)
SELECT fin.run, CAST(fin.step AS INTEGER) AS step, list(f.feature ORDER BY f.pos) AS features,
       list(sc.mean ORDER BY f.pos) AS means, list(sc.scale ORDER BY f.pos) AS scales, any_value(fin.weights) AS weights
FROM fin CROSS JOIN f LEFT JOIN sc ON sc.run = fin.run AND sc.feature = f.feature
GROUP BY fin.run, fin.step
"""

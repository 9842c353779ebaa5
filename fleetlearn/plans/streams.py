"""Streaming jobs over the readings and transmission tables.

Each job reads its table as a file stream, runs until everything available is
processed (``availableNow``), appends results exactly once to a Parquet table
through its checkpoint, and returns that table. Passing the same ``out`` and
``checkpoint`` again resumes where the previous run stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.operators import training as tr
from fleetlearn.plans.common import Tables
from fleetlearn.schema import DEVICE, FEATURES
from fleetlearn.session import scratch_path
from fleetlearn.streaming.batches import BATCH_SCHEMA, training_batches_stream
from fleetlearn.streaming.link_health import DELAY_SECONDS, latest_health, link_health_stream
from fleetlearn.streaming.rounds import STAGED_SCHEMA, close_rounds, stage_batches
from fleetlearn.streaming.scoring import clean_stream, score_stream
from fleetlearn.streaming.sources import in_time_order, read_parquet_stream, run_to_parquet, store_once, table_or_empty


#: Files of transmissions in one micro-batch; bounds what one device's state step holds.
LINK_FILES = 64
#: Clean readings in one step of the training-batch streams, rounded up to whole days.
STEP_ROWS = 5_000_000


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return out or os.path.join(root, "out"), checkpoint or os.path.join(root, "checkpoint")


def _source(spark: SparkSession, base: str, table: str, source: str | None, max_files: int | None) -> DataFrame:
    return read_parquet_stream(spark, source or os.path.join(base, f"{table}.parquet"), max_files)


def stream_scoring(spark: SparkSession, base: str, run: int | None = None, out: str | None = None,
                   checkpoint: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score each clean reading as it arrives with a run's final model and scaler.

    By default the lowest run id. Pressure is always scaled by 3.125 on a
    stream; repeated uploads are scored once.
    """
    t = Tables(spark, base)
    if run is None:
        run = t.model_versions.agg(F.min("run")).first()[0]
    model = t.model_versions.filter(F.col("run") == run).orderBy(F.desc("step")).first()
    sc = {r["feature"]: (r["mean"], r["scale"]) for r in t.scalers.filter(F.col("run") == run).collect()}
    means, scales = [sc[f][0] for f in FEATURES], [sc[f][1] for f in FEATURES]
    out, checkpoint = _paths(spark, "stream_scoring", out, checkpoint)
    scored = score_stream(clean_stream(_source(spark, base, "readings", source, max_files)), list(model["weights"]), means, scales)
    return store_once(scored, out, checkpoint).select("reading_id", DEVICE, "ts", "prediction", "residual")


def _clean_rows(spark: SparkSession, base: str, out: str, checkpoint: str, source: str | None, max_files: int | None) -> DataFrame:
    """Clean readings, stored once each beside ``out``."""
    rows = clean_stream(_source(spark, base, "readings", source, max_files))
    return store_once(rows, f"{out}_readings", f"{checkpoint}_readings")


def _health(spark: SparkSession, base: str, name: str, interval_s: float, delay_s: float, out, checkpoint, source, max_files) -> DataFrame:
    out, checkpoint = _paths(spark, name, out, checkpoint)
    health = link_health_stream(_source(spark, base, "transmissions", source, max_files), interval_s, delay_s=delay_s)
    run_to_parquet(health, out, checkpoint)
    return latest_health(spark.read.parquet(out))


def stream_link_health(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None,
                       source: str | None = None, max_files: int | None = LINK_FILES, show_late: bool = False,
                       delay_s: float = DELAY_SECONDS) -> DataFrame:
    """Running delivery counts and link state of every transmission, kept across micro-batches.

    Counts follow time where a transmission arrives up to ``delay_s`` after later
    ones of its device. With ``show_late``, ``late`` marks those that came later
    than that; they are counted as they arrive.
    """
    h = _health(spark, base, "stream_link_health", 600.0, delay_s, out, checkpoint, source, max_files)
    late = ["late"] if show_late else []
    return h.select("tx_id", "device_id", "ts", "prior_sent", "prior_acked", "state", "turned_poor", *late)


def stream_status_alerts(spark: SparkSession, base: str, interval_s: float = 600.0, out: str | None = None,
                         checkpoint: str | None = None, source: str | None = None, max_files: int | None = LINK_FILES,
                         delay_s: float = DELAY_SECONDS) -> DataFrame:
    """Status messages: when a device's link turns poor or the interval since its last message passed."""
    h = _health(spark, base, "stream_status_alerts", interval_s, delay_s, out, checkpoint, source, max_files)
    return h.filter(F.col("alert").isNotNull()).select("tx_id", "device_id", "ts", "state", F.col("alert").alias("reason"))


def stream_training_batches(spark: SparkSession, base: str, period_s: float = 613_440, capacity: int = 144,
                            min_samples: int = 144, out: str | None = None, checkpoint: str | None = None,
                            source: str | None = None, max_files: int | None = None, step_rows: int = STEP_ROWS) -> DataFrame:
    """Per device, a training batch of its latest buffered readings every 7.1 days once enough arrived.

    Clean readings are stored first and then streamed in order of time, a few
    days in each step, so the batches do not depend on how the files were cut.
    """
    out, checkpoint = _paths(spark, "stream_training_batches", out, checkpoint)
    stored = _clean_rows(spark, base, out, checkpoint, source, max_files)
    for rows in in_time_order(stored, f"{out}_steps", step_rows):
        run_to_parquet(training_batches_stream(rows, period_s, capacity, min_samples), out, checkpoint)
    return table_or_empty(spark, out, BATCH_SCHEMA)


def stream_federated_rounds(spark: SparkSession, base: str, local_epochs: int = 3, seed: int = 42,
                            out: str | None = None, checkpoint: str | None = None, source: str | None = None,
                            max_files: int | None = None, step_rows: int = STEP_ROWS) -> DataFrame:
    """Train on streamed device batches and publish one global model version per round.

    Readings stream into per-device training batches (as in
    ``stream_training_batches``). A round covers the batches released in one
    period of 7.1 days and closes once a reading from after that period is there;
    rounds are trained in order of time. Training starts from the first version of
    the lowest federated run and uses its scaler.
    """
    t = Tables(spark, base)
    run = t.runs.filter(F.col("kind") == "federated").agg(F.min("run")).first()[0]
    start = t.model_versions.filter((F.col("run") == run) & (F.col("step") == 0)).first()["weights"]
    sc = {r["feature"]: (r["mean"], r["scale"]) for r in t.scalers.filter(F.col("run") == run).collect()}
    store, checkpoint = _paths(spark, "stream_federated_rounds", out, checkpoint)
    stored = _clean_rows(spark, base, store, checkpoint, source, max_files)
    for rows in in_time_order(stored, f"{store}_steps", step_rows):
        stage_batches(training_batches_stream(rows), f"{store}_batches", checkpoint)
    staged = table_or_empty(spark, f"{store}_batches", STAGED_SCHEMA)
    rows = stored.withColumn("split", F.lit("train"))
    features = tr.standardized_rows(rows, [sc[f][0] for f in FEATURES], [sc[f][1] for f in FEATURES]).select("reading_id", *tr.Z, "y")
    until = stored.agg(F.unix_timestamp(F.max("ts"))).first()[0] or 0
    return close_rounds(staged, features, store, list(start), until, local_epochs, seed=seed)

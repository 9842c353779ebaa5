"""Federated rounds driven by a stream of device training batches.

A round covers the batches whose trigger falls in one fixed period of time.
Released batches are staged in a table, a folder for each micro-batch, so a
replay writes the same folder again. Once readings from after a round's end have
arrived, the round closes: each device in it trains the current global model on
the readings of its batch (grouped pandas task), the updates are averaged by
sample count (a Spark aggregation), and one new global version is appended to
the version table. Batches released for a round that had closed before belong to
the next one that closes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.operators import nn
from fleetlearn.operators.training import Z
from fleetlearn.operators.updates import fedavg
from fleetlearn.schema import DEVICE, N_WEIGHTS
from fleetlearn.session import scratch_path
from fleetlearn.streaming.batches import BATCH_SCHEMA
from fleetlearn.streaming.sources import table_or_empty

#: Seconds in a round, the time between two training batches of a device.
ROUND_SECONDS = 613_440
STAGED_SCHEMA = f"{BATCH_SCHEMA}, batch bigint"
#: ``staged`` is the last micro-batch whose batches the version could use.
VERSION_SCHEMA = "version bigint, round bigint, staged bigint, n_clients bigint, n_total bigint, weights array<double>"


def stage_batches(batches: DataFrame, folder: str, checkpoint: str) -> None:
    """Run a stream of training batches to its end and keep them in ``folder``, once each."""

    def stage(released: DataFrame, batch_id: int) -> None:
        released.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    batches.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def close_rounds(staged: DataFrame, features: DataFrame, store: str, start: list[float], until: int,
                 local_epochs: int = 3, batch: int = 512, lr: float = 0.01, seed: int = 42) -> DataFrame:
    """Train and publish one version for every round that ended by ``until`` (Unix seconds); returns all versions.

    ``staged`` holds the batches of ``stage_batches`` and ``features`` the
    standardized rows (reading_id, z0..z8, y) to train on, which are read once
    for all rounds. A round without batches, or none of whose readings is in
    ``features``, publishes nothing.
    """
    spark = staged.sparkSession
    versions = table_or_empty(spark, store, VERSION_SCHEMA)
    latest = versions.orderBy(F.desc("version")).first()
    version, weights = (latest["version"], list(latest["weights"])) if latest else (0, list(start))
    period = F.floor(F.unix_timestamp("trigger_ts") / ROUND_SECONDS)
    due = staged.withColumn("round", period).where((F.col("round") + 1) * ROUND_SECONDS <= until)
    if latest:
        # A version used every batch staged by then for its round or an earlier one.
        due = due.where((F.col("round") > latest["round"]) | (F.col("batch") > latest["staged"]))
        due = due.withColumn("round", F.greatest("round", F.lit(latest["round"] + 1)))
        due = due.where((F.col("round") + 1) * ROUND_SECONDS <= until)
    folder = scratch_path(spark, "round_rows")
    rows = due.select("round", "batch", DEVICE, "batch_no", F.explode("reading_ids").alias("reading_id")).join(features, "reading_id")
    rows.repartition("round", DEVICE).write.partitionBy("round").parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    last_staged = staged.agg(F.max("batch")).first()[0]

    def trainer(current: list[float]):
        def train(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            device, batch_no = key
            pdf = pdf.sort_values("reading_id", kind="stable")
            x, y = pdf[Z].to_numpy(float), pdf["y"].to_numpy(float)
            s = nn.stable_seed(seed, device, batch_no)
            w = nn.train_epochs(np.asarray(current, float), x, y, local_epochs, batch, nn.Adam(N_WEIGHTS, lr), s)
            return pd.DataFrame({"update_id": [0], "client": [device], "n": [len(y)], "weights": [w.tolist()]})

        return train

    for (number,) in rows.select("round").distinct().orderBy("round").collect():
        updates = rows.where(F.col("round") == number).groupBy(DEVICE, "batch_no").applyInPandas(
            trainer(weights), "update_id bigint, client string, n bigint, weights array<double>"
        )
        average = fedavg(updates.withColumn("_g", F.lit(0)), by=("_g",), dedupe=False).first()
        version, weights = version + 1, list(average["weights"])
        row = (version, number, last_staged, average["n_clients"], average["n_total"], weights)
        spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(store)
    return table_or_empty(spark, store, VERSION_SCHEMA)

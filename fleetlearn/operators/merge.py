"""Merging newly arrived readings into a stored clean table without duplicates.

The store is a Parquet folder partitioned by ``version`` and ``day``. A merge
cleans the batch with a fixed pressure decision, combines it with the stored
rows of the batch's days and keeps, per reading id, the row with the latest
``received_at``; those days are written anew under the next version, and all
other days stay where they are. The table is each day's latest version.
Rerunning a batch yields the same rows, so reruns and repeated uploads never add
duplicates, and a merge that fails leaves the table as it was.

A reading keeps its time ``ts`` however often it is uploaded, so repeats are
found within their day.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.operators import clean

MERGED_COLUMNS = (*clean.CLEAN_COLUMNS, "received_at")


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """The store's versions, and whether each is complete: a merge that failed leaves no success marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "version=*")) or []]
    return {int(p.getName().split("=")[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def _stored(spark: SparkSession, store: str, versions: list[int], schema: str) -> DataFrame:
    """Each day's rows from its latest version, with ``day``; only these partitions are read."""
    paths = [os.path.join(store, f"version={v}") for v in versions]
    rows = spark.read.option("basePath", store).schema(schema).parquet(*paths)
    latest = rows.groupBy("day").agg(F.max("version").alias("version"))
    # One row per day.
    return rows.join(F.broadcast(latest), on=["day", "version"], how="left_semi").drop("version")


def merge_clean_batch(spark: SparkSession, store: str, batch: DataFrame, scaled: bool) -> DataFrame:
    """Clean ``batch`` with the given pressure decision, merge it by reading id into ``store`` and return the table."""
    incoming = clean.clean_readings(batch, scaled=scaled, extra=("received_at",)).select(*MERGED_COLUMNS)
    incoming = incoming.withColumn("day", F.to_date("ts")).persist(StorageLevel.MEMORY_AND_DISK)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema) + ", version int"
    found = _versions(spark, store)
    versions, version = [v for v, complete in found.items() if complete], max(found, default=0) + 1
    both = incoming
    if versions:
        days = F.broadcast(incoming.select("day").distinct())
        both = _stored(spark, store, versions, schema).join(days, on="day", how="left_semi").unionByName(incoming)
    latest = F.max_by(F.struct(*[c for c in MERGED_COLUMNS if c != "reading_id"]), "received_at")
    merged = both.groupBy("day", "reading_id").agg(latest.alias("_r")).select("day", "reading_id", "_r.*")
    # Days go to few files each, and a day with many rows to several tasks.
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(os.path.join(store, f"version={version}"))
    incoming.unpersist()
    return _stored(spark, store, [*versions, version], schema).select(*MERGED_COLUMNS)

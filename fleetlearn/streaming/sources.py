"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlearn.sources.tables import to_instant


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType | None = None) -> DataFrame:
    """A file stream over Parquet at ``path``, by default with the schema of the files already there."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if os.path.isfile(path):
        # A file stream watches a folder; a one-letter character class turns the
        # file name into a pattern that matches only that file.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"[{name[0]}]{name[1:]}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return to_instant(reader.parquet(path))


def table_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_parquet(df: DataFrame, out: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append the stream to Parquet at ``out`` (exactly once through the checkpoint) and
    process everything available now; returns the finished query."""
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def store_once(df: DataFrame, out: str, checkpoint: str, key: str = "reading_id", time: str = "ts") -> DataFrame:
    """Store each row of a stream once, process everything available, and return the stored table.

    A repeated upload is an exact copy, so it has the same ``time``: rows are
    looked up only among those stored for the days of their micro-batch. There
    is no time bound on repeats and no state to keep. Each micro-batch has its
    own folder, which a replay after a stop writes anew.
    """
    spark = df.sparkSession
    schema = StructType(df.schema.fields).add("batch", "long").add("day", "date")
    stored = lambda: spark.read.schema(schema).parquet(out)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([key]).withColumn("day", F.to_date(time)).persist()
        new = rows
        if batch_id:
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            new = rows.join(stored().where((F.col("batch") < batch_id) & F.col("day").isin(days)).select(key), key, "left_anti")
        new.repartition("day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(out, f"batch={batch_id}"))
        rows.unpersist()

    query = df.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return stored()


#: A log of the stored days that were streamed, a few in each step.
STEP_SCHEMA = "step bigint, batch bigint, day date"


def in_time_order(stored: DataFrame, log: str, rows_per_step: int) -> Iterator[DataFrame]:
    """Streams over a table of ``store_once``, whole days at a time in order of time.

    Run each stream to its end, with one checkpoint for all, before taking the
    next. A step takes days until they hold ``rows_per_step`` rows, so no task
    gets more of one key than that or one day. ``log`` is a folder that names the
    days of each step. It is also what the streams read, so a step is done once
    though the job stops anywhere: the next run repeats the last step, which does
    nothing if it was complete. Rows that were stored for a past day since then
    follow in a new step.
    """
    spark = stored.sparkSession

    def rows(days: list) -> DataFrame:
        step = spark.readStream.schema(STEP_SCHEMA).parquet(log).select("batch", "day")
        return stored.where(F.col("day").between(min(days), max(days))).join(F.broadcast(step), ["batch", "day"])

    logged = table_or_empty(spark, log, STEP_SCHEMA).collect()
    last = max((r["step"] for r in logged), default=0)
    if logged:
        yield rows([r["day"] for r in logged if r["step"] == last])
    done = {(r["batch"], r["day"]) for r in logged}
    found = stored.groupBy("day", "batch").count().orderBy("day", "batch").collect()
    steps, size = [], rows_per_step
    for day, batch, count in found:
        if (batch, day) in done:
            continue
        if size >= rows_per_step and not (steps and steps[-1][-1][1] == day):
            steps.append([])
            size = 0
        steps[-1].append((batch, day))
        size += count
    for number, step in enumerate(steps, last + 1):
        # One file, which appears whole or not at all.
        spark.createDataFrame([(number, *pair) for pair in step], STEP_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        yield rows([day for _, day in step])

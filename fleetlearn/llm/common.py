"""Helpers shared by the text operators: row keys, written tables, Arrow access."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlearn.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, kept if executors are lost."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_keys(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Two never-null 64-bit hashes ``key1``, ``key2`` of a row's id and text.

    They stand for the row in joins, whatever nulls or repeated ids the table
    holds. Rows with equal keys are repeats of one document.
    """
    return [
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key1"),
        F.xxhash64(F.lit(1), F.col(text_col), F.col(id_col)).alias("key2"),
    ]


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; nulls become empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def map_texts(df: DataFrame, compute: Callable[[list[bytes]], dict[str, pa.Array | list]], fields: str) -> DataFrame:
    """Replace column ``text`` by the columns ``compute`` returns for each batch of texts.

    The other columns of ``df`` pass through. ``fields`` is the DDL of the new
    columns. Texts arrive in Arrow batches of bounded size.
    """
    keep = [c for c in df.columns if c != "text"]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(text_bytes(batch.column("text")))
            arrays = [batch.column(c) for c in keep] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *made])

    return df.mapInArrow(run, schema)

"""Loading the project's Parquet tables and raw telemetry uploads."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_instant(df: DataFrame) -> DataFrame:
    """Turn wall-clock UTC timestamps (TIMESTAMP_NTZ) into instants.

    Parquet files store UTC times without a zone; Spark reads them as
    TIMESTAMP_NTZ, which watermarks reject. Sessions run in UTC, so the cast
    keeps the instant.
    """
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` (``{base}/{name}.parquet``)."""
    return to_instant(spark.read.parquet(os.path.join(base, f"{name}.parquet")))


# Required telemetry columns: each entry lists the accepted names, model name first.
REQUIRED_TELEMETRY = (
    ("dev_id", "device_id"),
    ("log_distance", "distance"),
    ("W_brick", "c_walls"),
    ("W_wood", "w_walls"),
    ("co2",),
    ("humidity",),
    ("pm25",),
    ("pressure",),
    ("temperature",),
    ("snr",),
    ("exp_pl",),
)

# Raw aliases copied to model names when only the alias exists.
TELEMETRY_ALIASES = {"device_id": "dev_id", "c_walls": "W_brick", "w_walls": "W_wood"}


def missing_columns(columns: Sequence[str], required=REQUIRED_TELEMETRY) -> list[str]:
    """Names of required columns for which no accepted name is present."""
    present = set(columns)
    return [" or ".join(names) for names in required if not present.intersection(names)]


def require_columns(columns: Sequence[str], required=REQUIRED_TELEMETRY) -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"telemetry lacks required columns: {', '.join(missing)}")


def resolve_columns(df: DataFrame, aliases=TELEMETRY_ALIASES, required=REQUIRED_TELEMETRY) -> DataFrame:
    """Check required columns, then copy raw aliases to model names where absent.

    Raises ``ValueError`` naming every missing column before any data is read.
    """
    require_columns(df.columns, required)
    adds = {model: F.col(raw) for raw, model in aliases.items() if raw in df.columns and model not in df.columns}
    return df.withColumns(adds) if adds else df


def _read_any(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    kind = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if kind == "csv":
        # Every column as text: parsing is a cleaning rule, not the reader's.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return to_instant(spark.read.format(kind).load(path))


def read_telemetry(spark: SparkSession, paths: Sequence[str], fmt: str | None = None) -> DataFrame:
    """Read raw telemetry from the first of ``paths`` that exists.

    CSV files are read with every column as text. Required columns are checked
    on the schema alone, before any work, and raw aliases are copied to model
    names. Raises ``FileNotFoundError`` if no path exists.
    """
    tried = []
    for path in paths:
        try:
            df = _read_any(spark, path, fmt)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                tried.append(path)
                continue
            raise
        return resolve_columns(df)
    raise FileNotFoundError(f"no telemetry found at any of: {', '.join(tried)}")

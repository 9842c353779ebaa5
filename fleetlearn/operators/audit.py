"""Corrupt sensor tuples found in the data itself, and readings reconciled with the radio log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.operators.clean import distinct_readings, fault_flag, parse_numeric_text
from fleetlearn.schema import DEVICE, FAULT_FIELDS

#: Signatures that may be broadcast (40 bytes each); more are joined by a shuffle.
MAX_BROADCAST_SIGNATURES = 500_000


def parsed_sensors(readings: DataFrame) -> DataFrame:
    """Each reading once, its five sensors as doubles (minus zero as zero)."""
    rows = parse_numeric_text(distinct_readings(readings, ["reading_id", DEVICE, "ts", *FAULT_FIELDS]), FAULT_FIELDS, count_bad=False)
    return rows.withColumns({c: F.col(c) + F.lit(0.0) for c in FAULT_FIELDS})


def fault_signatures(sensors: DataFrame, min_devices: int = 2) -> DataFrame:
    """Tuples of five sensor values that readings of several devices hold, as only a fault repeats them.

    ``known`` marks the corrupt tuples that cleaning removes by default.
    """
    whole = sensors.dropna(subset=list(FAULT_FIELDS))
    # A row per tuple and device first, so that a tuple of many readings does not meet in one task.
    per_device = whole.groupBy(*FAULT_FIELDS, DEVICE).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("low"), F.max("ts").alias("high"))
    found = per_device.groupBy(*FAULT_FIELDS).agg(
        F.sum("n").alias("readings"), F.count(DEVICE).alias("devices"), F.min("low").alias("first_ts"), F.max("high").alias("last_ts")
    )
    return found.where(F.col("devices") >= min_devices).withColumn("known", fault_flag())


def clear_signatures(sensors: DataFrame, signatures: DataFrame) -> DataFrame:
    """Rows whose sensors equal no signature, whatever the number of these; rows with a missing sensor stay."""
    keys = signatures.select(*FAULT_FIELDS)
    if keys.count() <= MAX_BROADCAST_SIGNATURES:
        keys = F.broadcast(keys)
    return sensors.join(keys, list(FAULT_FIELDS), "left_anti")


def reading_delivery(readings: DataFrame, uplinks: DataFrame) -> DataFrame:
    """Per sending device and day: readings never sent, sent but lost, delivered, and delivered again."""
    arrived = F.count_if(F.col("rssi").isNotNull())
    sent = uplinks.where((F.col("kind") == "reading") & F.col("reading_id").isNotNull()).groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("tries"), arrived.alias("arrivals"), F.min_by("device_id", F.struct("ts", "uplink_id")).alias("sender")
    )
    rows = distinct_readings(readings, ["reading_id", DEVICE, "ts"]).join(sent, "reading_id", "left")
    device = F.when(F.col("tries").isNull(), F.col(DEVICE)).otherwise(F.col("sender"))
    found = rows.groupBy(device.alias("device_id"), F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("tries").isNull()).alias("unsent"),
        F.count_if(F.col("arrivals") == 0).alias("lost"),
        F.count_if(F.col("arrivals") > 0).alias("delivered"),
        F.coalesce(F.sum("tries"), F.lit(0)).alias("attempts"),
        F.coalesce(F.sum(F.greatest(F.col("arrivals") - 1, F.lit(0))), F.lit(0)).alias("repeats"),
    )
    tried = F.col("lost") + F.col("delivered")
    return found.withColumn("delivery_ratio", F.when(tried > 0, F.col("delivered") / tried))

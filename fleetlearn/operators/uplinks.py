"""Radio energy, duty cycle and gateway labels from the log of data messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.functions.numeric import parse_decimal
from fleetlearn.operators.clean import distinct_readings
from fleetlearn.operators.link import measured_path_loss
from fleetlearn.operators.sequence import running, time_bucket
from fleetlearn.schema import PERIOD_SECONDS, TARGET, TARGET_MAX, TARGET_MIN

HOUR = 3_600_000_000  # in microseconds
DAY = 24 * HOUR


def radio_energy_budget(uplinks: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per device and fixed period: bytes and energy of raw readings against model updates.

    Every attempt costs its bytes and ``airtime_ms * power_mw / 1000`` mJ.
    Ratios are NULL where no update was sent.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / period_seconds) * period_seconds)
    energy = F.col("airtime_ms") * F.col("power_mw") / 1000

    def total(value, kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))

    sums = uplinks.groupBy("device_id", start.alias("period_start")).agg(
        total(F.col("payload_bytes"), "reading").cast("bigint").alias("raw_bytes"),
        total(F.col("payload_bytes"), "update").cast("bigint").alias("update_bytes"),
        total(energy, "reading").cast("double").alias("raw_mj"),
        total(energy, "update").cast("double").alias("update_mj"),
    )
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return sums.select(
        "device_id", "period_start", "raw_bytes", "update_bytes", ratio("raw_bytes", "update_bytes").alias("byte_ratio"),
        "raw_mj", "update_mj", ratio("raw_mj", "update_mj").alias("energy_ratio"),
    )


def duty_cycle_report(uplinks: DataFrame, limit_ms: float = 36_000.0) -> DataFrame:
    """Per device: uplinks, those whose trailing hour is above the airtime limit, and the worst hour.

    The load of an uplink is the airtime in the hour that ends with it. Days
    are summed apart, each with a copy of the last hour before it, so a busy
    device spreads over as many tasks as it has days.
    """
    at = F.unix_micros("ts")
    day = lambda t: F.floor(t / F.lit(DAY))
    days = F.array_distinct(F.array(day(at), day(at + HOUR - 1)))
    d = uplinks.select("device_id", "ts", at.alias("at"), "airtime_ms", F.explode(days).alias("day"))
    hour = Window.partitionBy("device_id", "day").orderBy("at").rangeBetween(1 - HOUR, 0)
    loads = d.withColumn("load", F.round(F.sum("airtime_ms").over(hour), 3)).where(day(F.col("at")) == F.col("day"))
    return loads.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("uplinks"),
        F.count_if(F.col("load") > limit_ms).alias("breaches"),
        (F.max("load") * 100 / 3_600_000).alias("worst_pct"),
        F.max_by("ts", F.struct("load", -F.col("at"))).alias("worst_at"),
    )


def relabel_readings(readings: DataFrame, uplinks: DataFrame) -> DataFrame:
    """Readings that reached the gateway, labelled with the path loss measured there.

    The first arrival of a reading counts. ``prior_snr`` is the device's latest
    SNR before it was sent, and ``difference`` compares with the uploaded label.
    """
    known = running(uplinks, ["device_id"], ["ts", "uplink_id"], last_non_null={"prior_snr": F.col("snr")}, bucket=time_bucket("ts", 86_400))
    arrived = known.where((F.col("kind") == "reading") & F.col("rssi").isNotNull())
    first = F.min_by(F.struct("device_id", "rssi", "prior_snr"), F.struct("ts", "uplink_id"))
    first = arrived.groupBy("reading_id").agg(first.alias("u")).select("reading_id", "u.*")
    path_loss = measured_path_loss(F.col("rssi"))
    uploaded = distinct_readings(readings, ["reading_id", "ts", TARGET]).withColumn("uploaded", parse_decimal(F.col(TARGET)))
    return first.join(uploaded, "reading_id").select(
        "reading_id", "device_id", "ts", path_loss.alias("path_loss"), path_loss.between(TARGET_MIN, TARGET_MAX).alias("usable"),
        "prior_snr", "uploaded", (path_loss - F.col("uploaded")).alias("difference"),
    )

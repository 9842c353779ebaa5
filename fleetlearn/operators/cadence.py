"""Reading cadence, on-board sensor rules and per-device sample buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.operators import clean
from fleetlearn.operators.sequence import running, time_bucket, with_totals
from fleetlearn.schema import DEVICE


def downsample_slots(readings: DataFrame, devices: DataFrame, use_offsets: bool = False, every_s: int = 600) -> DataFrame:
    """One reading per (device, slot): the earliest by (ts, reading_id).

    Slot = floor((ts - offset) / every_s) since the epoch; with ``use_offsets``
    the offset is the device's ``slot_offset_s`` (0 for unregistered devices).
    A grouped min-by, so it aggregates map-side before the shuffle.
    """
    d = clean.distinct_readings(readings, ["reading_id", DEVICE, "ts"]).filter(F.col(DEVICE).isNotNull())
    if use_offsets:
        offs = devices.select(DEVICE, F.col("slot_offset_s").cast("bigint").alias("_off"))
        d = d.join(offs, on=DEVICE, how="left").withColumn("_off", F.coalesce("_off", F.lit(0)))
    else:
        d = d.withColumn("_off", F.lit(0).cast("bigint"))
    slot = F.floor((F.unix_micros("ts") - F.col("_off") * 1_000_000) / F.lit(every_s * 1_000_000)).cast("bigint")
    first = F.min_by(F.struct("ts", "reading_id"), F.struct("ts", "reading_id"))
    return d.groupBy(DEVICE, slot.alias("slot")).agg(first.alias("_f")).select(
        DEVICE, "slot", F.col("_f.reading_id").alias("reading_id"), F.col("_f.ts").alias("ts")
    )


def reading_gaps(readings: DataFrame, min_gap_s: float = 3600.0, bucket_seconds: int = 86_400) -> DataFrame:
    """Consecutive readings of a device more than ``min_gap_s`` apart."""
    d = clean.distinct_readings(readings, ["reading_id", DEVICE, "ts"]).filter(F.col(DEVICE).isNotNull())
    r = running(d, [DEVICE], ["ts", "reading_id"], lags={"gap_start": F.col("ts")}, bucket=time_bucket("ts", bucket_seconds))
    gap = (F.unix_micros("ts") - F.unix_micros("gap_start")) / F.lit(1e6)
    return r.filter(F.col("gap_start").isNotNull() & (gap > min_gap_s)).select(
        DEVICE, "gap_start", F.col("ts").alias("gap_end"), gap.alias("gap_s")
    )


def sensor_fault_rate(readings: DataFrame) -> DataFrame:
    """Per device and UTC month: rows and rows failing each cleaning rule.

    The rules do not depend on the pressure decision, so none is taken here.
    """
    labelled = clean.label_readings(readings, scaled=False)
    rule = F.col("rule")
    n = F.count(F.lit(1))
    return (
        labelled.filter(F.col(DEVICE).isNotNull())
        .groupBy(DEVICE, F.to_date(F.date_trunc("month", "ts")).alias("month"))
        .agg(
            n.alias("rows"),
            F.count_if(rule == clean.RULE_FAULT).alias("fault_rows"),
            F.count_if(rule == clean.RULE_INCOMPLETE).alias("incomplete_rows"),
            F.count_if(rule == clean.RULE_OUT_OF_RANGE).alias("out_of_range_rows"),
            (F.count(rule) / n).alias("bad_share"),
        )
    )


def sensor_defaults(samples: DataFrame) -> DataFrame:
    """Pressure in hPa; CO2 and PM2.5 set to 0 while their sensor is not ready, flagged."""
    return samples.select(
        "sample_id",
        "device_id",
        "ts",
        (F.col("pressure_pa") / 100.0).alias("pressure_hpa"),
        F.when(F.col("gas_ready"), F.col("co2")).otherwise(F.lit(0.0)).alias("co2"),
        "temperature",
        "humidity",
        F.when(F.col("pm_ready"), F.col("pm25")).otherwise(F.lit(0.0)).alias("pm25"),
        (~(F.col("gas_ready") & F.col("pm_ready"))).alias("defaulted"),
    )


def recent_samples(samples: DataFrame, n: int = 144, key: str = "device_id") -> DataFrame:
    """The newest ``n`` samples per device with their age rank, and the buffer fill.

    ``row_number() <= n`` lets Spark cut each partition to its top n before the
    shuffle, so a busy device never sends more than n rows per partition.
    """
    w = Window.partitionBy(key).orderBy(F.desc("ts"), F.desc("sample_id"))
    top = samples.select("sample_id", key, "ts").withColumn("age_rank", F.row_number().over(w)).filter(F.col("age_rank") <= n)
    counts = samples.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return top.join(counts, on=key, how="inner").select(
        "sample_id", key, F.col("age_rank").cast("int"), F.least(F.lit(n), F.col("_c")).cast("int").alias("fill")
    )


def retention_by_device(clean_rows: DataFrame) -> DataFrame:
    """Clean rows per device and month, with their share of the month and its change.

    Every device has every month from the first to the last of all devices.
    Shares are NULL in a month without any clean rows, changes where either
    share is.
    """
    counts = clean_rows.groupBy(DEVICE, F.trunc("ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("month").agg(F.sum("rows").alias("_total"))
    months = counts.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("_months"))
    grid = with_totals(counts.select(DEVICE).distinct(), months).select(DEVICE, F.explode("_months").alias("month"))
    full = grid.join(counts, [DEVICE, "month"], "left").join(totals, "month", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    share = full.select(DEVICE, "month", "rows", (F.col("rows") / F.col("_total")).alias("share"))
    before = F.lag("share").over(Window.partitionBy(DEVICE).orderBy("month"))
    return share.withColumn("share_change", F.col("share") - before)

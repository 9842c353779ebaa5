"""Link health from the transmission log: delivery ratio, link state and signal.

Each device's attempts are taken in (ts, tx_id) order. Running counts use the
bucketed scan of ``sequence.running``, so a very busy device still spreads over
many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.functions.link import link_state as state_of
from fleetlearn.operators.sequence import running, time_bucket
from fleetlearn.schema import POOR

ORDER = ("ts", "tx_id")


def running_pdr(tx: DataFrame, key: str = "device_id", bucket_seconds: int = 3600) -> DataFrame:
    """Attempts and acknowledgements up to and including each attempt, and their ratio."""
    r = running(
        tx,
        [key],
        ORDER,
        sums={"sent": F.lit(1).cast("bigint"), "acked_n": F.col("acked").cast("bigint")},
        bucket=time_bucket("ts", bucket_seconds),
    )
    return r.select(
        "tx_id", key, F.col("sent"), F.col("acked_n").alias("acked"), (F.col("acked_n") / F.col("sent")).alias("pdr")
    )


def link_states(tx: DataFrame, key: str = "device_id", good: float = 0.9, degraded: float = 0.7, bucket_seconds: int = 3600,
                sums: Mapping[str, F.Column] = {}) -> DataFrame:
    """Each attempt's link state from the ratio before it, and the previous attempt's state.

    Adds prior_sent, prior_acked, state and previous_state (good before the
    first attempt). The previous state is derived from this row's prior counts
    and the previous attempt's outcome, so no second ordered pass is needed.
    ``sums`` names further running sums, each up to and including its row.
    """
    ack = F.col("acked").cast("bigint")
    r = running(
        tx.withColumn("_ack", ack),
        [key],
        ORDER,
        sums={"_sent": F.lit(1).cast("bigint"), "_acked": F.col("_ack"), **sums},
        lags={"_prev_ack": F.col("_ack")},
        bucket=time_bucket("ts", bucket_seconds),
    )
    prior_sent = F.col("_sent") - 1
    prior_acked = F.col("_acked") - F.col("_ack")
    r = r.withColumns({"prior_sent": prior_sent, "prior_acked": prior_acked})
    prev = F.when(
        F.col("prior_sent") == 0, F.lit(0)
    ).otherwise(
        state_of(F.col("prior_acked") - F.col("_prev_ack"), F.col("prior_sent") - 1, good, degraded)
    )
    return r.withColumns(
        {
            "state": state_of(F.col("prior_acked"), F.col("prior_sent"), good, degraded),
            "previous_state": prev,
        }
    ).drop("_sent", "_acked", "_ack", "_prev_ack")


def link_state(tx: DataFrame, key: str = "device_id", **kw) -> DataFrame:
    """(tx_id, device, ts, prior_sent, prior_acked, state) for every attempt."""
    return link_states(tx, key, **kw).select("tx_id", key, "ts", "prior_sent", "prior_acked", "state")


def poor_link_transitions(tx: DataFrame, key: str = "device_id", **kw) -> DataFrame:
    """Attempts at which the state turns poor from anything else."""
    s = link_states(tx, key, **kw)
    return s.filter((F.col("state") == POOR) & (F.col("previous_state") != POOR)).select(
        "tx_id", key, "ts", "previous_state"
    )


def link_state_spells(tx: DataFrame, key: str = "device_id", bucket_seconds: int = 3600, **kw) -> DataFrame:
    """Maximal runs of unchanged state per device: spell number, state, first/last ts, attempts.

    Gaps and islands: a spell starts where the state differs from the previous
    attempt's; a running count of starts numbers the spells.
    """
    s = link_states(tx, key, bucket_seconds=bucket_seconds, **kw)
    starts = ((F.col("prior_sent") == 0) | (F.col("state") != F.col("previous_state"))).cast("bigint")
    n = running(s, [key], ORDER, sums={"spell_no": starts}, bucket=time_bucket("ts", bucket_seconds))
    return n.groupBy(key, "spell_no").agg(
        F.first("state").alias("state"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("attempts"),
    ).select(key, F.col("spell_no").cast("int"), "state", "first_ts", "last_ts", "attempts")


def daily_delivery(tx: DataFrame, key: str = "device_id") -> DataFrame:
    """Per device and UTC day: attempts, acknowledged, ratio, mean RSSI and SNR, updates."""
    return tx.groupBy(key, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("acked")).alias("acked"),
        (F.count_if(F.col("acked")) / F.count(F.lit(1))).alias("pdr"),
        F.avg("rssi").alias("mean_rssi"),
        F.avg("snr").alias("mean_snr"),
        F.count_if(F.col("frame_type") == 1).alias("updates"),
    )


def previous_snr(tx: DataFrame, key: str = "device_id", bucket_seconds: int = 3600) -> DataFrame:
    """The SNR of the device's latest earlier attempt that has one (known before sending)."""
    r = running(tx, [key], ORDER, last_non_null={"prev_snr": F.col("snr")}, bucket=time_bucket("ts", bucket_seconds))
    return r.select("tx_id", key, "prev_snr")


def measured_path_loss(rssi: F.Column, budget: float = 17.4) -> F.Column:
    """Path loss in dB: the link budget minus the signal strength that arrived."""
    return F.lit(budget) - rssi


def path_loss_from_rssi(tx: DataFrame, budget: float = 17.4, key: str = "device_id") -> DataFrame:
    """Path-loss label budget - RSSI for attempts with an RSSI, and whether it is plausible."""
    pl = measured_path_loss(F.col("rssi"), budget)
    return tx.filter(F.col("rssi").isNotNull()).select(
        "tx_id", key, pl.alias("path_loss"), pl.between(50.0, 200.0).alias("valid")
    )


def normalize_hardware(col) -> F.Column:
    """Hardware text trimmed, lower-cased, without spaces or hyphens."""
    return F.regexp_replace(F.lower(F.trim(col)), r"[\s-]", "")


def device_link_summary(devices: DataFrame, tx: DataFrame, **kw) -> DataFrame:
    """Per registered device: register data, delivery ratio, time share per state, median RSSI."""
    s = link_states(tx, "device_id", **kw)
    n = F.count(F.lit(1))
    per = s.groupBy("device_id").agg(
        n.alias("attempts"),
        (F.count_if(F.col("acked")) / n).alias("pdr"),
        (F.count_if(F.col("state") == 0) / n).alias("good"),
        (F.count_if(F.col("state") == 1) / n).alias("degraded"),
        (F.count_if(F.col("state") == 2) / n).alias("poor"),
    )
    # percentile_disc keeps a count per distinct value and merges partial results,
    # so memory follows the distinct RSSI levels, not the rows.
    rssi = tx.filter(F.col("rssi").isNotNull()).groupBy("device_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rssi)").alias("median_rssi")
    )
    reg = devices.select(
        "dev_id", "site", normalize_hardware(F.col("hardware")).alias("hardware"), "distance_m"
    )
    out = reg.join(per.withColumnRenamed("device_id", "dev_id"), on="dev_id", how="left")
    out = out.join(rssi.withColumnRenamed("device_id", "dev_id"), on="dev_id", how="left")
    return out.select("dev_id", "site", "hardware", "distance_m", "attempts", "pdr", "good", "degraded", "poor", "median_rssi")


def communication_budget(
    readings: DataFrame,
    tx: DataFrame,
    period_seconds: int = 613_440,
    raw_bytes: int = 18,
    update_bytes: int = 93,
) -> DataFrame:
    """Per device and fixed period: bytes to ship raw readings against model updates."""
    def period(c: str):
        return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(c)) / F.lit(period_seconds)) * F.lit(period_seconds))

    r = (
        readings.select("reading_id", "dev_id", "ts")
        .filter(F.col("dev_id").isNotNull())
        .distinct()
        .groupBy(F.col("dev_id").alias("device_id"), period("ts").alias("period_start"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    u = (
        tx.filter(F.col("frame_type") == 1)
        .groupBy("device_id", period("ts").alias("period_start"))
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    both = r.join(u, on=["device_id", "period_start"], how="full")
    readings_n = F.coalesce(F.col("readings"), F.lit(0)).cast("bigint")
    updates_n = F.coalesce(F.col("updates"), F.lit(0)).cast("bigint")
    return both.select(
        "device_id",
        "period_start",
        readings_n.alias("readings"),
        updates_n.alias("updates"),
        (readings_n * raw_bytes).alias("raw_total"),
        (updates_n * update_bytes).alias("update_total"),
        F.when(updates_n > 0, (readings_n * raw_bytes) / (updates_n * update_bytes)).alias("ratio"),
    )

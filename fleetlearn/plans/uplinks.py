"""Jobs over the log of data messages: energy, duty cycle and gateway labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlearn.operators import uplinks
from fleetlearn.plans.common import PARSE, Tables
from fleetlearn.session import scratch_path


def radio_energy_budget(spark: SparkSession, base: str) -> DataFrame:
    """Per device and 7.1-day period: bytes and radio energy of readings against model updates."""
    return uplinks.radio_energy_budget(Tables(spark, base).uplinks)


RADIO_ENERGY_BUDGET_SQL = """
WITH s AS (
  SELECT device_id, CAST(to_timestamp(floor(epoch(ts) / 613440) * 613440) AS TIMESTAMP) AS period_start,
         CAST(coalesce(sum(payload_bytes) FILTER (WHERE kind = 'reading'), 0) AS BIGINT) AS raw_bytes,
         CAST(coalesce(sum(payload_bytes) FILTER (WHERE kind = 'update'), 0) AS BIGINT) AS update_bytes,
         coalesce(sum(airtime_ms * power_mw / 1000) FILTER (WHERE kind = 'reading'), 0) AS raw_mj,
         coalesce(sum(airtime_ms * power_mw / 1000) FILTER (WHERE kind = 'update'), 0) AS update_mj
  FROM uplinks GROUP BY ALL
)
SELECT *, CASE WHEN update_bytes <> 0 THEN raw_bytes / update_bytes END AS byte_ratio,
       CASE WHEN update_mj <> 0 THEN raw_mj / update_mj END AS energy_ratio
FROM s
"""


def duty_cycle_report(spark: SparkSession, base: str) -> DataFrame:
    """Per device: how often its trailing hour exceeds the 1% transmit duty cycle, and its worst hour."""
    return uplinks.duty_cycle_report(Tables(spark, base).uplinks)


DUTY_CYCLE_REPORT_SQL = """
WITH l AS (
  SELECT device_id, ts, round(sum(airtime_ms) OVER (
           PARTITION BY device_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW), 3) AS load
  FROM uplinks
)
SELECT device_id, count(*) AS uplinks, count(*) FILTER (WHERE load > 36000) AS breaches,
       100 * max(load) / 3600000 AS worst_pct, arg_max(ts, (load, -epoch_us(ts))) AS worst_at
FROM l GROUP BY device_id
"""


def relabel_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write readings labelled with the path loss the gateway measured, and return them as stored.

    ``out`` defaults to a new folder under the work folder.
    """
    t = Tables(spark, base)
    out = out or scratch_path(spark, "relabelled_readings")
    labelled = uplinks.relabel_readings(t.readings, t.uplinks)
    labelled.write.parquet(out)
    return spark.read.schema(labelled.schema).parquet(out)


RELABEL_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, ts, {PARSE['exp_pl']} AS uploaded FROM readings),
u AS (
  SELECT *, last_value(snr IGNORE NULLS) OVER (
           PARTITION BY device_id ORDER BY ts, uplink_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_snr
  FROM uplinks
),
f AS (
  SELECT reading_id, device_id, 17.4::DOUBLE - rssi AS path_loss, prior_snr FROM u WHERE kind = 'reading' AND rssi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ts, uplink_id) = 1
)
SELECT reading_id, device_id, r.ts, path_loss, path_loss BETWEEN 50 AND 200 AS usable, prior_snr, uploaded, path_loss - uploaded AS difference
FROM f JOIN r USING (reading_id)
"""

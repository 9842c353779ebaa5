"""Jobs that audit readings: corrupt sensor tuples and delivery by radio."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlearn.operators import audit
from fleetlearn.plans.common import FAULT_SQL_PREDICATE, PARSE, Tables
from fleetlearn.session import scratch_path


def find_fault_signatures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Sensor tuples that several devices report alike, with the readings cleared of them written beside."""
    out = out or scratch_path(spark, "fault_signatures")
    sensors = audit.parsed_sensors(Tables(spark, base).readings)
    audit.fault_signatures(sensors).write.parquet(os.path.join(out, "signatures"))
    found = spark.read.parquet(os.path.join(out, "signatures"))
    audit.clear_signatures(sensors, found).write.parquet(os.path.join(out, "cleared"))
    return found


FIND_FAULT_SIGNATURES_SQL = f"""
WITH s AS (
  SELECT reading_id, dev_id, ts, {", ".join(f"{PARSE[c]} + 0.0 AS {c}" for c in ("co2", "humidity", "temperature", "pressure", "pm25"))}
  FROM (SELECT DISTINCT * FROM readings)
)
SELECT co2, humidity, temperature, pressure, pm25, count(*) AS readings, count(DISTINCT dev_id) AS devices,
       min(ts) AS first_ts, max(ts) AS last_ts, {FAULT_SQL_PREDICATE} AS known
FROM s WHERE co2 + humidity + temperature + pressure + pm25 IS NOT NULL
GROUP BY co2, humidity, temperature, pressure, pm25 HAVING count(DISTINCT dev_id) >= 2
"""


def reading_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: how many readings were never sent, lost, delivered, or delivered more than once."""
    t = Tables(spark, base)
    return audit.reading_delivery(t.readings, t.uplinks)


READING_DELIVERY_AUDIT_SQL = """
WITH u AS (
  SELECT reading_id, count(*) AS tries, count(rssi) AS arrivals, arg_min(device_id, (ts, uplink_id)) AS sender
  FROM uplinks WHERE kind = 'reading' AND reading_id IS NOT NULL GROUP BY reading_id
), r AS (SELECT DISTINCT reading_id, dev_id, ts FROM readings)
SELECT CASE WHEN tries IS NULL THEN dev_id ELSE sender END AS device_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE tries IS NULL) AS unsent, count(*) FILTER (WHERE arrivals = 0) AS lost,
       count(*) FILTER (WHERE arrivals > 0) AS delivered, CAST(coalesce(sum(tries), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(greatest(arrivals - 1, 0)), 0) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE arrivals > 0) / nullif(count(*) FILTER (WHERE arrivals IS NOT NULL), 0) AS delivery_ratio
FROM r LEFT JOIN u USING (reading_id) GROUP BY 1, 2
"""

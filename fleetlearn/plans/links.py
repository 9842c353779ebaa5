"""Jobs over the transmission log: delivery ratio, link states, spells and signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.operators import frames as frames_op
from fleetlearn.operators import link
from fleetlearn.operators.sequence import running, time_bucket
from fleetlearn.plans.common import Tables


def running_pdr(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative delivery ratio of each device at every attempt."""
    return link.running_pdr(Tables(spark, base).transmissions)


_W = "PARTITION BY device_id ORDER BY ts, tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_PDR_SQL = f"""
SELECT tx_id, device_id, count(*) OVER ({_W}) AS sent,
       CAST(sum(CAST(acked AS BIGINT)) OVER ({_W}) AS BIGINT) AS acked,
       sum(CAST(acked AS BIGINT)) OVER ({_W}) / count(*) OVER ({_W}) AS pdr
FROM transmissions
"""

LINK_STATES_CTE = f"""
c AS (
  SELECT tx_id, device_id, ts, acked, count(*) OVER ({_W}) - 1 AS prior_sent,
         CAST(sum(CAST(acked AS BIGINT)) OVER ({_W}) - CAST(acked AS BIGINT) AS BIGINT) AS prior_acked
  FROM transmissions
),
s AS (
  SELECT *, CASE WHEN prior_sent = 0 THEN 0 WHEN prior_acked * 1000 >= prior_sent * 900 THEN 0
                 WHEN prior_acked * 1000 >= prior_sent * 700 THEN 1 ELSE 2 END AS state
  FROM c
),
sp AS (
  SELECT *, lag(state, 1, 0) OVER (PARTITION BY device_id ORDER BY ts, tx_id) AS previous_state,
         row_number() OVER (PARTITION BY device_id ORDER BY ts, tx_id) AS rn
  FROM s
)
"""


def link_state(spark: SparkSession, base: str) -> DataFrame:
    """Each attempt's link state from the delivery ratio before it."""
    return link.link_state(Tables(spark, base).transmissions)


LINK_STATE_SQL = f"""
WITH {LINK_STATES_CTE}
SELECT tx_id, device_id, ts, prior_sent, prior_acked, state FROM s
"""


def poor_link_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Attempts at which a device's link turns poor."""
    return link.poor_link_transitions(Tables(spark, base).transmissions)


POOR_LINK_TRANSITIONS_SQL = f"""
WITH {LINK_STATES_CTE}
SELECT tx_id, device_id, ts, previous_state FROM sp WHERE state = 2 AND previous_state <> 2
"""


def link_state_spells(spark: SparkSession, base: str) -> DataFrame:
    """Spells of unchanged link state per device."""
    return link.link_state_spells(Tables(spark, base).transmissions)


LINK_STATE_SPELLS_SQL = f"""
WITH {LINK_STATES_CTE},
n AS (
  SELECT *, sum(CASE WHEN rn = 1 OR state <> previous_state THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY ts, tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_no
  FROM sp
)
SELECT device_id, CAST(spell_no AS INTEGER) AS spell_no, any_value(state) AS state, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS attempts
FROM n GROUP BY device_id, spell_no
"""


def daily_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Per device and UTC day: attempts, deliveries, ratio and mean signal."""
    return link.daily_delivery(Tables(spark, base).transmissions)


DAILY_DELIVERY_SQL = """
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE acked) AS acked,
       count(*) FILTER (WHERE acked) / count(*) AS pdr, avg(rssi) AS mean_rssi, avg(snr) AS mean_snr,
       count(*) FILTER (WHERE frame_type = 1) AS updates
FROM transmissions GROUP BY ALL
"""


def previous_snr(spark: SparkSession, base: str) -> DataFrame:
    """Each attempt with the SNR of the device's latest earlier packet that has one."""
    return link.previous_snr(Tables(spark, base).transmissions)


PREVIOUS_SNR_SQL = """
SELECT tx_id, device_id,
       last_value(snr IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, tx_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_snr
FROM transmissions
"""


def path_loss_from_rssi(spark: SparkSession, base: str, budget: float = 17.4) -> DataFrame:
    """Path-loss labels from RSSI and the link budget."""
    return link.path_loss_from_rssi(Tables(spark, base).transmissions, budget)


PATH_LOSS_FROM_RSSI_SQL = """
SELECT tx_id, device_id, 17.4 - rssi AS path_loss, (17.4 - rssi) BETWEEN 50 AND 200 AS valid
FROM transmissions WHERE rssi IS NOT NULL
"""


def device_link_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fleet view per registered device: register data, delivery, link-state shares, RSSI."""
    t = Tables(spark, base)
    return link.device_link_summary(t.devices, t.transmissions)


DEVICE_LINK_SUMMARY_SQL = f"""
WITH {LINK_STATES_CTE},
per AS (
  SELECT device_id AS dev_id, count(*) AS attempts, count(*) FILTER (WHERE acked) / count(*) AS pdr,
         count(*) FILTER (WHERE state = 0) / count(*) AS good, count(*) FILTER (WHERE state = 1) / count(*) AS degraded,
         count(*) FILTER (WHERE state = 2) / count(*) AS poor
  FROM s GROUP BY device_id
),
r AS (SELECT device_id AS dev_id, quantile_disc(rssi, 0.5) AS median_rssi FROM transmissions WHERE rssi IS NOT NULL GROUP BY 1)
SELECT d.dev_id, d.site, regexp_replace(lower(trim(d.hardware)), '[\\s-]', '', 'g') AS hardware, d.distance_m,
       per.attempts, per.pdr, per.good, per.degraded, per.poor, r.median_rssi
FROM devices d LEFT JOIN per USING (dev_id) LEFT JOIN r USING (dev_id)
"""


def label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per device: how often the state in its status frames matches its transmission log.

    An as-of match without a range join: valid status frames and link states
    are merged into one per-device sequence ordered by (ts, kind, id), with
    transmissions first at equal times, and each frame takes the latest state
    before it through the bucketed running scan.
    """
    t = Tables(spark, base)
    states = link.link_states(t.transmissions).select(
        "device_id", "ts", F.lit(0).alias("_kind"), F.col("tx_id").alias("_id"), F.col("state").alias("_tx_state"),
        F.lit(None).cast("int").alias("_reported"),
    )
    status = frames_op.decode_frames(t.frames).filter((F.col("frame_type") == 0) & F.col("valid")).select(
        "device_id", "ts", F.lit(1).alias("_kind"), F.col("frame_id").alias("_id"), F.lit(None).cast("int").alias("_tx_state"),
        F.col("state").alias("_reported"),
    )
    merged = running(
        states.unionByName(status),
        ["device_id"],
        ["ts", "_kind", "_id"],
        last_non_null={"_implied": F.col("_tx_state")},
        bucket=time_bucket("ts", 86_400),
    )
    compared = merged.filter((F.col("_kind") == 1) & F.col("_implied").isNotNull())
    n = F.count(F.lit(1))
    return compared.groupBy("device_id").agg(
        n.alias("compared"), (100.0 * F.count_if(F.col("_reported") == F.col("_implied")) / n).alias("agree_pct")
    )


LABEL_AGREEMENT_SQL = f"""
WITH {LINK_STATES_CTE},
f AS (
  SELECT frame_id, device_id, ts, CAST(('0x' || substr(hex(payload), 3, 2)) AS INTEGER) AS reported
  FROM frames WHERE octet_length(payload) = 8 AND substr(hex(payload), 1, 2) = '00'
),
m AS (
  SELECT f.frame_id, f.device_id, f.reported, arg_max(s.state, (s.ts, s.tx_id)) AS implied
  FROM f JOIN s ON s.device_id = f.device_id AND s.ts <= f.ts GROUP BY f.frame_id, f.device_id, f.reported
)
SELECT device_id, count(*) AS compared, 100.0 * count(*) FILTER (WHERE reported = implied) / count(*) AS agree_pct
FROM m GROUP BY device_id
"""


def encode_status_frames(spark: SparkSession, base: str) -> DataFrame:
    """The binary status frames that devices sent, from the transmission log."""
    return frames_op.encode_status_frames(Tables(spark, base).transmissions)


ENCODE_STATUS_FRAMES_SQL = f"""
WITH {LINK_STATES_CTE},
n AS (
  SELECT tx_id, frame_type, data_rate,
         CAST(sum(CASE WHEN acked AND frame_type = 0 THEN 1 ELSE 0 END) OVER ({_W}) AS BIGINT)
           - CASE WHEN acked AND frame_type = 0 THEN 1 ELSE 0 END AS confirmed
  FROM transmissions
)
SELECT tx_id, device_id, ts,
       unhex('00' || lpad(hex(state), 2, '0')
             || lpad(hex(CASE WHEN prior_sent = 0 THEN 100 ELSE 100 * prior_acked // prior_sent END), 2, '0')
             || lpad(hex(data_rate % 256), 2, '0') || lpad(hex(confirmed), 8, '0')) AS payload
FROM s JOIN n USING (tx_id) WHERE frame_type = 0
"""

"""Jobs over raw telemetry uploads: loading, parsing, cleaning, profiling and cadence."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.operators import cadence, clean, linear, scoring, split
from fleetlearn.operators.link import communication_budget as budget_op
from fleetlearn.plans.common import LABELLED_READINGS_CTE, PARSE, SPLIT_QUOTAS_CTE, Tables
from fleetlearn.schema import DEVICE, FAULT_FIELDS, FEATURES, TEXT_MEASUREMENTS
from fleetlearn.session import scratch_path
from fleetlearn.sources.tables import read_telemetry as read_telemetry_op
from fleetlearn.sources.tables import require_columns


def read_telemetry(spark: SparkSession, base: str, paths=None) -> DataFrame:
    """Raw telemetry from the first existing location, every row as stored.

    By default a CSV export is tried first, then the Parquet table.
    """
    paths = paths or [os.path.join(base, "readings.csv"), os.path.join(base, "readings.parquet")]
    df = read_telemetry_op(spark, paths)
    return df.select("reading_id", DEVICE, "ts", F.col("exp_pl").cast("string"))


READ_TELEMETRY_SQL = "SELECT reading_id, dev_id, ts, exp_pl FROM readings"


def parse_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    """Measurement text of every uploaded row as doubles, with a count of bad fields."""
    r = clean.parse_numeric_text(Tables(spark, base).readings)
    return r.select("reading_id", *TEXT_MEASUREMENTS, F.col("bad_fields").cast("int"))


PARSE_NUMERIC_TEXT_SQL = (
    "SELECT reading_id, "
    + ", ".join(f"{PARSE[c]} AS {c}" for c in TEXT_MEASUREMENTS)
    + ", CAST("
    + " + ".join(f"CASE WHEN {c} IS NOT NULL AND {PARSE[c]} IS NULL THEN 1 ELSE 0 END" for c in TEXT_MEASUREMENTS)
    + " AS INTEGER) AS bad_fields FROM readings"
)


def drop_fault_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded rows (repeats kept) whose five sensors match no corrupt tuple."""
    parsed = clean.parse_numeric_text(Tables(spark, base).readings, cols=FAULT_FIELDS, count_bad=False)
    return clean.drop_fault_signatures(parsed).select("reading_id", *FAULT_FIELDS)


DROP_FAULT_SIGNATURES_SQL = f"""
WITH p AS (
  SELECT reading_id, {PARSE['co2']} AS co2, {PARSE['humidity']} AS humidity,
         {PARSE['temperature']} AS temperature, {PARSE['pressure']} AS pressure, {PARSE['pm25']} AS pm25
  FROM readings
)
SELECT * FROM p WHERE NOT (
  (co2 IS NOT DISTINCT FROM 21547::DOUBLE AND humidity IS NOT DISTINCT FROM 156.65::DOUBLE AND temperature IS NOT DISTINCT FROM 174.90::DOUBLE AND pressure IS NOT DISTINCT FROM 3.21::DOUBLE AND pm25 IS NOT DISTINCT FROM 33.93::DOUBLE)
  OR (co2 IS NOT DISTINCT FROM 16724::DOUBLE AND humidity IS NOT DISTINCT FROM 210.53::DOUBLE AND temperature IS NOT DISTINCT FROM 110.76::DOUBLE AND pressure IS NOT DISTINCT FROM 317.45::DOUBLE AND pm25 IS NOT DISTINCT FROM 125.57::DOUBLE)
  OR (co2 IS NOT DISTINCT FROM 0::DOUBLE AND humidity IS NOT DISTINCT FROM 0::DOUBLE AND temperature IS NOT DISTINCT FROM 0::DOUBLE AND pressure IS NOT DISTINCT FROM 508.90::DOUBLE AND pm25 IS NOT DISTINCT FROM 0::DOUBLE))
"""


def calibrate_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Pressure in hPa for every distinct reading, scaled by 3.125 when the column needs it."""
    labelled = clean.label_readings(Tables(spark, base).readings)
    return labelled.select("reading_id", F.col("pressure").alias("pressure_hpa"), F.col("pressure_scaled").alias("scaled"))


CALIBRATE_PRESSURE_SQL = f"""
WITH {LABELLED_READINGS_CTE}
SELECT reading_id, pressure AS pressure_hpa, scaled FROM labelled
"""


def clean_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the clean table and the quarantine, and return the clean table as stored.

    The folder ``out`` gets one partition of clean rows and one of rejected rows
    with the rule they failed and their measurements as uploaded
    (``{measurement}_text``); it defaults to a new folder under the work folder.
    Raises ``ValueError`` if a required column is missing.
    """
    out = out or scratch_path(spark, "clean_readings")
    raw = Tables(spark, base).readings
    require_columns(raw.columns)
    uploaded = {f"{c}_text": F.col(c) for c in TEXT_MEASUREMENTS}
    labelled = clean.label_readings(raw.withColumns(uploaded))
    kept_text = [F.when(F.col("rule").isNotNull(), F.col(c)).alias(c) for c in uploaded]
    labelled = labelled.select(*clean.CLEAN_COLUMNS, "received_at", "rule", *kept_text)
    # One pass over the input writes both outputs, split by rule.
    (
        labelled.withColumn("_part", F.when(F.col("rule").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
        .write.mode("overwrite")
        .partitionBy("_part")
        .parquet(out)
    )
    stored = spark.read.parquet(os.path.join(out, "_part=clean"))
    return stored.select(*clean.CLEAN_COLUMNS)


CLEAN_READINGS_SQL = f"""
WITH {LABELLED_READINGS_CTE}
SELECT reading_id, dev_id, ts, log_distance, W_brick, W_wood, co2, humidity, pm25, pressure, temperature, snr, exp_pl
FROM clean
"""


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row of counts per cleaning rule; they add up to the raw row count."""
    return clean.cleaning_audit(Tables(spark, base).readings)


CLEANING_AUDIT_SQL = f"""
WITH {LABELLED_READINGS_CTE}
SELECT (SELECT count(*) FROM readings) AS raw_rows,
       (SELECT count(*) FROM readings) - count(*) AS duplicate_rows,
       count(*) FILTER (WHERE rule = 'fault') AS fault_rows,
       count(*) FILTER (WHERE rule = 'incomplete') AS incomplete_rows,
       count(*) FILTER (WHERE rule = 'out_of_range') AS out_of_range_rows,
       count(*) FILTER (WHERE rule IS NULL) AS clean_rows,
       bool_or(scaled) AS pressure_scaled
FROM labelled
"""


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per reading id, with how many times it was uploaded."""
    return clean.distinct_readings(
        Tables(spark, base).readings, ["reading_id", DEVICE, "ts", "received_at", "exp_pl"], with_copies=True
    )


DEDUPE_READINGS_SQL = """
SELECT reading_id, any_value(dev_id) AS dev_id, any_value(ts) AS ts, any_value(received_at) AS received_at,
       any_value(exp_pl) AS exp_pl, count(*) AS copies
FROM readings GROUP BY reading_id
"""


def unknown_device_readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings whose device id is missing or not in the register, per id."""
    t = Tables(spark, base)
    d = clean.distinct_readings(t.readings, ["reading_id", DEVICE, "ts"])
    unknown = d.join(t.devices.select(DEVICE), on=DEVICE, how="left_anti")
    return unknown.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


UNKNOWN_DEVICE_READINGS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, dev_id, ts FROM readings)
SELECT dev_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM d WHERE dev_id IS NULL OR dev_id NOT IN (SELECT dev_id FROM devices WHERE dev_id IS NOT NULL)
GROUP BY dev_id
"""


def late_arrivals(spark: SparkSession, base: str, bound_s: float = 3600.0) -> DataFrame:
    """Per device: how late readings arrive, and how many exceed the lateness bound."""
    d = clean.distinct_readings(Tables(spark, base).readings, ["reading_id", DEVICE, "ts", "received_at"])
    d = d.filter(F.col(DEVICE).isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    return d.withColumn("_lag", lag).groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > bound_s).alias("late_rows"),
        F.max("_lag").alias("max_lag_s"),
        F.avg("_lag").alias("mean_lag_s"),
    )


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, dev_id, ts, received_at FROM readings WHERE dev_id IS NOT NULL),
l AS (SELECT dev_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM d)
SELECT dev_id, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       max(lag) AS max_lag_s, avg(lag) AS mean_lag_s
FROM l GROUP BY dev_id
"""


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_readings(Tables(spark, base).readings)


def target_profile(spark: SparkSession, base: str) -> DataFrame:
    """Clean path-loss profile per device and overall."""
    return scoring.target_profile(_clean(spark, base))


TARGET_PROFILE_SQL = f"""
WITH {LABELLED_READINGS_CTE}
SELECT dev_id, count(*) AS rows, count(DISTINCT dev_id) AS devices, min(exp_pl) AS min_pl, max(exp_pl) AS max_pl,
       avg(exp_pl) AS mean_pl, stddev_samp(exp_pl) AS std_pl
FROM clean GROUP BY ROLLUP (dev_id)
"""


def device_target_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each device's clean path loss over its own range."""
    return scoring.device_target_histogram(_clean(spark, base), bins)


DEVICE_TARGET_HISTOGRAM_SQL = f"""
WITH {LABELLED_READINGS_CTE},
b AS (
  SELECT dev_id, CASE WHEN min(exp_pl) = max(exp_pl) THEN min(exp_pl) - 0.5 ELSE min(exp_pl) END AS lo,
         CASE WHEN min(exp_pl) = max(exp_pl) THEN max(exp_pl) + 0.5 ELSE max(exp_pl) END AS hi
  FROM clean GROUP BY dev_id
),
c AS (
  SELECT clean.dev_id, least(greatest(CAST(floor(50 * (exp_pl - lo) / (hi - lo)) AS INTEGER), 0), 49) AS bin, count(*) AS n
  FROM clean JOIN b USING (dev_id) GROUP BY ALL
),
g AS (SELECT dev_id, lo, hi, CAST(unnest(range(0, 50)) AS INTEGER) AS bin FROM b)
SELECT g.dev_id, g.bin, lo + bin * (hi - lo) / 50 AS lower, lo + (bin + 1) * (hi - lo) / 50 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (dev_id, bin)
"""


def approx_pathloss_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate path-loss quartiles and 95th percentile per device."""
    return scoring.approx_quantiles(_clean(spark, base))


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every clean reading assigned to train, val or test, exact quotas per device."""
    return split.stratified_split(_clean(spark, base), seed=seed).select("reading_id", DEVICE, "split")


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split and device, per split, and overall."""
    return split.split_counts(_clean(spark, base))


SPLIT_COUNTS_SQL = f"""
WITH {LABELLED_READINGS_CTE}, {SPLIT_QUOTAS_CTE},
per AS (
  SELECT dev_id, 'test' AS split, t AS rows FROM quota
  UNION ALL SELECT dev_id, 'val', v FROM quota
  UNION ALL SELECT dev_id, 'train', n - t - v FROM quota
)
SELECT split, dev_id, CAST(sum(rows) AS BIGINT) AS rows FROM per WHERE rows > 0 GROUP BY ROLLUP (split, dev_id)
"""


def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of the nine features over all clean readings."""
    return split.fit_scaler(_clean(spark, base))


FIT_SCALER_SQL = f"""
WITH {LABELLED_READINGS_CTE},
s AS (
  SELECT {", ".join(f"avg({f}) AS m{i}, stddev_pop({f}) AS s{i}" for i, f in enumerate(FEATURES))} FROM clean
)
{" UNION ALL ".join(f"SELECT {i} AS pos, '{f}' AS feature, m{i} AS mean, CASE WHEN s{i} = 0 THEN 1.0 ELSE s{i} END AS scale FROM s" for i, f in enumerate(FEATURES))}
"""


def _roster(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return split.select_clients(clean.clean_readings(t.readings), t.devices)


def select_clients(spark: SparkSession, base: str) -> DataFrame:
    """The federated roster: listed devices with training rows, and the unlisted ones."""
    return _roster(spark, base)


SELECT_CLIENTS_SQL = f"""
WITH {LABELLED_READINGS_CTE}, {SPLIT_QUOTAS_CTE},
l AS (SELECT DISTINCT dev_id FROM devices WHERE federated)
SELECT q.dev_id, l.dev_id IS NOT NULL AS listed, CAST(n - t - v AS BIGINT) AS train_rows,
       (l.dev_id IS NOT NULL AND n - t - v > 0) AS client
FROM quota q LEFT JOIN l USING (dev_id)
"""


def hot_device_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each client's training rows and its weight in a sample-weighted average."""
    return split.hot_device_balance(_roster(spark, base))


HOT_DEVICE_BALANCE_SQL = f"""
WITH {LABELLED_READINGS_CTE}, {SPLIT_QUOTAS_CTE},
c AS (SELECT q.dev_id, CAST(n - t - v AS BIGINT) AS train_rows FROM quota q
      WHERE dev_id IN (SELECT dev_id FROM devices WHERE federated) AND n - t - v > 0)
SELECT dev_id, train_rows, train_rows / sum(train_rows) OVER () AS weight FROM c
"""


def downsample_slots(spark: SparkSession, base: str, use_offsets: bool = False, every_s: int = 600) -> DataFrame:
    """One reading per device and slot, the earliest by (ts, reading_id)."""
    t = Tables(spark, base)
    return cadence.downsample_slots(t.readings, t.devices, use_offsets, every_s)


DOWNSAMPLE_SLOTS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, dev_id, ts FROM readings WHERE dev_id IS NOT NULL),
s AS (SELECT dev_id, CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) AS slot, reading_id, ts FROM d)
SELECT dev_id, slot, arg_min(reading_id, (ts, reading_id)) AS reading_id, min(ts) AS ts FROM s GROUP BY dev_id, slot
"""


def reading_gaps(spark: SparkSession, base: str, min_gap_s: float = 3600.0) -> DataFrame:
    """Gaps in each device's reading cadence longer than ``min_gap_s``."""
    return cadence.reading_gaps(Tables(spark, base).readings, min_gap_s)


READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, dev_id, ts FROM readings WHERE dev_id IS NOT NULL),
l AS (SELECT dev_id, lag(ts) OVER (PARTITION BY dev_id ORDER BY ts, reading_id) AS gap_start, ts AS gap_end FROM d)
SELECT dev_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM l WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 3600
"""


def sensor_fault_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per device and month: the share of readings rejected by each cleaning rule."""
    return cadence.sensor_fault_rate(Tables(spark, base).readings)


SENSOR_FAULT_RATE_SQL = f"""
WITH {LABELLED_READINGS_CTE}
SELECT dev_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE rule = 'fault') AS fault_rows,
       count(*) FILTER (WHERE rule = 'incomplete') AS incomplete_rows,
       count(*) FILTER (WHERE rule = 'out_of_range') AS out_of_range_rows,
       count(rule) / count(*) AS bad_share
FROM labelled WHERE dev_id IS NOT NULL GROUP BY ALL
"""


def sensor_defaults(spark: SparkSession, base: str) -> DataFrame:
    """On-board samples in hPa with values of unready sensors set to 0 and flagged."""
    return cadence.sensor_defaults(Tables(spark, base).sensor_samples)


SENSOR_DEFAULTS_SQL = """
SELECT sample_id, device_id, ts, pressure_pa / 100 AS pressure_hpa,
       CASE WHEN gas_ready THEN co2 ELSE 0 END AS co2, temperature, humidity,
       CASE WHEN pm_ready THEN pm25 ELSE 0 END AS pm25, NOT (gas_ready AND pm_ready) AS defaulted
FROM sensor_samples
"""


def recent_samples(spark: SparkSession, base: str, n: int = 144) -> DataFrame:
    """The latest ``n`` samples per device and how full that buffer is."""
    return cadence.recent_samples(Tables(spark, base).sensor_samples, n)


RECENT_SAMPLES_SQL = """
WITH r AS (
  SELECT sample_id, device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, sample_id DESC) AS age_rank,
         count(*) OVER (PARTITION BY device_id) AS c
  FROM sensor_samples
)
SELECT sample_id, device_id, CAST(age_rank AS INTEGER) AS age_rank, CAST(least(144, c) AS INTEGER) AS fill FROM r WHERE age_rank <= 144
"""


def communication_budget(spark: SparkSession, base: str) -> DataFrame:
    """Per device and 7.1-day period: raw-reading bytes against model-update bytes."""
    t = Tables(spark, base)
    return budget_op(t.readings, t.transmissions)


COMMUNICATION_BUDGET_SQL = """
WITH r AS (
  SELECT dev_id AS device_id, to_timestamp(floor(epoch(ts) / 613440) * 613440) AS period_start, count(*) AS readings
  FROM (SELECT DISTINCT reading_id, dev_id, ts FROM readings WHERE dev_id IS NOT NULL) GROUP BY ALL
),
u AS (
  SELECT device_id, to_timestamp(floor(epoch(ts) / 613440) * 613440) AS period_start, count(*) AS updates
  FROM transmissions WHERE frame_type = 1 GROUP BY ALL
)
SELECT device_id, CAST(period_start AS TIMESTAMP) AS period_start, coalesce(readings, 0) AS readings, coalesce(updates, 0) AS updates,
       18 * coalesce(readings, 0) AS raw_total, 93 * coalesce(updates, 0) AS update_total,
       CASE WHEN coalesce(updates, 0) > 0 THEN 18 * coalesce(readings, 0) / (93 * updates) END AS ratio
FROM r FULL JOIN u USING (device_id, period_start)
"""


def retention_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device and month: its clean rows, their share of all devices', and how the share changed."""
    return cadence.retention_by_device(_clean(spark, base))


RETENTION_BY_DEVICE_SQL = f"""
WITH {LABELLED_READINGS_CTE},
c AS (SELECT dev_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n FROM clean GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
g AS (
  SELECT d.dev_id, m.month, coalesce(c.n, 0) AS rows, t.total
  FROM (SELECT DISTINCT dev_id FROM c) d CROSS JOIN m
  LEFT JOIN c ON c.dev_id = d.dev_id AND c.month = m.month
  LEFT JOIN (SELECT month, sum(n) AS total FROM c GROUP BY month) t ON t.month = m.month
)
SELECT dev_id, month, rows, rows / total AS share,
       rows / total - lag(rows / total) OVER (PARTITION BY dev_id ORDER BY month) AS share_change
FROM g
"""


def linear_path_loss(spark: SparkSession, base: str) -> DataFrame:
    """The linear path-loss formula over all clean rows: dB per unit and per deviation of each feature."""
    return linear.fit_linear(_clean(spark, base))

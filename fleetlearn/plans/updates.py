"""Jobs over client updates, model versions and the radio frame log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.operators import frames as frames_op
from fleetlearn.operators import updates as upd
from fleetlearn.plans.common import Tables


def fedavg(spark: SparkSession, base: str) -> DataFrame:
    """Sample-weighted global model per run and round from the usable client updates."""
    return upd.fedavg(Tables(spark, base).client_updates)


USABLE_UPDATES_CTE = """
u AS (SELECT DISTINCT ON (update_id) * FROM client_updates),
ok AS (SELECT * FROM u WHERE n > 0 AND NOT list_bool_or(list_transform(weights, lambda x: NOT isfinite(x))))
"""

FEDAVG_SQL = f"""
WITH {USABLE_UPDATES_CTE},
e AS (SELECT run, round, n, unnest(weights) AS w, unnest(range(len(weights))) AS pos FROM ok),
p AS (SELECT run, round, pos, sum(n * w) / sum(n) AS w FROM e GROUP BY ALL),
a AS (SELECT run, round, list(w ORDER BY pos) AS weights FROM p GROUP BY ALL),
c AS (SELECT run, round, count(DISTINCT client) AS n_clients, CAST(sum(n) AS BIGINT) AS n_total FROM ok GROUP BY ALL)
SELECT c.run, c.round, n_clients, n_total, weights FROM c JOIN a USING (run, round)
"""


def weight_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Local minus global weights per client update, with the L1 size of the change."""
    t = Tables(spark, base)
    return upd.weight_deltas(t.client_updates, t.model_versions)


DELTAS_CTE = """
u AS (SELECT DISTINCT ON (update_id) * FROM client_updates),
d AS (
  SELECT u.update_id, u.run, u.round, u.client, u.n,
         list_transform(range(greatest(len(u.weights), len(v.weights))), lambda i: u.weights[i + 1] - v.weights[i + 1]) AS deltas
  FROM u JOIN model_versions v ON v.run = u.run AND v.step = u.round - 1
)
"""

WEIGHT_DELTAS_SQL = f"""
WITH {DELTAS_CTE}
SELECT update_id, run, round, client, deltas,
       coalesce(list_sum(list_transform(list_filter(deltas, lambda x: NOT isnan(x)), lambda x: abs(x))), 0.0) AS l1
FROM d
"""


def _quantized(spark: SparkSession, base: str, scale: float = 127.0) -> DataFrame:
    t = Tables(spark, base)
    return upd.quantize_updates(upd.weight_deltas(t.client_updates, t.model_versions), scale)


def quantize_updates(spark: SparkSession, base: str) -> DataFrame:
    """int8 deltas at scale 127 per update, with the restore error and saturation."""
    return _quantized(spark, base).select("update_id", "q", "max_error", "saturated")


QUANTIZED_CTE = f"""
{DELTAS_CTE},
dq AS (
  SELECT *, list_transform(deltas, lambda x: CAST(trunc(least(greatest(x * 127, -128), 127)) AS TINYINT)) AS q
  FROM d WHERE NOT list_bool_or(list_transform(deltas, lambda x: isnan(x)))
)
"""

QUANTIZE_UPDATES_SQL = f"""
WITH {QUANTIZED_CTE}
SELECT update_id, q,
       list_max(list_transform(range(len(q)), lambda i: abs(q[i + 1] / 127 - deltas[i + 1]))) AS max_error,
       CAST(len(list_filter(deltas, lambda x: x * 127 < -128 OR x * 127 > 127)) AS INTEGER) AS saturated
FROM dq
"""


def encode_update_frames(spark: SparkSession, base: str) -> DataFrame:
    """Binary update frames a device would send for each quantized update."""
    return upd.encode_update_frames(_quantized(spark, base))


ENCODE_UPDATE_FRAMES_SQL = f"""
WITH {QUANTIZED_CTE},
h AS (
  SELECT update_id,
         '01' || lpad(hex(round % 256), 2, '0') || lpad(hex(len(q)), 4, '0')
         || array_to_string(list_transform(q, lambda x: lpad(hex((CAST(x AS INTEGER) + 256) % 256), 2, '0')), '') AS hx
  FROM dq
)
SELECT update_id, unhex(hx) AS payload, CAST(octet_length(unhex(hx)) AS INTEGER) AS n_bytes FROM h
"""


def decode_frames(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the mixed radio frame log, malformed frames flagged."""
    return frames_op.decode_frames(Tables(spark, base).frames).select(*frames_op.DECODED_COLUMNS)


DECODED_FRAMES_CTE = """
f AS (SELECT frame_id, device_id, ts, direction, payload, hex(payload) AS hx, octet_length(payload) AS len FROM frames),
t AS (SELECT *, CASE WHEN len > 0 THEN CAST('0x' || substr(hx, 1, 2) AS INTEGER) END AS frame_type FROM f),
h AS (SELECT *, CASE WHEN frame_type IN (1, 2) AND len >= 4 THEN CAST('0x' || substr(hx, 5, 4) AS INTEGER) END AS n FROM t),
a AS (
  SELECT *, CASE WHEN n IS NULL THEN NULL WHEN frame_type = 2 THEN least(n, 89, len - 4) WHEN frame_type = 1 THEN least(n, len - 4) END AS k
  FROM h
),
e AS (
  SELECT *, CASE WHEN len IS NULL OR len = 0 THEN 'null'
                 WHEN frame_type = 0 AND len <> 8 THEN 'short'
                 WHEN frame_type = 0 THEN NULL
                 WHEN frame_type NOT IN (1, 2) THEN 'unknown_type'
                 WHEN len < 4 THEN 'short'
                 WHEN frame_type = 1 AND len <> n + 4 THEN 'count_past_end'
                 WHEN frame_type = 2 AND k <> n THEN 'count_past_end' END AS error
  FROM a
),
decoded AS (
  SELECT frame_id, device_id, ts, direction, payload, frame_type, error IS NULL AS valid, error,
         CASE WHEN frame_type = 0 AND len > 1 THEN CAST('0x' || substr(hx, 3, 2) AS INTEGER) END AS state,
         CASE WHEN frame_type = 0 AND len > 2 THEN CAST('0x' || substr(hx, 5, 2) AS INTEGER) END AS pdr_percent,
         CASE WHEN frame_type = 0 AND len > 3 THEN CAST('0x' || substr(hx, 7, 2) AS INTEGER) END AS data_rate,
         CASE WHEN frame_type = 0 AND len >= 8 THEN CAST('0x' || substr(hx, 9, 8) AS BIGINT) END AS acked_count,
         CASE WHEN frame_type IN (1, 2) AND len >= 2 THEN CAST('0x' || substr(hx, 3, 2) AS INTEGER) END AS version,
         n AS n_values,
         CASE WHEN k IS NOT NULL THEN list_transform(range(k),
              lambda i: ((CAST('0x' || substr(hx, 9 + 2 * i, 2) AS INTEGER) + 128) % 256 - 128) / 127.0) END AS "values"
  FROM e
)
"""

DECODE_FRAMES_SQL = f"""
WITH {DECODED_FRAMES_CTE}
SELECT frame_id, device_id, frame_type, valid, error, state, pdr_percent, data_rate, acked_count, version, n_values, "values"
FROM decoded
"""


def frame_health(spark: SparkSession, base: str) -> DataFrame:
    """Valid and malformed frames per device, direction and frame type."""
    return frames_op.frame_health(frames_op.decode_frames(Tables(spark, base).frames))


FRAME_HEALTH_SQL = f"""
WITH {DECODED_FRAMES_CTE}
SELECT device_id, direction, frame_type, count(*) AS frames, count(*) FILTER (WHERE valid) AS valid,
       (count(*) - count(*) FILTER (WHERE valid)) / count(*) AS bad_share,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS bytes
FROM decoded GROUP BY ALL
"""


def apply_global_model(spark: SparkSession, base: str, run: int | None = None) -> DataFrame:
    """Each device's global weights after its downlink model frames.

    Starts from the run's version at step 0; by default the lowest run that has one.
    """
    t = Tables(spark, base)
    v = t.model_versions.filter(F.col("step") == 0)
    if run is not None:
        v = v.filter(F.col("run") == run)
    start = v.orderBy("run").limit(1).select("weights")
    return frames_op.apply_global_model(frames_op.decode_frames(t.frames), start)


APPLY_GLOBAL_MODEL_SQL = f"""
WITH {DECODED_FRAMES_CTE},
start AS (SELECT weights FROM model_versions WHERE step = 0 ORDER BY run LIMIT 1),
g AS (SELECT * FROM decoded WHERE frame_type = 2 AND (valid OR error = 'count_past_end')),
s AS (SELECT device_id, arg_max(version, (ts, frame_id)) AS version, count(*) AS frames_applied FROM g GROUP BY device_id),
cells AS (
  SELECT device_id, pos, arg_max(w, (ts, frame_id)) AS w
  FROM (SELECT device_id, ts, frame_id, unnest("values") AS w, unnest(range(len("values"))) AS pos FROM g) GROUP BY ALL
),
devs AS (SELECT DISTINCT device_id FROM frames),
sp AS (SELECT unnest(weights) AS w, unnest(range(len(weights))) AS pos FROM start),
merged AS (
  SELECT devs.device_id, list(coalesce(cells.w, sp.w) ORDER BY sp.pos) AS weights
  FROM devs CROSS JOIN sp LEFT JOIN cells ON cells.device_id = devs.device_id AND cells.pos = sp.pos
  GROUP BY devs.device_id
)
SELECT m.device_id, s.version, CAST(coalesce(s.frames_applied, 0) AS BIGINT) AS frames_applied, m.weights
FROM merged m LEFT JOIN s USING (device_id)
"""


def update_anomalies(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Client updates unfit for averaging, with the first reason that applies."""
    t = Tables(spark, base)
    return upd.update_anomalies(t.client_updates, t.model_versions, threshold)


UPDATE_ANOMALIES_SQL = """
WITH c AS (SELECT update_id, count(*) AS copies FROM client_updates GROUP BY update_id),
u AS (SELECT DISTINCT ON (update_id) * FROM client_updates),
j AS (
  SELECT u.*, v.weights AS base, c.copies,
         CASE WHEN v.weights IS NOT NULL THEN coalesce(list_sum(list_transform(
              list_filter(list_transform(range(greatest(len(u.weights), len(v.weights))), lambda i: u.weights[i + 1] - v.weights[i + 1]), lambda x: NOT isnan(x)),
              lambda x: abs(x))), 0.0) END AS l1
  FROM u JOIN c USING (update_id) LEFT JOIN model_versions v ON v.run = u.run AND v.step = u.round - 1
),
r AS (
  SELECT *, CASE WHEN n = 0 THEN 'empty'
                 WHEN list_bool_or(list_transform(weights, lambda x: NOT isfinite(x))) THEN 'nonfinite'
                 WHEN base IS NULL THEN 'no_base'
                 WHEN l1 > 89 * 0.5 THEN 'far' END AS reason
  FROM j
)
SELECT update_id, run, round, client, reason, l1, copies FROM r WHERE reason IS NOT NULL
"""


def client_participation(spark: SparkSession, base: str) -> DataFrame:
    """Per federated run and round: clients, usable updates, their rows, and late updates."""
    t = Tables(spark, base)
    return upd.client_participation(t.client_updates, t.model_versions)


CLIENT_PARTICIPATION_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM client_updates),
j AS (SELECT u.*, v.published_at FROM u LEFT JOIN model_versions v ON v.run = u.run AND v.step = u.round - 1)
SELECT run, round, count(DISTINCT client) AS clients,
       count(*) FILTER (WHERE n > 0 AND NOT list_bool_or(list_transform(weights, lambda x: isnan(x)))) AS usable,
       CAST(coalesce(sum(n) FILTER (WHERE n > 0 AND NOT list_bool_or(list_transform(weights, lambda x: isnan(x)))), 0) AS BIGINT) AS rows_total,
       CASE WHEN max(published_at) IS NOT NULL THEN count(*) FILTER (WHERE received_at > published_at + INTERVAL 60 SECOND) END AS late
FROM j GROUP BY run, round
"""


def model_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each run's weights move between consecutive versions."""
    return upd.model_drift(Tables(spark, base).model_versions)


MODEL_DRIFT_SQL = """
WITH j AS (
  SELECT a.run, a.step, a.weights AS w, b.weights AS p FROM model_versions a
  JOIN model_versions b ON b.run = a.run AND b.step = a.step - 1
),
d AS (SELECT run, step, w, list_transform(range(greatest(len(w), len(p))), lambda i: w[i + 1] - p[i + 1]) AS diff FROM j)
SELECT run, step, sqrt(list_sum(list_transform(diff, lambda x: x * x))) AS l2,
       list_max(list_transform(diff, lambda x: abs(x))) AS max_abs, w[89] AS output_bias
FROM d
"""


def update_size_budget(spark: SparkSession, base: str) -> DataFrame:
    """Per federated run and round: bytes of update frames against the clients' raw readings."""
    t = Tables(spark, base)
    return upd.update_size_budget(t.client_updates, t.readings)


UPDATE_SIZE_BUDGET_SQL = """
WITH u AS (SELECT run, round, client, update_id, any_value(len(weights)) AS n FROM client_updates GROUP BY ALL),
z AS (SELECT run, round, count(*) AS updates, CAST(sum(4 + n) AS BIGINT) AS update_bytes FROM u GROUP BY ALL),
s AS (SELECT epoch_us(min(ts)) AS t0 FROM readings),
r AS (SELECT DISTINCT reading_id, dev_id, epoch_us(ts) AS t FROM readings),
c AS (
  SELECT run, round, count(*) AS readings
  FROM (SELECT DISTINCT run, round, client FROM u) k, s, r
  WHERE r.dev_id = k.client AND t >= t0 + (round - 1) * 613440000000 AND t < t0 + round * 613440000000 GROUP BY ALL
)
SELECT run, round, updates, update_bytes, coalesce(readings, 0) AS readings, 18 * coalesce(readings, 0) AS raw_bytes,
       18 * coalesce(readings, 0) / update_bytes AS ratio
FROM z LEFT JOIN c USING (run, round)
"""

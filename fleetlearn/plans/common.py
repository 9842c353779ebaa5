"""Shared pieces of the jobs: table access and the SQL of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlearn.sources.tables import load_table


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base, name)


def _parse(col: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    text = f"trim(CAST({col} AS VARCHAR))"
    value = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


PARSE = {c: _parse(c) for c in ("co2", "humidity", "pm25", "pressure", "temperature", "snr", "exp_pl")}

FAULT_SQL_PREDICATE = " OR ".join(
    "(" + " AND ".join(f"{f} IS NOT DISTINCT FROM {v}::DOUBLE" for f, v in zip(("co2", "humidity", "temperature", "pressure", "pm25"), sig)) + ")"
    for sig in (("21547", "156.65", "174.90", "3.21", "33.93"), ("16724", "210.53", "110.76", "317.45", "125.57"), ("0", "0", "0", "508.90", "0"))
)

# Distinct readings, parsed, with the fault flag, calibrated pressure, the
# derived log distance and the first failed rule (NULL when clean).
LABELLED_READINGS_CTE = f"""
copies AS (
  SELECT reading_id, count(*) AS copies FROM readings GROUP BY reading_id
),
distinct_rows AS (
  SELECT DISTINCT * FROM readings
),
parsed AS (
  SELECT reading_id, dev_id, ts, received_at, distance,
         CAST(c_walls AS DOUBLE) AS W_brick, CAST(w_walls AS DOUBLE) AS W_wood,
         {PARSE['co2']} AS co2, {PARSE['humidity']} AS humidity, {PARSE['pm25']} AS pm25,
         {PARSE['pressure']} AS pressure_raw, {PARSE['temperature']} AS temperature,
         {PARSE['snr']} AS snr, {PARSE['exp_pl']} AS exp_pl
  FROM distinct_rows
),
flagged AS (
  SELECT *, ({FAULT_SQL_PREDICATE.replace('pressure', 'pressure_raw')}) AS is_fault FROM parsed
),
decision AS (
  SELECT coalesce(avg(pressure_raw) < 500, false) AS scaled FROM flagged WHERE NOT is_fault
),
calibrated AS (
  SELECT flagged.*, decision.scaled,
         CASE WHEN decision.scaled THEN pressure_raw * 3.125 ELSE pressure_raw END AS pressure,
         CASE WHEN distance IS NOT NULL THEN 10 * log10(greatest(distance, 1)) END AS log_distance
  FROM flagged, decision
),
labelled AS (
  SELECT *,
    CASE WHEN is_fault THEN 'fault'
         WHEN log_distance IS NULL OR W_brick IS NULL OR W_wood IS NULL OR co2 IS NULL OR humidity IS NULL
              OR pm25 IS NULL OR pressure IS NULL OR temperature IS NULL OR snr IS NULL OR exp_pl IS NULL
              OR dev_id IS NULL THEN 'incomplete'
         WHEN NOT (exp_pl BETWEEN 50 AND 200) THEN 'out_of_range'
    END AS rule
  FROM calibrated
),
clean AS (
  SELECT reading_id, dev_id, ts, received_at, log_distance, W_brick, W_wood, co2, humidity, pm25,
         pressure, temperature, snr, exp_pl
  FROM labelled WHERE rule IS NULL
)
"""

# Per-device quotas of the stratified split, in exact integer arithmetic.
SPLIT_QUOTAS_CTE = """
quota AS (
  SELECT dev_id, n, t, CAST((3 * (n - t) + 19) // 20 AS BIGINT) AS v
  FROM (SELECT dev_id, count(*) AS n, CAST((2 * count(*) + 9) // 10 AS BIGINT) AS t FROM clean GROUP BY dev_id)
)
"""

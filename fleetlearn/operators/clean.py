"""Cleaning raw telemetry uploads into the typed training table.

Rule order: repeated uploads collapse to one row per reading, text becomes
numbers, fault signatures go, pressure is calibrated from the whole column,
``log_distance`` is derived, incomplete rows go, implausible targets go. Every
rejected reading keeps the first rule it failed, so the audit counts add up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlearn.functions.numeric import is_bad_text, parse_decimal
from fleetlearn.operators.sequence import with_totals
from fleetlearn.schema import (
    DEVICE,
    FAULT_FIELDS,
    FAULT_SIGNATURES,
    FEATURES,
    PRESSURE_FACTOR,
    PRESSURE_THRESHOLD,
    TARGET,
    TARGET_MAX,
    TARGET_MIN,
    TEXT_MEASUREMENTS,
)

# Rule names, in the order they are applied.
RULE_FAULT = "fault"
RULE_INCOMPLETE = "incomplete"
RULE_OUT_OF_RANGE = "out_of_range"


def as_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a double: text is parsed, numbers are cast."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_decimal(F.col(name))
    return F.col(name).cast("double")


def parse_numeric_text(df: DataFrame, cols=TEXT_MEASUREMENTS, count_bad: bool = True) -> DataFrame:
    """Replace measurement text with doubles; unparsable or non-finite text is NULL.

    With ``count_bad``, adds ``bad_fields``: how many non-NULL texts became NULL.
    """
    cols = [c for c in cols if c in df.columns]
    out = df
    if count_bad:
        bad = reduce(lambda a, b: a + b, [is_bad_text(F.col(c)).cast("int") for c in cols], F.lit(0))
        out = out.withColumn("bad_fields", bad)
    return out.withColumns({c: as_double(df, c) for c in cols})


def fault_flag(fields=FAULT_FIELDS, signatures=FAULT_SIGNATURES) -> Column:
    """True where the sensors equal a known corrupt tuple in every field.

    ``eqNullSafe`` makes a NULL field a non-match instead of NULL, so a row with
    a missing sensor is kept here and left to the completeness rule.
    """
    matches = [
        reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.lit(v)) for f, v in zip(fields, sig)])
        for sig in signatures
    ]
    return reduce(lambda a, b: a | b, matches)


def drop_fault_signatures(parsed: DataFrame) -> DataFrame:
    """Rows whose five sensors match no corrupt tuple."""
    return parsed.filter(~fault_flag())


def distinct_readings(raw: DataFrame, cols=None, key: str = "reading_id", with_copies: bool = False) -> DataFrame:
    """One row per reading id, over ``cols`` (default: every column).

    Repeated uploads are exact copies, so distinct rows over columns that
    include the id are one row per id. Taking only the needed columns and only
    grouping keys keeps the aggregation a hash aggregation with a map-side
    partial step, and shuffles nothing the caller drops. With ``with_copies``,
    adds ``copies``: how many rows carried that id.
    """
    cols = list(cols) if cols is not None else list(raw.columns)
    if key not in cols:
        cols.insert(0, key)
    d = raw.select(*cols)
    if with_copies:
        return d.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return d.distinct()


def pressure_decision(parsed_distinct: DataFrame, threshold: float = PRESSURE_THRESHOLD) -> DataFrame:
    """One row, ``pressure_scaled``: is the mean raw pressure of non-fault readings
    below the threshold? Exactly the threshold means no scaling.

    Over distinct, parsed readings; fault rows do not vote. A conditional mean
    rather than a filter, so the plan under it stays identical to the rows it
    is joined back to and Spark reuses one de-duplicating exchange for both.
    """
    vote = F.when(~fault_flag(), F.col("pressure"))
    return parsed_distinct.agg(F.coalesce(F.avg(vote) < F.lit(threshold), F.lit(False)).alias("pressure_scaled"))


def needs_pressure_factor(parsed_distinct: DataFrame, threshold: float = PRESSURE_THRESHOLD) -> bool:
    """The pressure decision as a Python value (one aggregate; one value reaches the Spark driver)."""
    return bool(pressure_decision(parsed_distinct, threshold).first()[0])


def calibrate_pressure(df: DataFrame, scaled: bool, factor: float = PRESSURE_FACTOR) -> DataFrame:
    """Multiply every pressure by ``factor`` when ``scaled``; NULL stays NULL."""
    return df.withColumn("pressure", F.col("pressure") * F.lit(factor)) if scaled else df


def log_distance(df: DataFrame) -> DataFrame:
    """Add ``log_distance = 10 log10(max(distance, 1))`` unless present; NULL stays NULL."""
    if "log_distance" in df.columns:
        return df.withColumn("log_distance", as_double(df, "log_distance"))
    d = as_double(df, "distance")
    return df.withColumn("log_distance", F.when(d.isNotNull(), 10.0 * F.log10(F.greatest(d, F.lit(1.0)))))


def model_columns(df: DataFrame) -> DataFrame:
    """Wall counts under their model names, as doubles."""
    adds = {}
    for model, raw in (("W_brick", "c_walls"), ("W_wood", "w_walls")):
        src = model if model in df.columns else raw
        adds[model] = as_double(df, src)
    if DEVICE not in df.columns and "device_id" in df.columns:
        adds[DEVICE] = F.col("device_id")
    return df.withColumns(adds)


def first_failed_rule(features=FEATURES, target: str = TARGET, key: str = DEVICE) -> Column:
    """The first cleaning rule a parsed, calibrated reading fails, or NULL.

    Needs ``_fault``, the fault flag taken on raw pressure before calibration.
    """
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (*features, target, key)])
    return (
        F.when(F.col("_fault"), F.lit(RULE_FAULT))
        .when(incomplete, F.lit(RULE_INCOMPLETE))
        .when(~F.col(target).between(TARGET_MIN, TARGET_MAX), F.lit(RULE_OUT_OF_RANGE))
    )


def parsed_distinct(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """Distinct readings with every measurement parsed and model columns added.

    Text is parsed in a projection before the shuffle, so every value is
    parsed once, in generated code, and later rules read plain columns.
    Repeated uploads are exact copies, so de-duplicating on every column is
    de-duplicating on the reading id; with only grouping keys (and a count)
    the aggregation keeps fixed-width buffers and runs as a hash aggregation
    with a map-side partial step. ``with_copies`` adds ``copies``: how many
    uploaded rows carried the reading.
    """
    text = set(TEXT_MEASUREMENTS)
    parsed = raw.select(*[as_double(raw, c).alias(c) if c in text else F.col(c) for c in raw.columns])
    if with_copies:
        distinct = parsed.groupBy(*parsed.columns).agg(F.count(F.lit(1)).alias("copies"))
    else:
        distinct = parsed.distinct()
    return model_columns(distinct)


def label_readings(raw: DataFrame, scaled: bool | None = None, with_copies: bool = False) -> DataFrame:
    """Distinct, parsed, calibrated readings with the ``rule`` each one fails (NULL if clean)
    and the pressure decision ``pressure_scaled``.

    ``scaled`` fixes the decision (for streams and merges). By default it is
    decided from the whole column within the same plan: the one-row decision is
    broadcast back to every reading, so the readings are read and shuffled once.
    """
    parsed = parsed_distinct(raw, with_copies)
    flagged = parsed.withColumn("_fault", fault_flag())
    if scaled is None:
        flagged = with_totals(flagged, pressure_decision(parsed))
    else:
        flagged = flagged.withColumn("pressure_scaled", F.lit(bool(scaled)))
    factor = F.when(F.col("pressure_scaled"), F.lit(PRESSURE_FACTOR)).otherwise(F.lit(1.0))
    out = log_distance(flagged.withColumn("pressure", F.col("pressure") * factor))
    return out.withColumn("rule", first_failed_rule()).drop("_fault")


CLEAN_COLUMNS = ("reading_id", DEVICE, "ts", *FEATURES, TARGET)


def clean_readings(raw: DataFrame, scaled: bool | None = None, extra=()) -> DataFrame:
    """The clean training table: one row per reading that passes every rule."""
    labelled = label_readings(raw, scaled)
    return labelled.filter(F.col("rule").isNull()).select(*CLEAN_COLUMNS, *extra)


def quarantine(labelled: DataFrame) -> DataFrame:
    """Rejected readings with the first rule they failed."""
    return labelled.filter(F.col("rule").isNotNull())


def cleaning_audit(raw: DataFrame, threshold: float = PRESSURE_THRESHOLD) -> DataFrame:
    """One row of counts: raw, repeated, fault, incomplete, out-of-range and clean,
    with the pressure decision.

    raw_rows = duplicate_rows + fault_rows + incomplete_rows + out_of_range_rows + clean_rows.
    No rule depends on the pressure factor (scaling keeps NULL as NULL), so the
    decision's mean over non-fault readings is taken in the same aggregate and
    the readings are read and shuffled once.
    """
    labelled = label_readings(raw, scaled=False, with_copies=True)
    rule = F.col("rule")
    counts = labelled.agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(rule == RULE_FAULT).alias("fault_rows"),
        F.count_if(rule == RULE_INCOMPLETE).alias("incomplete_rows"),
        F.count_if(rule == RULE_OUT_OF_RANGE).alias("out_of_range_rows"),
        F.count_if(rule.isNull()).alias("clean_rows"),
        F.avg(F.when(~rule.eqNullSafe(F.lit(RULE_FAULT)), F.col("pressure"))).alias("_mean_pressure"),
    )
    return counts.select(
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        "fault_rows",
        "incomplete_rows",
        "out_of_range_rows",
        "clean_rows",
        F.coalesce(F.col("_mean_pressure") < F.lit(threshold), F.lit(False)).alias("pressure_scaled"),
    )

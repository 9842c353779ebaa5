"""Scoring readings as they arrive with a stored model and its scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.functions.model import predict
from fleetlearn.operators import clean
from fleetlearn.schema import DEVICE, FEATURES, TARGET


def clean_stream(readings: DataFrame, scaled: bool = True) -> DataFrame:
    """Stateless cleaning of a reading stream, with pressure scaling decided in advance.

    A stream has no whole-column mean, so the pressure decision is a parameter
    (stored with the model). Repeated uploads stay; ``sources.store_once`` drops
    them as it stores the stream, however far apart they arrive.
    """
    parsed = clean.model_columns(clean.parse_numeric_text(readings, count_bad=False))
    labelled = clean.log_distance(clean.calibrate_pressure(parsed.withColumn("_fault", clean.fault_flag()), scaled))
    return labelled.withColumn("rule", clean.first_failed_rule()).filter(F.col("rule").isNull()).select(*clean.CLEAN_COLUMNS)


def score_stream(clean_rows: DataFrame, weights: list[float], means: list[float], scales: list[float]) -> DataFrame:
    """Standardize and score each reading; weights and scaler are folded into the expression."""
    z = [(F.col(f) - F.lit(float(m))) / F.lit(float(s)) for f, m, s in zip(FEATURES, means, scales)]
    pred = predict(z, [float(w) for w in weights])
    return clean_rows.select("reading_id", DEVICE, "ts", pred.alias("prediction"), TARGET).select(
        "reading_id", DEVICE, "ts", "prediction", (F.col("prediction") - F.col(TARGET)).alias("residual")
    )

"""Equal-width binning with the maximum kept in the last bin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bounds, widened by 0.5 each way when they are equal."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """floor(bins * (v - lo) / (hi - lo)), capped at bins - 1."""
    raw = F.floor(F.lit(bins) * (v - lo) / (hi - lo)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

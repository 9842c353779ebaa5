"""Link-state classification from delivery counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlearn.schema import DEGRADED, GOOD, POOR


def link_state(acked: Column, sent: Column, good: float = 0.9, degraded: float = 0.7) -> Column:
    """0 (good) with no attempts or ratio >= good, 1 at >= degraded, else 2.

    Compared exactly in integers scaled by 1000, so 9/10 is good and 7/10 is
    degraded (a floating ratio may fall just below the threshold).
    """
    g = int(round(good * 1000))
    d = int(round(degraded * 1000))
    return (
        F.when(sent == 0, F.lit(GOOD))
        .when(acked * 1000 >= sent * g, F.lit(GOOD))
        .when(acked * 1000 >= sent * d, F.lit(DEGRADED))
        .otherwise(F.lit(POOR))
    )

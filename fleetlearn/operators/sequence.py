"""Order-dependent per-key computations that stay parallel on hot keys.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so a
device with a third of all rows would run on one core. Here each key's rows are
cut into buckets that respect the order (for example by hour of ``ts``): the
window runs per (key, bucket), and a small table of per-bucket totals, itself
scanned per key, supplies what came before the bucket. The result equals the
single-window answer because the bucket is monotone in the sort order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: str = "ts", seconds: int = 3600) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] = {},
    lags: Mapping[str, Column] = {},
    last_non_null: Mapping[str, Column] = {},
    bucket: Column | None = None,
) -> DataFrame:
    """Add running aggregates per ``key`` in ``order``.

    - ``sums[name]``: inclusive running sum of the value, named ``name``.
    - ``lags[name]``: the value on the previous row of the key (NULL on the first).
    - ``last_non_null[name]``: the latest non-NULL value on an earlier row.

    ``bucket`` must be non-decreasing in ``order`` within a key (default: the hour of ``ts``).
    """
    key = list(key)
    order_cols = [F.col(c) for c in order]
    d = df.withColumn(BUCKET, bucket if bucket is not None else time_bucket())
    for name, value in {**sums, **lags, **last_non_null}.items():
        d = d.withColumn(f"_v_{name}", value)

    # Per-bucket summaries: totals, last value, last non-NULL value.
    position = F.struct(*order_cols)
    aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    aggs += [F.max_by(F.col(f"_v_{n}"), position).alias(f"_l_{n}") for n in lags]
    aggs += [
        F.max_by(F.col(f"_v_{n}"), F.when(F.col(f"_v_{n}").isNotNull(), position)).alias(f"_n_{n}")
        for n in last_non_null
    ]
    buckets = d.groupBy(*key, BUCKET).agg(*aggs)
    across = Window.partitionBy(*key).orderBy(BUCKET)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        *key,
        BUCKET,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums],
        *[F.lag(f"_l_{n}").over(across).alias(f"_p_{n}") for n in lags],
        *[F.last(f"_n_{n}", ignorenulls=True).over(before).alias(f"_q_{n}") for n in last_non_null],
    )

    within = Window.partitionBy(*key, BUCKET).orderBy(*order_cols)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = within.rowsBetween(Window.unboundedPreceding, -1)
    out = d.join(carried, on=[*key, BUCKET], how="inner")
    cols = {}
    for n in sums:
        cols[n] = F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto)
    if lags:
        first = F.row_number().over(within) == 1
        for n in lags:
            cols[n] = F.when(first, F.col(f"_p_{n}")).otherwise(F.lag(f"_v_{n}").over(within))
    for n in last_non_null:
        cols[n] = F.coalesce(F.last(f"_v_{n}", ignorenulls=True).over(prior), F.col(f"_q_{n}"))
    out = out.withColumns(cols)
    helpers = [c for c in out.columns if c.startswith(("_v_", "_t_", "_o_", "_p_", "_q_")) or c == BUCKET]
    return out.drop(*helpers)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it
    is bounded; the join key is a constant.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), on="_one", how="inner"
    ).drop("_one")

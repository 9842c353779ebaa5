"""Encoding status frames, decoding the radio frame log and applying downlink global models.

Layouts, integers big-endian:
- status (type 0), exactly 8 bytes: 00, link state, delivery percent, data rate,
  u32 count of earlier acknowledged status frames;
- update (type 1), 4 + n bytes: 01, version, u16 n, n int8 weight deltas;
- global model (type 2), 4 + n bytes: 02, version, u16 n, n int8 absolute
  weights; a receiver applies min(n, 89, length - 4) of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.functions.binary import byte_hex, signed_bytes, ubyte_at, uint_be
from fleetlearn.operators.link import link_states
from fleetlearn.schema import N_WEIGHTS


def encode_status_frames(tx: DataFrame) -> DataFrame:
    """The status frame of every transmission of frame type 0, from what was known before it.

    The delivery percentage is rounded down; it is 100 if nothing was sent before.
    """
    confirmed = (F.col("acked") & (F.col("frame_type") == 0)).cast("bigint")
    s = link_states(tx, sums={"_confirmed": confirmed}).where("frame_type = 0")
    percent = F.when(F.col("prior_sent") == 0, F.lit(100)).otherwise(F.expr("100 * prior_acked div nullif(prior_sent, 0)"))
    before = F.lpad(F.hex(F.pmod(F.col("_confirmed") - confirmed, F.lit(1 << 32))), 8, "0")
    text = F.concat(F.lit("00"), byte_hex(F.col("state")), byte_hex(percent), byte_hex(F.col("data_rate")), before)
    return s.select("tx_id", "device_id", "ts", F.unhex(text).alias("payload"))


def decode_frames(frames: DataFrame, scale: float = 127.0, max_values: int = N_WEIGHTS) -> DataFrame:
    """One typed row per frame, with ``valid`` and an ``error`` kind for malformed ones.

    Errors: 'null' (no payload or empty), 'short' (too few bytes for the
    header or the status body), 'unknown_type', 'count_past_end' (the count
    runs past the payload). Fields whose bytes are present are decoded even
    on malformed frames.
    """
    hx = F.hex("payload")
    length = F.length("payload")
    ftype = F.when(length > 0, ubyte_at(hx, 0))
    d = frames.withColumns({"_hx": hx, "_len": length, "frame_type": ftype})
    hxc, lc, t = F.col("_hx"), F.col("_len"), F.col("frame_type")

    is_status = t == 0
    is_model = t.isin(1, 2)
    n = F.when(is_model & (lc >= 4), uint_be(hxc, 2, 2).cast("int"))
    # ``least`` skips NULLs, so the count is tested first.
    applied = (
        F.when(n.isNull(), F.lit(None).cast("int"))
        .when(t == 2, F.least(n, F.lit(max_values), lc - 4))
        .when(t == 1, F.least(n, lc - 4))
    )
    error = (
        F.when(lc.isNull() | (lc == 0), F.lit("null"))
        .when(is_status & (lc != 8), F.lit("short"))
        .when(is_status, F.lit(None).cast("string"))
        .when(~is_model, F.lit("unknown_type"))
        .when(lc < 4, F.lit("short"))
        .when((t == 1) & (lc != n + 4), F.lit("count_past_end"))
        .when((t == 2) & (applied != n), F.lit("count_past_end"))
    )

    def status_field(i: int):
        return F.when(is_status & (lc > i), ubyte_at(hxc, i))

    d = d.withColumns(
        {
            "error": error,
            "state": status_field(1),
            "pdr_percent": status_field(2),
            "data_rate": status_field(3),
            "acked_count": F.when(is_status & (lc >= 8), uint_be(hxc, 4, 4)),
            "version": F.when(is_model & (lc >= 2), ubyte_at(hxc, 1)),
            "n_values": n,
            "values": F.when(applied.isNotNull(), signed_bytes(hxc, 4, F.greatest(applied, F.lit(0)), scale)),
        }
    )
    return d.select(
        "frame_id",
        "device_id",
        "ts",
        "direction",
        "payload",
        "frame_type",
        F.col("error").isNull().alias("valid"),
        "error",
        "state",
        "pdr_percent",
        "data_rate",
        "acked_count",
        "version",
        "n_values",
        "values",
    )


DECODED_COLUMNS = (
    "frame_id", "device_id", "frame_type", "valid", "error", "state", "pdr_percent",
    "data_rate", "acked_count", "version", "n_values", "values",
)


def frame_health(decoded: DataFrame) -> DataFrame:
    """Per (device, direction, frame type): frames, valid ones, share malformed, bytes."""
    n = F.count(F.lit(1))
    return decoded.groupBy("device_id", "direction", "frame_type").agg(
        n.alias("frames"),
        F.count_if("valid").alias("valid"),
        ((n - F.count_if("valid")) / n).alias("bad_share"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def apply_global_model(decoded: DataFrame, start: list[float] | DataFrame) -> DataFrame:
    """Each device's global weights after its downlink global-model frames, newest last.

    A frame overwrites its first k positions and keeps the rest; valid frames
    and frames cut short (k = length - 4) apply. Per position the value of the
    latest applying frame wins (``max_by`` over (ts, frame_id)), so no device's
    frames need one ordered pass. ``start`` is the starting weights, either a
    list or a one-row DataFrame with a ``weights`` column.
    """
    devices = decoded.select("device_id").distinct()
    glob = decoded.filter(
        (F.col("frame_type") == 2) & (F.col("valid") | (F.col("error") == "count_past_end"))
    )
    order = F.struct("ts", "frame_id")
    summary = glob.groupBy("device_id").agg(
        F.max_by("version", order).alias("version"), F.count(F.lit(1)).alias("frames_applied")
    )
    cells = (
        glob.select("device_id", "ts", "frame_id", F.posexplode("values").alias("pos", "w"))
        .groupBy("device_id", "pos")
        .agg(F.max_by("w", F.struct("ts", "frame_id")).alias("w"))
        .groupBy("device_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("pos", "w"))).alias("_over"))
    )
    if isinstance(start, DataFrame):
        base = start.select(F.col("weights").alias("_start"))
    else:
        base = decoded.sparkSession.createDataFrame([(list(map(float, start)),)], "_start array<double>")
    out = devices.join(summary, on="device_id", how="left").join(cells, on="device_id", how="left")
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(base.withColumn("_one", F.lit(1))), on="_one").drop("_one")
    weights = F.transform(
        "_start", lambda w, i: F.coalesce(F.col("_over")[i], w)
    )
    return out.select(
        "device_id",
        "version",
        F.coalesce(F.col("frames_applied"), F.lit(0)).cast("bigint").alias("frames_applied"),
        weights.alias("weights"),
    )

"""Per-device training batches released from a rolling sample buffer.

Each device keeps its latest ``capacity`` readings (never cleared). At the
first reading at least ``period`` after the last check the check time moves to
that reading, and if the buffer holds ``min_samples`` or more, one batch of the
buffered reading ids is released. State per device is the buffer and two
numbers, so it is bounded by ``capacity``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlearn.schema import DEVICE

BATCH_SCHEMA = "dev_id string, batch_no int, trigger_reading_id bigint, trigger_ts timestamp, n_samples int, reading_ids array<bigint>"
BUFFER_STATE = "buffer array<bigint>, last_check timestamp, batches int"


def batches_fn(period_s: float, capacity: int, min_samples: int):
    period = pd.Timedelta(seconds=period_s)

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (device,) = key
        pdf = pd.concat(list(frames), ignore_index=True)
        pdf = pdf.drop_duplicates("reading_id").sort_values(["ts", "reading_id"], kind="stable")
        if state.exists:
            buf, last_check, batches = state.get
            buf = list(buf)
            last_check = pd.Timestamp(last_check)
        else:
            buf, last_check, batches = [], None, 0
        seen = set(buf)
        out = []
        for rid, ts in zip(pdf["reading_id"], pdf["ts"]):
            rid, ts = int(rid), pd.Timestamp(ts)
            if rid in seen:
                continue
            buf.append(rid)
            seen.add(rid)
            if len(buf) > capacity:
                seen.discard(buf.pop(0))
            if last_check is None:
                # The timer starts at the device's first reading.
                last_check = ts
                continue
            if ts - last_check >= period:
                last_check = ts
                if len(buf) >= min_samples:
                    batches += 1
                    out.append((device, batches, rid, ts, len(buf), list(buf)))
        state.update((buf, last_check.to_pydatetime(), int(batches)))
        yield pd.DataFrame(out, columns=["dev_id", "batch_no", "trigger_reading_id", "trigger_ts", "n_samples", "reading_ids"])

    return fn


def training_batches_stream(clean_rows: DataFrame, period_s: float = 613_440, capacity: int = 144, min_samples: int = 144) -> DataFrame:
    """One row per released batch: device, batch number, trigger reading and buffered ids."""
    return clean_rows.select("reading_id", DEVICE, "ts").groupBy(DEVICE).applyInPandasWithState(
        batches_fn(period_s, capacity, min_samples), BATCH_SCHEMA, BUFFER_STATE, "append", GroupStateTimeout.NoTimeout
    )

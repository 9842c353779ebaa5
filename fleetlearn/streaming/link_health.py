"""Per-device link health and status alerts carried across micro-batches.

One ``applyInPandasWithState`` per device keeps the running counts, the last
link state and the time of the last status message, so delivery ratio, link
state, poor-link transitions and alerts come out of one stateful operator.

Transmissions may arrive out of order. Those of a device's latest ``delay_s``
seconds stay in its state and are counted anew, in (ts, tx_id) order, when more
arrive; each time they are put out again under a higher ``version``, and
``latest_health`` keeps the last one. Rows that come later than that are counted
after those before them and flagged in ``late``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlearn.schema import DEGRADED, DEGRADED_RATIO, GOOD, GOOD_RATIO, POOR

HEALTH_SCHEMA = (
    "tx_id bigint, device_id string, ts timestamp, prior_sent bigint, prior_acked bigint, state int, "
    "turned_poor boolean, alert string, late boolean, version bigint"
)
STATE_SCHEMA = (
    "sent bigint, acked bigint, last_state int, last_emit bigint, last_ts bigint, last_tx bigint, version bigint, "
    "open_ts array<bigint>, open_tx array<bigint>, open_ack array<bigint>"
)
#: Seconds by which a transmission may arrive after later ones of its device and still be counted in order.
DELAY_SECONDS = 7 * 86_400


def classify(acked: np.ndarray, sent: np.ndarray, good: float, degraded: float) -> np.ndarray:
    """Link states from delivery counts; exact integer comparison (9/10 is good)."""
    reaches = lambda ratio: acked * 1000 >= sent * round(ratio * 1000)
    return np.where(reaches(good), GOOD, np.where(reaches(degraded), DEGRADED, POOR))


def alerts(ts: np.ndarray, turned: np.ndarray, last_emit: np.datetime64, interval: np.timedelta64) -> tuple[np.ndarray, np.datetime64]:
    """The reason of each row's status message (None: no message), and the time of the last message.

    Goes from message to message: the next one is at the first row that is
    ``interval`` past the last, or that turned poor.
    """
    reasons = np.full(len(ts), None, dtype=object)
    poor = np.flatnonzero(turned)
    at = 0
    while True:
        due = max(at, int(np.searchsorted(ts, last_emit + interval)))
        next_poor = np.searchsorted(poor, at)
        first = min(due, int(poor[next_poor]) if next_poor < len(poor) else len(ts))
        if first >= len(ts):
            return reasons, last_emit
        reasons[first] = "interval" if first == due else "poor"
        last_emit, at = ts[first], first + 1


def health_fn(interval_s: float, good: float = GOOD_RATIO, degraded: float = DEGRADED_RATIO, delay_s: float = DELAY_SECONDS):
    interval, delay = (np.timedelta64(round(x * 1e6), "us") for x in (interval_s, delay_s))

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)
        ts, tx, ack = new["ts"].to_numpy("datetime64[us]"), new["tx_id"].to_numpy(), new["acked"].to_numpy(dtype=np.int64)
        old = state.get if state.exists else None
        if old is not None:
            held = [np.asarray(x, dtype=np.int64) for x in old[7:]]
            ts, tx, ack = (np.concatenate(pair) for pair in ((held[0].view("datetime64[us]"), ts), (held[1], tx), (held[2], ack)))
        order = np.lexsort((tx, ts))
        ts, tx, ack = ts[order], tx[order], ack[order]
        if old is not None:
            sent, acked, last_state, last_emit, last_ts, last_tx, version = old[:7]
            last_emit, last_ts = (None if t is None else np.datetime64(t, "us") for t in (last_emit, last_ts))
        else:
            # The message timer starts at the device's first transmission.
            sent, acked, last_state, last_emit, last_ts, last_tx, version = 0, 0, GOOD, None, np.datetime64(-(2**62), "us"), 0, 0
        prior_sent, prior_acked = sent + np.arange(len(ts)), acked + np.cumsum(ack) - ack
        states = classify(prior_acked, prior_sent, good, degraded)
        turned = (states == POOR) & (np.concatenate(([last_state], states[:-1])) != POOR)
        late = (ts < last_ts) | ((ts == last_ts) & (tx < last_tx))
        # Rows before the cut are settled; the others may still get company.
        cut = max(int(np.searchsorted(ts, max(ts[-1], last_ts) - delay)), int(late.sum()))
        timer = ts[0] if last_emit is None else last_emit
        settled, timer = alerts(ts[:cut], turned[:cut], timer, interval)
        open_, _ = alerts(ts[cut:], turned[cut:], timer, interval)
        if cut:
            sent, acked, last_state, last_emit = int(prior_sent[cut - 1]) + 1, int(prior_acked[cut - 1] + ack[cut - 1]), int(states[cut - 1]), timer
            if not late[cut - 1]:
                last_ts, last_tx = ts[cut - 1], tx[cut - 1]
        whole = lambda t: None if t is None else int(t.astype(np.int64))
        state.update((sent, acked, last_state, whole(last_emit), whole(last_ts), int(last_tx), version + 1, *(x[cut:].astype(np.int64).tolist() for x in (ts, tx, ack))))
        yield pd.DataFrame(
            {
                "tx_id": tx, "device_id": key[0], "ts": pd.Series(ts), "prior_sent": prior_sent, "prior_acked": prior_acked,
                "state": states.astype(np.int32), "turned_poor": turned, "alert": np.concatenate([settled, open_]), "late": late, "version": version + 1,
            }
        )

    return fn


def link_health_stream(tx: DataFrame, interval_s: float = 600.0, good: float = GOOD_RATIO, degraded: float = DEGRADED_RATIO,
                       delay_s: float = DELAY_SECONDS) -> DataFrame:
    """Running counts, link state, poor transitions and alert reasons for every transmission, in versions."""
    return tx.select("tx_id", "device_id", "ts", "acked").groupBy("device_id").applyInPandasWithState(
        health_fn(interval_s, good, degraded, delay_s), HEALTH_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def latest_health(health: DataFrame) -> DataFrame:
    """The last version of each transmission's row."""
    rest = [c for c in health.columns if c not in ("tx_id", "version")]
    last = health.groupBy("tx_id").agg(F.max_by(F.struct(*rest), "version").alias("last"))
    return last.select("tx_id", "last.*")

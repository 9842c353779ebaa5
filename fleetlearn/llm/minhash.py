"""Document fingerprints by one-permutation MinHash with packed low-order bits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlearn.llm.common import text_bytes
from fleetlearn.llm.repeats import WordRuns, mix

#: Bins of a fingerprint; the top eight bits of a shingle's hash choose its bin.
BINS = 256
#: Low-order bits kept of each bin's least hash: one hexadecimal digit.
BITS = 4

_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_NUMBERS = np.arange(BINS, dtype=np.uint64)
_EDGES = _NUMBERS << np.uint64(56)


@lru_cache(maxsize=64)
def _donors(start: int, stop: int) -> np.ndarray:
    """For each bin, the bins that it tries at attempts ``start`` to ``stop`` when it is empty."""
    attempts = _NUMBERS[:, None] << np.uint64(32) | np.arange(start, stop, dtype=np.uint64)
    return (mix(attempts + np.uint64(1)) >> np.uint64(56)).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 5) -> str:
    """The fingerprint of a text's word shingles, ASCII letters in lower case: one hexadecimal digit per bin.

    Each shingle is hashed once and falls into one bin, which keeps its least
    hash. An empty bin copies the first bin with shingles among those that a
    fixed hash function lists for it, so texts with the same empty bins fill them
    alike. A text of fewer words is one shingle; one without words gives ``""``.
    """
    runs = WordRuns(text.lower())
    if not runs.count:
        return ""
    at = np.arange(max(1, runs.count - shingle_words + 1))
    hashes = np.sort(runs.hashes(at, np.minimum(at + shingle_words, runs.count)))
    first = np.searchsorted(hashes, _EDGES)
    filled = np.diff(first, append=len(hashes)) > 0
    least = np.zeros(BINS, dtype=np.uint64)
    least[filled] = hashes[first[filled]]
    empty, start, stop = np.flatnonzero(~filled), 0, 16
    if filled.sum() == 1:
        least[:], empty = least[filled], empty[:0]
    while len(empty):
        donors = _donors(start, stop)[empty]
        hit = filled[donors]
        found = hit.any(axis=1)
        least[empty[found]] = least[donors[found, hit[found].argmax(axis=1)]]
        empty, start, stop = empty[~found], stop, 4 * stop
    # Mixed with its bin's number, a hash that fills many bins has other low-order bits in each.
    return _DIGITS[mix(least + _NUMBERS) & np.uint64(2**BITS - 1)].tobytes().decode()


def likeness(one: str, other: str) -> float:
    """Estimated share of common shingles (Jaccard), 0 to 1.

    Bins that differ agree in their low-order bits by chance once in ``2**BITS``;
    the estimate corrects for that. Texts without words are like each other only.
    """
    if not one or not other:
        return float(one == other)
    equal = np.mean(np.frombuffer(one.encode(), np.uint8) == np.frombuffer(other.encode(), np.uint8))
    return max(0.0, float(equal * 2**BITS - 1) / (2**BITS - 1))


def add_fingerprints(
    docs: DataFrame,
    texts: Mapping[str, str],
    compare: Mapping[str, tuple[str, str]] = {},
    shingle_words: int = 5,
) -> DataFrame:
    """Replace text columns by their fingerprints, and compare these row by row.

    ``texts`` gives the text column behind each new fingerprint column, and
    ``compare`` the two fingerprint columns behind each new likeness. Null texts
    count as empty. Every row gives one row; all other columns stay, except
    those with the name of a new one.
    """
    made = {**dict.fromkeys(texts, "string"), **dict.fromkeys(compare, "double")}
    keep = [c for c in docs.columns if c not in made and c not in texts.values()]
    rows = docs.select(*(f"`{c}`" for c in dict.fromkeys([*keep, *texts.values()])))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"`{c}` {t}" for c, t in made.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring rows often share a text, as when each is compared with the next.
        of = lru_cache(maxsize=4)(lambda text: fingerprint(text, shingle_words))
        for batch in batches:
            columns = [text_bytes(batch.column(c)) for c in texts.values()]
            prints = dict(zip(texts, zip(*([of(t) for t in row] for row in zip(*columns)))) if batch.num_rows else ((c, ()) for c in texts))
            near = [pa.array([likeness(*pair) for pair in zip(prints[a], prints[b])], pa.float64()) for a, b in compare.values()]
            arrays = [*(batch.column(c) for c in keep), *(pa.array(p, pa.string()) for p in prints.values()), *near]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *made])

    return rows.mapInArrow(run, schema)

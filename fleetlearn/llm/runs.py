"""Periodic runs in texts: stretches where the same few words come again and again.

Two positions of a text are compared through a difference cover: of any two
positions, some equal shift of fewer than ``SPAN`` words leads to two sampled
ones. Only the sampled suffixes are sorted; the least common prefix of
neighbours between two of them, from a sparse table, tells how long they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlearn.llm.common import text_bytes

#: Sampled positions are those whose remainder by ``SPAN`` is in ``COVER``; its differences cover all remainders.
SPAN, COVER = 7, (0, 1, 3)
#: Words of short texts that are searched together, and pairs of positions compared at once.
GROUP_WORDS, PAIRS = 200_000, 2_000_000

_SAMPLED = np.isin(np.arange(SPAN), COVER)
_SHIFT = np.array([[next(s for s in range(SPAN) if _SAMPLED[(i + s) % SPAN] and _SAMPLED[(j + s) % SPAN]) for j in range(SPAN)] for i in range(SPAN)])


class CommonPrefixes:
    """How many words any two positions of ``words`` have in common from there on.

    ``words`` are whole numbers; those below zero end a text and differ from each
    other, so that no match leaves its text.
    """

    def __init__(self, words: np.ndarray):
        self._words = np.concatenate([words, np.arange(-SPAN, 0) + min(0, int(words.min(initial=0)))])
        places = np.flatnonzero(_SAMPLED[np.arange(len(words)) % SPAN])
        # Where a position stands among the sampled ones; places beyond the end come last.
        number = np.full(len(words) + 1, len(places))
        number[places] = np.arange(len(places))
        beyond = lambda k, step: number[np.minimum(places[k] + step, len(words))]

        text = np.cumsum(words < 0)[places]
        order = np.lexsort([self._words[places + k] for k in reversed(range(SPAN))] + [text])
        new = np.diff(text[order], prepend=-1) != 0
        for k in range(SPAN):
            new |= np.diff(self._words[places[order] + k], prepend=np.iinfo(np.int64).min) != 0
        names = [self._numbered(order, new)]
        every = np.arange(len(places))
        while len(places) and names[-1][:-1].max() < len(places):
            name = names[-1]
            pair = name[:-1] * (len(places) + 1) + name[beyond(every, SPAN << len(names) - 1)]
            order = np.argsort(pair, kind="stable")
            names.append(self._numbered(order, np.diff(pair[order], prepend=-1) != 0))

        # Common prefixes of neighbours in sorted order, from the longest doubled steps down to single words.
        self._rank, self._number = names[-1], number
        one, other = order[:-1], order[1:]
        common = np.zeros(max(0, len(places) - 1), dtype=np.int64)
        for level in reversed(range(len(names))):
            step = SPAN << level
            same = np.flatnonzero((one < len(places)) & (other < len(places)) & (names[level][one] == names[level][other]))
            common[same] += step
            one, other = one.copy(), other.copy()
            one[same], other[same] = beyond(one[same], step), beyond(other[same], step)
        at, to = places[order[:-1]] + common, places[order[1:]] + common
        live = np.arange(len(common))
        for k in range(SPAN):
            live = live[self._words[at[live] + k] == self._words[to[live] + k]]
            common[live] += 1
        self._least = [common.astype(np.int32)]
        while (half := 1 << len(self._least) - 1) * 2 <= len(common):
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    @staticmethod
    def _numbered(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Names from 1 in sorted order, equal ones alike; the last entry, 0, stands for places beyond the end."""
        names = np.zeros(len(order) + 1, dtype=np.int64)
        names[order] = np.cumsum(new)
        return names

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common words from each position in ``one`` and the different one in ``other``."""
        found = np.zeros(len(one), dtype=np.int64)
        live = np.flatnonzero(self._words[one] == self._words[other])
        shift = _SHIFT[one[live] % SPAN, other[live] % SPAN]
        met = [live[shift == 0]]
        for k in range(1, SPAN):
            live, shift = live[shift >= k], shift[shift >= k]
            same = self._words[one[live] + k - 1] == self._words[other[live] + k - 1]
            found[live[~same]] = k - 1
            live, shift = live[same], shift[same]
            met.append(live[shift == k])
        live = np.concatenate(met)
        shift = _SHIFT[one[live] % SPAN, other[live] % SPAN]
        ranks = [self._rank[self._number[p[live] + shift]] - 1 for p in (one, other)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for depth in np.unique(level):
            of = np.flatnonzero(level == depth)
            least = self._least[depth]
            found[live[of]] = shift[of] + np.minimum(least[low[of]], least[high[of] - (1 << int(depth))])
        return found


def _grid(first: np.ndarray, size: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods that meet every run of ``exponent`` periods or more: steps in proportion to the period."""
    periods = size // exponent
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (exponent - 1) * period
    points = (size[text] - period) // step + 1
    part = np.cumsum(points) // PAIRS
    for k in range(int(part[-1]) + 1 if len(part) else 0):
        of = np.flatnonzero(part == k)
        count = points[of]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        row = np.repeat(of, count)
        yield first[text[row]] + nth * step[row], period[row]


def find_runs(texts: list[np.ndarray], exponent: int = 4, min_words: int = 6) -> list[np.ndarray]:
    """The maximal runs of each text, as rows ``(start, length, period)`` by start, then period.

    A text is an array of word numbers from zero. A run has its least period
    ``q``, at least ``exponent * q`` and ``min_words`` words, and no neighbouring
    word extends it. ``exponent`` is 2 or more.
    """
    size = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.cumsum(size + 1) - size
    words = np.concatenate([np.concatenate([[-i - 1], t]) for i, t in enumerate(texts)] + [[-len(texts) - 1]]).astype(np.int64)
    ahead, back = CommonPrefixes(words), CommonPrefixes(words[::-1])
    found = [np.empty((0, 3), dtype=np.int64)]
    for at, period in _grid(first, size, exponent):
        start = at - back.lengths(len(words) - at, len(words) - at - period)
        length = at + period + ahead.lengths(at, at + period) - start
        long = length >= np.maximum(min_words, exponent * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also shows with multiples of its period; the least comes first.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    bounds = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    parts = [runs[a:b] - [start, 0, 0] for a, b, start in zip(bounds, bounds[1:], first)]
    return [p[np.lexsort([p[:, 2], p[:, 0]])] for p in parts]


def _groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, words = [], 0
    for text in texts:
        if group and words + len(text) > GROUP_WORDS:
            yield group
            group, words = [], 0
        group.append(text)
        words += len(text)
    if group:
        yield group


def collapse_runs(docs: DataFrame, exponent: int = 4, min_words: int = 6) -> DataFrame:
    """``docs`` with one period left of each periodic run of words.

    Words are separated by ASCII white space. ``text`` becomes the words that
    stay, joined by one space: a word goes if any run holds it after the run's
    first period. Adds ``n_words`` (long) and ``runs``, an array of ``start``
    (word number), ``length`` and ``period``. Null and empty texts give an empty
    text without runs; every row gives one row, repeats too.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_words", "runs")]
    fields = "text string, n_words long, runs array<struct<start: long, length: long, period: long>>"
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, runs = [], [], []
            for group in _groups([t.split() for t in text_bytes(batch.column("text"))]):
                number: dict[bytes, int] = {}
                numbered = [np.fromiter((number.setdefault(w, len(number)) for w in t), np.int64, len(t)) for t in group]
                for text, rows in zip(group, find_runs(numbered, exponent, min_words)):
                    sizes.append(len(text))
                    runs.append(rows)
                    if len(rows):
                        cover = np.zeros(len(text) + 1, dtype=np.int64)
                        np.add.at(cover, rows[:, 0] + rows[:, 2], 1)
                        np.add.at(cover, rows[:, 0] + rows[:, 1], -1)
                        text = [text[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    kept.append(b" ".join(text))
            flat = np.concatenate([np.empty((0, 3), dtype=np.int64), *runs])
            spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), spans)
            texts = pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts, pa.array(sizes, pa.int64()), runs], names=[*keep, "text", "n_words", "runs"])

    return docs.select(*(f"`{c}`" for c in keep), "text").mapInArrow(run, schema)

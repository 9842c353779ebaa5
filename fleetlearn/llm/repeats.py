"""Removal of passages that repeat across or within documents, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlearn.llm.common import row_keys, text_bytes, written

#: Words in a seed. Shorter seeds give fewer anchors but more that repeat by chance.
SEED_WORDS = 8

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRuns:
    """64-bit hashes of any run of a text's words, from one pass over them."""

    def __init__(self, text: bytes):
        words = text.split()
        self.count = len(words)
        hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        self._sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(len(words), _BASE), out=self._sums[1:])
        self._undo = _powers(len(words) + 1, pow(_BASE, -1, 2**64))

    def hashes(self, start: np.ndarray, stop: np.ndarray, salt: int = 0) -> np.ndarray:
        sums = (self._sums[stop] - self._sums[start]) * self._undo[start]
        return mix(mix(sums + np.uint64(salt)) + (stop - start).astype(np.uint64))


def anchors(runs: WordRuns, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Winnowed anchors: the least seed hash of each window, as runs of windows that share it.

    Returns each run's anchor, first window, number of windows, and whether
    its seed occurs again in the text.
    """
    windows = runs.count - window + 1
    if windows < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    at = np.arange(runs.count - seed + 1)
    least, width, want = runs.hashes(at, at + seed), 1, window - seed + 1
    seeds = np.sort(least)
    again = seeds[1:][seeds[1:] == seeds[:-1]]
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first], first, np.diff(np.append(first, windows)), np.isin(least[first], again)


def _each(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row for each element of the arrays found in each text, with the text's row keys."""
    rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    columns = [np.concatenate(c) for c in zip(*parts)]
    columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([batch.column("key1").take(rows), batch.column("key2").take(rows), *map(pa.array, columns)], names=["key1", "key2", *names])


def anchor_runs(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """``(key1, key2, anchor, extent, first, windows, again)``: one row for each run of windows with one anchor.

    ``extent`` hashes all the words that the run's windows cover; ``again``
    tells whether the anchor's seed occurs elsewhere in the same text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in text_bytes(batch.column("text")):
                words = WordRuns(text)
                anchor, first, count, again = anchors(words, window, seed)
                parts.append((anchor, words.hashes(first, first + count + window - 1, salt=1), first, count, again))
            if parts:
                yield _each(batch, parts, ["anchor", "extent", "first", "windows", "again"])

    return docs.select(*row_keys(), "text").mapInArrow(run, "key1 long, key2 long, anchor long, extent long, first long, windows long, again boolean")


def repeated_spans(docs: DataFrame, min_words: int = 50, seed: int = SEED_WORDS) -> DataFrame:
    """``(key1, key2, first, stop)``: word spans made of windows of ``min_words`` words that occur twice or more.

    Equal windows share their winnowed anchor, so only runs of windows whose
    anchor occurs again can hold repeats. Where all the words around an anchor
    are the same elsewhere, the match extends over the whole run. Where they
    differ, as at the edges of a shared passage, one copy of each distinct
    surrounding is compared window by window with the others. No pairs of
    documents are formed, whatever the number of copies.
    """
    runs = anchor_runs(docs, min_words, min(seed, min_words))
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("extent").alias("low"), F.max("extent").alias("high"), F.max("again").alias("again"))
    again = again.where("n > 1 OR again").select("anchor", F.expr("low <> high OR n = 1").alias("mixed"))
    shared = written(runs.drop("again").join(again, "anchor"), "anchors")
    place = F.struct("key1", "key2", "first", "windows")
    kinds = written(shared.where("mixed").groupBy("anchor", "extent").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "extents")

    whole = shared.where("NOT mixed").select("key1", "key2", "first", "windows")
    copied = shared.where("mixed").join(kinds.where("copies > 1").select("anchor", "extent"), ["anchor", "extent"]).select("key1", "key2", "first", "windows")

    # The windows of one copy of each surrounding, found again in its text.
    checks = kinds.select("place.*", "anchor", (F.col("copies") > 1).alias("done"))
    checks = checks.groupBy("key1", "key2").agg(F.collect_list(F.struct("first", "windows", "anchor", "done")).alias("checks"))
    texts = docs.select(*row_keys(), "text").join(checks, ["key1", "key2"]).dropDuplicates(["key1", "key2"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text, runs_of in zip(text_bytes(batch.column("text")), batch.column("checks")):
                table = runs_of.values
                first, count = (table.field(c).to_numpy() for c in ("first", "windows"))
                row = np.repeat(np.arange(len(first)), count)
                at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
                hashes = WordRuns(text).hashes(at, at + min_words, salt=2)
                parts.append((table.field("anchor").to_numpy()[row], hashes, at, table.field("done").to_numpy(zero_copy_only=False)[row]))
            if parts:
                yield _each(batch, parts, ["anchor", "window", "first", "done"])

    windows = written(texts.mapInArrow(spread, "key1 long, key2 long, anchor long, window long, first long, done boolean"), "windows")
    twice = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    edges = windows.where("NOT done").join(twice, ["anchor", "window"]).select("key1", "key2", "first", F.lit(1).cast("long").alias("windows"))
    return whole.unionByName(copied).unionByName(edges).select("key1", "key2", "first", (F.col("first") + F.col("windows") + min_words - 1).alias("stop"))


def drop_words(text: bytes, first: np.ndarray, stop: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the words in the given spans, its number of words, and how many went.

    Each removed word goes with the white space after it; the rest is unchanged.
    """
    gap = np.concatenate(([True], _SPACE[np.frombuffer(text, dtype=np.uint8)], [True]))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, stop, -1)
    gone = np.cumsum(cover[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    bounds = np.append(starts, len(text))[turns]
    cuts = [0, *bounds.tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), len(starts), int(gone.sum())


def remove_repeats(docs: DataFrame, min_words: int = 50, seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` without the words covered by any repeated window of ``min_words`` words.

    Every window whose word sequence also starts elsewhere goes, in all its
    copies, in the same document too; windows are judged on the input. Adds
    ``n_words`` and ``n_removed`` (long). Null texts stay null with zero words;
    every row gives one row, and rows that repeat lose their shared passages.
    """
    spans = repeated_spans(docs, min_words, seed).groupBy("key1", "key2").agg(F.collect_set(F.struct("first", "stop")).alias("spans"))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(F.struct(*others).alias("row"), "text", *row_keys()).join(spans, ["key1", "key2"], "left").select("row", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, words, gone = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                text = text.as_py()
                if spans.is_valid:
                    text, n, m = drop_words(text, *(spans.values.field(c).to_numpy() for c in ("first", "stop")))
                else:
                    n, m = len((text or b"").split()), 0
                kept.append(text)
                words.append(n)
                gone.append(m)
            arrays = [batch.column("row"), pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "n_words", "n_removed"])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long")
    return out.select(*(("text" if c == "text" else F.col("row")[c].alias(c)) for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")

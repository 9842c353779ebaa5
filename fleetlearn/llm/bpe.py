"""Byte-level BPE encoding by merge replay over a batch's distinct words, and decoding."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are split into words before merging, for the 50k-entry rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 300_000
#: Texts are encoded together until they hold this many words.
WORDS_TOGETHER = 200_000


class BytePairCodec:
    """Encodes and decodes texts by a table of ranks, as ``token bytes -> id``."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._ranks = ranks
        self._split = regex.compile(split)
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Two numbers beyond the ids: a word's end, and a place merged into the one before it.
        self._end, self._gone = len(self._bytes), len(self._bytes) + 1
        self._width = len(self._bytes) + 2
        # The id that each pair of neighbouring ids merges into.
        self._merged = {ranks[t[:i]] * self._width + ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._first = np.full((256, 256), -1, dtype=np.int64)
        for a in range(256):
            for b in range(256):
                self._first[a, b] = self._merged.get(int(self._single[a]) * self._width + int(self._single[b]), -1)
        self._words: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, split: str = SPLIT) -> BytePairCodec:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, split)

    def merge(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each word, every merge applied to all words at once in order of rank.

        ``places`` is an inverted index from a pair's merged id to the
        positions where the pair starts. A merge looks up only its own
        positions and enters only the pairs that it makes with its neighbours.
        """
        merged, width, gone = self._merged.get, self._width, self._gone
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(raw)) + word + 1  # no pair reaches over a word's end
        start = np.full(len(raw) + len(words) + 1, self._end, dtype=np.int64)
        start[at] = self._single[raw]

        ranks = np.where(word[:-1] == word[1:], self._first[raw[:-1], raw[1:]], -1)
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
        kinds, first = np.unique(ranks[order], return_index=True)
        places = {k: x.tolist() for k, x in zip(kinds.tolist(), np.split(at[order], first[1:]))}

        ids, after, before = start.tolist(), list(range(1, len(start) + 1)), list(range(-1, len(start) - 1))
        waiting = list(places)  # in order, so a heap
        while waiting:
            rank = heapq.heappop(waiting)
            for place in sorted(places.pop(rank)):
                right = after[place]
                # A position may have merged since it was entered.
                if merged(ids[place] * width + ids[right]) != rank:
                    continue
                ids[place], ids[right] = rank, gone
                after[place] = beyond = after[right]
                before[beyond] = place
                left = before[place]
                if (new := merged(ids[left] * width + rank)) is not None:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(waiting, new)
                if (new := merged(rank * width + ids[beyond])) is not None:
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heapq.heappush(waiting, new)
        left = np.array(ids, dtype=np.int32)
        left = left[left != gone]
        ends = np.flatnonzero(left == self._end).tolist()
        return [left[a + 1 : b] for a, b in zip(ends, ends[1:])]

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``words`` are remembered; those not met for long are forgotten."""
        if len(self._words) + len(words) > REMEMBERED_WORDS:
            self._words, self._before = {}, self._words
        rest = []
        for word in words:
            if word not in self._words:
                if (known := self._before.get(word)) is not None:
                    self._words[word] = known
                elif (whole := self._ranks.get(raw := word.encode())) is not None:
                    self._words[word] = np.array([whole], dtype=np.int32).tobytes()
                else:
                    rest.append((word, raw))
        if rest:
            for (word, _), ids in zip(rest, self.merge([raw for _, raw in rest])):
                self._words[word] = ids.tobytes()

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in turn."""
        waiting, held = [], 0
        for text in texts:
            waiting.append(self._split.findall(text))
            held += len(waiting[-1])
            if held >= WORDS_TOGETHER:
                yield from self._encode(waiting)
                waiting, held = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        words = set().union(*texts)
        if not words <= self._words.keys():
            self._learn(words)
        for text in texts:
            yield np.frombuffer(b"".join(map(self._words.__getitem__, text)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _codec(path: str) -> BytePairCodec:
    """One codec for all tasks of a Python worker, with the words it has met."""
    return BytePairCodec.from_file(path)


def encode_documents(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None, decode: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every document; ``decode`` adds ``decoded``, the bytes that the ids stand for.

    Null and empty texts have no ids. Every row of the input gives one row. The
    rank file is read from ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names on each executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))
        for batch in batches:
            found = list(codec.encode([x or "" for x in batch.column("text").to_pylist()]))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decode:
                columns["decoded"] = pa.array(map(codec.decode, found), pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded binary" * decode)

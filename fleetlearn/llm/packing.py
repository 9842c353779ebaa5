"""Packing tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.llm.common import text_bytes, written

#: Groups in which pieces of one length are numbered, so that no length is ranked in one task.
BUCKETS = 256
#: Words whose ids a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Ids of a lower-casing, word-end BPE tokenizer, each distinct word encoded once.

    Such a tokenizer never merges across white space, so a text's ids are those
    of its words in turn. The words' letter, digit and symbol parts are encoded
    by the tokenizer in bulk and told apart by their word-end tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._words: dict[bytes, bytes] = {}
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        split = {}
        for word in words:
            text = word.decode()
            # Beyond the first Latin blocks, normal forms and case rules are the tokenizer's own matter.
            split[word] = _PARTS.findall(text.lower()) if max(text) < "ƀ" and "İ" not in text else None
        new = [p for p in dict.fromkeys(p for parts in split.values() if parts for p in parts) if p not in self._known]
        if new:
            ids = self._encode(" ".join(new))
            cuts = np.flatnonzero(self._ends[ids]) + 1
            if len(cuts) != len(new):
                raise ValueError("the tokenizer does not end each word with a word-end token")
            for part, a, b in zip(new, [0, *cuts[:-1].tolist()], cuts.tolist()):
                self._known[part] = ids[a:b].tobytes()
        for word, parts in split.items():
            self._words[word] = self._encode(word.decode()).tobytes() if parts is None else b"".join(map(self._known.__getitem__, parts))

    def ids(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without special tokens."""
        words = text.split()
        if new := [w for w in dict.fromkeys(words) if w not in self._words]:
            if len(self._words) + len(new) > REMEMBERED_WORDS:
                self._words.clear()
                self._known.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it has met."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, capacity: int = 2048, separator: int = 0, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, spread)``: each document's ids, cut at ``capacity``.

    A document's ids end with ``separator``, so a null or empty text is one
    piece of one id. ``spread`` deals pieces evenly over groups. The tokenizer
    file is read from ``folder``, by default the folder that the environment
    variable TOKENIZER_DIR names on each executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        end, turn = np.array([separator], dtype="<u4").tobytes(), 0
        for batch in batches:
            rows, made = [], []
            for row, text in enumerate(text_bytes(batch.column("text"))):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    made.append((piece, at // 4, len(part) // 4, zlib.crc32(part), turn % BUCKETS))
                    turn += 1
            columns = np.array(made, dtype=np.int64).reshape(-1, 5).T
            kinds = (np.int32, np.int64, np.int64, np.int64, np.int32)
            arrays = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c.astype(k)) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32", "spread"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, spread int")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from the number of pieces of each length alone.

    Returns rows ``(length, first, stop, sequence, offset)``: the pieces of
    that length numbered ``first`` to ``stop - 1`` go to as many sequences in a
    row, from number ``sequence`` on, each at ``offset``.

    Pieces above a third of the capacity are matched first, from the longest
    down, each with the longest other that fits; no sequence holds three. The
    shorter ones then go, longest first, to the sequence with the least room
    that suffices. Sequences filled alike are handled together, so the work
    depends on the capacity, not on the number of pieces.
    """
    left, used, slots = dict(counts), defaultdict(int), []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, how many
    total = 0

    def put(length: int, sequence: int, many: int, gap: int) -> None:
        slots.append((length, used[length], used[length] + many, sequence, capacity - gap))
        used[length] += many
        left[length] -= many

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for long in large:
        for other in large:
            if other > long or other + long > capacity or not left[other] or not left[long]:
                continue
            many = left[long] // 2 if other == long else min(left[long], left[other])
            if many:
                put(long, total, many, capacity)
                put(other, total, many, capacity - long)
                room[capacity - long - other].append((total, many))
                total += many
        if many := left[long]:
            put(long, total, many, capacity)
            room[capacity - long].append((total, many))
            total += many

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap < capacity and not room[gap]:
                gap += 1
            if not room[gap]:
                many = -(-left[length] // (capacity // length))
                room[capacity].append((total, many))
                total += many
            sequence, many = room[gap].pop()
            each = gap // length
            if left[length] < each:
                each, whole = left[length], 1
            else:
                whole = min(many, left[length] // each)
            for turn in range(each):
                put(length, sequence, whole, gap - turn * length)
            room[gap - each * length].append((sequence, whole))
            if whole < many:
                room[gap].append((sequence + whole, many - whole))
    return slots


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` ids as can be.

    ``pieces`` has ``length`` (1 to ``capacity``), ``spread`` (0 to 255, dealt
    evenly), ``doc_id`` and ``piece``, and must be a written table. Only the
    number of pieces of each length, at most ``capacity`` rows, reaches the
    driver. Pieces are numbered within (length, spread) groups.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "spread").agg(F.count("*").alias("many"))
    slots = plan_sequences({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity)
    # Both tables below have a size set by the capacity and BUCKETS alone.
    places = spark.createDataFrame(slots, "length long, first long, stop long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "spread", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("base"))
    turn = F.row_number().over(Window.partitionBy("length", "spread").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("turn", turn).join(F.broadcast(bases), ["length", "spread"]).withColumn("turn", F.col("base") + F.col("turn") - 1)
    placed = ranked.join(F.broadcast(places), "length").where("turn >= first AND turn < stop")
    return placed.select(*pieces.columns, (F.col("sequence") + F.col("turn") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, capacity: int = 2048, separator: int = 0, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them; see ``token_pieces`` and ``pack``."""
    return pack(written(token_pieces(docs, capacity, separator, tokenizer, folder), "pieces"), capacity).drop("spread")

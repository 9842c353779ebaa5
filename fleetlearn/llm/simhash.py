"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlearn.llm.common import map_texts, row_keys, written
from fleetlearn.llm.components import connected_components

#: Fingerprints in one tile, about; a comparison holds a 256-row strip of two tiles.
TILE = 4096
#: Bits of each of the four parts whose set bits are counted to tell tiles apart.
PART_BITS = 16

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, ASCII letters in lower case.

    A bit is set if it is set in over half the XXH64 hashes (seed 42) of the
    shingles, repeats included. A text of fewer words is one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in zip(*runs)), dtype="<u8", count=len(runs[-1]))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, key1, key2, fingerprint)`` for every document, the fingerprint as a signed long."""

    def compute(texts: list[bytes]) -> dict:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"fingerprint": pa.array(prints.view(np.int64))}

    return map_texts(docs.select("doc_id", *row_keys(), "text"), compute, "fingerprint long")


def _spanning_links(a: np.ndarray, b: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links between two tiles that keep their connected components, at most one per fingerprint."""
    label = np.arange(len(b))
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= distance
        for i in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[i])
            groups, first = np.unique(label[found], return_index=True)
            for j in found[first]:
                if a[start + i] != b[j]:
                    yield a[start + i], b[j]
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints at ``max_distance`` bits or fewer.

    Fingerprints are laid out in tiles by the number of set bits in each of
    their four parts. Two fingerprints differ in at least as many bits as
    these counts do, so only tiles whose counts are within ``max_distance``
    meet; NumPy then compares the tiles exactly. Each comparison returns a
    spanning set of its links, never all pairs.
    """
    base = PART_BITS + 2 * max_distance + 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1)) for i in range(4)]
    cell = sum(((c + max_distance) * base**i for i, c in enumerate(counts)), F.lit(0)).cast("int")
    prints = prints.select("fingerprint", cell.alias("cell"))
    # One row per combination of four counts: at most 17**4 rows, whatever the data.
    sizes = prints.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile")
    tiles = written(prints.join(F.broadcast(sizes), "cell").groupBy("cell", tile).agg(F.collect_list("fingerprint").alias("prints")), "tiles")

    steps = [s for s in itertools.product(range(-max_distance, max_distance + 1), repeat=4) if sum(map(abs, s)) <= max_distance]
    steps = sorted({x for s in steps if (x := sum(d * base**i for i, d in enumerate(s))) >= 0})
    probes = tiles.select(F.explode(F.array(*map(F.lit, steps))).alias("step"), "cell", F.col("tile").alias("other"), F.col("prints").alias("a"))
    probes = probes.select("step", (F.col("cell") + F.col("step")).alias("cell"), "other", "a")
    pairs = probes.join(tiles.withColumnRenamed("prints", "b"), "cell").where("step > 0 OR other <= tile").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                found += _spanning_links(a, b, max_distance)
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["src", "dst"])

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``key1``, ``key2`` (see
    ``common.row_keys``), ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest ``doc_id`` that chains of links reach (null
    if all are null). Null and empty texts have fingerprint zero and link like
    any other. Each row of the input gives one row, repeats too.
    """
    prints = written(fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(link_fingerprints(distinct, max_distance))
    grouped = written(distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "groups")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = grouped.join(least, "component").select("fingerprint", "component", "component_id")
    found = prints.join(smallest, "fingerprint")
    return found.select("doc_id", "key1", "key2", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``, nulls last."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key1", "key2")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.key1", "first.key2")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *row_keys())
    return keyed.join(first, ["key1", "key2"]).dropDuplicates(["key1", "key2"]).select("row.*")

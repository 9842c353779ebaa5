"""The trie of conversation prefixes: how many conversations share each beginning, and what that saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlearn.llm.common import written
from fleetlearn.llm.repeats import mix

#: Prefixes that one task holds, about.
SHARD_ROWS = 250_000
#: Turns of a conversation that stay together; longer ones are summed piece by piece.
PIECE_TURNS = 50_000

KEY = ["key1", "key2"]


class NodeTable:
    """Slots without gaps for distinct 128-bit digests: a minimal perfect hash.

    A digest takes the first level where no other of those left has its cell;
    its slot is its rank among the taken cells. Each slot keeps its digest, so
    one that is not in the table is told apart.
    """

    def __init__(self, digests: np.ndarray):
        order = np.lexsort(digests.T)
        left = digests[order[np.any(np.diff(digests[order], axis=0, prepend=~digests[order[:1]]) != 0, axis=1)]]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(left)
        placed = 0
        while len(left):
            cell = self._cell(left, len(self._levels), 2 * len(left))
            taken = np.bincount(cell, minlength=2 * len(left)) == 1
            slot = placed + np.cumsum(taken) - 1
            alone = taken[cell]
            self._levels.append((taken, slot))
            self.digests[slot[cell[alone]]] = left[alone]
            placed += int(alone.sum())
            left = left[~alone]

    def __len__(self) -> int:
        return len(self.digests)

    @staticmethod
    def _cell(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(digests[:, 0].view(np.uint64) + np.uint64(level + 1)) ^ digests[:, 1].view(np.uint64)
        return (mix(mixed) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1."""
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (taken, slot) in enumerate(self._levels):
            cell = self._cell(digests[open_], level, len(taken))
            hit = taken[cell]
            found[open_[hit]] = slot[cell[hit]]
            open_ = open_[~hit]
        known = np.flatnonzero(found >= 0)
        found[known[np.any(self.digests[found[known]] != digests[known], axis=1)]] = -1
        return found


def _columns(table: pa.Table, *names: str) -> np.ndarray:
    return np.ascontiguousarray(np.stack([table.column(c).to_numpy() for c in names], axis=1))


def subtree_sums(shard: pa.Table, piece_turns: int) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over the part of each node's subtree that this shard holds."""
    keys, depth = _columns(shard, *KEY), shard.column("depth").to_numpy()
    nodes = NodeTable(keys)
    slot = nodes.slots(keys)
    sums = np.zeros((len(nodes), 2), dtype=np.int64)
    np.add.at(sums, slot, _columns(shard, "leaves", "saved"))
    parent, level = np.empty(len(nodes), dtype=np.int64), np.empty(len(nodes), dtype=np.int64)
    # The first turn of a piece passes nothing on: what follows it is carried to the piece before.
    parent[slot] = np.where(depth % piece_turns == 0, -1, nodes.slots(_columns(shard, "parent1", "parent2")))
    level[slot] = depth
    order = np.argsort(-level, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        at = at[parent[at] >= 0]
        np.add.at(sums, parent[at], sums[at])
    return pa.table({"key1": nodes.digests[:, 0], "key2": nodes.digests[:, 1], "leaves": sums[:, 0], "saved": sums[:, 1]})


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and each number of its first turns, with the digest of these.

    A digest combines hashes of the turns at their places, so it follows from
    its parent's and the last turn.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    clean = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    placed = clean.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("depth"), F.lead("conv_id").over(order).isNull().alias("ends"))
    hashed = placed.select("conv_id", "depth", "ends", F.octet_length("text").cast("long").alias("bytes"), *(F.xxhash64(F.lit(k), "depth", "role", "text").alias(f"turn{k}") for k in (1, 2)))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = hashed.withColumns({f"key{k}": F.bit_xor(f"turn{k}").over(upto) for k in (1, 2)})
    return keyed.select("conv_id", "depth", "ends", "bytes", *KEY, *(F.col(f"key{k}").bitwiseXOR(F.col(f"turn{k}")).alias(f"parent{k}") for k in (1, 2)))


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, fed id by id."""
    sorted_rows = rows.where("ends").select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=[*KEY, "ends_sha256"])

        for batch in batches:
            keys = _columns(pa.table(batch), *KEY)
            ids = batch.column("conv_id").to_pylist()
            starts = np.flatnonzero(np.any(np.diff(keys, axis=0) != 0, axis=1)) + 1
            found = []
            for a, b in zip([0, *starts], [*starts, len(ids)]):
                text = ",".join(map(str, ids[a:b])).encode()
                if a == b:
                    continue
                if node == tuple(keys[a].tolist()):
                    digest.update(b"," + text)
                    continue
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = tuple(keys[a].tolist()), hashlib.sha256(text)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=[*KEY, "ends_sha256"])
        if node is not None:
            yield done()

    return sorted_rows.mapInArrow(run, "key1 long, key2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow
    ``turn`` (nulls first; ties by role and text); null roles and texts count as
    empty, and turns without ``conv_id`` take no part. ``conversations`` may add
    ``conv_id`` of conversations without turns. Repeated turns are turns of their
    own. Without any conversation there is no node.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number
    of turns; ``parent_conv_id`` and ``depth - 1`` name its parent. ``n_convs``
    counts members, ``n_children`` children, and ``n_leaves`` childless nodes in
    the subtree. ``saved_tokens`` sums, over the subtree, the bytes of each node's
    last text times the members beyond the first. ``ends_sha256`` digests the ids
    of the members that end there, ascending and joined by commas.

    Each conversation adds the nodes of which it is the smallest member to the
    shard that holds it. Shards sum them towards the root in a node table, and
    Spark adds the shards' sums, so a common first turn needs no task of its own.
    """
    rows = prefixes(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    lone = ids.where("conv_id IS NOT NULL").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    top = rows.where("depth = 1").select("conv_id", F.lit(False).alias("ends")).unionByName(lone.select("conv_id", F.lit(True).alias("ends")))
    top = top.select("conv_id", zero.alias("depth"), "ends", zero.alias("bytes"), *(zero.alias(c) for c in (*KEY, "parent1", "parent2")))
    rows = written(rows.unionByName(top), "prefixes")

    nodes = rows.groupBy(*KEY, "depth", "parent1", "parent2", "bytes").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")

    own = nodes.select(F.col("owner").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    piece = F.floor(F.col("depth") / piece_turns).alias("piece")
    cells = rows.drop("bytes").join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaves", "saved"]).withColumn("piece", piece)
    # What the later pieces of a long conversation hold goes to the last turn of each piece before them.
    later = own.where(F.col("depth") >= piece_turns).groupBy("conv_id", piece).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    later = later.withColumn("piece", F.explode(F.sequence(zero, F.col("piece") - 1))).groupBy("conv_id", "piece").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    later = later.withColumn("depth", (F.col("piece") + 1) * piece_turns - 1).drop("piece")
    cells = cells.join(later, ["conv_id", "depth"], "left")
    cells = cells.select(*KEY, "parent1", "parent2", "conv_id", "piece", "depth", *((F.col(c) + F.coalesce(f"more_{c}", zero)).alias(c) for c in ("leaves", "saved")))
    shards = max(1, -(-rows.count() // shard_rows))
    shard = F.pmod(F.xxhash64("conv_id", "piece"), F.lit(shards)).alias("shard")
    parts = cells.select(shard, *KEY, "parent1", "parent2", "depth", "leaves", "saved").groupBy("shard").applyInArrow(lambda part: subtree_sums(part, piece_turns), "key1 long, key2 long, leaves long, saved long")
    sums = parts.groupBy(*KEY).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("owner").alias("parent_conv_id"))
    found = nodes.where("depth > 0").join(parents, ["parent1", "parent2"]).unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    found = found.join(sums, KEY).join(_ends(rows), KEY, "left")
    return found.select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

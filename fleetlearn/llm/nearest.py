"""Exact top-k search by inner product with vector-approximation files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least number of groups over which the vector tiles are spread; each receives all queries.
SPREAD = 128
#: Vectors in a group of a large table.
GROUP_VECTORS = 250_000
#: Queries compared with a tile at a time, which bounds a task's memory.
QUERY_BLOCK = 256
#: Bits kept of each component in a cell.
CELL_BITS = 7


def whole_vector(vector: str | Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down to long; null if any is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def _tiles(vectors: DataFrame) -> DataFrame:
    """Vectors packed into tiles ``(size, ids, exact, shift, cells)``, one per Arrow batch and vector length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("vec_id").to_numpy(), batch.column("vector")
            sizes = lists.value_lengths().to_numpy()
            rows = []
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                exact = lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
                shift = max(0, int(np.abs(exact).max(initial=0)).bit_length() - CELL_BITS)
                cells = (exact >> shift).astype(np.int8)
                rows.append((int(size), ids[at].tobytes(), exact.tobytes(), shift, cells.tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["size", "ids", "exact", "shift", "cells"])

    return vectors.select("vec_id", "vector").mapInArrow(pack, "size int, ids binary, exact binary, shift int, cells binary")


def search_tile(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, exact: np.ndarray, cells: np.ndarray, shift: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query's row, the ids and scores of its ``k`` best vectors in a tile; ``own`` are the queries' ids.

    A vector lies between its cell's lower corner and that corner plus
    ``2**shift - 1`` in each component, which bounds its inner product from
    both sides. Exact vectors are read from the highest upper bound down until
    the k-th best score found exceeds all bounds left.
    """
    corner = (queries.astype(np.float64) @ cells.T.astype(np.float64)) * 2.0**shift
    slack = np.abs(corner) * 1e-12
    reach = float(2**shift - 1)
    low = corner - slack + reach * np.minimum(queries, 0).sum(axis=1, dtype=np.float64)[:, None]
    high = corner + slack + reach * np.maximum(queries, 0).sum(axis=1, dtype=np.float64)[:, None]
    itself = own[:, None] == ids[None, :]
    low[itself] = high[itself] = -np.inf
    sure = np.partition(low, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(queries), -np.inf)
    for q in range(len(queries)):
        left = np.flatnonzero((high[q] >= sure[q]) & ~itself[q])
        left = left[np.argsort(-high[q][left], kind="stable")]
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(left), 4 * k):
            if len(best) == k and best[-1] > high[q][left[start]]:
                break
            read = left[start : start + 4 * k]
            best_ids, best = np.append(best_ids, ids[read]), np.append(best, exact[read] @ queries[q])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        yield q, best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, exactly.

    Both tables have ``vec_id`` and ``vector`` (array of long; scores must fit
    a long). Ties go to the smaller ``vec_id``. A query's own id is never its
    answer; rows with a null id or vector take no part, and only vectors of the
    query's length are compared. Of several queries with one id the least
    vector counts. Queries with no candidate have no rows.

    Every tile of vectors meets the queries in blocks and returns ``k`` rows
    for each, so the answers shuffled do not grow with the tiles' size. Tiles are
    spread over groups whose number follows the table's size.
    """
    spread = max(SPREAD, -(-vectors.count() // GROUP_VECTORS))
    sound = "vec_id IS NOT NULL AND vector IS NOT NULL"
    asked = queries.where(sound).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    group = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("group")
    asked = _tiles(asked).select("size", F.col("ids").alias("query_ids"), F.col("exact").alias("queries"), group)
    tiles = _tiles(vectors.where(sound)).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))
    # The repeated queries compress so well that Spark would take them for small and broadcast them.
    pairs = tiles.join(asked.hint("merge"), ["size", "group"]).drop("group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, shift = batch.column("size")[row].as_py(), batch.column("shift")[row].as_py()
                read = lambda c, kind: np.frombuffer(batch.column(c)[row].as_buffer(), dtype=kind)
                own, ids = read("query_ids", np.int64), read("ids", np.int64)
                queries, exact, cells = (read(c, t).reshape(-1, size) if size else np.zeros((n, 0), t) for c, t, n in (("queries", np.int64, len(own)), ("exact", np.int64, len(ids)), ("cells", np.int8, len(ids))))
                for start in range(0, len(own), QUERY_BLOCK):
                    some = slice(start, start + QUERY_BLOCK)
                    found = list(search_tile(queries[some], own[some], ids, exact, cells, shift, k))
                    counts = [len(x[1]) for x in found]
                    columns = [np.repeat(own[some], counts), *(np.concatenate([x[i] for x in found]) for i in (1, 2))]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)

"""Exact top-k inner-product search with ball trees.

Vectors are dealt into shards and each shard is a tree of balls.  No vector in
a ball scores above ``query . centre + |query| * radius``, so a ball is skipped
by every query whose k-th best score so far is higher.  Queries come in blocks;
a block visits one shard after the other, the most promising balls first, and
carries its k-th scores along.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
LEAF_ROWS = 256
BLOCK_QUERIES = 1024
SHARDS_PER_TASK = 64
WORST = np.iinfo(np.int64).min


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Row order and nodes ``(first, end, centre, radius, left, right)``; the
    root is the last node and leaves have -1 for children."""
    order, nodes = np.arange(len(vectors)), []

    def build(first: int, end: int) -> int:
        rows = vectors[order[first:end]].astype(np.float64)
        centre = rows.mean(axis=0)
        distance = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        children = (-1, -1)
        if end - first > LEAF_ROWS and distance.max() > 0:
            one = rows[distance.argmax()]
            two = rows[((rows - one) ** 2).sum(axis=1).argmax()]
            middle = (end - first) // 2
            order[first:end] = order[first:end][np.argpartition(rows @ (two - one), middle)]
            children = build(first, first + middle), build(first + middle, end)
        nodes.append((first, end, centre, float(distance.max()), *children))
        return len(nodes) - 1

    build(0, len(vectors))
    return order, nodes


class Search:
    """The best ``k`` scores and ids so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.floats = queries.astype(np.float64)
        self.norms = np.sqrt((self.floats ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), WORST)
        self.found = np.zeros((len(ids), k), np.int64)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order, nodes = build_tree(vectors)
        self._ids, self._vectors = ids[order], vectors[order]
        largest = np.abs(vectors).max(initial=0) * float(np.abs(self.queries).max(initial=0)) * vectors.shape[1]
        self._exact = largest < 2.0 ** 53      # then floating-point products of whole numbers are exact
        self._nodes = nodes
        self._descend(len(nodes) - 1, np.arange(len(self.ids)))

    def _bound(self, node: int, rows: np.ndarray) -> np.ndarray:
        _, _, centre, radius, _, _ = self._nodes[node]
        bound = self.floats[rows] @ centre + self.norms[rows] * radius
        return bound + 1e-9 * (np.abs(bound) + self.norms[rows] * (radius + np.abs(centre).max(initial=0))) + 1e-6

    def _descend(self, node: int, rows: np.ndarray) -> None:
        rows = rows[self._bound(node, rows) >= self.scores[rows, -1]]
        if not len(rows):
            return
        first, end, _, _, left, right = self._nodes[node]
        if left < 0:
            return self._compare(first, end, rows)
        if self._bound(left, rows).mean() < self._bound(right, rows).mean():
            left, right = right, left
        self._descend(left, rows)
        self._descend(right, rows)

    def _compare(self, first: int, end: int, rows: np.ndarray) -> None:
        ids, vectors = self._ids[first:end], self._vectors[first:end]
        if self._exact:
            scores = (self.floats[rows] @ vectors.T.astype(np.float64)).astype(np.int64)
        else:
            scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = WORST
        better = ((scores >= self.scores[rows, -1:]) & (scores > WORST)).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((found, -scores.astype(np.float64) if self._exact else ~scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(found, best, axis=1)

    def results(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > WORST)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.found[row, place]), pa.array(self.scores[row, place])],
            names=["query_id", "vec_id", "score"])


def _pack_rows(table: pa.Table) -> pa.Table:
    """All vectors of one group as one row."""
    ids = table.column("vec_id").combine_chunks().to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy()
    return pa.table({**{name: table.column(name).slice(0, 1) for name in ("size", "part")},
                     "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary())})


def _search_shards(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
        for _, group in groupby(rows, key=lambda r: (r["size"], r["block"], r["task"])):
            current = None
            for row in group:          # the block's queries come first, then its shards
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                if row["part"] < 0:
                    current = Search(ids, vectors, k)
                elif current is not None:
                    current.visit(ids, vectors)
            if current is not None:
                yield current.results()
    return search


def top_inner_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of
    each query with all other rows of ``vectors(vec_id, vector)``.

    Vectors are arrays of whole numbers and ``is_query`` is the condition that
    picks the queries.  Ranks start at 1; ties go to the smaller ``vec_id``.  A
    query with fewer than ``k`` candidates gets them all.  Null ids, null or
    empty vectors and vectors with a null take no part, and only vectors of the
    same length are compared.  Of rows that share an id the smallest vector
    counts.  Scores must fit 64 bits.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
            .where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
            .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))
    counts = rows.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = counts[0] // SHARD_ROWS + 1, counts[1] // BLOCK_QUERIES + 1
    tasks = (shards - 1) // SHARDS_PER_TASK + 1

    def packed(part_of: DataFrame, parts: int) -> DataFrame:
        return (part_of.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .groupBy("size", "part").applyInArrow(_pack_rows, "size int, part int, ids binary, vectors binary"))

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = packed(rows.where(is_query), blocks).select(
        "size", F.col("part").alias("block"), each(tasks).alias("task"), F.lit(-1).alias("part"), "ids", "vectors")
    stored = packed(rows, shards).select(
        "size", each(blocks).alias("block"), (F.col("part") % tasks).alias("task"), "part", "ids", "vectors")
    best = (asked.unionByName(stored).repartition("size", "block", "task")
            .sortWithinPartitions("size", "block", "task", "part")
            .mapInArrow(_search_shards(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

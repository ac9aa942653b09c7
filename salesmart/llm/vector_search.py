"""Exact top-k inner-product search with block-at-a-time pruning.

Candidates are packed into blocks of consecutive ids. A block keeps its
vectors together with the largest and smallest value of every component, which
bound the score any of its vectors can reach for a query. Each query visits
blocks from the highest bound down and stops when no bound can reach its k-th
score, so no result is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from salesmart.session import stored

from .tables import read

SCALE = 256
QUERY_EVERY = 50
TOP = 5
BLOCK_ROWS = 512
BLOCKS_PER_SEGMENT = 8
# Query blocks searched together: a candidate is sent once for each such group.
BLOCKS_ASKED = 8
EXACT_IN_DOUBLE = 2**53
NOTHING = np.iinfo(np.int64).min


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector as integers ``floor(256 * x)``.

    Rows without an id go, as do those whose vector is null or has a null or
    non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack the rows of each partition, in order of id, into blocks of up to BLOCK_ROWS vectors."""
    def packed(batches):
        part = TaskContext.get().partitionId() << 32
        held, number = [], 0
        for batch in batches:
            held += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            while len(held) >= BLOCK_ROWS:
                yield block(part + number, held[:BLOCK_ROWS])
                held, number = held[BLOCK_ROWS:], number + 1
        if held:
            yield block(part + number, held)

    def block(number, rows):
        width = max(len(v) for _, v in rows)
        matrix = np.array([v + [0] * (width - len(v)) for _, v in rows], np.int64)
        ids = np.array([i for i, _ in rows], np.int64)
        return pa.RecordBatch.from_pydict({"block": [number], "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    ordered = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return stored(ordered.mapInArrow(packed, "block long, ids binary, matrix binary"))


def _unpacked(rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for ids, matrix in zip(rows["ids"], rows["matrix"]):
        ids = np.frombuffer(ids, np.int64)
        out.append((ids, np.frombuffer(matrix, np.int64).reshape(len(ids), -1)))
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int):
    """The ids and scores of each query's k best rows in the blocks, unused places holding NOTHING."""
    width = max([queries.shape[1], *(m.shape[1] for _, m in blocks)])
    queries, blocks = _widened(queries, width), [(ids, _widened(m, width)) for ids, m in blocks]
    high = np.array([m.max(axis=0, initial=0) if not len(m) else m.max(axis=0) for _, m in blocks])
    low = np.array([m.min(axis=0, initial=0) if not len(m) else m.min(axis=0) for _, m in blocks])
    largest = float(np.abs(queries).max(initial=0)) * float(max(np.abs(high).max(initial=0), np.abs(low).max(initial=0)))
    exact = np.float64 if largest * max(width, 1) < EXACT_IN_DOUBLE else np.int64  # doubles multiply much faster
    queries, high, low = queries.astype(exact), high.astype(exact), low.astype(exact)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NOTHING, np.int64)
    found = np.full((len(queries), k), NOTHING, np.int64)
    for step in range(len(blocks)):
        at = order[:, step]
        # A bound equal to the k-th score may still hide a tie with a smaller id.
        open_ = (scores[:, -1] == NOTHING) | (bounds[np.arange(len(queries)), at] >= scores[:, -1])
        if not open_.any():
            break
        for b in np.unique(at[open_]):
            rows = np.flatnonzero(open_ & (at == b))
            ids, matrix = blocks[b]
            new = (queries[rows] @ matrix.astype(exact).T).astype(np.int64)
            new[query_ids[rows][:, None] == ids[None, :]] = NOTHING
            every = np.hstack([scores[rows], new])
            names = np.hstack([found[rows], np.broadcast_to(ids, new.shape)])
            best = np.lexsort((names, -np.maximum(every, NOTHING + 1)), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
    return found, scores


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best candidates.

    Both tables hold ``vec_id`` and an integer ``vector``. A query never
    matches its own id. Ties go to the smaller id; a query with fewer than k
    candidates gets them all. Each row of a repeated id counts. Shorter vectors
    count as padded with zeros.
    Scores must fit a long.
    """
    blocks, asked = _blocks(candidates), _blocks(queries)
    segments = max(1, math.ceil(blocks.count() / BLOCKS_PER_SEGMENT))
    number = Window.orderBy("block")  # one small row per BLOCK_ROWS queries
    names = stored(asked.select("block").withColumn("asked", F.floor((F.row_number().over(number) - 1) / BLOCKS_ASKED).cast("int")))
    asked_groups = max(1, math.ceil(names.count() / BLOCKS_ASKED))
    asked = asked.join(names, "block").select(
        F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), "asked", "ids", "matrix"
    )
    held = blocks.select(
        F.pmod(F.xxhash64("block"), F.lit(segments)).cast("int").alias("segment"),
        F.explode(F.sequence(F.lit(0), F.lit(asked_groups - 1))).alias("asked"), "ids", "matrix",
    )

    def search(asked_rows: pd.DataFrame, held_rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        held_blocks = _unpacked(held_rows)
        if held_blocks:
            for ids, matrix in _unpacked(asked_rows):
                found, scores = best_matches(ids, matrix, held_blocks, k)
                parts.append(pd.DataFrame({
                    "query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": scores.ravel(),
                })[scores.ravel() != NOTHING])
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    nearest = (
        asked.groupBy("segment", "asked").cogroup(held.groupBy("segment", "asked"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return nearest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_vectors(read(spark, root, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, TOP)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[]) AS BIGINT) AS score
    FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

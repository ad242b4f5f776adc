"""Exact top-k inner products from sorted lists, without reading vectors one by one.

Vectors are divided into blocks. For each coordinate a block has a list of its vectors in
order of their values there. A query reads all lists from the end that adds most to its score,
a stretch at a time. What it has read gives every vector a lower and an upper bound of its
score, and what it would read next bounds all vectors not met yet. When those cannot reach
the k best any more, reading stops, and the scores of the vectors that still can are
completed.

A query first searches its own block. The k-th best score there is a lower bound that it takes
along to all other blocks, where it stops much earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parbook.session import ship_package, shared_dir

BLOCK_VECTORS = 4096
# Lists are read in so many stretches.
STRETCHES = 16


class Block:
    """Vectors of one block and, for each coordinate, their order by value, greatest and smallest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        upwards = np.argsort(vectors, axis=0, kind="stable").T
        self.order = np.concatenate([upwards[:, ::-1], upwards])
        self.values = np.take_along_axis(np.concatenate([vectors.T, vectors.T]), self.order, axis=1).astype(np.float64)

    def search(
        self, query: np.ndarray, k: int, own_id: int | None = None, floor: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; equal scores by ascending id.

        With ``floor``, vectors of a lower score may be left out.
        """
        size, used = len(self.ids), np.flatnonzero(query)
        weights = query[used].astype(np.float64)[:, None]
        lists = np.where(query[used] > 0, used, used + len(query))
        # The query's own vector may be among the best, so one more is looked at.
        step = max(k + 1, -(-size // STRETCHES))
        borders = np.arange(step, size, step) if len(used) else ()
        possible = np.arange(size)
        least = self.values[lists, -1:] * weights if len(borders) else None
        lower, start = None, 0
        for depth in borders:
            following = self.values[lists, depth - 1 : depth] * weights
            reached = floor
            if floor is None:
                gains = self.values[lists, start:depth] * weights - least
                added = np.bincount(self.order[lists, start:depth].ravel(), gains.ravel(), size)
                lower, start = added + (least.sum() if lower is None else lower), depth
                reached = np.partition(lower, size - k - 1)[size - k - 1]
            if following.sum() < reached:
                # What a vector lacks is at most what each list would have given next.
                more = self.values[lists, :depth] * weights - following
                upper = following.sum() + np.bincount(self.order[lists, :depth].ravel(), more.ravel(), size)
                possible = np.flatnonzero(upper >= reached)
                break
        if own_id is not None:
            possible = possible[self.ids[possible] != own_id]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with each component as floor(scale * x); vectors with a missing or infinite one are left out."""
    numbers = F.transform(vectors[vector_col], lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vectors[vector_col], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(vectors[id_col].isNotNull() & usable).select(vectors[id_col].cast("bigint").alias("vec_id"), numbers.alias("vector"))


def _matrix(lists: list[list[int]], width: int = 0) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    width = max([width, *map(len, lists)])
    return np.array([row + [0] * (width - len(row)) for row in lists], np.int64).reshape(len(lists), width)


def nearest_vectors(
    vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best partners of every vector whose id is divisible by ``every``, by inner product.

    Components become whole numbers first, floor(``scale`` * x), so scores are exact. Returns
    ``query_id, rank, vec_id, score``; equal scores rank by ascending vec_id, and a query with
    fewer than ``k`` partners has them all. Rows without an id, and vectors that are null or
    hold a null or non-finite component, take no part. Of rows that repeat an id one takes
    part, the smallest vector. Missing components of shorter vectors count 0.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_dir(spark)
    blocks = vectors.count() // BLOCK_VECTORS + 1
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = (
        _whole_numbers(vectors, id_col, vector_col, scale)
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .withColumn("block", block_of)
        .checkpoint()
    )
    queries = rows.where(F.col("vec_id") % every == 0)
    near = _search_blocks(rows, queries.withColumn("floor", F.lit(None).cast("bigint")), k, blocks).checkpoint()
    floors = near.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("floor"))
    elsewhere = (
        queries.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select("vec_id", "vector", "floor", F.col("block").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        .where("block <> own")
    )
    found = near.union(_search_blocks(rows, elsewhere, k, blocks))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_blocks(rows: DataFrame, queries: DataFrame, k: int, blocks: int) -> DataFrame:
    """The best vectors of ``block`` for each row of ``queries(block, vec_id, vector, floor)``."""
    # A task reads the vectors of a block first, then its queries one after the other.
    columns = ["block", "asks", "vec_id", "vector", "floor"]
    vectors = rows.withColumns({"asks": F.lit(False), "floor": F.lit(None).cast("bigint")})
    together = vectors.select(columns).union(queries.withColumn("asks", F.lit(True)).select(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            found = []
            for b, asks, vec_id, vector, floor in zip(*(column.to_pylist() for column in batch.columns)):
                if b != number:
                    number, held, block = b, [], None
                if not asks:
                    held.append((vec_id, vector))
                    continue
                if block is None:
                    ids, lists = zip(*held) if held else ((), ())
                    block, held = Block(np.array(ids, np.int64), _matrix(list(lists))), []
                width = block.vectors.shape[1]
                query = _matrix([vector], width)[0][:width]  # what the block lacks counts 0
                found += [(vec_id, int(i), int(s)) for i, s in zip(*block.search(query, k, vec_id, floor))]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return (
        together.repartition(blocks, "block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )

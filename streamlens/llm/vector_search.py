"""Exact nearest vectors by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.sources.tables import read_table

# Rows of one tile: a tile is one task's unit of work and stays under 100 MB.
QUERY_ROWS = 4096
SHARD_ROWS = 16384
# Scores held at once within a tile, and shards whose lists are merged in one step.
SCORES = 1 << 22
FAN_IN = 64


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` long and ``vector`` array<long>; other columns
    are ignored. A vector is no candidate for a query of its own ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` long; ties go
    to the smaller ``vec_id``, and a query with fewer candidates gets all of
    them. Rows without id or vector, or with a null component, take no part.
    Shorter vectors count as padded with zeros. Products are exact; a score
    beyond 64 bits is held at the limit. Repeated query rows count once.

    Queries and vectors are dealt into blocks, every pair of blocks is one tile
    of a matrix product, and only a tile's best ``k`` per query leave it. These
    lists are merged in a tree, so no task sees more than ``FAN_IN * k`` rows of
    a query, whatever the number of vectors.
    """
    queries, vectors = whole(queries).dropDuplicates(["vec_id"]), whole(vectors)
    query_blocks = -(-queries.count() // QUERY_ROWS) or 1
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    # Own names on each side, since both may come from one table.
    left = (queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
            .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    right = (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def best_of_tile(key: tuple[pa.Scalar, ...], some: pa.Table, shard: pa.Table) -> pa.Table:
        return tile_top_k(some, shard, k, key[1].as_py())

    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInArrow(best_of_tile, "query_id long, shard int, vec_id long, score long"))
    while True:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")
        found = found.drop("rank")


def whole(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors padded to the width."""
    column = vectors.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    ids = ids.to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def tile_top_k(queries: pa.Table, shard: pa.Table, k: int, number: int) -> pa.Table:
    """The best of one shard for each query of a block."""
    empty = np.zeros(0, np.int64)
    found = [(empty, empty, empty)]
    if len(queries) and len(shard):
        width = max(pc.max(pc.list_value_length(v)).as_py() for v in (queries["query"], shard["vector"]))
        query_ids, left = matrix(queries["query_id"], queries["query"], width)
        ids, right = matrix(shard["vec_id"], shard["vector"], width)
        bound = int(np.abs(left.astype(float)).max(initial=0)) * int(np.abs(right.astype(float)).max(initial=0)) * width
        # Doubles hold integers below 2^53 exactly; beyond that Python's integers do.
        kind = np.float64 if bound < 1 << 53 else object
        left, right = left.astype(kind), right.astype(kind).T
        lowest = -np.inf if kind is np.float64 else -(1 << 200)
        step = max(1, SCORES // len(ids))
        for at in range(0, len(query_ids), step):
            scores = left[at:at + step] @ right
            for query, row in zip(query_ids[at:at + step], scores):
                first, end = np.searchsorted(ids, [query, query + 1])
                row[first:end] = lowest
                size = min(k, len(ids) - (end - first))
                if size:
                    edge = np.partition(row, len(row) - size)[len(row) - size]
                    above = np.flatnonzero(row > edge)
                    best = np.concatenate([above, np.flatnonzero(row == edge)[:size - len(above)]])
                    exact = [min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in row[best]]
                    found.append((np.full(size, query), ids[best], np.array(exact, np.int64)))
    query, vector, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": query, "shard": np.full(len(query), number, np.int32), "vec_id": vector, "score": score})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by inner product in fixed point (1/1024)."""
    vectors = (read_table(spark, data_dir, "embeddings")
               .where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)

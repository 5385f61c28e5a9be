"""Hard negatives for contrastive training, found exactly behind bounds from stored angles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from streamlens.llm.storage import Scratch

# Vectors that serve as reference directions, whatever the number of rows.
DIRECTIONS = 32
# Rows of a tile's two sides, and of the windows that a bound decides on.
ANCHOR_ROWS = SHARD_ROWS = 8192
WINDOW_ROWS = 128
# Lists of shards merged in one step.
FAN_IN = 64
# Scores stay below this, where doubles hold every integer.
LIMIT = 1 << 53
# Rounding of angles and cosines is far below this share of the product of two norms.
SLACK = 1e-6


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and positive, the best-scored rows of other labels that come close to the positive.

    Both tables have ``vec_id`` long, ``label`` and ``vector`` array<long>; other
    columns are ignored. Scores are exact inner products with the anchor, higher first,
    ties to the smaller ``vec_id``. An anchor's positives are its first
    ``positives`` other rows of its label. Each one's negatives are the first
    ``negatives`` rows of other labels that score ``least`` to ``most`` percent of it.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.

    Rows with a null id, label, vector or component take no part, nor do those whose
    squared length reaches 2^53. Shorter vectors count as padded with zeros. Rows of
    one id are candidates of their own; of anchors with one id the least row counts.

    Every row is stored with its angle to the nearest of some reference directions. A
    shard's rows are sorted by it and cut into windows. The triangle inequality of
    angles bounds the cosine between an anchor and a whole window, the norms make it
    a bound on scores, and only windows that can hold a wanted score are multiplied.
    """
    scratch = Scratch(vectors, "hard-negatives")
    rows = taking_part(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("vector").collect()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    directions = np.zeros((len(sample), width))
    for direction, row in zip(directions, sample):
        direction[:len(row.vector)] = row.vector
    directions /= np.maximum(1, np.linalg.norm(directions, axis=1, keepdims=True))
    stored = scratch.store(with_angles(rows, directions))

    asked = (taking_part(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
             .select("anchor_id", F.col("row.label").alias("anchor_label"), F.col("row.vector").alias("anchor")))
    asked = scratch.store(asked)
    anywhere = F.array(F.struct(F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    near = best_rows(asked.withColumn("ranges", anywhere), stored, directions, positives, True)
    near = scratch.store(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # At most ``positives`` different scores for each anchor.
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))
    # The least and the largest integer within the two percentages.
    ranges = F.transform("scores", lambda score: F.struct(
        F.call_function("div", score * least + F.pmod(-score * least, F.lit(100)), F.lit(100)).alias("low"),
        F.call_function("div", score * most - F.pmod(score * most, F.lit(100)), F.lit(100)).alias("high")))
    found = best_rows(asked.join(scores, "anchor_id").withColumn("ranges", ranges).drop("scores"), stored, directions, negatives, False)
    place = (F.array_position("scores", F.col("positive_score")) - 1).cast("int")
    return (near.join(scores, "anchor_id").withColumn("place", place).join(found, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def taking_part(df: DataFrame) -> DataFrame:
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return df.select("vec_id", "label", "vector").where("vec_id IS NOT NULL AND label IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").where(squares < LIMIT)


def padded(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def angles_to(rows: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add the nearest direction, the angle to it and the vector's norm."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = padded(batch.column("vector"), directions.shape[1])
            norms = np.linalg.norm(vectors, axis=1)
            angles = angles_to(vectors, norms, directions)
            nearest = angles.argmin(axis=1)
            columns = [nearest.astype(np.int32), angles[np.arange(len(angles)), nearest], norms]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, "direction", "angle", "norm"])

    added = [StructField("direction", IntegerType()), StructField("angle", DoubleType()), StructField("norm", DoubleType())]
    return rows.mapInArrow(measure, StructType([*rows.schema.fields, *added]))


def best_rows(asked: DataFrame, stored: DataFrame, directions: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows in each of an anchor's score ranges: ``anchor_id``, ``place`` of the range, ``rank``, ``vec_id``, ``score``.

    Anchors and rows are dealt evenly into blocks and shards, each pair of
    which is one task's tile. Its short lists are merged in a tree.
    """
    blocks, shards = -(-asked.count() // ANCHOR_ROWS) or 1, -(-stored.count() // SHARD_ROWS) or 1
    left = (asked.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    right = (stored.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def best_of_tile(key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table) -> pa.Table:
        anchor, place, vector, score = tile_best(block, shard, directions, count, same_label)
        return pa.table({"anchor_id": anchor, "place": place.astype(np.int32), "shard": np.full(len(anchor), key[1].as_py(), np.int32),
                         "vec_id": vector, "score": score.astype(np.int64)})

    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInArrow(best_of_tile, "anchor_id long, place int, shard int, vec_id long, score long"))
    while True:
        shards = -(-shards // FAN_IN)
        order = Window.partitionBy("anchor_id", "place", "shard").orderBy(F.desc("score"), "vec_id")
        found = (found.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
        if shards == 1:
            return found.select("anchor_id", "place", "rank", "vec_id", "score")
        found = found.drop("rank")


def tile_best(block: pa.Table, shard: pa.Table, directions: np.ndarray, count: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Anchor, place, row and score of the best rows of one shard in every range of every anchor."""
    if not len(block) or not len(shard):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchor_ids, anchors = block["anchor_id"].to_numpy(), padded(block["anchor"], directions.shape[1])
    norms = np.linalg.norm(anchors, axis=1)
    angles = angles_to(anchors, norms, directions)
    ranges = block["ranges"].combine_chunks()
    sizes, flat = ranges.value_lengths().to_numpy(zero_copy_only=False), ranges.flatten()
    places = sizes.max()
    filled = np.arange(places) < sizes[:, None]
    # A range that an anchor lacks is empty.
    low, high = np.full(filled.shape, 1.0), np.full(filled.shape, 0.0)
    low[filled], high[filled] = flat.field("low").to_numpy(), flat.field("high").to_numpy()

    shard = shard.sort_by([("direction", "ascending"), ("angle", "ascending"), ("vec_id", "ascending")])
    ids, rows = shard["vec_id"].to_numpy(), padded(shard["vector"], directions.shape[1])
    labels = pa.chunked_array([*block["anchor_label"].chunks, *shard["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    anchor_labels, labels = labels[:len(anchor_ids)], labels[len(anchor_ids):]
    windows = cut_windows(shard)
    lower, upper = (np.stack(x, axis=1) for x in zip(*(score_bounds(norms, angles[:, direction], shard, window) for direction, window in windows)))

    # The best so far: scores and ids of every anchor and place, the worst last.
    scores = np.full((len(anchors) * places, count), -np.inf)
    chosen = np.full(scores.shape, np.iinfo(np.int64).max)
    for number in np.argsort(-upper.sum(axis=0)):
        window = windows[number][1]
        needed = np.maximum(low, scores[:, -1].reshape(low.shape))
        open_to = (upper[:, number, None] >= needed) & (lower[:, number, None] <= high)
        some = np.flatnonzero(open_to.any(axis=1))
        if not len(some):
            continue
        products = anchors[some] @ rows[window].T
        wanted = ((anchor_labels[some, None] == labels[window]) == same_label) & (anchor_ids[some, None] != ids[window])
        for place in range(places):
            keys = some * places + place
            worst, worst_id = scores[keys, -1:], chosen[keys, -1:]
            better = (products > worst) | ((products == worst) & (ids[window] < worst_id))
            at, column = np.nonzero(wanted & better & (products >= low[some, place, None]) & (products <= high[some, place, None]))
            if len(at):
                merge_best(scores, chosen, keys[at], products[at, column], ids[window][column])
    key, rank = np.nonzero(scores > -np.inf)
    return anchor_ids[key // places], key % places, chosen[key, rank], scores[key, rank]


def cut_windows(shard: pa.Table) -> list[tuple[int, slice]]:
    """Direction and rows of each window; the shard is sorted, and a window has one direction."""
    directions = shard["direction"].to_numpy()
    borders = [0, *(np.flatnonzero(np.diff(directions)) + 1).tolist(), len(directions)]
    return [(int(directions[first]), slice(first, min(first + WINDOW_ROWS, end)))
            for start, end in zip(borders, borders[1:]) for first in range(start, end, WINDOW_ROWS)]


def score_bounds(norms: np.ndarray, angles: np.ndarray, shard: pa.Table, window: slice) -> tuple[np.ndarray, np.ndarray]:
    """Between which scores all products of each anchor with a window's rows lie."""
    length = window.stop - window.start
    reached, sizes = (shard[name].slice(window.start, length).to_numpy() for name in ("angle", "norm"))
    nearest = np.maximum(0, np.maximum(angles - reached[-1], reached[0] - angles))
    farthest = np.minimum(np.pi, angles + reached[-1])
    short, long = sizes.min(), sizes.max()
    slack = SLACK * norms * long
    lower, upper = np.cos(farthest), np.cos(nearest)
    return norms * np.minimum(lower * short, lower * long) - slack, norms * np.maximum(upper * short, upper * long) + slack


def merge_best(scores: np.ndarray, chosen: np.ndarray, keys: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray) -> None:
    """Put new rows into the lists of their keys, which keep their lengths."""
    touched, count = np.unique(keys), scores.shape[1]
    keys = np.concatenate([np.repeat(touched, count), keys])
    all_scores = np.concatenate([scores[touched].ravel(), new_scores])
    all_ids = np.concatenate([chosen[touched].ravel(), new_ids])
    order = np.lexsort((all_ids, -all_scores, keys))
    first = np.searchsorted(keys[order], touched)
    kept = order[first[:, None] + np.arange(count)]
    scores[touched], chosen[touched] = all_scores[kept], all_ids[kept]


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, by inner product in fixed point (1/256)."""
    fixed = (vectors.where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
             .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return mine(fixed, fixed.where("vec_id % 100 = 0"))

"""Document quality from supervised embeddings of words and byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from streamlens.llm import words
from streamlens.sources.tables import read_table

# Labelled documents that the model is trained on, on average.
SAMPLE_DOCS = 8000
BUCKET_BITS = 17
DIMENSIONS = 16
GRAM_BYTES = 3
STEPS = 40_000
LEARNING_RATE = 2.0
# The bucket that every text has, so that an empty one gets the classes' shares.
BIAS = 0
# The bucket that every pair of equal words shares, whatever the word.
REPEATED = 1


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, word pairs and byte n-grams of each row, with their number in each row."""
    hashes, rows = words.word_hashes(data, offsets)
    size = len(offsets) - 1
    pair = rows[1:] == rows[:-1]
    pairs = buckets(words.mixed((hashes[:-1] * np.uint64(3) + hashes[1:])[pair]))
    pairs[(hashes[:-1] == hashes[1:])[pair]] = REPEATED
    grams, counts = words.byte_grams(data, offsets, GRAM_BYTES)
    # Byte n-grams keep capital letters and marks, which words in lower case lose.
    grams = (grams.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return [(buckets(hashes), np.bincount(rows, minlength=size)), (pairs, np.bincount(rows[1:][pair], minlength=size)),
            (buckets(grams), counts)]


def fit(examples: DataFrame, text_col: str = "text", label_col: str = "label") -> np.ndarray:
    """Train on all given rows of text and integer label (0 or 1) and return each bucket's class scores.

    The caller bounds the number of rows: one task trains on all of them. Rows
    without label teach nothing, a null text counts as empty. Without rows
    every score is 0.5.
    """
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, end, data, offsets in words.slices(batch["text"]):
                found = features(data, offsets)
                cuts = [np.cumsum(counts)[:-1] for _, counts in found]
                for label, *parts in zip(labels[first:end], *(np.split(b, c) for (b, _), c in zip(found, cuts))):
                    used, seen = np.unique(np.concatenate([[BIAS], *parts]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"label": [int(label)], "used": [used.astype(np.int32).tobytes()],
                                                      "seen": [seen.astype(np.int32).tobytes()]})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["label"], np.frombuffer(r["used"], np.int32), np.frombuffer(r["seen"], np.int32).astype(np.float32))
                for batch in batches for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pydict({"model": [descend(rows).tobytes()]})

    model = (examples.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")).where("label IS NOT NULL")
             .mapInArrow(count_features, "label long, used binary, seen binary")
             .repartition(1).sortWithinPartitions("used", "seen", "label").mapInArrow(train, "model binary").collect())
    return np.frombuffer(model[0]["model"], np.float32).reshape(-1, 2) if model else np.zeros((1 << BUCKET_BITS, 2), np.float32)


def descend(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Stochastic gradient descent on the softmax loss of the averaged embeddings."""
    rng = np.random.default_rng(7)
    inner = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    outer = np.zeros((DIMENSIONS, 2), np.float32)
    passes = -(-STEPS // len(rows)) if rows else 0
    for step in range(passes):
        for place, i in enumerate(rng.permutation(len(rows))):
            label, used, seen = rows[i]
            share = seen / seen.sum()
            mean = share @ inner[used]
            scores = np.exp(mean @ outer - np.max(mean @ outer))
            error = scores / scores.sum()
            error[label] -= 1
            rate = np.float32(LEARNING_RATE * (1 - (step * len(rows) + place) / (passes * len(rows))))
            back = outer @ error
            outer -= rate * np.outer(mean, error)
            inner[used] -= rate * np.outer(share, back)
    return inner @ outer


def predict(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 from 0.5 on.

    The softmax layer is linear in the averaged vectors, so each bucket's share
    in it is fixed beforehand and a text needs one lookup per feature. Null and
    empty texts get the score of a text without features. Input columns named
    ``score`` or ``predicted`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model[:, 1] - model[:, 0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for *_, data, offsets in words.slices(batch.column(kept.index(text_col))):
                found = features(data, offsets)
                total = weights[BIAS] + sum(words.sums_by_row(weights[used], counts) for used, counts in found)
                scores.append(1 / (1 + np.exp(-total / (1 + sum(counts for _, counts in found)))))
            scores = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             [*kept, "score", "predicted"])

    source = docs.select([f"`{c}`" for c in kept])
    return source.mapInArrow(score, StructType([*source.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def labelled(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """About ``sample_docs`` texts with their quality label, all if there are fewer."""
    labels = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    chosen = labels.sample(fraction=min(1.0, sample_docs / max(1, labels.count())), seed=7)
    # The sample's size is bounded, so every task can hold it.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(labelled(docs, labels.where(~held_out)))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")

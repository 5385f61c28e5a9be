"""Language identification with one bit-sliced Bloom filter over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from streamlens.llm import words
from streamlens.sources.tables import read_table

# Documents read for each language, on average, to fill the filters.
SAMPLE_DOCS = 4000
GRAM_BYTES = 4
# A language's filter takes the n-grams that make up at least this share of its text.
LEAST_SHARE = 2e-5
SLOT_BITS = 20
# One odd multiplier for each hash function of the filters.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Languages that share one 64-bit row of slots.
PER_ROW = 63


@dataclass
class LanguageFilters:
    """Languages, most frequent first, and for each slot the bits of those that hold it."""

    languages: list[str]
    masks: np.ndarray


def slots(grams: np.ndarray, multiplier: int) -> np.ndarray:
    return ((grams.astype(np.uint64) + np.uint64(1)) * np.uint64(multiplier)) >> np.uint64(64 - SLOT_BITS)


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words.byte_grams(words.LOWER[data], offsets, GRAM_BYTES)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Learn the filters from documents of known language.

    Rows without language or text teach nothing. Of each language about
    ``sample_docs`` documents are read, all if there are fewer. Without any
    rows there are no languages, and every prediction is ``und``.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    masks = np.zeros((-(-len(languages) // PER_ROW) or 1, 1 << SLOT_BITS), np.uint64)
    if languages:
        sample = known.sampleBy("lang", {x: min(1.0, sample_docs / n) for x, n in counts.items()}, seed=7)

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = np.array([languages.index(x) for x in batch["lang"].to_pylist()])
                for first, end, data, offsets in words.slices(batch["text"]):
                    grams, runs = text_grams(data, offsets)
                    both = np.repeat(langs[first:end], runs).astype(np.uint64) << np.uint64(32) | grams
                    both, seen = np.unique(both, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": (both >> np.uint64(32)).astype(np.int32),
                                                      "gram": (both & np.uint64(0xFFFFFFFF)).astype(np.int64), "seen": seen})

        grams = sample.mapInArrow(count_grams, "lang int, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
        # A share of at least LEAST_SHARE leaves at most 1 / LEAST_SHARE n-grams for each language.
        totals = grams.groupBy("lang").agg(F.sum("seen").alias("total"))
        frequent = grams.join(totals, "lang").where(F.col("seen") >= LEAST_SHARE * F.col("total")).select("lang", "gram").toPandas()
        for lang, part in frequent.groupby("lang"):
            for multiplier in MULTIPLIERS:
                masks[lang // PER_ROW, slots(part["gram"].to_numpy(), multiplier)] |= np.uint64(1 << lang % PER_ROW)
    return LanguageFilters(languages, masks)


def predict(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    A lookup returns the bits of all languages that hold an n-gram. The hits of
    each language, less those its filter gives by chance, are its evidence; the
    most evidence decides, ties go to the more frequent language, and the score
    is the share of the text's n-grams that the language explains. Texts that
    are null or have no letter are ``und`` with score 0; texts too short for an
    n-gram get the most frequent language with score 0. Input columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(filters.masks)
    languages = filters.languages

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = shared.value
        for batch in batches:
            texts = batch.column(kept.index(text_col))
            best, share = zip(*[evidence(data, offsets, masks, len(languages)) for *_, data, offsets in words.slices(texts)] or [((), ())])
            names = pa.array([languages[i] if languages else "und" for i in np.concatenate(best).astype(int)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(np.concatenate(share), pa.float64())], [*kept, "lang_pred", "score"])

    source = docs.select([f"`{c}`" for c in kept])
    fields = StructType([*source.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    lettered = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    return (source.mapInArrow(score, fields)
            .withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise("und"),
                          "score": F.when(lettered, F.col("score")).otherwise(0.0)}))


def evidence(data: np.ndarray, offsets: np.ndarray, masks: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the language with the most evidence, and the share of n-grams it explains."""
    grams, counts = text_grams(data, offsets)
    best, most = np.zeros(len(counts), np.int64), np.zeros(len(counts))
    first, second = (slots(grams, m) for m in MULTIPLIERS)
    for row, mask in enumerate(masks):
        held = mask[first] & mask[second]
        for bit in range(min(PER_ROW, languages - row * PER_ROW)):
            filled = np.mean(mask >> np.uint64(bit) & np.uint64(1)) ** len(MULTIPLIERS)
            hits = words.sums_by_row((held >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), counts)
            found = np.maximum((hits - filled * counts) / (1 - filled), 0)
            better = found > most
            best[better], most[better] = row * PER_ROW + bit, found[better]
    return best, np.minimum(most / np.maximum(counts, 1), 1.0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).select("doc_id", "held_out", "lang_pred", "score")

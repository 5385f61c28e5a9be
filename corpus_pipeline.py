"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import exact_dedup, language_id, packing, quality, similar_texts
from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

# A text of some length belongs to no known language if the best one explains less than this share of it.
LEAST_EXPLAINED = 0.1
SHORT_BYTES = 32

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def kept_rows(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` leaves of the documents, in their own columns.

    The work sees ``doc_id``, ``text`` and ``lang`` by name and all other columns under names
    that nothing it adds can clash with.
    """
    names = {c: c if c in ("doc_id", "text", "lang") else f"column_{i}" for i, c in enumerate(docs.columns)}
    left = work(docs.select([F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return left.select([F.col(n).alias(c) for c, n in names.items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the table itself marks.

    Texts that are null or without letters go, and so do those that no language
    explains, such as other scripts and encoded data. Too short texts tell nothing and stay.
    """
    filters = language_id.fit(docs)
    known = (F.col("score") >= LEAST_EXPLAINED) | (F.octet_length("text") < SHORT_BYTES)
    return kept_rows(docs, lambda rows: language_id.predict(rows, filters).where((F.col("lang_pred") != "und") & known))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good."""
    model = quality.fit(quality.labelled(docs, read_table(spark, sf_dir, "labels")))
    return kept_rows(docs, lambda rows: quality.predict(rows, model).where("predicted = 1"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return kept_rows(docs, lambda rows: exact_dedup.label_copies(rows).where("kept"))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    def first_of_groups(rows: DataFrame) -> DataFrame:
        # Numbers keep repeated ids apart. Another scan may split the rows differently, so they are stored.
        numbered = Scratch(rows, "numbered").store(rows.withColumn("number", F.monotonically_increasing_id()))
        groups = similar_texts.link_texts(numbered.select("number", "doc_id", "text"), "number").join(numbered.select(F.col("number").alias("id"), "doc_id"), "id")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "id"))
        chosen = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first.id").alias("number"))
        return numbered.join(chosen, "number", "left_semi")

    return kept_rows(docs, first_of_groups)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences; counts are in words and end marks."""
    items = docs.select(F.col("doc_id").alias("id"), packing.token_count(F.col("text")).alias("length"), "source",
                        F.lit(None).cast("string").alias("cluster"))
    return packing.pack(items).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact_copies", distinct_texts),
    ("near_copies", dissimilar_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage reads what the one before it has written, so a lost executor
    repeats no earlier stage, and null columns, empty texts, repeated rows and
    empty tables pass through as each operator defines. All stages but the last
    return the columns of their input.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(docs, "corpus")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs

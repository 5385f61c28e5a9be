"""Exact de-duplication by distributed radix partitioning on the texts' own bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
# Bytes that the first split looks at, and how many times further each next one reaches.
FIRST_BYTES = 32
REACH = 64


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Mark, for every row, the row that stays for its text.

    Texts are equal when they are identical without ASCII white space. The
    longest original text stays, then the smallest id; of rows that repeat
    wholly, exactly one. Adds ``keep_id``, ``group_size`` and ``kept``; input
    columns of these names are replaced. A null text counts as empty, and
    empty texts are equal to each other; null ids come last. An empty table
    gives an empty result. Without ``keep_text`` the text column is left out.

    Texts are split by their leading bytes, most significant first. Rows alone
    in their group are done, groups whose texts have ended are copies, and only
    the rest is split again by the bytes that follow. A split is a count per
    group, summed on the map side, joined back to the rows, so neither a large
    group of copies nor a common opening gathers in one task: adaptive
    execution can cut the row side of such a join anywhere. The reach grows
    geometrically, hence the rounds with the logarithm of the longest text.
    """
    scratch = Scratch(docs, "exact-dedup")
    carried = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept") and (keep_text or c != text_col)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried if c != text_col]).alias("row"),
                       F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.withColumn("bytes", leading(FIRST_BYTES))
    shared = rows.groupBy("bytes").count().where("count > 1")
    split = rows.join(shared, "bytes", "left").withColumn("done", F.col("count").isNull())
    split = scratch.store(split.select("row", "id", left_text(keep_text), "done"))
    finished = [split.where("done").select("row", "text", F.col("id").alias("keep_id"),
                                           F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    active = split.where("NOT done").withColumn("number", F.monotonically_increasing_id())
    reach = FIRST_BYTES
    while not active.isEmpty():
        reach *= REACH
        chars = F.coalesce(F.length("text"), F.lit(0))
        best = F.struct((-chars).alias("chars"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"),
                        F.col("number").alias("number"))
        active = active.withColumn("bytes", leading(reach))
        groups = active.groupBy("bytes").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
        split = (active.join(groups, "bytes")
                 .withColumn("done", (F.length("bytes") < reach) | (F.col("group_size") == 1)))
        split = scratch.store(split.select("row", "id", "number", left_text(keep_text), "done", "group_size",
                                           F.col("best.id").alias("keep_id"),
                                           (F.col("best.number") == F.col("number")).alias("kept")))
        finished.append(split.where("done").select("row", "text", "keep_id", "group_size", "kept"))
        active = split.where("NOT done").select("row", "id", "text", "number")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    columns = [F.col("text").alias(text_col) if c == text_col else F.col(f"row.`{c}`") for c in carried]
    return result.select(*columns, "keep_id", "group_size", "kept")


def leading(size: int) -> Column:
    """The first bytes of the compared text, fewer where it ends before."""
    return F.substring(without_space(F.col("text")).cast("binary"), 1, size)


def left_text(keep_text: bool) -> Column:
    """The text as far as it is still needed once a row may be done."""
    return F.col("text") if keep_text else F.when(~F.col("done"), F.col("text")).alias("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, the number of copies and a digest of the compared text."""
    docs = read_table(spark, data_dir, "documents")
    # The digest is made while the text is at hand; equality never looks at it.
    docs = docs.select("doc_id", "text", F.sha2(without_space(F.col("text")), 256).alias("text_sha256"))
    return label_copies(docs, keep_text=False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

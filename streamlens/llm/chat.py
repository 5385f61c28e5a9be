"""Conversations for training, written from trees of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storage import Scratch

# The template: a marked header line with the role, the text, and a marked end.
START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    """Text in which no marker can begin: ``<|`` gets a backslash, and ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_paths(replies: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation for each path from a root to a leaf.

    ``replies`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``; other columns are ignored. Returns ``tree_id``, ``leaf_id``,
    ``rank`` of the path in its tree by mean score, ``n_turns``, ``formatted``
    and ``loss``, the spans (``start`` from 0, ``length``) of the assistant's
    texts, in characters. With ``best``, only that many paths of a tree return.

    Null roles and texts count as empty, null scores as 0. A reply whose parent
    is null or missing is a root; rows without tree or node id are left out; of
    rows with the same ids the first in order of their values counts. Ties in
    score go to the smaller leaf id. Parents that form a circle are an error.

    Paths are found by self-joins over ids alone. Each round doubles the steps
    that the jumps towards the root take, so their number grows with the
    logarithm of the depth; texts join once, when the paths are known.
    """
    scratch = Scratch(replies, "chat")
    values = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                      F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    nodes = (replies.where("tree_id IS NOT NULL AND node_id IS NOT NULL")
             .groupBy("tree_id", "node_id").agg(F.min(values).alias("row")).select("tree_id", "node_id", "row.*"))
    nodes = scratch.store(nodes)
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    jumps = scratch.store(nodes.select("tree_id", "node_id", "parent_id").join(parents, ["tree_id", "parent_id"])
                          .select("tree_id", "node_id", F.col("parent_id").alias("up")))
    leaves = nodes.join(jumps.select("tree_id", F.col("up").alias("node_id")), ["tree_id", "node_id"], "left_anti")
    paths = leaves.select("tree_id", "node_id", F.col("node_id").alias("leaf_id"), F.lit(0).cast("long").alias("back"))
    steps, most = 1, nodes.count()
    while not jumps.isEmpty():
        if steps > most:
            raise ValueError("some replies are their own ancestors")
        further = paths.join(jumps, ["tree_id", "node_id"]).select("tree_id", F.col("up").alias("node_id"), "leaf_id", F.col("back") + steps)
        paths = scratch.store(paths.union(further))
        onward = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("top"))
        jumps = scratch.store(jumps.join(onward, ["tree_id", "up"]).select("tree_id", "node_id", F.col("top").alias("up")))
        steps *= 2
    turns = paths.join(nodes, ["tree_id", "node_id"])
    in_tree = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id")
    ranks = turns.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("mean")).withColumn("rank", F.row_number().over(in_tree))
    if best is not None:
        ranks = ranks.where(F.col("rank") <= best)
    header = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (turns.join(ranks.select("tree_id", "leaf_id", "rank"), ["tree_id", "leaf_id"])
              .withColumns({"header": header, "body": escaped(F.col("text"))})
              .withColumn("piece", F.concat("header", "body", F.lit(END + "\n")))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("header"))
              .withColumn("place", -F.col("back")))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    return (pieces.groupBy("tree_id", "leaf_id", "rank")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.sort_array(F.collect_list(span)).alias("loss"))
            .select("tree_id", "leaf_id", "rank", "n_turns", F.array_join("pieces.piece", "").alias("formatted"), "loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    pieces = F.split(formatted, F.lit(r"<\|im_end\|>\n"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescaped(F.replace(F.substring(F.substring_index(piece, "\n", 1), len(START) + 1, 1 << 30), F.lit(NEW_LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substr(formatted, (span.start + 1).cast("int"), span.length.cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what its training text reads back as.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``. Turns answer one
    another in their order; null turns come last, and repeated rows are turns
    of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    replies = conversations.withColumn("node_id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"), "node_id", (F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(0).alias("score"))
    turn = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return (format_paths(replies).withColumn("loss_text", read_loss(F.col("formatted"), F.col("loss")))
            .select(F.col("tree_id").alias("conv_id"), "n_turns",
                    F.sha2(F.array_join(F.transform(read_turns(F.col("formatted")), turn), ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

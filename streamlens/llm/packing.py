"""Best-fit packing of documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.exact_dedup import label_copies
from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

# Tokens of one training sequence, and pieces that one task packs together.
CAPACITY = 2048
BLOCK_ROWS = 8192


def token_count(text: Column) -> Column:
    """Words of a text and one mark for its end; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)) + 1


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack items into bins of ``capacity`` tokens without mixing what resembles each other.

    ``items`` has ``id``, ``length``, ``source`` and ``cluster``; other columns
    are ignored. An item longer than a bin is cut into pieces. Two pieces of one
    cluster of duplicates never share a bin, nor do two of one source, unless the
    source has more pieces than full bins would take: then each bin may hold as
    many of them as that needs. A null source or cluster conflicts with nothing.
    Returns every piece: ``id``, ``piece`` from
    0, ``start`` and ``length`` in the item, ``bin_id``, and ``position`` in the
    bin. Null and negative lengths count as 0, and such an item is one piece of
    length 0. Repeated rows are items of their own.

    Pieces are dealt evenly into blocks of bounded size, each packed by one
    task, so a source that makes up much of the table spreads over all tasks.
    Only a block's last bins stay partly empty for want of further pieces.
    """
    scratch = Scratch(items, "packing")
    whole = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long")
    pieces = (items.select("id", whole.alias("length"), F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0)))))
              .withColumn("start", F.col("piece") * capacity)
              .withColumn("length", F.least(F.col("length") - F.col("start"), F.lit(capacity))))
    # Stored, so that each piece keeps its number and block if a task runs again.
    pieces = scratch.store(pieces).withColumn("number", F.monotonically_increasing_id())
    rows, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = -(-rows // BLOCK_ROWS) or 1
    # A source's pieces take turns in so many places of a bin, each with a bit of its own.
    shares = pieces.groupBy("source").agg(F.ceil(F.count("*") / F.lit(max(1, tokens / capacity))).alias("places"))
    pieces = (pieces.join(shares, "source", "left")
              .withColumn("source", F.concat_ws("/", F.pmod(F.xxhash64("number", F.lit(1)), F.col("places")), "source"))
              .withColumn("source", F.when(F.col("places").isNotNull(), F.col("source"))))
    return (pieces.groupBy(F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block"))
              .applyInArrow(lambda key, block: pack_block(key[0].as_py(), block, capacity),
                            f"id {items.schema['id'].dataType.simpleString()}, piece long, start long, length long, bin_id long, position long"))


def pack_block(number: int, block: pa.Table, capacity: int) -> pa.Table:
    """Place the pieces of one block, longest first."""
    block = block.sort_by([("length", "descending"), ("number", "ascending")])
    bits: dict[tuple[str, str], int] = {}
    bit = lambda kind, value: 0 if value is None else 1 << bits.setdefault((kind, value), sum(k[0] == kind for k in bits))
    bins, places = Bins(), []
    for length, source, cluster in zip(*(block[c].to_pylist() for c in ("length", "source", "cluster"))):
        place, room = bins.place(length, bit("source", source), bit("cluster", cluster), capacity)
        places.append((number << 32 | place, capacity - room))
    columns = [block[c] for c in ("id", "piece", "start", "length")]
    return pa.table([*columns, *(pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))],
                    ["id", "piece", "start", "length", "bin_id", "position"])


class Bins:
    """Open bins in the order of their room, each with bitmaps of its sources and clusters.

    Bins with the same room and the same sources stand together, so the search
    for a compatible bin passes over all of them at once.
    """

    def __init__(self):
        self.rooms: list[int] = []
        self.open: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.count = 0

    def place(self, length: int, source: int, cluster: int, capacity: int) -> tuple[int, int]:
        """Put a piece into the tightest bin that takes it, or a new one; returns the bin and its room before."""
        for room in self.rooms[bisect_left(self.rooms, length):]:
            for sources, found in self.open[room].items():
                if not sources & source:
                    for i, (clusters, number) in enumerate(found):
                        if not clusters & cluster:
                            del found[i]
                            if not found:
                                del self.open[room][sources]
                                if not self.open[room]:
                                    del self.open[room]
                                    del self.rooms[bisect_left(self.rooms, room)]
                            self.keep(room - length, sources | source, clusters | cluster, number)
                            return number, room
        self.count += 1
        self.keep(capacity - length, source, cluster, self.count - 1)
        return self.count - 1, capacity

    def keep(self, room: int, sources: int, clusters: int, number: int) -> None:
        if room not in self.open:
            insort(self.rooms, room)
            self.open[room] = {}
        self.open[room].setdefault(sources, []).append((clusters, number))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents; neither one source's documents nor copies of one text share a sequence."""
    docs = read_table(spark, data_dir, "documents")
    docs = label_copies(docs.select("doc_id", "text", "source", token_count(F.col("text")).alias("length")), keep_text=False)
    items = docs.select(F.col("doc_id").alias("id"), "length", "source", F.when(F.col("group_size") > 1, F.col("keep_id")).alias("cluster"))
    return pack(items).withColumnRenamed("id", "doc_id")

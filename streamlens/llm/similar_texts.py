"""Exact similarity join of texts on shared word sequences, through a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm import words
from streamlens.llm.components import components
from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

WORDS = 5
# Least Jaccard similarity of a link, in hundredths.
PERCENT = 80
# From this size class on (sets of 2^6 and more), several shingles together make one key.
FIRST_SPLIT = 6
# Members of one block of a group, and queries that meet a block in one task.
BLOCK, QUERIES = 64, 512
# What names the queries and the block that meet in one task.
PLACE = ["group", "block", "part"]
# Rows in one batch of listed shingles.
LISTED = 1 << 16
# Rounds of grouping go on while at least one in so many drawn pairs is similar.
LEAST_SHARE = 20
FACTORS = words.mixed(np.arange(1, WORDS + 1))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in ascending order, and their number in each row."""
    hashes, rows = words.word_hashes(data, offsets)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    made = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    starts = np.repeat(first - np.cumsum(made) + made, made) + np.arange(made.sum())
    total = np.zeros(len(starts), np.uint64)
    left = np.repeat(counts + first, made) - starts
    for i, factor in enumerate(FACTORS):
        reached = left > i
        total[reached] += hashes[starts[reached] + i] * factor
    shingles = words.mixed(total + np.minimum(left, WORDS).astype(np.uint64))
    ends = np.cumsum(made)
    for a, b in zip(ends - made, ends):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[(ends - made)[made > 0]] = True
    return shingles[new], np.bincount(np.repeat(np.arange(len(made)), made)[new], minlength=len(made))


def wrapped_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of successive runs modulo 2^64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def set_ids(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One even number for each set, the same for equal sets."""
    return words.mixed(wrapped_sums(words.mixed(shingles), counts) + counts.astype(np.uint64)).view(np.int64) & ~1


def match_keys(shingles: np.ndarray, counts: np.ndarray, size_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each set, the place of the set, and how many keys of a set need not be looked up.

    A small set's keys are its shingles. Larger sets are cut into segments of the
    hash range, each a key of several shingles. Two similar sets of a size class
    lack at most a known number of each other's keys, so among one more than that
    number, in any order that both follow, they share a key. The rest is spare.
    """
    rows = np.repeat(np.arange(len(counts)), counts)
    split = size_class >= FIRST_SPLIT
    single = ~split[rows]
    keys, where = [words.mixed(shingles[single]) + size_class[rows[single]].astype(np.uint64)], [rows[single]]
    if split.any():
        rows, shingles = rows[~single], shingles[~single]
        segments = (3 << size_class.astype(np.uint64)) // np.uint64(4)
        segment = (shingles >> np.uint64(32)) * segments[rows] >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (segment[1:] != segment[:-1])]))
        sizes = np.diff(np.concatenate([starts, [len(rows)]]))
        rows, segment = rows[starts], segment[starts]
        keys.append(words.mixed(wrapped_sums(words.mixed(shingles), sizes) + (segment << np.uint64(8)) + size_class[rows].astype(np.uint64)))
        where.append(rows)
    keys, where = np.concatenate(keys), np.concatenate(where)
    # A shingle that one set lacks changes one key; with J = 0.8 a set lacks a fifth of its own, and both differ in a quarter.
    lacking = np.where(split, counts * (100 - PERCENT) // PERCENT, counts * (100 - PERCENT) // 100)
    return keys, where, np.bincount(where, minlength=len(counts)) - lacking - 1


def distinct_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(set ids, shingles, counts) of a slice's texts, equal and empty sets left out."""
    for *_, data, offsets in words.slices(texts):
        shingles, counts = shingle_sets(data, offsets)
        ids = set_ids(shingles, counts)
        keep = np.zeros(len(ids), bool)
        keep[np.unique(ids, return_index=True)[1]] = True
        keep &= counts > 0
        yield ids[keep], shingles[np.repeat(keep, counts)], counts[keep]


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in words.slices(batch["text"]):
            shingles, counts = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), pa.array(counts), pa.array(set_ids(shingles, counts))],
                                             ["id", "size", "node"])


def deal_keys(buckets: int):
    """Blocks of keys by bucket, each key with the place of its set in the block's list of sets.

    Sets come twice, for their own size class and, if a similar set may be in
    it, for the next; the lowest bit of ``node`` tells which. A key that a slice
    of the texts has several times is settled there, and one set stands for it.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shingles, counts in distinct_sets(batch["text"]):
                own = np.frexp(counts.astype(float))[1] - 1
                further = counts * 100 // PERCENT >= 2 << own
                keys, rows, spare = match_keys(shingles, counts, own)
                more, others, spare_more = match_keys(shingles[np.repeat(further, counts)], counts[further], own[further] + 1)
                ids = np.concatenate([ids & ~1, ids[further] | 1])
                keys, rows = np.concatenate([keys, more]), np.concatenate([rows, others + len(counts)])
                if len(ids):
                    yield block(int(ids[0]) % buckets, "spare", np.concatenate([spare, spare_more]), np.arange(len(ids)), ids)
                order = np.argsort(keys, kind="stable")
                keys, rows = keys[order], rows[order]
                same = np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]
                shared = same | np.concatenate([same[1:], [False]])[:len(keys)]
                bucket, short = bucketed(keys, buckets)
                if shared.any():
                    yield block(int(keys[0]) % buckets, "shared", (bucket << 32 | short)[shared], rows[shared], ids)
                bucket, short, rows = bucket[~same], short[~same], rows[~same]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for i in np.flatnonzero(np.diff(cuts)):
                    yield block(int(i), "open", short[cuts[i]:cuts[i + 1]].astype(np.uint32), rows[cuts[i]:cuts[i + 1]], ids)
    return deal


def bucketed(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key and 32 bits within it. Keys that then coincide cost a comparison and change no result."""
    whole = (keys >> np.uint64(32)) * np.uint64(buckets)
    return (whole >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def block(bucket: int, kind: str, keys: np.ndarray, places: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    used, places = np.unique(places, return_inverse=True)
    values = [keys.tobytes(), places.astype(np.uint16).tobytes(), ids[used].tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([kind]), *(pa.array([v], pa.binary()) for v in values)],
                                      ["bucket", "kind", "keys", "places", "sets"])


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, node) of the keys that more than one set has, and (spare, node) of all sets."""
    keys, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    found = lambda key, node, spare: pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(node), pa.array(spare, pa.int64())], ["key", "node", "spare"])
    for batch in batches:
        for row in batch.to_pylist():
            node = np.frombuffer(row["sets"], np.int64)[np.frombuffer(row["places"], np.uint16)]
            if row["kind"] == "open":
                keys.append(np.frombuffer(row["keys"], np.uint32) | np.int64(row["bucket"] << 32))
                nodes.append(node)
            elif row["kind"] == "shared":
                yield found(np.frombuffer(row["keys"], np.int64), node, [None] * len(node))
            else:
                yield found([None] * len(node), node, np.frombuffer(row["keys"], np.int64))
    keys, nodes = np.concatenate(keys), np.concatenate(nodes)
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[:len(keys)]
    keys, nodes = keys[new], nodes[new]
    same = np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]
    shared = same | np.concatenate([same[1:], [False]])[:len(keys)]
    yield found(keys[shared], nodes[shared], [None] * int(shared.sum()))


def telling_keys(found: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, node) of the rarest keys of each set, as many as similar sets must share one of.

    Keys that no other set has are the rarest of all. A text with many of these
    has none left to look up, however common the passages are that it contains.
    """
    shared = found.where("key IS NOT NULL").select("key", "node").distinct()
    spare = found.where("key IS NULL").groupBy("node").agg(F.min("spare").alias("spare"))
    held = shared.groupBy("node").count().join(spare, "node").where("count > spare").select("node", (F.col("count") - F.col("spare")).alias("needed"))
    held = scratch.store(shared.join(held, "node"))
    ranked = Window.partitionBy("node").orderBy("sets", "key")
    return (held.join(shared.groupBy("key").agg(F.count("*").alias("sets")), "key")
            .withColumn("rank", F.row_number().over(ranked)).where("rank <= needed")
            .select("key", F.col("node").bitwiseAND(F.lit(-2)).alias("node")))


def packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as its sorted 64-bit hashes in one binary value."""
    for batch in batches:
        for ids, shingles, counts in distinct_sets(batch["text"]):
            if len(ids):
                parts = [x.tobytes() for x in np.split(shingles, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(parts, pa.binary())], ["node", "shingles"])


def unpacked(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint64)


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"]):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            for part in np.split(values, range(LISTED, len(values), LISTED)):
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(part), node)), pa.array(np.full(len(part), len(values)))],
                                                 ["shingle", "node", "size"])


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the distinct numbers ``a`` are in the sorted ``b``."""
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = common(a, b)
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        linked = [similar(unpacked(r["a_shingles"]), unpacked(r["b_shingles"])) for r in rows]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def block_union(members: pa.Table) -> pa.Table:
    """All shingles that a block of a group holds."""
    union = np.unique(np.concatenate([unpacked(s) for s in members["shingles"].to_pylist()]))
    return members.select(["group", "block"]).slice(0, 1).append_column("union", pa.array([union.tobytes()], pa.binary()))


def qualifying(queries: pa.Table, unions: pa.Table) -> pa.Table:
    """The queries that share enough shingles with a block's union for a match to be among its members."""
    if len(queries) and len(unions):
        union = unpacked(unions["union"][0].as_py())
        sets = map(unpacked, queries["shingles"].to_pylist())
        queries = queries.filter(pa.array([100 * common(s, union) >= PERCENT * len(s) for s in sets], pa.bool_()))
    return queries.select(["group", "block", "part", "node"])


def open_block(queries: pa.Table, members: pa.Table) -> pa.Table:
    """Links that connect the queries with the members of a block they are similar to, and no more than that takes."""
    links, joined = {"a": [], "b": []}, {}

    def whole(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    sets = [(r["node"], r["component"], unpacked(r["shingles"])) for r in members.to_pylist()] if len(queries) else []
    for row in queries.to_pylist():
        query, own = unpacked(row["shingles"]), whole(row["component"])
        for member, component, other in sets:
            component = whole(component)
            if component != own and similar(query, other):
                joined[component] = own
                links["a"].append(row["node"])
                links["b"].append(member)
    return pa.table(links, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are connected by links of high similarity.

    A text's set holds its distinct runs of five words, A-Z in lower case; a
    shorter text is one run, and a text without words has no set and no links.
    Two texts link from a Jaccard similarity of 0.8 on. Returns for every row
    ``id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Null texts count as empty; other columns are ignored. Repeated ids
    each keep their row, and rows without id get a null component unless a text
    they link with has an id.

    Texts with equal sets are one node. Each node is compared with one node of
    another group that it shares a key with, drawn anew in every round, and their
    groups become one if the two are similar, while this finds links; so groups of near copies form without comparing all pairs. What
    is left is the search between groups: a node is a query to the other groups
    it shares one of its rarest shingles with, the union of a group's shingles bounds what the query
    can have in common with any member, and only groups that can hold a match
    are opened. No link is lost: one that is not found joins nodes already
    connected. Hashes of 64 bits stand for words and shingles throughout.
    """
    spark, scratch = docs.sparkSession, Scratch(docs, "similar-texts")
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    texts = source.select("text").where("text IS NOT NULL")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = scratch.store(texts.mapInArrow(deal_keys(buckets), "bucket int, kind string, keys binary, places binary, sets binary")
                          .repartitionById(buckets, "bucket").mapInArrow(shared_keys, "key long, node long, spare long"))
    postings = scratch.store(telling_keys(found, scratch))
    nodes = postings.select("node").distinct()
    sets = scratch.store(texts.mapInArrow(packed_sets, "node long, shingles binary").join(nodes, "node").dropDuplicates(["node"]))
    members = scratch.store(postings.select("node", F.col("node").alias("group")).distinct())
    links, round_number = None, 0
    while True:
        # Keys whose sets are all in one group have nothing more to tell.
        grouped = postings.join(members, "node")
        drawn = F.xxhash64("node", F.lit(round_number))
        leaders = (grouped.groupBy("key").agg(F.min(F.struct(drawn.alias("drawn"), "node", "group")).alias("leader"), F.min("group").alias("least"), F.max("group").alias("last"))
                   .where("least < last"))
        postings = scratch.store(grouped.join(leaders, "key").select("key", "node", "group", F.col("leader.node").alias("leader"), F.col("leader.group").alias("other")))
        drawn = F.xxhash64("node", "leader", F.lit(round_number))
        pairs = scratch.store(postings.where("group <> other").groupBy(F.col("node").alias("a")).agg(F.min_by("leader", drawn).alias("b")))
        asked = pairs.count()
        found = scratch.store(pairs.join(prefixed(sets, "a"), "a").join(prefixed(sets, "b"), "b")
                              .select("a", "b", "a_shingles", "b_shingles").mapInArrow(verify, "a long, b long"))
        linked = found.count()
        links = found if links is None else links.union(found)
        if linked:
            members = regrouped(members, links, scratch)
        postings, round_number = postings.select("key", "node"), round_number + 1
        if LEAST_SHARE * linked <= asked:
            break
    links = links_between(postings, members, links, sets, scratch)
    members = regrouped(members, links, scratch)
    described = scratch.store(source.mapInArrow(describe, docs_schema(source)))
    classes = described.groupBy("node", "size").agg(F.min("id").alias("least")).join(members, "node", "left")
    classes = classes.withColumn("group", F.coalesce("group", "node"))
    least = classes.groupBy("group").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "group").select("node", F.when(F.col("size") > 0, F.col("component_id")).alias("component_id"))
    return (described.join(named, "node").select("id", F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def docs_schema(source: DataFrame) -> str:
    return f"id {source.schema['id'].dataType.simpleString()}, size long, node long"


def prefixed(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))


def regrouped(members: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Each node's group, the smallest node that links reach."""
    found = components(links, scratch)
    return scratch.store(members.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("group")))


def rarest_shingles(postings: DataFrame, members: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """(shingle, node, size, place, common) of the first shingles of each set that shares a key with another group.

    ``place`` is the number of shingles of the set that come before, the rarest
    first. A set similar to this one has at least one shingle in common with it
    among those returned here. ``common`` is the set's most frequent shingle.
    """
    grouped = postings.join(members, "node")
    split = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("last")).where("least < last")
    nodes = grouped.join(split, "key", "left_semi").select("node").distinct()
    held = scratch.store(sets.join(nodes, "node", "left_semi").mapInArrow(listed, "shingle long, node long, size long"))
    # Shingles of a single set come before all others and match nothing, so their number is enough.
    shared = held.join(held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle")
    of_node = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(of_node) + F.row_number().over(of_node.orderBy("sets", "shingle")) - 1
    common = F.max(F.struct("sets", "shingle")).over(of_node)["shingle"]
    first = shared.withColumn("place", place).withColumn("common", common).where(100 * (F.col("size") - F.col("place")) >= PERCENT * F.col("size"))
    return scratch.store(first.select("shingle", "node", "size", "place", "common"))


def token_groups(first: DataFrame, members: DataFrame) -> DataFrame:
    """(node, component, group): connected sets are a group, and sets still alone form groups by their most frequent shingle.

    The latter have odd numbers, which no node has.
    """
    nodes = first.select("node", "common").distinct().join(members.withColumnRenamed("group", "component"), "node")
    alone = nodes.groupBy("component").agg((F.count("*") == 1).alias("alone"))
    group = F.when(F.col("alone"), F.col("common").bitwiseOR(F.lit(1))).otherwise(F.col("component"))
    return nodes.join(alone, "component").select("node", "component", group.alias("group"))


def group_queries(first: DataFrame) -> DataFrame:
    """(node, group) where the group may hold a set similar to the node's and no larger.

    Two sets of similarity J have J / (1 + J) of their summed sizes in common. What
    they share stands at or after their first common shingle, so its place in both
    tells whether enough can follow. Variants of one text that are all too far from
    it differ from each other in their rarest shingles and never meet here, however many there are.
    """
    enough = lambda size, place, both: (100 + PERCENT) * (F.col(size) - F.col(place)) >= PERCENT * both
    others = (first.where(enough("size", "place", 2 * F.col("size")))
              .groupBy("shingle", F.col("group").alias("other"), F.col("size").alias("other_size"))
              .agg(F.min("place").alias("other_place"), F.min("node").alias("least"), F.max("node").alias("last")))
    both = F.col("size") + F.col("other_size")
    smaller = (F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other") <= F.col("group")))
    # Sets in a group of unconnected ones are compared with each other too, but none with itself alone.
    apart = (F.col("other") != F.col("group")) | ((F.col("other").bitwiseAND(F.lit(1)) == 1) & ((F.col("least") != F.col("node")) | (F.col("last") != F.col("node"))))
    near = (F.col("query.shingle") == F.col("held.shingle")) & apart & smaller
    pairs = first.alias("query").join(others.alias("held"), near & enough("size", "place", both) & enough("other_size", "other_place", both))
    return pairs.select("node", F.col("other").alias("group")).distinct()


def links_between(postings: DataFrame, members: DataFrame, links: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``links`` and those between sets that they do not connect yet.

    Groups are cut into blocks, each with the union of its members' shingles.
    Only blocks whose union can hold a match of a query are opened. Each query
    opens one of them first. That connects most of what belongs together, so the
    search of all blocks does not find a link for every pair of similar sets.
    """
    first = rarest_shingles(postings, members, sets, scratch)
    grouped = scratch.store(token_groups(first, members))
    queries = scratch.store(group_queries(first.join(grouped, "node")))
    asked = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))
    sizes = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(asked, "group")
    spread = lambda size: F.pmod(F.xxhash64("node"), F.col(size))
    every = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.col(size) - 1))
    held = scratch.store(grouped.join(sizes, "group").withColumn("block", spread("blocks")).join(sets, "node").select("group", "block", "parts", "node", "shingles"))
    unions = scratch.store(held.groupBy("group", "block").applyInArrow(block_union, "group long, block long, union binary"))
    parts = held.select("group", "block", "parts").distinct().withColumn("part", every("parts")).drop("parts")
    asking = queries.join(sizes, "group").withColumn("part", spread("parts")).withColumn("block", every("blocks")).join(sets, "node")
    passed = scratch.store(asking.select(*PLACE, "node", "shingles").groupBy(PLACE).cogroup(unions.join(parts, ["group", "block"]).groupBy(PLACE))
                           .applyInArrow(qualifying, "group long, block long, part long, node long"))
    drawn = passed.groupBy("node").agg(F.min_by(F.struct(*PLACE), F.xxhash64("node", *PLACE)).alias("place")).select("place.*", "node")
    links = links.union(scratch.store(opened(drawn, held, members, sets)))
    return links.union(scratch.store(opened(passed, held, regrouped(members, links, scratch), sets)))


def opened(queries: DataFrame, held: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links from queries to similar members of the blocks they ask, where these are not connected yet."""
    inside = held.select("group", "block", "node", "shingles").join(members.select("node", F.col("group").alias("component")), "node")
    span = inside.groupBy("group", "block").agg(F.min("component").alias("least"), F.max("component").alias("last"))
    asking = (queries.join(members.select("node", F.col("group").alias("own")), "node").join(span, ["group", "block"])
              .where("own <> least OR own <> last").select(*PLACE, "node", F.col("own").alias("component")))
    wanted = asking.select([F.col(c).alias(c) for c in PLACE]).distinct()
    blocks = inside.join(wanted, ["group", "block"]).select(*PLACE, "node", "component", "shingles")
    return asking.join(sets, "node").groupBy(PLACE).cogroup(blocks.groupBy(PLACE)).applyInArrow(open_block, "a long, b long")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document it is connected to."""
    return link_texts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")

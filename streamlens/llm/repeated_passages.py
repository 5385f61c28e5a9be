"""Removal of passages that stand more than once in a corpus, by bucket-pointer refinement."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from streamlens.llm.storage import Scratch
from streamlens.llm.words import BASE, mixed, slices
from streamlens.sources.tables import read_table

# Bytes that the first buckets are made of, and offsets judged together in the second round.
GRAM = 64
STEP = 16
# Bytes whose buckets are held at once.
CHUNK = 1 << 20


def cut_repeats(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts elsewhere.

    Texts are compared as UTF-8; elsewhere is any other place of any text, the
    same one included, and overlapping strings count. What repeats is judged on the
    input. Adds ``kept`` (the remaining bytes, which may start or end within a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    stretches); input columns of these names are replaced. Null texts count as
    empty, shorter texts stay whole, repeated rows repeat each other, and an
    empty table gives an empty one. ``length`` is 80 to 4,000.

    Like a suffix sorter of this kind, it puts places into buckets by their next
    ``GRAM`` bytes and refines a bucket by the buckets of later offsets; places
    alone in a bucket are done. Buckets carry hashes as names, equal in every
    task, so a refinement is a count by name. Strings are represented by the
    least-named place within them, the same for equal strings, and all strings
    of one place are first judged together, then ``STEP`` at a time, then singly:

    - If all bytes that they cover recur around another place, all of them do.
    - If the bytes that they have in common recur nowhere, none of them does.

    Only the rest goes on, with one place of each kind settled as recurring, which
    the rest may be equal to in part. No count brings a bucket's places together. A text is known
    by a 64-bit hash; equal texts have equal results.
    """
    scratch = Scratch(docs, "repeated-passages")
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")])
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).where(F.octet_length("text") >= length)
    texts = texts.select(F.xxhash64("text").alias("key"), "text")

    places = in_arrow(texts, ["key", "spot", "bucket", "full"], lambda batch: text_places(batch, length))
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    places = scratch.store(places.join(shared, "bucket", "left_semi"))
    judged = scratch.store(judge(places, ["bucket"]))
    ranges = [judged.where("whole").select("key", *strings_of(F.lit(0), F.lit(length)))]

    place, before = F.shiftright("spot", 24), length - GRAM
    start = F.greatest(place - before, F.lit(0))
    spots = judged.where("open").groupBy("key").agg(F.collect_set(F.struct("spot", "bucket")).alias("spots"))
    around = (texts.join(spots, "key").select("key", F.col("text").cast("binary").alias("bytes"), F.explode("spots").alias("at"))
              .select("key", "at.spot", "at.bucket", "bytes"))
    around = scratch.store(around.select("key", "spot", "bucket", F.substring("bytes", (start + 1).cast("int"), (place + length - start).cast("int")).alias("context")))

    steps = in_arrow(around, ["key", "spot", "bucket", "low", "core", "full"], lambda batch: step_places(batch, length))
    judged = scratch.store(judge(steps, ["bucket", "core"]))
    ranges.append(judged.where("whole").select("key", *strings_of(F.col("low"), F.col("low") + STEP - 1)))

    rest = judged.where("open").groupBy("key", "spot").agg(F.collect_set("low").alias("lows"))
    single = in_arrow(around.join(rest, ["key", "spot"]), ["key", "first", "bucket", "core"], lambda batch: single_places(batch, length))
    single = scratch.store(single)
    again = single.groupBy("bucket", "core").count().where("count > 1")
    ranges.append(single.join(again, ["bucket", "core"], "left_semi").select("key", "first", F.col("first").alias("last")))

    removed = ranges[0].union(ranges[1]).union(ranges[2]).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    # Columns go by number here, so that none clashes with those of the work.
    numbers = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select([F.col(f"`{c}`").alias(n) for c, n in numbers.items()])
    rows = rows.withColumn("key", F.xxhash64(F.coalesce(numbers[text_col], F.lit(""))))
    found = without_ranges(rows.join(removed, "key", "left").drop("key"), numbers[text_col], length)
    return found.select(*[F.col(n).alias(c) for c, n in numbers.items()], "kept", "n_bytes", "n_removed", "n_spans")


def judge(places: DataFrame, by: list[str]) -> DataFrame:
    """Places in buckets of two or more, with what is known of their strings.

    ``whole``: all recur. ``open``: to be looked at more closely, for their own sake or for that of others.
    """
    own = F.struct("key", "spot")
    kinds = places.groupBy(*by, "full").agg(F.count("*").alias("n"), F.min(own).alias("chosen"))
    buckets = kinds.groupBy(*by).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    found = places.join(kinds.join(buckets, by), [*by, "full"])
    whole = (F.col("full") != 0) & (F.col("n") > 1)
    return found.select(*places.columns, whole.alias("whole"), (~whole | (F.col("kinds") > 1) & (F.col("chosen") == own)).alias("open"))


def strings_of(low: Column, high: Column) -> tuple[Column, Column]:
    """Where the first and last string of a place start that hold it at an offset from ``low`` to ``high``."""
    place, least, most = unpacked(F.col("spot"))
    return (place - F.least(most, high)).alias("first"), (place - F.greatest(least, low)).alias("last")


def unpacked(spot: Column | np.ndarray) -> tuple:
    """The place, and the least and largest offset at which strings that it represents hold it."""
    if isinstance(spot, Column):
        return F.shiftright(spot, 24), F.shiftright(spot, 12).bitwiseAND(4095), spot.bitwiseAND(4095)
    return spot >> 24, spot >> 12 & 4095, spot & 4095


def in_arrow(df: DataFrame, names: list[str], work: Callable[[pa.RecordBatch], Iterator[list[np.ndarray]]]) -> DataFrame:
    """Rows of long columns made from Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns], names)

    return df.mapInArrow(run, StructType([StructField(name, LongType()) for name in names]))


def gram_names(data: np.ndarray) -> np.ndarray:
    """A name for the ``GRAM`` bytes from each place on, as far as there are so many."""
    size = max(len(data) - 7, 0)
    eights = np.empty(size, np.uint64)
    for i in range(min(8, size)):
        eights[i::8] = np.frombuffer(data, np.uint64, (size - i + 7) // 8, i)
    names, reach, base = mixed(eights), 8, int(BASE)
    while reach < GRAM:
        names = names[:-reach] * np.uint64(base) + names[reach:] if len(names) > reach else names[:0]
        reach, base = 2 * reach, base * base % (1 << 64)
    return names


def joined_names(names: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` bytes from each start on, from the buckets that cover them."""
    total = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - GRAM, GRAM), length - GRAM]:
        total = mixed(total) + names[starts + offset]
    return total


def least_places(names: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of ``width`` successive names, the first of equal ones."""
    places, size = np.arange(len(names), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = names[step:] < names[:-step]
        names = np.where(later, names[step:], names[:-step])
        places = np.where(later, places[step:], places[:-step])
        size += step
    return places


def text_places(batch: pa.RecordBatch, length: int) -> Iterator[list[np.ndarray]]:
    """The places that represent each text's strings, with the name of all bytes that these may cover, or 0 beyond the text."""
    keys, reach = batch.column("key").to_numpy(), length - GRAM
    for first_row, _, data, offsets in slices(batch.column("text")):
        found = []
        for at in range(0, len(data) - length + 1, CHUNK):
            start, end = max(0, at - reach), min(at + CHUNK, len(data) - length + 1)
            names = gram_names(data[start:end + reach + length])
            places = least_places(names[at - start:end - start + reach], reach + 1).astype(np.int64) + at
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, at, end)))
            starts = np.arange(at, end)
            inside = starts + length <= offsets[rows + 1]
            first, last = grouped(places[inside])
            starts, place, row = starts[inside], places[inside][first], rows[inside][first]
            full = np.zeros(len(place), np.uint64)
            whole = (place - reach >= offsets[row]) & (place + length <= offsets[row + 1])
            full[whole] = joined_names(names, place[whole] - reach - start, reach + length)
            found.append([row, place, starts[first], starts[last], names[place - start], full])
        if found:
            row, place, first, last, bucket, full = (np.concatenate(x) for x in zip(*found))
            # A place at the border of two chunks comes from both.
            one, end = grouped(place)
            spot = (place[one] - offsets[row[one]]) << 24 | (place[one] - last[end]) << 12 | (place[one] - first[one])
            yield [keys[first_row + row[one]], spot, bucket[one].view(np.int64), full[one].view(np.int64)]


def grouped(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first and last of each stretch of equal values."""
    changes = np.flatnonzero(np.diff(sorted_values)) + 1
    size = len(sorted_values)
    return np.concatenate([[0], changes])[:size].astype(np.int64), np.concatenate([changes - 1, [size - 1]])[:size].astype(np.int64)


def contexts(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Names within all contexts of a batch, and each one's start, end, place, and least and largest offset."""
    column = batch.column("context").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    place, least, most = unpacked(batch.column("spot").to_numpy())
    return gram_names(data), offsets[:-1], offsets[1:], offsets[:-1] + np.minimum(place, length - GRAM), least, most


def counted(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, ``counts`` successive numbers from ``first`` on, and the row of each."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, first[row] + np.arange(len(row)) - (np.cumsum(counts) - counts)[row]


def step_places(batch: pa.RecordBatch, length: int) -> Iterator[list[np.ndarray]]:
    """For each place and every ``STEP`` offsets, names of the bytes that their strings have in common and of all that they cover."""
    names, start, end, place, least, most = contexts(batch, length)
    row, step = counted(least // STEP, most // STEP - least // STEP + 1)
    low = step * STEP
    core = mixed(joined_names(names, place[row] - low, length - STEP + 1) + low.astype(np.uint64))
    first = place[row] - low - STEP + 1
    whole = (first >= start[row]) & (place[row] - low + length <= end[row])
    full = np.zeros(len(row), np.uint64)
    full[whole] = joined_names(names, first[whole], length + STEP - 1)
    yield [*(batch.column(c).to_numpy()[row] for c in ("key", "spot", "bucket")), low, core.view(np.int64), full.view(np.int64)]


def single_places(batch: pa.RecordBatch, length: int) -> Iterator[list[np.ndarray]]:
    """Every string that is still open: where it starts in its text, and its name."""
    names, _, _, place, least, most = contexts(batch, length)
    lows = batch.column("lows")
    owner, low = np.repeat(np.arange(len(lows)), lows.value_lengths().to_numpy(zero_copy_only=False)), lows.flatten().to_numpy()
    first = np.maximum(low, least[owner])
    step, offset = counted(first, np.minimum(low + STEP - 1, most[owner]) - first + 1)
    row = owner[step]
    core = mixed(joined_names(names, place[row] - offset, length) + offset.astype(np.uint64))
    yield [batch.column("key").to_numpy()[row], (batch.column("spot").to_numpy()[row] >> 24) - offset, batch.column("bucket").to_numpy()[row], core.view(np.int64)]


def without_ranges(rows: DataFrame, text_col: str, length: int) -> DataFrame:
    """Cut the strings that start in the given ranges out of each text."""
    columns = [c for c in rows.columns if c != "ranges"]
    added = [StructField("kept", BinaryType())] + [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, ranges in zip(batch.column(text_col).cast(pa.large_binary()), batch.column("ranges")):
                data = text.as_py() or b""
                size, spans = len(data), 0
                if ranges.is_valid:
                    change = np.zeros(size + 1, np.int64)
                    np.add.at(change, ranges.values.field("first").to_numpy(), 1)
                    np.add.at(change, ranges.values.field("last").to_numpy() + length, -1)
                    removed = np.cumsum(change[:-1]) > 0
                    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
                    data = np.frombuffer(data, np.uint8)[~removed].tobytes()
                kept.append(data)
                counts.append((size, size - len(data), spans))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(kept, pa.binary()), *map(pa.array, numbers.T.copy())],
                                             [*columns, *(f.name for f in added)])

    return rows.mapInArrow(cut, StructType([*rows.select(columns).schema.fields, *added]))


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes stand in passages of 200 bytes or more that recur, and a digest of the others."""
    found = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

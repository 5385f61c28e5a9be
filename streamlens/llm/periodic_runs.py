"""Periodic stretches of words within texts, found through Lyndon words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from streamlens.llm.words import mixed

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def label_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Add the periodic runs of every text and the text without their repetitions.

    Words stand between ASCII white space and are numbered from 0. A run is a
    stretch with a smallest period, of at least ``min_length`` words and
    ``min_exponent`` (2 or more) periods, that neither neighbouring word
    extends. ``runs`` holds start, length and period in words, by start and then
    period. ``collapsed`` holds the words that no run contains after its first
    period, joined by single spaces. Input columns of these two names are replaced.

    A null or empty text has no runs and collapses to the empty text; repeated
    rows and null ids are kept as they are, an empty table gives an empty one.
    Every text is one row's work, linear in its length but for the sorting of
    its words, and no row is shuffled.
    """
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(text_col).cast(pa.large_binary()):
                # Bytes are split at ASCII white space only.
                words = (text.as_py() or b"").split()
                found = find_runs(numbered(words), min_length, min_exponent)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(without_repetitions(words, found)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, ARROW_RUNS), pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                [*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(label, StructType([*docs.schema.fields, StructField("runs", RUNS), StructField("collapsed", StringType())]))


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    distinct = dict.fromkeys(words)
    numbers = dict(zip(distinct, range(len(distinct))))
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> Iterable[bytes]:
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return (words[i] for i in np.flatnonzero(kept))


def find_runs(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, sorted.

    Every run of two periods or more contains its Lyndon root: for one of two
    opposite orders of the words, the root is the longest Lyndon word at its
    place. So both orders' longest Lyndon words are the only candidates, and
    comparing the text with itself one period on shows how far each one's period holds.
    """
    found = set()
    backwards = words[::-1]
    for first, end in recurring_stretches(words, min_length, min_exponent):
        part = words[first:end]
        for ordered in (part, -part):
            periods = lyndon_lengths(ordered)
            places = np.flatnonzero(np.arange(len(part)) + periods < len(part))
            places = places[part[places] == part[places + periods[places]]]
            reached: dict[int, int] = {}
            for place, period in zip((places + first).tolist(), periods[places].tolist()):
                if place + period <= reached.get(period, 0):
                    continue  # a further root of the same run
                stop = place + period + common_length(words[place:], words[place + period:])
                at = len(words) - place
                start = place - common_length(backwards[at:], backwards[at - period:])
                reached[period] = stop
                if stop - start >= max(min_length, min_exponent * period):
                    found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def recurring_stretches(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """The stretches, as (first, end), in which runs can lie.

    A run of ``e`` periods and ``m`` words or more holds every sequence of
    ``m * (1 - 2 / e)`` of its words again one period before or after, so a word
    in no recurring sequence of that length is in no run. With two periods
    nothing can be said, and the whole text is one stretch.
    """
    size = min_length * (min_exponent - 2) // min_exponent
    if len(words) < min_length:
        return []
    if size == 0:
        return [(0, len(words))]
    codes = mixed(words)
    sequences = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        sequences = sequences * np.uint64(0xD1342543DE82EF95) + codes[i:len(sequences) + i]
    order = np.argsort(sequences)
    same = sequences[order[1:]] == sequences[order[:-1]]
    if not same.any():
        return []
    # How many recurring sequences begin less how many end, so far.
    change = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(order[1:][same], order[:-1][same])
    change[again] += 1
    change[again + size] -= 1
    inside = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
    borders = np.diff(inside)
    stretches = zip(np.flatnonzero(borders == 1).tolist(), np.flatnonzero(borders == -1).tolist())
    return [(first, end) for first, end in stretches if end - first >= min_length]


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place.

    This is phase one of Baier's suffix sorter. Suffixes are grouped by a
    prefix, at first their first word, and groups are taken from the greatest
    down. A taken group is final: its prefix is the longest Lyndon word at each of its
    places. The nearest earlier place of a smaller group then takes all members
    that directly follow it into its own prefix, which lifts it above the others
    of its group, the higher the more members it takes. Every place is taken
    once and lifts at most one other, so the work is linear after the first grouping.
    """
    size = len(words)
    if size == 0:
        return np.zeros(0, np.int64)
    values, first_groups = np.unique(words, return_inverse=True)
    order = np.argsort(first_groups, kind="stable")
    cuts = np.flatnonzero(np.diff(first_groups[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)]
    group = first_groups.tolist()
    below, above = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    lengths = [1] * size
    # Place i is at i + 1: itself while its group waits, else a step towards the nearest earlier one that does.
    waiting = list(range(size + 1))
    top = len(values) - 1
    while top >= 0:
        taken = [i for i in members[top] if group[i] == top]
        for i in taken:
            waiting[i + 1] = i
        lifted: dict[tuple[int, int], list[int]] = {}
        last, count = 0, 0
        for i in taken:
            at = i
            while waiting[at] != at:
                waiting[at] = at = waiting[waiting[at]]
            if at != last:
                if last:
                    lifted.setdefault((group[last - 1], count), []).append(last - 1)
                last, count = at, 0
            count += 1
            if at:
                lengths[at - 1] = i + lengths[i] - at + 1
        if last:
            lifted.setdefault((group[last - 1], count), []).append(last - 1)
        # From the most members taken to the fewest, each new group goes directly above the old one.
        for old, count in sorted(lifted, reverse=True):
            new = len(members)
            members.append(lifted[old, count])
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        top = below[top]
    return np.array(lengths)


def common_length(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal, compared in steps that double."""
    size = min(len(left), len(right))
    at, step = 0, 32
    while at < size:
        end = min(at + step, size)
        differ = left[at:end] != right[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def strongest(runs: Column) -> Column:
    """The run with the most periods, then the smallest start and period; null without runs."""
    def order(a: Column, b: Column) -> Column:
        more = a.length * b.period - b.length * a.period
        return F.when(more != 0, -F.signum(more)).when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int")

    return F.get(F.array_sort(runs, order), 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of periodic runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = label_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Log-probabilities of texts under a hierarchical Pitman-Yor language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words
from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

# Discount and strength of the contexts' restaurants and of the one above them all.
DISCOUNT, STRENGTH = 0.8, 1.0
TOP_DISCOUNT, TOP_STRENGTH = 0.7, 10.0
# Gibbs sweeps, and how many of the last ones the predictions average.
SWEEPS, AVERAGED = 3, 2
# Words above this share of a sample of documents are dealt to several tasks by their contexts.
FREQUENT, SAMPLE_DOCS, PLACES = 1 / 500, 2000, 64
END = np.uint64(1)
# So many common words are written as numbers of two bytes; the last such number marks any other word.
COMMON = (1 << 16) - 1
# Texts whose tokens are dealt together, in bytes.
DEALT_BYTES = 1 << 23
# Sums of logarithms travel as whole numbers of this fraction.
FRACTION = 1 << 24
# Packed columns: of dealt tokens, of a bucket's entries, and of the texts that hold them.
DEALT = ("word", "other_words", "lengths", "context", "other_contexts", "row", "seen", "number", "learned")
ENTRIES = ("word", "lengths", "context", "other_contexts", "customers")
HELD = ("held", "texts", "steps", "seen")
SUMS = ("score", "base", "n_known", "n_tokens")


def binary(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} binary" for c in columns)


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed, all their lowest bytes first, so that small ones take little room."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, count = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=size * count, codec="zstd", asbytes=True), np.uint8)
    return np.frombuffer(planes.reshape(size, count).T.tobytes(), kind)


class Names:
    """Short names of common words for storage. Other words keep their whole hash, so none are merged."""

    def __init__(self, common: np.ndarray):
        self.common, self.order = common, np.argsort(common)
        self.ordered = common[self.order]

    def packed(self, hashes: np.ndarray) -> tuple[bytes, bytes]:
        """The name of each word, and the hashes of those without one."""
        names = np.full(len(hashes), COMMON, np.uint16)
        if len(self.common):
            place = np.minimum(np.searchsorted(self.ordered, hashes), len(self.common) - 1)
            named = self.ordered[place] == hashes
            names[named] = self.order[place[named]]
        return packed(names), packed(hashes[names == COMMON])

    def unpacked(self, names: bytes, others: bytes) -> np.ndarray:
        names = unpacked(names, np.uint16)
        hashes = np.empty(len(names), np.uint64)
        named = names != COMMON
        hashes[named], hashes[~named] = self.common[names[named]], unpacked(others, np.uint64)
        return hashes


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context and row of every token: the words of each row and then its end."""
    hashes, rows = words.word_hashes(data, offsets)
    size = len(offsets) - 1
    order = np.argsort(np.concatenate([rows, np.arange(size)]), kind="stable")
    hashes, rows = np.concatenate([hashes, np.full(size, END)])[order], np.concatenate([rows, np.arange(size)])[order]
    before = np.concatenate([[END], hashes[:-1]])[:len(hashes)]
    return hashes, before, rows


def share(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; greater hashes have no smaller buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def deal(frequent: np.ndarray, buckets: int, names: Names):
    """Distinct (word, context, row) of each slice of texts with their counts, by bucket of the word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.slices(batch["text"], DEALT_BYTES):
                hashes, contexts, rows = tokens(data, offsets)
                place = np.where(np.isin(hashes, frequent), contexts % np.uint64(PLACES), np.uint64(0))
                bucket = share(words.mixed(hashes + place), buckets)
                order = np.lexsort((rows, contexts, hashes, bucket))
                hashes, contexts, rows, bucket = (x[order] for x in (hashes, contexts, rows, bucket))
                new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1]) | (rows[1:] != rows[:-1]) | (bucket[1:] != bucket[:-1])]))
                seen = np.diff(np.concatenate([new, [len(hashes)]]))
                hashes, contexts, rows, bucket = (x[new] for x in (hashes, contexts, rows, bucket))
                numbers = batch["number"].slice(first, end - first).to_numpy()
                learned = batch["learn"].slice(first, end - first).to_numpy(zero_copy_only=False)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for i in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[i], cuts[i + 1])
                    word, lengths = np.unique(hashes[part], return_counts=True)
                    used, place = np.unique(rows[part], return_inverse=True)
                    columns = [*names.packed(word), packed(lengths.astype(np.uint32)), *names.packed(contexts[part]), packed(place.astype(np.uint16)),
                               packed(seen[part].astype(np.uint32)), packed(np.diff(numbers[used], prepend=0)), packed(learned[used].astype(np.uint8))]
                    yield pa.RecordBatch.from_arrays([pa.array([int(i)], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)], ["bucket", *DEALT])
    return run


def gather(names: Names):
    """The restaurants' entries of one bucket: each word, its contexts, and the customers that training texts bring."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for r in batch.to_pylist():
                bucket = r["bucket"]
                word = np.repeat(names.unpacked(r["word"], r["other_words"]), unpacked(r["lengths"], np.uint32))
                row = unpacked(r["row"], np.uint16)
                parts.append((word, names.unpacked(r["context"], r["other_contexts"]), np.cumsum(unpacked(r["number"], np.int64))[row],
                              unpacked(r["seen"], np.uint32), unpacked(r["learned"], np.uint8)[row]))
        if parts:
            word, context, number, seen, learned = (np.concatenate(p) for p in zip(*parts))
            del parts
            order = np.lexsort((number, context, word))
            word, context, number, seen, learned = (x[order] for x in (word, context, number, seen, learned))
            new_word = np.concatenate([[True], word[1:] != word[:-1]])
            new = new_word | np.concatenate([[True], context[1:] != context[:-1]])
            entries = np.flatnonzero(new)
            customers = np.add.reduceat(seen * learned.astype(np.int64), entries)
            held = np.diff(np.concatenate([entries, [len(word)]])).astype(np.uint32)
            texts, place = np.unique(number, return_inverse=True)
            lengths = np.bincount((np.cumsum(new_word) - 1)[entries]).astype(np.uint32)
            # Within an entry the texts are in order, so that steps from one to the next are short.
            steps = np.diff(place, prepend=0)
            steps[entries] = place[entries]
            columns = [packed(word[new_word]), packed(lengths), *names.packed(context[entries]), packed(customers), packed(held),
                       packed(np.diff(texts, prepend=0)), packed(steps.astype(np.uint32)), packed(seen)]
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([int(word[0] >> np.uint64(1))]), *(pa.array([c], pa.binary()) for c in columns)],
                                             ["bucket", "seed", *ENTRIES, *HELD])
    return run


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish gets when its customers sit down again one after another.

    ``new_table`` is the weight of opening a table. Beyond the first few, an
    eighth as many customers as already sit choose at the same odds.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, sitting = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(max(1, sitting // 8), customers[active] - sitting)
        odds = new_table[active] / (new_table[active] + np.maximum(sitting - discount * tables[active], 1e-9))
        tables[active] += rng.binomial(group, odds)
        sitting += max(1, sitting // 8)
        active = active[customers[active] > sitting]
    return np.minimum(tables, customers)


class Bucket:
    """The entries of one bucket, reseated sweep by sweep from what all buckets reported of the sweep before."""

    def __init__(self, row: dict, frequent: np.ndarray, names: Names):
        self.word, self.customers = unpacked(row["word"], np.uint64), unpacked(row["customers"], np.int64)
        self.of_word = np.repeat(np.arange(len(self.word)), unpacked(row["lengths"], np.uint32))
        self.contexts, self.context = np.unique(names.unpacked(row["context"], row["other_contexts"]), return_inverse=True)
        self.seed = row["seed"]
        self.frequent = np.searchsorted(frequent, self.word) if len(frequent) else np.zeros(len(self.word), np.int64)
        self.shared = np.isin(self.word, frequent)
        self.frequent[~self.shared] = 0
        self.counts = self.by_word(self.customers)

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of_word, values, len(self.word)).astype(np.int64)

    def whole(self, own: np.ndarray, over_all: np.ndarray) -> np.ndarray:
        """A count of each word, for frequent words the one that all buckets have together."""
        out = own.copy()
        out[self.shared] = over_all[self.frequent[self.shared]]
        return out

    def sweep(self, number: int, state: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each entry; customers and tables of each word in the restaurant above."""
        rng = np.random.default_rng([self.seed, number])
        weight = (STRENGTH + DISCOUNT * state["tables"][self.context]) * self.above(state)[self.of_word]
        tables = seat(self.customers, weight, DISCOUNT, rng)
        sent = self.by_word(tables)
        top = seat(np.where(self.shared, 0, sent), np.full(len(sent), (TOP_STRENGTH + TOP_DISCOUNT * state["top_tables"]) / state["words"]), TOP_DISCOUNT, rng)
        return tables, sent, top

    def above(self, state: dict) -> np.ndarray:
        """Each word's probability in the restaurant that all contexts share."""
        sent, top = self.whole(state["own"][0], state["frequent_sent"]), self.whole(state["own"][1], state["frequent_top"])
        return top_probability(sent, top, state)


def top_probability(sent: np.ndarray, top: np.ndarray, state: dict) -> np.ndarray:
    return (np.maximum(sent - TOP_DISCOUNT * top, 0) + (TOP_STRENGTH + TOP_DISCOUNT * state["top_tables"]) / state["words"]) / (TOP_STRENGTH + state["sent"])


def replay(bucket: Bucket, states: list[dict]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Repeat the bucket's sweeps; after each, the state it leads to is given, except for the last, still unknown one."""
    own = (bucket.counts, np.minimum(bucket.counts, 1))
    for number, state in enumerate(states):
        state = state | {"own": own}
        found = bucket.sweep(number, state)
        own = found[1:]
        yield state, *found


def with_tables(batches: Iterator[pa.RecordBatch], states: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Each bucket's entries, and the states with the tables that each of its contexts has over all buckets."""
    found: dict[int, tuple[dict, list[dict]]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            entries, replies = found.setdefault(row["bucket"], ({}, []))
            if row.get("totals") is None:
                entries.update(row)
            else:
                replies.append(row)
    for entries, replies in found.values():
        replies.sort(key=lambda r: (r["sweep"], r["part"]))
        tables = [np.concatenate([unpacked(r["totals"], np.int64) for r in replies if r["sweep"] == k]) for k in range(len(states))]
        yield entries, [state | {"tables": t} for state, t in zip(states, tables)]


def report(states: list[dict], frequent: np.ndarray, buckets: int, names: Names):
    """What a bucket adds to the state after its next sweep: tables of contexts, by range of contexts, and ``sums``.

    The sums are of each frequent word's customers above, then of all tables, top tables and words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, known in with_tables(batches, states):
            bucket = Bucket(row, frequent, names)
            if known:
                for _, tables, sent, top in replay(bucket, known):
                    pass
            else:
                tables, sent, top = bucket.customers, bucket.counts, np.minimum(bucket.counts, 1) * ~bucket.shared
            held = np.bincount(bucket.context, tables, len(bucket.contexts)).astype(np.int64)
            often = np.bincount(bucket.frequent[bucket.shared], sent[bucket.shared], len(frequent)).astype(np.int64)
            sums = np.concatenate([often, [tables.sum(), top.sum(), np.count_nonzero(bucket.counts[~bucket.shared])]]).astype(np.int64)
            cuts = np.searchsorted(share(bucket.contexts, buckets), np.arange(buckets + 1))
            parts = np.flatnonzero(np.diff(cuts))
            columns = zip(*[(*names.packed(bucket.contexts[cuts[i]:cuts[i + 1]]), packed(held[cuts[i]:cuts[i + 1]])) for i in parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([row["bucket"]] * len(parts), pa.int32()), *(pa.array(c, pa.binary()) for c in columns),
                 pa.array([sums.tobytes()] + [None] * (len(parts) - 1), pa.binary())], ["part", "bucket", "contexts", "other_contexts", "tables", "sums"])
    return run


def add_tables(names: Names):
    """Answer each bucket with the tables that its contexts of one range have over all buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            asked = pa.Table.from_batches(found)
            contexts = [names.unpacked(*x) for x in zip(asked["contexts"].to_pylist(), asked["other_contexts"].to_pylist())]
            _, place = np.unique(np.concatenate(contexts), return_inverse=True)
            totals = np.bincount(place, np.concatenate([unpacked(x, np.int64) for x in asked["tables"].to_pylist()])).astype(np.int64)[place]
            answers = pa.array([packed(x) for x in np.split(totals, np.cumsum([len(x) for x in contexts])[:-1])], pa.binary())
            yield from pa.table({"bucket": asked["bucket"], "part": asked["part"], "totals": answers, "sums": asked["sums"]}).to_batches()
    return run


def single_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all buckets that a task reads, added up, one row for each that is not zero."""
    amounts = sum(np.frombuffer(sums, np.int64) for batch in batches for sums in batch["sums"].to_pylist())
    places = np.flatnonzero(amounts)
    if len(places):
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(amounts[places])], ["place", "amount"])


def totals(answers: DataFrame, states: list[dict], frequent: np.ndarray) -> dict:
    """The state over all buckets without the contexts' tables; its size depends on the number of frequent words only."""
    found = answers.where("sums IS NOT NULL").select("sums").mapInArrow(single_sums, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
    sums = np.zeros(len(frequent) + 3, np.int64)
    sums[found["place"].to_numpy(np.int64)] = found["amount"].to_numpy(np.int64)
    often, (sent, top_tables, words_seen) = sums[:-3], sums[-3:].tolist()
    top = np.minimum(often, 1)
    if states:
        last = states[-1]
        weight = np.full(len(often), (TOP_STRENGTH + TOP_DISCOUNT * last["top_tables"]) / last["words"])
        top = seat(often, weight, TOP_DISCOUNT, np.random.default_rng(len(states)))
    return {"sent": sent, "top_tables": top_tables + int(top.sum()), "words": words_seen + int(np.count_nonzero(often)) + 1,
            "frequent_sent": often, "frequent_top": top}


def score_texts(states: list[dict], frequent: np.ndarray, names: Names):
    """Sums over each bucket's tokens, packed by range of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, known in with_tables(batches, states):
            bucket, total = Bucket(row, frequent, names), 0.0
            sweeps = list(replay(bucket, known[:-1]))[-AVERAGED:]
            for (_, tables, sent, top), after in zip(sweeps, known[-len(sweeps):]):
                above = bucket.above(after | {"own": (sent, top)})[bucket.of_word]
                weight = STRENGTH + DISCOUNT * after["tables"][bucket.context]
                total = total + (bucket.customers - DISCOUNT * tables + weight * above) / (STRENGTH + known[0]["tables"][bucket.context])
            held, steps, seen = (unpacked(row[c], np.uint32) for c in ("held", "steps", "seen"))
            texts, place = np.cumsum(unpacked(row["texts"], np.int64)), np.cumsum(steps, dtype=np.int64)
            before = np.cumsum(held, dtype=np.int64) - held
            place -= np.repeat(place[before] - steps[before], held)
            counts = bucket.whole(bucket.counts, known[0]["frequent_sent"])[bucket.of_word]
            logs = [np.bincount(place, seen * np.repeat(v, held)) * FRACTION for v in (np.log10(total / len(sweeps)), np.log10(counts + 1))]
            sums = [np.rint(x).astype(np.int64) for x in (*logs, *(np.bincount(place, seen * np.repeat(v, held)) for v in (counts > 0, np.ones(len(held)))))]
            ranges = texts >> 10
            cuts = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1], [True]]))
            for a, b in zip(cuts, cuts[1:]):
                columns = [np.diff(texts[a:b], prepend=ranges[a] << 10), *(s[a:b] for s in sums)]
                yield pa.RecordBatch.from_arrays([pa.array([int(ranges[a])]), *(pa.array([packed(c)], pa.binary()) for c in columns)], ["range", "texts", *SUMS])
    return run


def add_up(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    texts = np.concatenate([np.cumsum(unpacked(x, np.int64)) for x in parts["texts"].to_pylist()]) + (key[0].as_py() << 10)
    number, place = np.unique(texts, return_inverse=True)
    sums = {}
    for column in SUMS:
        sums[column] = np.zeros(len(number), np.int64)
        np.add.at(sums[column], place, np.concatenate([unpacked(x, np.int64) for x in parts[column].to_pylist()]))
    return pa.table({"number": number, "score": sums["score"] / FRACTION, "base": sums["base"] / FRACTION, "n_known": sums["n_known"], "n_tokens": sums["n_tokens"]})


def score(docs: DataFrame, text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """Score every text with a model learned from the rows whose ``learn_col`` is true.

    A text is its words (between ASCII white space, A-Z in lower case) and an
    end. Adds ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``score``, the log10 probability of the text, and ``base_score``, the same
    under add-one word frequencies. Input columns of these names are replaced.
    Null texts count as empty and have an end only; a null in ``learn_col`` is
    false. Without training texts every token has the probability of a new word.

    Each context, the previous word, is a restaurant whose tables are the
    customers of one restaurant above, over a uniform choice of words. A Gibbs
    sweep seats all customers of each dish again, given how all others sat in
    the sweep before; predictions are averaged over the last sweeps. Words are
    dealt to tasks with all their contexts, very frequent words by context as
    well. The tables of contexts are added up by ranges of contexts and sent back
    to the tasks that have them; only sums over frequent words pass the driver.
    """
    spark, scratch = docs.sparkSession, Scratch(docs, "language-model")
    kept = [c for c in docs.columns if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")]
    # Another scan may split the rows differently, so their numbers are stored with them.
    rows = scratch.store(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("row")))
    texts = rows.select("number", F.coalesce(F.col(f"row.`{learn_col}`"), F.lit(False)).alias("learn"), F.col(f"row.`{text_col}`").alias("text"))
    frequent, common = usual_words(texts)
    names = Names(common)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.mapInArrow(deal(frequent, buckets, names), f"bucket int, {binary(DEALT)}")
    model = scratch.store(dealt.repartitionById(buckets, "bucket").mapInArrow(gather(names), f"bucket int, seed long, {binary(ENTRIES + HELD)}"), once=True)
    entries = model.select("bucket", "seed", *ENTRIES)
    states: list[dict] = []
    answers: list[DataFrame] = []

    def answered(rows: DataFrame) -> DataFrame:
        for sweep, answer in enumerate(answers):
            rows = rows.unionByName(answer.select("bucket", "part", "totals", F.lit(sweep).alias("sweep")), allowMissingColumns=True)
        return rows.repartitionById(buckets, "bucket") if answers else rows

    for _ in range(SWEEPS + 1):
        asked = answered(entries).mapInArrow(report(states, frequent, buckets, names), "part int, bucket int, contexts binary, other_contexts binary, tables binary, sums binary")
        answers.append(scratch.store(asked.repartitionById(buckets, "part").mapInArrow(add_tables(names), "bucket int, part int, totals binary, sums binary"), once=True))
        states.append(totals(answers[-1], states, frequent))
    # The first state has every customer at a table of its own: the plain counts.
    train_tokens, vocabulary = states[0]["sent"], states[0]["words"]
    sums = (answered(model).mapInArrow(score_texts(states, frequent, names), f"range long, texts binary, {binary(SUMS)}").groupBy("range")
            .applyInArrow(add_up, "number long, score double, base double, n_known long, n_tokens long"))
    found = sums.select("number", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary))).alias("base_score"), "score")
    columns = rows.select("number", *[F.col(f"row.`{c}`").alias(f"column_{i}") for i, c in enumerate(kept)])
    return columns.join(found, "number").select(*[F.col(f"column_{i}").alias(c) for i, c in enumerate(kept)], "n_tokens", "n_known", "train_tokens", "base_score", "score")


def usual_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that make up much of a sample, in order, and of its common words, most frequent first.

    The former are only dealt differently, the latter only written shorter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, data, offsets in words.slices(batch["text"]):
                word, seen = np.unique(tokens(data, offsets)[0], return_counts=True)
                often = seen >= FREQUENT / 2 * seen.sum()
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(seen), pa.array(often)], ["word", "seen", "often"])

    rows = texts.count()
    sample = texts.select("text").sample(fraction=min(1.0, SAMPLE_DOCS / max(rows, 1)), seed=7)
    found = (sample.mapInArrow(count, "word long, seen long, often boolean").groupBy("word").agg(F.sum("seen").alias("seen"), F.max("often").alias("often"))
             .orderBy(F.desc("often"), F.desc("seen"), "word").limit(COMMON).toPandas())
    word, often = found["word"].to_numpy(np.int64).view(np.uint64), found["often"].to_numpy(bool)
    return np.sort(word[often]), word


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learn"), "text")
    return score(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Byte-pair encoding of whole texts with a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from streamlens.llm import words
from streamlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Texts are encoded together up to this many bytes; a longer text comes alone.
TOGETHER_BYTES = 1 << 23
# Letters of the words that are merged together, and the least number of words for which that pays.
TOGETHER_LETTERS, TOGETHER_WORDS = 1 << 16, 32
NO_PAIR = 1 << 62
SPACE, LINE_FEED = pa.scalar(" ", pa.large_string()), pa.scalar("\n", pa.large_string())


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


LETTERS = byte_letters()


class Pairs:
    """The merges as sorted arrays, to look up many pairs of tokens at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        found = sorted((left << 32 | right, rank, made) for (left, right), (rank, made) in merges.items())
        keys, ranks, made = np.array([*found, (NO_PAIR, 0, 0)], np.int64).T.copy()
        self.keys, self.ranks = keys, ranks << 32
        self.made = np.zeros(ranks.max() + 1, np.int64)
        self.made[ranks[:-1]] = made[:-1]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, 32 bits to the left; tokens of -1 stand for none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)


@dataclass
class Vocabulary:
    """Ids of the tokens, ranks of the merges, and the patterns that split texts."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    pattern: regex.Pattern
    suffix: str
    tokens: pa.Array = field(init=False)
    special_pattern: regex.Pattern = field(init=False)
    letters: np.ndarray = field(init=False)
    last_letters: np.ndarray = field(init=False)
    pairs: Pairs = field(init=False)

    def __post_init__(self):
        tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_string())
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = np.array([self.ids[x] for x in LETTERS])
        self.last_letters = np.array([self.ids[x + self.suffix] for x in LETTERS])
        self.pairs = Pairs(self.merges)

    def encode(self, text: bytes) -> list[int]:
        """Ids of one text in UTF-8; ``encode_all`` does the same for many."""
        ids = []
        for word in self.split(text.decode()):
            if word[0] == "\n":
                ids += [self.special[word[1:]]] if len(word) > 1 else []
            else:
                letters = [LETTERS[b] for b in word.encode()]
                letters[-1] += self.suffix
                ids += merge([self.ids[x] for x in letters], self.merges)
        return ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text.

        No token reaches across ASCII white space, so equal pieces between are
        split into words once, and equal words are merged once.
        """
        pieces = pc.ascii_split_whitespace(texts)
        found = pieces.flatten().dictionary_encode()
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary), LINE_FEED)[0].as_py()
        split = pa.array(self.split(lines + "\n"), pa.large_string())
        ends = np.flatnonzero(pc.equal(split, LINE_FEED).to_numpy(zero_copy_only=False)) + 1
        starts = pa.array(np.concatenate([[0], ends]))
        split = split.dictionary_encode()
        ids = self.encode_words(split.dictionary).take(split.indices)
        by_piece = pa.ListArray.from_arrays(ids.offsets.take(starts), ids.values).take(found.indices)
        return pa.ListArray.from_arrays(by_piece.offsets.take(pieces.offsets), by_piece.values)

    def split(self, text: str) -> list[str]:
        """Lower-case words and line feeds of a text; special tokens follow a line feed in the same string."""
        found = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                found.append("\n" + part)
            else:
                # Each capital sigma has the same small letter here, also at a word's end.
                found += self.pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def encode_words(self, found: pa.Array) -> pa.ListArray:
        """Ids of what ``split`` returns; a line feed has none. Words of like length are merged together."""
        order = pc.sort_indices(pc.binary_length(found)).to_numpy()
        found = found.take(pa.array(order))
        offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
        data = np.frombuffer(found.buffers()[2], np.uint8)[:offsets[-1]]
        symbols = self.letters[data]
        symbols[offsets[1:] - 1] = self.last_letters[data[offsets[1:] - 1]]
        for row in np.flatnonzero(data[offsets[:-1]] == ord("\n")):
            symbols[offsets[row]:offsets[row + 1]] = -1
            symbols[offsets[row]] = self.special.get(found[row].as_py()[1:], -1)
        lengths, ids, counts, first = np.diff(offsets), [], [np.zeros(1, np.int64)], 0
        while first < len(found):
            width = 1 << int(lengths[first] - 1).bit_length()
            end = min(first + max(1, TOGETHER_LETTERS // width), int(np.searchsorted(lengths, width, "right")))
            part = symbols[offsets[first]:offsets[end]]
            if end - first >= TOGETHER_WORDS:
                part, count = merge_together(part, lengths[first:end], self.pairs)
                ids.append(part)
                counts.append(count)
            else:
                merged = [np.array(merge(x.tolist(), self.merges), np.int64) for x in np.split(part, offsets[first + 1:end] - offsets[first])]
                ids += merged
                counts.append([*map(len, merged)])
            first = end
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        return ids.take(pa.array(np.argsort(order)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each text joined by spaces; this vocabulary keeps its word ends in the text."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), SPACE)


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours, lowest rank first and leftmost among equals, until none can be merged.

    The leaves of a segment tree hold the rank and place of each neighbouring
    pair, inner nodes the least of their two children. The root is thus the next
    merge, and each merge changes three leaves and their paths to the root.
    """
    size = len(symbols)
    leaves = 1 << (size - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(size - 1):
        found = merges.get((symbols[i], symbols[i + 1]))
        if found:
            tree[leaves + i] = found[0] << 32 | i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    while tree[1] != NO_PAIR:
        at = tree[1] & 0xFFFFFFFF
        gone = after[at]
        symbols[at] = merges[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        after[at] = after[gone]
        if after[gone] < size:
            before[after[gone]] = at
        for i, j in ((before[at], at), (at, after[at]), (gone, size)):
            if i >= 0:
                found = merges.get((symbols[i], symbols[j])) if j < size else None
                node = leaves + i
                value = found[0] << 32 | i if found else NO_PAIR
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node >>= 1
    return [s for s in symbols if s >= 0]


def merge_together(letters: np.ndarray, lengths: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Do what ``merge`` does for many words of like length, one merge of each word at a time.

    Takes and returns the symbols of all words in a row, and how many each word
    has. Each word has its own segment tree, a row of ``tree``.
    """
    width = 1 << int(lengths.max() - 1).bit_length()
    symbols = np.full((len(lengths), width + 1), -1)
    symbols[np.arange(width + 1) < lengths[:, None]] = letters
    # The last leaf never holds a pair, so it also serves for the place before the first letter.
    tree = np.full((len(lengths), 2 * width), NO_PAIR)
    tree[:, width:-1] = pairs.find(symbols[:, :-2], symbols[:, 1:-1]) | np.arange(width - 1)
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    after = np.tile(np.arange(1, width + 1), (len(lengths), 1))
    before = np.tile(np.arange(-1, width), (len(lengths), 1))
    rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(rows):
        least = tree[rows, 1]
        at, made = least & 0xFFFFFFFF, pairs.made[least >> 32]
        gone = after[rows, at]
        left, right = before[rows, at], after[rows, gone]
        symbols[rows, at], symbols[rows, gone] = made, -1
        after[rows, at], before[rows, right] = right, at
        places = np.stack([left & width - 1, at, gone])
        tree[rows, width + gone] = NO_PAIR
        tree[rows, width + places[:2]] = places[:2] | pairs.find(np.stack([symbols[rows, left], made]), np.stack([made, symbols[rows, right]]))
        nodes = width + places
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        rows = rows[tree[rows, 1] < NO_PAIR]
    left_over = symbols >= 0
    return symbols[left_over], left_over.sum(axis=1)


def load(content: str) -> Vocabulary:
    """Read the JSON of a tokenizer with word ends, byte letters and a split pattern."""
    rules = json.loads(content)
    model = rules["model"]
    ids = model["vocab"]
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[ids[left], ids[right]] = rank, ids[left + right]
    pattern = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    return Vocabulary(ids, merges, special, regex.compile(pattern + "|\n"), model["end_of_word_suffix"] or "")


VOCABULARIES: dict[int, Vocabulary] = {}


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Add the token ids of each whole text as ``ids``, and what they decode to as ``decoded`` if wanted.

    ``tokenizer`` is the path of a tokenizer file that the driver reads; its
    vocabulary of fixed size is sent to the workers. Null and empty texts have
    no ids. Strings of special tokens in a text become those tokens. Input
    columns named ``ids`` (or ``decoded``, if wanted) are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    added = ["ids", "decoded"][:1 + decoded]
    kept = [c for c in docs.columns if c not in added]
    source = docs.select([f"`{c}`" for c in kept])
    schema = StructType([*source.schema, StructField("ids", ArrayType(IntegerType(), False)), StructField("decoded", StringType())][:len(kept) + len(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(content.value)
        vocabulary = VOCABULARIES.get(key) or VOCABULARIES.setdefault(key, load(content.value))
        for batch in batches:
            texts = batch.column(kept.index(text_col))
            for first, end, _, _ in words.slices(texts, TOGETHER_BYTES):
                ids = vocabulary.encode_all(texts.slice(first, end - first).cast(pa.large_string()).fill_null(""))
                found = [ids, vocabulary.decode(ids).cast(pa.string())] if decoded else [ids]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, end - first) for c in batch.columns), *found], [*kept, *added])

    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

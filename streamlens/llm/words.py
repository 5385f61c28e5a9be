"""Hashes of words and byte n-grams of Arrow text columns, made in numpy a bounded slice at a time.

Words are the runs between ASCII white space, with A-Z in lower case. A hash
has 64 bits, so two of a billion different words meet with a chance of 1 in 40.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text comes alone.
SLICE_BYTES = 1 << 21
# Bytes hashed at once; memory beside the text itself is a small multiple of it.
CHUNK_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTES = np.arange(256)
IS_WORD = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
CODE = np.where(IS_WORD, mixed(LOWER), 0).astype(np.uint64)
BASE = np.uint64(0xD1342543DE82EF95)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


POWER, INVERSE = powers(BASE, CHUNK_BYTES), powers(BASE_INVERSE, CHUNK_BYTES)


def slices(texts: pa.Array, most: int = SLICE_BYTES, most_rows: int = 1 << 15) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) of successive rows; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = min(first + most_rows, max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the row it stands in."""
    hashes, rows, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~IS_WORD[data[at:end]])
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            end = max(at + int(gaps[-1]) + 1 if len(gaps) else 0, row)
            if end <= at:
                end = giant_end(data, offsets, at)
        part = data[at:end]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = IS_WORD[part]
        borders = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        starts = word[1:-1] & ~word[:-2]
        starts[borders] = word[1:-1][borders]
        ends = word[1:-1] & ~word[2:]
        ends[borders - 1] = word[1:-1][borders - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes.append(mixed(sums_between(CODE[part], starts, ends) + (ends - starts).astype(np.uint64)))
        rows.append(np.searchsorted(offsets, starts + at, "right") - 1)
        at = end
    return np.concatenate(hashes), np.concatenate(rows)


def giant_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The end of a word that is longer than a chunk."""
    row_end = int(offsets[np.searchsorted(offsets, at, "right")])
    for start in range(at, row_end, CHUNK_BYTES):
        gaps = np.flatnonzero(~IS_WORD[data[start:min(start + CHUNK_BYTES, row_end)]])
        if len(gaps):
            return start + int(gaps[0]) + 1
    return row_end


def sums_between(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial of each word's codes, the same wherever the word stands."""
    if len(codes) <= CHUNK_BYTES:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * POWER[:len(codes)], dtype=np.uint64)])
        return (total[ends] - total[starts]) * INVERSE[starts]
    # One word longer than a chunk: the same sum, chunk by chunk.
    codes, value = codes[starts[0]:ends[0]], 0
    for k, at in enumerate(range(0, len(codes), CHUNK_BYTES)):
        part = codes[at:at + CHUNK_BYTES]
        value += int(np.sum(part * POWER[:len(part)], dtype=np.uint64)) * pow(int(BASE), k * CHUNK_BYTES, 1 << 64)
    return np.array([value & (1 << 64) - 1], np.uint64)


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` bytes (at most 8) within a row as a number, and how many each row has."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, 0)
    if len(data) < size:
        return np.zeros(0, np.uint64), counts
    grams = np.zeros(len(data) - size + 1, np.uint32 if size <= 4 else np.uint64)
    for i in range(size):
        grams |= data[i:len(grams) + i].astype(grams.dtype) << grams.dtype.type(8 * i)
    within = np.ones(len(data), bool)
    for i in range(1, size):
        within[offsets[1:][lengths >= i] - i] = False
    return grams[within[:len(grams)]], counts


def sums_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of successive runs of the values, ``counts`` long; 0 for an empty run."""
    out = np.zeros(len(counts), np.float64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], dtype=np.float64)
    return out

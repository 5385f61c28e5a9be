import re

import numpy as np
import pyarrow as pa

from streamlens.llm import words

TEXTS = ["The the\tTHE of", None, "", "  ", "ab", "ba ab\x0bab", "é É\xa0x", "x" * (words.CHUNK_BYTES + 7), "y" * (words.CHUNK_BYTES * 2) + " ab",
         "a bb ccc " * 90_000, "ab", "x" * (words.CHUNK_BYTES + 7) + "\r", "z" * words.CHUNK_BYTES, "z" * words.CHUNK_BYTES]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_word_hashes_tell_words_apart_wherever_they_stand():
    for most in (1, 1 << 20, 1 << 30):
        seen, expected_rows, rows = {}, [], []
        for first, end, data, offsets in words.slices(pa.array(TEXTS), most):
            hashes, where = words.word_hashes(data, offsets)
            plain = [(row, w) for row in range(first, end) for w in re.findall(r"[^\x20\x09-\x0D]+", lowered(TEXTS[row]))]
            expected_rows += [row for row, _ in plain]
            rows += (where + first).tolist()
            for h, (_, w) in zip(hashes.tolist(), plain, strict=True):
                assert seen.setdefault(w, h) == h
        assert rows == expected_rows
        assert len(set(seen.values())) == len(seen)


def test_byte_grams_stay_within_their_row():
    texts = ["abcd", "", "ab", "abc", "xabcdé"]
    (_, _, data, offsets), = words.slices(pa.array(texts))
    for size in (1, 2, 3, 5):
        grams, counts = words.byte_grams(data, offsets, size)
        plain = [[int.from_bytes(t.encode()[i:i + size], "little") for i in range(len(t.encode()) - size + 1)] for t in texts]
        assert grams.tolist() == sum(plain, [])
        assert counts.tolist() == [len(p) for p in plain]
        assert words.sums_by_row(np.ones(len(grams)), counts).tolist() == counts.tolist()

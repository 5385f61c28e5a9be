import hashlib
import random

import numpy as np

from streamlens.llm.periodic_runs import find_runs, label_runs, lyndon_lengths, run_digests


def plain_runs(words, min_length, min_exponent):
    """Every maximal stretch of every period, the smallest period of each stretch only."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_exponent * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    maximal = {(s, n, p) for (s, n), p in found.items()}
    return sorted((s, n, p) for s, n, p in maximal if s == 0 or words[s - 1] != words[s - 1 + p])


def plain_lyndon(words):
    """The next smaller suffix ends the longest Lyndon word."""
    return [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]


def samples():
    rng = random.Random(3)
    for size in range(0, 60):
        for letters in (1, 2, 3):
            yield [rng.randrange(letters) for _ in range(size)]
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    yield b  # the Fibonacci word, rich in runs
    block = [rng.randrange(50) for _ in range(30)]
    yield [rng.randrange(50) for _ in range(200)] + block * 4 + block[:7] + [99] + [5] * 40 + [6, 7] * 12


def test_lyndon_words_and_runs_equal_plain_searches():
    for words in samples():
        assert lyndon_lengths(np.array(words, np.int64)).tolist() == plain_lyndon(words)
        for min_length, min_exponent in ((2, 2), (4, 2), (6, 3), (24, 3)):
            assert find_runs(np.array(words, np.int64), min_length, min_exponent) == plain_runs(words, min_length, min_exponent)


def test_odd_rows(spark):
    texts = [None, "", " \t\n", "a " * 23, "a " * 24, "é b\x0bc " * 12 + "é b", "x " + "a b c d e f g h i " * 3 + "a y"]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, "a " * 30, None, None), (4, "a " * 24, "clash", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, other string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in label_runs(df).collect()]
    assert found[:5] == [(0, [], ""), (1, [], ""), (2, [], ""), (3, [], " ".join("a" * 23)), (4, [(0, 24, 1)], "a")]
    assert found[5:] == [(5, [(0, 25, 2)], "é b c"), (6, [(1, 28, 9)], "x a b c d e f g h i y"), (None, [(0, 30, 1)], "a"), (4, [(0, 24, 1)], "a")]
    assert label_runs(df).columns == ["doc_id", "text", "other", "runs", "collapsed"]
    assert label_runs(df.limit(0)).count() == 0


def test_very_long_periodic_text(spark):
    df = spark.createDataFrame([(1, "one two three " * 200_000 + "end")], "doc_id long, text string")
    row = label_runs(df).first()
    assert ([tuple(x) for x in row.runs], row.collapsed) == ([(0, 600_000, 3)], "one two three end")


def test_digests(spark):
    text = " ".join(["a"] * 30 + ["x"] + ["b", "c"] * 30 + ["y"] + ["d"] * 30)
    found = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    row = found[1]
    # Three runs of 30 periods: the first wins.
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 30, 1, 30_000)
    assert row.runs_sha256 == hashlib.sha256(b"0,30,1\n31,60,2\n92,30,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a x b c y d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[2]) == (2, 0, None, None, None, None, empty, empty)

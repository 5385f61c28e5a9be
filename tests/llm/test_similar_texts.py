import random
import re

import numpy as np
import pyarrow as pa

from streamlens.llm import similar_texts, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, min(len(found), 1)))}


def smallest_linked(docs):
    """Components by comparing all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                least[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, text, share):
    return " ".join(f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \t", "one", "One", "one two three four", "one two three four five", "a b c d e f g", "a b c d e f h"]
    for size in (6, 9, 14, 30, 62, 70, 130, 260, 700):
        for _ in range(4):
            base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))
            texts.append(base)
            for share in (0, 0.005, 0.01, 0.02, 0.03, 0.04, 0.05):
                texts.append(edited(rng, base, share))
                texts.append(edited(rng, texts[-1], share))
            texts += [f"{base} {passage}", f"{base} {edited(rng, base, 1)[:len(base) // 5]}"]
    # Many variants of a text that is not among them: most are near to each other, yet not similar enough.
    base = " ".join(f"v{i}" for i in range(120))
    texts += [edited(rng, base, share) for share in (0.01, 0.015, 0.02, 0.025, 0.03) for _ in range(16)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, node string")
    rows = similar_texts.link_texts(df.repartition(5)).collect()
    expected = smallest_linked(docs)
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert len(rows) == len(docs) and len({c for _, c in expected.values()}) < len(docs) / 2


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(4, "a b"), (4, "a b"), (2, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    rows = similar_texts.link_texts(df).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]
    assert similar_texts.link_texts(df.limit(0)).count() == 0


def test_similar_sets_share_more_keys_than_they_spare():
    rng = np.random.default_rng(1)
    for size in [*range(1, 90), 127, 128, 129, 200, 500, 1023, 1025, 3000]:
        first = np.unique(words.mixed(rng.integers(0, 1 << 62, size)))
        for dropped in {0, size // 10, size // 5}:
            other = np.sort(np.delete(first, rng.choice(size, dropped, replace=False)))
            added = min(dropped, (100 * len(other) - 80 * size) // 80)
            other = np.unique(np.concatenate([other, words.mixed(rng.integers(0, 1 << 62, max(0, added)))]))
            keys, needed = [], []
            for s in (first, other):
                own = int(np.log2(len(s)))
                found = [similar_texts.match_keys(s, np.array([len(s)]), np.array([c])) for c in [own] + [own + 1] * (len(s) * 100 // 80 >= 2 << own)]
                keys.append([set(f[0].tolist()) for f in found])
                needed.append([f[2][0] for f in found])
            # In the size class that both have, each shares more keys than it has to spare.
            assert any(len(a & b) > max(x, y) for a, x in zip(keys[0], needed[0]) for b, y in zip(keys[1], needed[1])), (size, dropped)


def test_similar_sets_of_a_block_are_connected_without_a_link_for_every_pair():
    base = np.arange(100, dtype=np.uint64)
    sets = pa.Table.from_pylist([{"node": i, "component": i, "shingles": np.delete(base, i).tobytes()} for i in range(40)])
    links = similar_texts.open_block(sets, sets).to_pylist()
    reached = {0}
    for _ in links:
        reached |= {n for r in links if reached & {r["a"], r["b"]} for n in (r["a"], r["b"])}
    assert reached == set(range(40)) and len(links) == 39

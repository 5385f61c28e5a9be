import random
from collections import defaultdict

from streamlens.llm import packing

SCHEMA = "id long, length long, source string, cluster long, bin_id string"


def plain_best_fit(rows, capacity):
    """Try every bin for every piece."""
    bins = []
    for length, source, cluster in sorted(rows, key=lambda r: -r[0]):
        fits = [b for b in bins if b[0] >= length and source not in b[1] - {None} and cluster not in b[2] - {None}]
        best = min(fits, key=lambda b: b[0]) if fits else [capacity, set(), set()]
        if not fits:
            bins.append(best)
        best[0] -= length
        best[1].add(source)
        best[2].add(cluster)
    return len(bins)


def test_pieces_are_whole_and_compatible(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 300)
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 260), "hot" if i % 3 == 0 else f"s{rng.randrange(9)}", rng.choice([None, i % 7]), "clash") for i in range(900)]
    rows += [(1000, 100, None, None, ""), (1001, None, "a", 1, ""), (1002, -4, "a", None, ""), (None, 7, None, None, ""), (1003, 100_000, "b", None, "")]
    rows += [(5, 50, None, None, "")] * 3
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), 100).collect()
    about = {r[0]: r for r in rows[:905]}
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        bins[r.bin_id].append(r)
        pieces[r.id].append(r)
    for inside in bins.values():
        assert sum(r.length for r in inside) <= 100
        at = 0
        for r in sorted(inside, key=lambda r: (r.position, r.length)):
            assert r.position == at
            at += r.length
        for kind in (2, 3):
            values = [about[r.id][kind] for r in inside if r.id != 5 and about[r.id][kind] is not None]
            assert len(values) == len(set(values))
    for doc_id, row in about.items():
        if doc_id != 5:
            own = sorted(pieces[doc_id], key=lambda r: r.piece)
            assert sum(r.length for r in own) == max(row[1] or 0, 0)
            assert [r.start for r in own] == [100 * k for k in range(len(own))]
    assert len(pieces[5]) == 4 + len([r for r in rows if r[0] == 5 and r[1] > 100]) + (rows[5][1] > 200)


def test_a_frequent_source_fills_its_bins(spark):
    df = spark.createDataFrame([(i, 10, "only", None, "") for i in range(1000)], SCHEMA)
    assert len({r.bin_id for r in packing.pack(df, 100).collect()}) < 150


def test_as_tight_as_trying_every_bin():
    rng = random.Random(4)
    rows = sorted(((rng.randint(1, 60), rng.randrange(6), rng.randrange(40)) for _ in range(600)), key=lambda r: -r[0])
    bins = packing.Bins()
    for length, source, cluster in rows:
        bins.place(length, 1 << source, 1 << cluster, 100)
    assert abs(bins.count - plain_best_fit(rows, 100)) <= 2


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0

import random

from streamlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def brute_force(vectors, anchors, positives, negatives):
    found = set()
    for anchor, label, a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, other, b in vectors if i != anchor)
        for positive in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -positive[0] <= 100 * -s[0] <= 100 * -positive[0]]
            found |= {(anchor, positive[1], rank, i, -positive[0], -s) for rank, (s, i, _) in enumerate(near[:negatives], 1)}
    return found


def test_equals_brute_force_over_many_tiles(spark, monkeypatch):
    rng = random.Random(8)
    centres = [[rng.randint(-90, 90) for _ in range(6)] for _ in range(5)]
    vectors = [(i, rng.randrange(3), [x + rng.randint(-25, 25) for x in centres[i % 5]]) for i in range(500)]
    # Equal vectors under several labels, a null vector's equal, and shorter ones.
    vectors += [(1000 + i, i % 3, [70, 70, 70, 70, 70, 70]) for i in range(60)] + [(2000, 1, [0] * 6), (2001, 2, []), (2002, 1, [90])]
    anchors = [v for v in vectors if v[0] % 10 == 0]
    odd = [(None, 1, [1, 2], ""), (7000, None, [1, 2], ""), (7001, 1, None, ""), (7002, 1, [1, None], None), (7003, 1, [1 << 40], None)]
    for name, value in (("ANCHOR_ROWS", 30), ("SHARD_ROWS", 100), ("WINDOW_ROWS", 8), ("FAN_IN", 2)):
        monkeypatch.setattr(hard_negatives, name, value)
    df = spark.createDataFrame([(*v, "clash") for v in vectors] + odd, SCHEMA)
    asked = spark.createDataFrame([(*v, "clash") for v in anchors + anchors[:3]] + odd, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine(df, asked).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(vectors, anchors, 5, 5)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, 1, [10], ""), (1, 1, [10], ""), (2, 2, [9], ""), (3, 2, [7], "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 100, 90)]
    assert hard_negatives.mine(df, df.limit(0)).count() == 0
    assert hard_negatives.mine(df.limit(0), df).count() == 0


def test_windows_out_of_reach_are_not_multiplied():
    import numpy as np
    import pyarrow as pa
    # Two narrow bundles at a right angle: the far one lies wholly outside the range.
    shard = pa.table({"angle": [0.0, 0.01, 0.0, 0.01], "norm": [10.0] * 4})
    lower, upper = hard_negatives.score_bounds(np.array([10.0]), np.array([np.pi / 2]), shard, slice(0, 2))
    assert -2 < lower[0] < upper[0] < 2
    lower, upper = hard_negatives.score_bounds(np.array([10.0]), np.array([0.0]), shard, slice(2, 4))
    assert 99 < lower[0] < 100 < upper[0] < 101


def test_embeddings_in_fixed_point(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.999, 0.0]), (2, 2, [0.9, -0.001]), (3, 2, [float("nan"), 1.0]), (4, 2, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in hard_negatives.hard_negatives(df).collect()] == [(0, 1, 1, 2, 256 * 255, 256 * 230)]

import random

from streamlens.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(queries, vectors, k):
    rows = set()
    for query, a in dict(queries).items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != query)
        rows |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return rows


def test_equals_brute_force_over_many_tiles(spark, monkeypatch):
    rng = random.Random(5)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(300)]
    vectors += [(1000 + i, [1, 1, 1, 1]) for i in range(40)] + [(2000, [1 << 40, 1 << 41, 0, 7]), (2001, []), (2002, [5])]
    queries = [v for v in vectors if v[0] % 10 == 0]
    odd = [(None, [1, 2, 3, 4], ""), (7, None, ""), (8, [1, None, 3, 4], None)]
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "FAN_IN", 2)
    df = spark.createDataFrame([(*v, "clash") for v in vectors] + odd, SCHEMA)
    asked = spark.createDataFrame([(*v, "clash") for v in queries + queries[:3]] + odd[:1], SCHEMA)
    found = vector_search.top_k(asked, df, 5).collect()
    assert {tuple(r) for r in found} == brute_force(queries, vectors, 5)
    assert len(found) == 5 * len(queries)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1], ""), (1, [2], "")], SCHEMA)
    assert {tuple(r) for r in vector_search.top_k(df, df).collect()} == {(0, 1, 1, 2), (1, 1, 0, 2)}
    assert vector_search.top_k(df, df.limit(0)).count() == 0
    assert vector_search.top_k(df.limit(0), df).count() == 0

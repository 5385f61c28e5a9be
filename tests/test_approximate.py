"""Approximate click reports checked against exact answers within their stated tolerances."""

import math

import pytest
from pyspark.sql import functions as F

from streamlens.plans import clicks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_channel_uv_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r.channel_id, r.period): (r.pv, r.uv)
             for r in clicks.channel_period_uv_exact(spark, data_dir).where(F.length("period") == 8).collect()}
    approx = clicks.approx_channel_uv(spark, data_dir).collect()
    assert {(r.channel_id, r.day) for r in approx} == set(exact)
    for r in approx:
        pv, uv = exact[(r.channel_id, r.day)]
        assert r.pv == pv
        assert abs(r.uv_estimate - uv) <= 0.05 * uv


def test_delay_quantiles_within_one_percent_of_rank(spark, sf01):
    delays = {}
    for r in clicks.clicks(spark, sf01, ["partition", "record_time", "timestamp"]).collect():
        ms = int(r.record_time.timestamp() * 1000) if r.record_time.microsecond % 1000 == 0 else \
            math.floor(r.record_time.timestamp() * 1000)
        delays.setdefault(r.partition, []).append(ms - r.timestamp)
    for r in clicks.approx_delay_quantiles(spark, sf01).collect():
        values = sorted(delays[r.partition])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} does not occur"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_visitors_cover_every_share_above_one_percent(spark, sf01):
    valid = clicks.clicks(spark, sf01, ["user_id"])
    total = valid.count()
    exact = {r.user_id: r["count"] for r in valid.groupBy("user_id").count().collect()}
    heavy = {r.user_id: r.clicks for r in clicks.approx_heavy_visitors(spark, sf01).collect()}
    assert {u for u, c in exact.items() if c > 0.01 * total} <= set(heavy)
    assert all(exact[u] >= 0.009 * total for u in heavy)
    assert all(abs(heavy[u] - exact[u]) <= 0.001 * total for u in heavy)

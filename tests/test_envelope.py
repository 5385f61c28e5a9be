"""Clicks published in the envelope format decode to the same clicks."""

from pyspark.sql import functions as F

from streamlens.operators import clicks as ck
from streamlens.plans import clicks


def test_encoded_clicks_decode_alike(spark, sf001):
    columns = ["offset", "partition", "count", "timestamp", *ck.CLICK_COLUMNS]
    before = clicks.clicks(spark, sf001, columns)
    again = clicks.click_envelope_encode(spark, sf001).select(
        F.lit("copy").alias("topic"), "partition", "offset", F.expr("timestamp'2025-01-01'").alias("timestamp"), "value")
    after = ck.valid_clicks(again, columns)
    assert before.count() == after.count() > 0
    assert before.exceptAll(after).isEmpty()

"""Tables made of committed batches: snapshots, replays, later batches and change feeds."""

import os

import pytest

from streamlens.plans import lines_sql, people
from tests.helpers import assert_same_rows, duck

SCHEMA = "key STRING, n BIGINT"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_feed(spark, data_root, folder):
    # Name and age of tied rows may come from any of them.
    data_dir = f"{data_root}/{folder}"
    feed = people.person_change_feed(spark, data_dir)
    assert feed.columns[-2:] == ["name", "age"]
    assert_same_rows(feed.drop("name", "age"), duck(data_dir), lines_sql.PERSON_CHANGE_FEED_SQL)

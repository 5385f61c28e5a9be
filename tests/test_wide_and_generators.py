"""Wide-column store against a sequential replay; generators by their properties."""

import random
import re

import pytest

from pyspark.sql import functions as F

from streamlens.operators import wide
from streamlens.plans import cells, generated, people
from streamlens.sources.tables import read_table

INT64 = re.compile(r"^-?[0-9]+$")


def _is_int(text):
    return text is not None and bool(INT64.match(text)) and -(2 ** 63) <= int(text) < 2 ** 63


def replay(mutations):
    """Apply mutations one by one in seq order, the way a store would."""
    store = {}
    for m in sorted({r.seq: r for r in mutations}.values(), key=lambda r: r.seq):
        cell = (m.table_name, m.row_key, m.family, m.qualifier)
        if m.op == "put":
            store[cell] = m.value
        elif m.op == "increment":
            current = store.get(cell, "0")
            if _is_int(m.value) and _is_int(current):
                store[cell] = str(int(current) + int(m.value))
        elif m.op == "delete":
            for key in list(store):
                same_row = key[0] == m.table_name and key[1] == m.row_key
                if same_row and (m.family is None or (key[2] == m.family and
                                                      (m.qualifier is None or key[3] == m.qualifier))):
                    del store[key]
    return store


def _mutations(spark, data_dir):
    return read_table(spark, data_dir, "cell_mutations")


def test_cell_state_equals_sequential_replay(spark, sf01, odd_dir):
    for data_dir in (sf01, odd_dir):
        expected = replay(_mutations(spark, data_dir).collect())
        got = {(r.table_name, r.row_key, r.family, r.qualifier): r.value
               for r in cells.wide_cell_state(spark, data_dir).collect()}
        assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_get_and_scan_follow_the_replayed_store(spark, data_root, folder):
    sf01 = f"{data_root}/{folder}"
    store = replay(_mutations(spark, sf01).collect())
    rows = {(r.table_name, r.row_key): r for r in cells.wide_row_get(spark, sf01).collect()}
    keys = {(r.table_name, r.row_key) for r in _mutations(spark, sf01).select("table_name", "row_key").collect()}
    assert set(rows) == keys
    for key, row in rows.items():
        # A cell put without a value reads as the empty-text default, like an absent one.
        assert row.visited == (store.get((*key, "info", "visited")) or "")
        info = {c[3]: v for c, v in store.items() if c[:3] == (*key, "info") and v and c[3] is not None}
        assert dict(row.info) == info
    scanned = cells.wide_table_scan(spark, sf01).collect()
    history = sorted({c[1] for c in store if c[0] == "visit_history" and c[2] == "info"
                      and c[3] is not None})[:100]
    assert sorted(r.row_key for r in scanned) == history
    for r in scanned:
        assert dict(r.info) == {c[3]: v for c, v in store.items()
                                if c[:3] == ("visit_history", r.row_key, "info") and c[3] is not None}


def test_counter_replays_count_once(spark):
    # Mutations made up for the test: batch 1 is replayed with the same seqs.
    rows = [(1, 0, "t", "r", "f", "c", "3", "increment"), (2, 1, "t", "r", "f", "c", "2", "increment"),
            (2, 1, "t", "r", "f", "c", "2", "increment"), (3, 1, "t", "r", "f", "c", " 2", "increment"),
            (4, 2, "t", "r", "f", "d", "1.5", "increment")]
    df = spark.createDataFrame(rows, "seq bigint, batch_id bigint, table_name string, row_key string, "
                                     "family string, qualifier string, value string, op string")
    totals, skipped = wide.counter_totals(df)
    assert [(r.qualifier, r.total) for r in totals.collect()] == [("c", 5)]
    assert sorted(r.value for r in skipped.collect()) == [" 2", "1.5"]


def test_put_get_and_delete_rows(spark):
    rows = [(1, "t", "k", "cf", "height", "41", "put"), (2, "t", "k", "cf", "width", "77", "put"),
            (3, "t", "k", "cf", "height", "9", "put"), (4, "t", "k", "cf", "note", "", "put")]
    df = spark.createDataFrame(rows, "seq bigint, table_name string, row_key string, family string, "
                                     "qualifier string, value string, op string")
    state, _ = wide.apply_mutations(df)
    got = wide.get_rows(state, spark.createDataFrame([("t", "k"), ("t", "none")], "table_name string, row_key string"),
                        family="cf", column="note").collect()
    by_key = {r.row_key: r for r in got}
    assert dict(by_key["k"].info) == {"height": "9", "width": "77"} and by_key["k"].note == ""
    assert dict(by_key["none"].info) == {} and by_key["none"].note == ""
    deleted = df.unionByName(spark.createDataFrame(
        [(5, "t", "k", None, None, None, "delete"), (6, "t", "missing", None, None, None, "delete")], df.schema))
    assert wide.apply_mutations(deleted)[0].count() == 0


def test_increments_stop_beyond_64_bits(spark, monkeypatch):
    """Made-up amounts near the limit, replayed one by one for comparison."""
    monkeypatch.setattr(wide, "SEQ_BUCKET", 7)
    rng, top = random.Random(6), (1 << 63) - 1
    rows, values, skipped = [], {}, []
    for seq in range(400):
        cell = ("t", "r", rng.choice(["f", None]), rng.choice(["a", "b", "c", None]))
        op = rng.choice(["increment"] * 8 + ["put"])
        amount = rng.choice([1, -1, top, -top, top // 2, 5, -top // 3])
        rows.append((seq, *cell, str(amount), op))
        if op == "put":
            values[cell] = amount
        elif -top - 1 <= values.get(cell, 0) <= top:
            values[cell] = values.get(cell, 0) + amount
        else:
            skipped.append(seq)
    df = spark.createDataFrame(rows, "seq bigint, table_name string, row_key string, family string, qualifier string, value string, op string")
    cells_now, aside = wide.apply_mutations(df)
    assert {tuple(r)[:4]: int(r.value) for r in cells_now.collect()} == values
    last_put = {(r[1:5]): r[0] for r in rows if r[6] == "put"}
    of = {r[0]: r[1:5] for r in rows}
    assert skipped and sorted(r.seq for r in aside.collect()) == [n for n in skipped if n > last_put.get(of[n], -1)]


def test_scan_takes_no_place_for_cells_without_a_qualifier(spark):
    rows = [("t", "a", "info", None, "x"), ("t", "b", "info", "q", "1"), ("t", "c", "info", "q", "2")]
    df = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, value string")
    assert [r.row_key for r in wide.scan_family(df, "t", limit=2).collect()] == ["b", "c"]


def test_random_orders_repeatable_under_any_partitioning(spark, sf01):
    orders = read_table(spark, sf01, "orders")
    first = generated.random_orders_job(spark, sf01).drop("create_time")
    n = orders.count()
    assert first.count() == n
    bounds = first.agg(F.min("id"), F.max("id"), F.min("user_id"), F.max("user_id"),
                       F.min("total_amount"), F.max("total_amount")).first()
    assert 1 <= bounds[0] and bounds[1] <= 100_000 and 1 <= bounds[2] and bounds[3] <= 100_000
    assert 1 < bounds[4] and bounds[5] < 1000
    from streamlens.sources.generators import random_orders
    again = random_orders(orders.select("o_orderkey").repartition(7), "o_orderkey", 42).drop("create_time")
    assert sorted(first.collect()) == sorted(again.collect())


def test_sequence_users_one_per_customer(spark, sf01):
    users = generated.sequence_users_job(spark, sf01)
    n = read_table(spark, sf01, "customer").count()
    assert users.count() == n
    assert users.where(F.col("user_id") != F.col("id") + 1).count() == 0
    assert users.agg(F.max("user_id")).first()[0] == 2 * n


def test_action_files_read_back(spark, sf001):
    actions = generated.action_file_job(spark, sf001)
    assert actions.count() == read_table(spark, sf001, "events").count()
    assert actions.where(~F.col("user_id").isin("0", "1", "2", "3", "4") | ~F.col("opt").isin("0", "1", "2")
                         | F.col("ts").isNull()).count() == 0


def test_upsert_table_replay_changes_nothing(spark, sf001):
    import tempfile
    path = tempfile.mkdtemp(prefix="people-") + "/table"
    first = sorted(people.person_upsert(spark, sf001, path).collect())
    again = sorted(people.person_upsert(spark, sf001, path).collect())
    assert first == again == sorted(people.person_state(spark, sf001).collect())

"""Generated data jobs: random orders, sequence users and action files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.records import decode_json_records, encode_json_records
from streamlens.session import run_folder
from streamlens.sources.files import read_lines
from streamlens.sources.generators import random_actions, random_orders, sequence_users
from streamlens.sources.tables import read_table
from streamlens.streaming.files import write_lines

# Wire fields of an action line and their columns.
ACTION_WIRE = (("userId", "user_id", "text"), ("opt", "opt", "text"), ("ts", "ts", "bigint"))

DEFAULT_SEED = 42


def random_orders_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One random order per row of the orders table; nothing of orders is carried over."""
    return random_orders(read_table(spark, data_dir, "orders").select("o_orderkey"), "o_orderkey", seed)


def sequence_users_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, start: int = 1) -> DataFrame:
    """One generated user per customer row from the sequence start .. start - 1 + 2n."""
    n = read_table(spark, data_dir, "customer").count()
    return sequence_users(spark, start, start - 1 + 2 * n, seed)


def action_file_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    path: str | None = None) -> DataFrame:
    """Generate one user action per events row, write them as JSON lines, and read the lines back."""
    actions = random_actions(read_table(spark, data_dir, "events").select("event_id"), "event_id", seed)
    lines = encode_json_records(actions, [("user_id", "userId"), ("opt", "opt"), ("ts", "ts")])
    path = path or run_folder(spark, "action_files")
    write_lines(lines, path)
    decoded = decode_json_records(read_lines(spark, path), ACTION_WIRE)
    return decoded.select("user_id", "opt", "ts")

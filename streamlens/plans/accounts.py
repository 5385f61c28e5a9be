"""Relational account table copied into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import run_folder
from streamlens.sources.jdbc import key_range_partitions
from streamlens.sources.tables import read_table

ACCOUNT_COLUMNS = ["id", "name", "age", "status"]


def account_mirror(spark: SparkSession, data_dir: str, partitions: int = 8, path: str | None = None) -> DataFrame:
    """Copy the accounts table in key ranges, one range per task, and read the copy back.

    The table here is the accounts export; against a live database the same
    job reads with ``sources.jdbc.read_jdbc_ranges``.
    """
    path = path or run_folder(spark, "accounts_mirror")
    ranged = key_range_partitions(read_table(spark, data_dir, "accounts"), "id", partitions)
    ranged.select(*ACCOUNT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

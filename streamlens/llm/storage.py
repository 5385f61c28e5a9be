"""Intermediate tables in the shared folder, which outlive any single executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one run of an operator writes and reads again.

    Writing a table cuts the lineage: later steps reread files instead of
    repeating shuffles, also after executors are lost. The tables stay until the
    shared folder is cleared.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.folder = run_folder(self.spark, name)
        self.count = 0

    def store(self, df: DataFrame, once: bool = False) -> DataFrame:
        """Write the table and read it back; with ``once``, the shuffle files of this write go as soon as it ends."""
        path = f"{self.folder}/{self.count}"
        self.count += 1
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true" if once else before)
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

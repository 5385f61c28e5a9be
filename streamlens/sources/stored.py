"""Intermediate results written once to the shared folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.session import run_folder


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write the rows as Parquet and read them back.

    Later steps then read only the columns they need, repeat no work, and start
    from these files after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Relational tables read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_key_bounds(spark: SparkSession, url: str, table: str, key: str,
                    properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Least and greatest key, asked of the database in one small query."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).collect()[0]
    return bounds[0], bounds[1]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                     properties: dict[str, str]) -> DataFrame:
    """Scan a table in ``partitions`` parallel ranges of ``key``.

    Spark's range split covers keys outside the bounds in the first and last
    ranges, so no row is lost or repeated however the bounds are chosen.
    """
    lo, hi = jdbc_key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=properties)


def key_range_partitions(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Split an already loaded table into contiguous key ranges, one per task."""
    return df.repartitionByRange(partitions, F.col(key))


def write_jdbc_upsert(batch: DataFrame, url: str, staging: str, properties: dict[str, str],
                      merge_sql: str | None = None) -> None:
    """Write one batch in parallel to a staging table; the database then merges it by key.

    The merge statement is the database's own (``MERGE INTO`` or
    ``INSERT ... ON CONFLICT``) and runs once per batch after the parallel
    write; rewriting the same batch replaces the staging rows, so a replay
    merges the same rows again and changes nothing.
    """
    batch.write.mode("overwrite").jdbc(url, staging, properties=properties)
    if merge_sql:
        jvm = batch.sparkSession.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(merge_sql)
            stmt.close()
        finally:
            conn.close()

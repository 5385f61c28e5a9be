"""Records that a job cannot use, kept where they can be looked at."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.session import run_folder


def set_aside(rejected: DataFrame, job: str, folder: str | None = None) -> None:
    """Write a job's rejected records to its quarantine, by default a new folder of the shared root."""
    rejected.write.mode("append").parquet(folder or run_folder(rejected.sparkSession, f"quarantine-{job}"))

"""Text line files: batch reads and streams of new files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``value``, empty lines included."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream of lines.

    This replaces a socket source: a folder of landed files is replayable
    from the checkpoint and is read by every executor, while a socket is
    read by the driver alone and cannot be replayed.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)

"""Rolling line-file sinks.

A file is closed when a micro-batch ends, so the roll interval is the
trigger interval; a size limit becomes a row limit per file
(``maxRecordsPerFile``) from the expected bytes per line. Idle time needs
nothing: without input no batch runs and no file is open. Files are
written under a temporary name and committed with the batch, so readers
only ever see finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ROLL_INTERVAL = "15 minutes"
ROLL_BYTES = 1024 * 1024 * 1024


def rows_per_file(bytes_per_line: int, roll_bytes: int = ROLL_BYTES) -> int:
    """Row limit that keeps a file near ``roll_bytes``."""
    return max(1, roll_bytes // max(1, bytes_per_line))


def write_lines(lines: DataFrame, path: str, bytes_per_line: int = 64) -> None:
    """Write a ``value`` column as UTF-8 line files, rolled by size."""
    (lines.select("value").write.mode("append")
     .option("maxRecordsPerFile", rows_per_file(bytes_per_line)).text(path))


def start_rolling_lines(lines: DataFrame, path: str, checkpoint: str, interval: str = ROLL_INTERVAL,
                        bytes_per_line: int = 64) -> StreamingQuery:
    """Stream a ``value`` column into line files that roll on age (the trigger) or size."""
    return (lines.select("value").writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", rows_per_file(bytes_per_line))
            .trigger(processingTime=interval).start())

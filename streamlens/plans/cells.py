"""Wide-column store jobs over the mutation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import wide
from streamlens.sources.quarantine import set_aside
from streamlens.sources.tables import read_table


def mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations")


def wide_cell_state(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Cells present after applying every put, increment and delete in seq order; skipped increments are set aside."""
    cells, skipped = wide.apply_mutations(mutations(spark, data_dir))
    set_aside(skipped, "cell-increments", quarantine)
    return cells


def wide_row_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row key ever mutated, with its 'visited' column ('' if absent) and its info map."""
    muts = mutations(spark, data_dir)
    cells, _ = wide.apply_mutations(muts)
    keys = muts.select(*wide.ROW).distinct()
    return wide.get_rows(cells, keys)


def wide_table_scan(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The first rows of the visit history table's info family in row-key order."""
    cells, _ = wide.apply_mutations(mutations(spark, data_dir))
    return wide.scan_family(cells, "visit_history", "info", limit)


def wide_counter_totals(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Counter totals per cell from valid increments, replays counted once; other increments are set aside."""
    totals, rejected = wide.counter_totals(mutations(spark, data_dir))
    set_aside(rejected, "counter-increments", quarantine)
    return totals

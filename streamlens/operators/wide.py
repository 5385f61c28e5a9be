"""A wide-column store as DataFrames: cells keyed by (table, row, family, qualifier).

Mutations (put, increment, delete) are applied as set operations instead of
one remote call per row. The final value of a cell depends only on the last
delete that covers it and the puts and increments after that delete, so the
whole mutation log folds into a few aggregations with no per-row loop:

1. The last delete covering a cell is the greatest seq among deletes of its
   row, of its family in that row, and of the cell itself.
2. Among the cell's later mutations, the last put sets a base value; the
   increments after it add to the base.
3. An increment applies only if its delta and the value it adds to are
   strict 64-bit integers; an increment after a non-integer put is skipped, and
   so are all that follow one whose sum leaves 64 bits, until the next put or delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int
from streamlens.operators.ordered import running_aggregate

CELL = ["table_name", "row_key", "family", "qualifier"]
ROW = ["table_name", "row_key"]
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# Increments of one cell that are summed up in order by one task.
SEQ_BUCKET = 100_000


def distinct_mutations(mutations: DataFrame) -> DataFrame:
    """Rows repeating a seq (a replayed batch) are one mutation."""
    return mutations.dropDuplicates(["seq"])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null: a cell's family or qualifier may be null."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined if how == "left_semi" else joined.drop(*[f"_r_{k}" for k in keys])


def live_cell_mutations(mutations: DataFrame) -> DataFrame:
    """Puts and increments that no later delete removes."""
    muts = distinct_mutations(mutations)
    deletes = muts.where(F.col("op") == "delete")
    row_cut = (deletes.where(F.col("family").isNull()).groupBy(*ROW).agg(F.max("seq").alias("_row_cut")))
    family_cut = (deletes.where(F.col("family").isNotNull() & F.col("qualifier").isNull())
                  .groupBy(*ROW, "family").agg(F.max("seq").alias("_family_cut")))
    cell_cut = (deletes.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
                .groupBy(*CELL).agg(F.max("seq").alias("_cell_cut")))
    writes = muts.where(F.col("op").isin("put", "increment"))
    cut = writes.join(row_cut, ROW, "left")
    cut = cut.join(family_cut, [*ROW, "family"], "left")
    cut = cut.join(cell_cut, CELL, "left")
    last_cut = F.greatest("_row_cut", "_family_cut", "_cell_cut")
    return (cut.where(last_cut.isNull() | (F.col("seq") > last_cut))
            .drop("_row_cut", "_family_cut", "_cell_cut"))


def apply_mutations(mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final cells after all mutations in seq order, and the skipped increments.

    Returns (cells, quarantined increments).
    """
    live = live_cell_mutations(mutations)
    is_put = F.col("op") == "put"
    base = live.groupBy(*CELL).agg(
        F.max(F.when(is_put, F.col("seq"))).alias("_put_seq"),
        F.max_by("value", F.when(is_put, F.col("seq"))).alias("_put_value"))
    base = base.withColumn("_base", F.when(F.col("_put_seq").isNull(), F.lit(0).cast("bigint"))
                           .otherwise(strict_int(F.col("_put_value"), 64)))
    increments = _null_safe_join(live.where(F.col("op") == "increment"), base, CELL, "inner")
    after_put = increments.where(F.col("_put_seq").isNull() | (F.col("seq") > F.col("_put_seq")))
    delta = strict_int(F.col("value"), 64)
    applies = delta.isNotNull() & F.col("_base").isNotNull()
    after_put = after_put.withColumn("_applies", F.coalesce(applies, F.lit(False)))
    late = after_last_sum(after_put.where("_applies"))
    after_put = _null_safe_join(after_put, late, CELL, "left").withColumn(
        "_applies", F.col("_applies") & (F.col("_full_from").isNull() | (F.col("seq") < F.col("_full_from"))))
    sums = (after_put.where("_applies").groupBy(*CELL)
            .agg(F.sum(delta.cast("decimal(38,0)")).alias("_added")))
    cells = _null_safe_join(base, sums, CELL, "left")
    value = (F.when(F.col("_base").isNull(), F.col("_put_value"))
             .when(F.col("_added").isNull(), F.col("_put_value"))
             .otherwise((F.col("_base").cast("decimal(38,0)") + F.col("_added")).cast("string")))
    present = F.col("_put_seq").isNotNull() | F.col("_added").isNotNull()
    result = cells.where(present).select(*CELL, value.alias("value"))
    skipped = after_put.where("NOT _applies").select(*[c for c in ("seq", "batch_id") if c in after_put.columns],
                                               *CELL, "value")
    return result, skipped


def after_last_sum(increments: DataFrame) -> DataFrame:
    """``_full_from``: the first increment of a cell that finds a value beyond 64 bits; cells without one are left out.

    Only cells whose amounts could reach the limit at all are summed up in order.
    """
    delta = strict_int(F.col("value"), 64).cast("decimal(38,0)")
    base = F.col("_base").cast("decimal(38,0)")
    far = increments.groupBy(*CELL).agg((F.max(F.abs(base)) + F.sum(F.abs(delta))).alias("_reach")).where(F.col("_reach") > HIGHEST)
    # As one value, a cell with a null family or qualifier equals itself.
    rows = _null_safe_join(increments, far.select(*CELL), CELL, "left_semi").select(
        F.struct(*CELL).alias("_cell"), "seq", delta.alias("_delta"), base.alias("_start"))
    summed = running_aggregate(rows, ["_cell"], [F.col("seq")], F.floor(F.col("seq") / SEQ_BUCKET), F.col("_delta"), "_earlier", inclusive=False)
    found = F.col("_start") + F.coalesce("_earlier", F.lit(0))
    return (summed.where(~found.between(LOWEST, HIGHEST)).groupBy("_cell").agg(F.min("seq").alias("_full_from"))
            .select("_cell.*", "_full_from"))


def counter_totals(mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum of valid increment deltas per cell, puts and deletes ignored.

    Returns (totals, quarantined increments). Increments of a cell whose sum
    does not fit 64 bits are quarantined together.
    """
    incs = distinct_mutations(mutations).where(F.col("op") == "increment")
    delta = strict_int(F.col("value"), 64)
    sums = (incs.where(delta.isNotNull()).groupBy(*CELL)
            .agg(F.sum(delta.cast("decimal(38,0)")).try_cast("bigint").alias("total")))
    beyond = _null_safe_join(incs.where(delta.isNotNull()), sums.where("total IS NULL").select(*CELL), CELL, "left_semi")
    return sums.where("total IS NOT NULL"), incs.where(delta.isNull()).unionByName(beyond)


def family_map(cells: DataFrame, family: str, keep_empty: bool) -> DataFrame:
    """Per row, a map of the family's qualifiers to their values.

    A row's family holds a bounded set of columns, so each map is small.
    """
    # A map key cannot be null, so a cell without a qualifier is left out of the map.
    fam = cells.where((F.col("family") == family) & F.col("qualifier").isNotNull())
    if not keep_empty:
        fam = fam.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return fam.groupBy(*ROW).agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("info"))


def get_rows(cells: DataFrame, keys: DataFrame, family: str = "info", column: str = "visited") -> DataFrame:
    """Look up row keys: one column with an empty-text default, and the family as a map."""
    one = (cells.where((F.col("family") == family) & (F.col("qualifier") == column))
           .select(*ROW, F.col("value").alias(column)))
    maps = family_map(cells, family, keep_empty=False)
    out = keys.join(one, ROW, "left").join(maps, ROW, "left")
    empty = F.create_map().cast("map<string,string>")
    return out.select(*ROW, F.coalesce(F.col(column), F.lit("")).alias(column),
                      F.coalesce(F.col("info"), empty).alias("info"))


def scan_family(cells: DataFrame, table: str, family: str = "info", limit: int | None = 100) -> DataFrame:
    """Rows of ``table`` with cells in ``family``, in row-key order, optionally the first ``limit``.

    The first ``limit`` row keys are chosen before the maps are built, so
    only those rows' cells are grouped.
    """
    # A cell without a qualifier has no place in a map.
    fam = cells.where((F.col("table_name") == table) & (F.col("family") == family) & F.col("qualifier").isNotNull())
    keys = fam.select("row_key").distinct()
    if limit is not None:
        keys = keys.orderBy("row_key").limit(limit)
    chosen = fam.join(F.broadcast(keys) if limit is not None else keys, "row_key", "left_semi")
    maps = chosen.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("info"))
    return maps.select("row_key", "info").orderBy("row_key")

"""Order-dependent computations that stay parallel when one key is hot.

Running totals, running maxima (watermarks), "value of the previous row" and
"last value so far" are window functions over an order. A plain
``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one
task, and a global order with no key sends the whole table to one task.

Each function here works in two levels instead:

1. Rows are cut into buckets by an expression that never decreases along the
   order (a time bucket of the first order column, or a file name). The
   window runs per (key, bucket), so a hot key is spread over many tasks.
2. One summary row per (key, bucket) carries what later buckets need (a
   bucket total, maximum or last value). The summary is small: it has at
   most one row per bucket and key. A window over it, per key and ordered by
   bucket, gives each bucket what came before it, which is joined back on
   (key, bucket). That join finds the big side already partitioned by
   (key, bucket) after the first window, so only the summary moves.

The results are exact; bucketing only decides how work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BUCKET = "_bucket"
# Buckets that are summed up together.
RANGE = 1000


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of an instant: whole periods of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def millis_bucket(ms: Column, seconds: int) -> Column:
    """Bucket number of epoch milliseconds."""
    return F.floor(ms / F.lit(seconds * 1000))


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    on = [*keys, BUCKET]
    return rows.join(summary, on=on, how="left")


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      bucket: Column, value: Column, out: str, how: str = "sum",
                      inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum or maximum of ``value`` over earlier rows of the key.

    ``inclusive`` counts the current row too. The first row of a key gets
    null when ``inclusive`` is false. ``bucket`` must not decrease along
    ``order``.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    keys = list(keys)
    staged = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = 0 if inclusive else -1
    staged = staged.withColumn("_in", agg("_v").over(inner.rowsBetween(Window.unboundedPreceding, upto)))
    # One row per (key, bucket) carries the bucket's total to the buckets after it.
    totals = df.withColumn(BUCKET, bucket).groupBy(*keys, BUCKET).agg(agg(value).alias("_total"))
    joined = _join_back(staged, _before_buckets(totals, keys, how), keys)
    return joined.withColumn(out, _combined(how, "_in", "_before")).drop(BUCKET, "_v", "_in", "_before")


def _combined(how: str, first: str, second: str) -> Column:
    """The sum or maximum of two amounts, of which either may be missing."""
    if how == "max":
        return F.greatest(first, second)
    return F.coalesce(F.col(first) + F.col(second), first, second)


def _before_buckets(totals: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Per key and bucket, ``_before``: the sum or maximum of all earlier buckets.

    Numbered buckets are summed up in ranges first, so that no task orders
    all buckets of a long history.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    before = lambda *part, by: Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    if isinstance(totals.schema[BUCKET].dataType, StringType):
        return totals.select(*keys, BUCKET, agg("_total").over(before(*keys, by=BUCKET)).alias("_before"))
    ranged = totals.withColumn("_range", F.floor(F.col(BUCKET) / RANGE))
    far = (ranged.groupBy(*keys, "_range").agg(agg("_total").alias("_sum"))
           .select(*keys, "_range", agg("_sum").over(before(*keys, by="_range")).alias("_far")))
    near = ranged.withColumn("_near", agg("_total").over(before(*keys, "_range", by=BUCKET)))
    return near.join(far, [*keys, "_range"], "left").select(*keys, BUCKET, _combined(how, "_near", "_far").alias("_before"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 bucket: Column, values: Column, out: str) -> DataFrame:
    """Add ``out``: ``values`` (a struct) of the previous row of the key, null for the first.

    Only the first row of each bucket needs anything from outside its
    bucket: the last row of the key's previous non-empty bucket. Those first
    rows, one per (key, bucket), are ordered by bucket on their own and the
    result is unioned with the other rows, so no join is needed.
    """
    keys = list(keys)
    # The values are made from the row's own columns after it has moved, so they add nothing to the shuffle.
    staged = df.withColumn(BUCKET, bucket).repartition(*keys, BUCKET).withColumn("_cur", values)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    staged = staged.withColumns({
        "_lag": F.lag("_cur").over(inner),
        "_bucket_last": F.last("_cur").over(inner.rowsBetween(Window.unboundedPreceding,
                                                              Window.unboundedFollowing)),
    })
    rest = staged.where(F.col("_lag").isNotNull()).withColumn(out, F.col("_lag"))
    outer = Window.partitionBy(*keys).orderBy(BUCKET)
    firsts = staged.where(F.col("_lag").isNull()).withColumn(out, F.lag("_bucket_last").over(outer))
    return rest.unionByName(firsts).drop(BUCKET, "_cur", "_lag", "_bucket_last")


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               bucket: Column, value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, per key.

    This is the as-of lookup: rows that carry an update set ``value``; other
    rows read the update in force at their position, or null before the
    key's first update.
    """
    keys = list(keys)
    staged = df.withColumn(BUCKET, bucket).withColumn("_upd", value)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    staged = staged.withColumns({
        "_in": F.last("_upd", ignorenulls=True).over(inner.rowsBetween(Window.unboundedPreceding, 0)),
        "_bucket_last": F.last("_upd", ignorenulls=True).over(
            inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_rn": F.row_number().over(inner),
    })
    # Every bucket, with or without updates, gets the last update of the buckets before it.
    outer = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = (staged.where(F.col("_rn") == 1)
               .select(*keys, BUCKET, F.last("_bucket_last", ignorenulls=True).over(outer).alias("_carry")))
    joined = _join_back(staged, summary, keys)
    return (joined.withColumn(out, F.coalesce("_in", "_carry"))
            .drop(BUCKET, "_upd", "_in", "_carry", "_bucket_last", "_rn"))

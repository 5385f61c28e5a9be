"""streamlens: clickstream and event-stream analytics on Spark.

The library is a set of plain DataFrame functions. Each works on a batch
DataFrame and, where the operation is defined on unbounded input, on a
streaming DataFrame as well. Planning, state and recovery are Spark's.

Subpackages:

- ``sources``    readers for tables, topics, line files, JDBC and generators
- ``functions``  column expressions: strict integers, period labels, tokens
- ``operators``  DataFrame -> DataFrame building blocks (decode, flags, windows,
                 joins, keyed tables, upserts)
- ``plans``      the named jobs, each a function of (spark, data_dir)
- ``streaming``  Structured Streaming forms: stateful flags, idempotent sinks
"""

__version__ = "0.1.0"

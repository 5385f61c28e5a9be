"""Flat JSON records bound to a fixed schema, and their encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import with_object
from streamlens.operators.clicks import json_integer


def decode_json_records(df: DataFrame, fields: Sequence[tuple[str, str, str]],
                        value: str = "value") -> DataFrame:
    """Decode a JSON object per row into typed columns; adds ``is_object``.

    ``fields`` lists (wire name, column name, kind) with kind ``"text"``,
    ``"int"`` or ``"bigint"``. Every field is first read as text, so a
    number reads as its digits; integer kinds then accept a JSON integer or
    a string of digits. Absent, null or unreadable fields give null.
    """
    raw = F.col(value)
    schema = T.StructType([T.StructField(wire, T.StringType()) for wire, _, _ in fields])
    staged = with_object(df, value, schema, "_rec")
    columns = {}
    for wire, name, kind in fields:
        text = F.col(f"_rec.`{wire}`")
        if kind == "text":
            columns[name] = text
        else:
            columns[name] = json_integer(raw, text, wire, 32 if kind == "int" else 64)
    return (staged.withColumns(columns)
            .withColumn("is_object", F.col("_rec").isNotNull())
            .drop("_rec"))


def encode_json_records(df: DataFrame, fields: Sequence[tuple[str, str]], out: str = "value") -> DataFrame:
    """One JSON object per row from (column, wire name) pairs; nulls are left out."""
    return df.withColumn(out, F.to_json(F.struct(*[F.col(col).alias(wire) for col, wire in fields])))

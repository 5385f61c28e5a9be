"""Tokenizers for text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word characters of the normalised word count: ASCII letters, digits and '_'.
NON_WORD = "[^a-z0-9_]+"


def word_array(text: Column) -> Column:
    """Lower-cased words split on runs of non-word characters, empties removed.

    Non-ASCII letters are separators, so 'Café' gives 'caf'.
    """
    return F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != "")


def space_array(text: Column) -> Column:
    """Tokens split at every single space, trailing empty tokens dropped.

    Leading and inner empty tokens stay; tabs stay inside tokens. An empty
    value gives one empty token and a value of only spaces gives none.
    """
    trimmed = F.rtrim(text)
    return (F.when(text.isNull(), F.lit(None))
            .when((text != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def with_object(df: DataFrame, value: str, schema: T.StructType, out: str) -> DataFrame:
    """Add ``out``: a text that is exactly one JSON object, read with the schema; null for any other text.

    The plain parser ignores what follows the first object and takes single
    quotes, so the elements of the text are also counted as those of an array. The
    fields are read in a step of their own: as part of the test they would be read twice.
    """
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unreadable"}
    text = F.col(value)
    read = df.withColumn(out, F.from_json(text, T.StructType([*schema, T.StructField("_unreadable", T.StringType())]), strict))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return read.withColumn(out, F.when(F.col(out)["_unreadable"].isNull() & text.rlike(r"^\s*\{") & alone, F.col(out)))

"""Delimited text lines: ``sensor,cars`` and ``key:amount``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int


def parse_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[str, str]],
                    value: str = "value") -> DataFrame:
    """Split ``value`` on ``sep`` and type the leading fields; adds ``is_valid``.

    ``fields`` lists (name, kind) for the first fields in order, kind being
    ``"text"`` (kept exactly), ``"int"`` (strict 32-bit) or ``"bigint"``.
    A line is valid when it has at least that many fields and every typed
    field parses; further fields are ignored.
    """
    parts = F.split(F.col(value), sep)
    typed = {}
    checks = [F.size(parts) >= len(fields)]
    for i, (name, kind) in enumerate(fields):
        text = F.get(parts, i)
        if kind == "text":
            typed[name] = text
        else:
            typed[name] = strict_int(text, 32 if kind == "int" else 64)
            checks.append(typed[name].isNotNull())
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    return lines.withColumns(typed).withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def valid_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where("is_valid").select(*columns)


def invalid_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where(~F.col("is_valid")).select(*columns)


SENSOR_FIELDS = (("sensor", "int"), ("cars", "int"))
FACT_FIELDS = (("key", "text"), ("amount", "int"))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """``sensor,cars`` lines; both must be strict 32-bit integers."""
    return parse_delimited(lines, ",", SENSOR_FIELDS)


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """``key:amount`` lines; the key is kept exactly, the amount is a strict 32-bit integer."""
    return parse_delimited(lines, ":", FACT_FIELDS)

"""Epoch conversions and period labels.

Period labels (yyyyMM, yyyyMMdd, yyyyMMddHH) are built from epoch
milliseconds with integer arithmetic and a date, so they do not depend on the
session time zone. A zone other than UTC is applied with
``from_utc_timestamp``, which follows the zone's rules (daylight saving
included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.numbers import DIGITS_PATTERN

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# The years 1 to 9999, which dates and labels can show.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def dated(ms: Column) -> Column:
    """Epoch milliseconds, or null outside the years 1 to 9999."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted so that UTC arithmetic yields ``tz`` wall time."""
    ms = dated(ms)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def day_label(ms: Column, tz: str = "UTC", pattern: str = "yyyyMMdd") -> Column:
    local = local_millis(ms, tz)
    return F.date_format(F.date_from_unix_date(F.floor(local / MS_PER_DAY).cast("int")), pattern)


def period_labels(ms: Column, tz: str = "UTC") -> dict[str, Column]:
    """Month, day and hour labels of an epoch-millisecond column."""
    local = local_millis(ms, tz)
    day = F.date_format(F.date_from_unix_date(F.floor(local / MS_PER_DAY).cast("int")), "yyyyMMdd")
    hour = F.lpad(F.floor(F.pmod(local, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")
    return {
        "year_month": F.substring(day, 1, 6),
        "year_month_day": day,
        "year_month_day_hour": F.concat(day, hour),
    }


def hour_label(ms: Column, tz: str = "UTC") -> Column:
    return period_labels(ms, tz)["year_month_day_hour"]


def event_time_from_text(text: Column, unit: str = "ms") -> Column:
    """Event time from epoch text: whole seconds of ``text`` in ``unit``.

    ``unit="ms"`` divides by 1,000 with integer division, the way the topic
    table declares its time column; text that is not digits, or lies beyond
    the year 9999, gives null.
    """
    digits = F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
    seconds = F.floor(digits / 1000) if unit == "ms" else digits
    return F.timestamp_seconds(F.when(seconds <= LAST_MS // 1000, seconds))

"""Strict day-first parsing of race times, and derived calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, column

UNKNOWN = "Unknown"

_DAY_FIRST_PATTERN = (
    r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:[0-5]\d(?::[0-5]\d)?)\z"
)


def parse_race_time(text: ColumnOrName = "race_time") -> Column:
    """Parse ``d/M/yyyy H:mm[:ss]`` as ``timestamp_ntz``, returning null for any other input.

    The text is rearranged into ISO order and cast, because the pattern-based parsers use the
    session time zone and would shift times that fall into a daylight-saving gap.
    """
    iso_text = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return F.when(
        column(text).rlike(_DAY_FIRST_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def time_of_day(hour: ColumnOrName) -> Column:
    hour = column(hour)
    return (
        F.when(hour < 12, "Morning")
        .when(hour < 17, "Afternoon")
        .when(hour < 21, "Evening")
        .when(hour >= 21, "Night")
        .otherwise(UNKNOWN)
    )


def season(month: ColumnOrName) -> Column:
    """Map a month to its meteorological season (three months each, with winter starting in December)."""
    seasons = F.lit(["Winter", "Spring", "Summer", "Autumn"])
    return F.coalesce(
        F.get(seasons, (column(month) % 12 / 3).cast("int")), F.lit(UNKNOWN)
    )


def year_label(timestamp: ColumnOrName) -> Column:
    return coalesce_unknown(
        F.substring(column(timestamp).cast("date").cast("string"), 1, 4)
    )


def month_label(timestamp: ColumnOrName) -> Column:
    return coalesce_unknown(
        F.substring(column(timestamp).cast("date").cast("string"), 1, 7)
    )


def coalesce_unknown(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))

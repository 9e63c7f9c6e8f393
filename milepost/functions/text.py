"""Parse typed values from string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    date_add,
    dayofyear,
    get,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    right,
    substr,
    trim,
    weekofyear,
    when,
)
from pyspark.sql.types import DataType

from milepost.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP

ASCII_SPACE = " \t\n\r\f\v"

# Accepted formats for each type. Spark's casts alone would also accept `1.5d` or `0x1p3`.
TYPE_PATTERNS = {
    BIGINT: r"[+-]?[0-9]++",
    DOUBLE: r"(?i)nan|[+-]?(inf|infinity|([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?)",
    BOOLEAN: r"(?i)true|t|yes|y|1|false|f|no|n|0",
    TIMESTAMP: (
        r"(\d{4})(-?)(\d\d)\2(\d\d)"
        r"T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d++))?)?)?(Z|[+-]\d\d(?::?\d\d)?)"
    ),
}

_WEEK_DATE_PATTERN = r"\A\d{4}(-?)W(\d\d)\1([1-7])T"
_ORDINAL_DATE_PATTERN = r"\A\d{4}-?(\d{3})T"

# Indexed by vehicle number modulo 4. Telemetry does not include the model.
VEHICLE_MODELS = ("Model S", "Model 3", "Model X", "Model Y")


def _to_iso_calendar_format(timestamp: Column) -> Column:
    """Rewrite a valid ISO 8601 week (`2025-W10-5`) or ordinal (`2025-066`) date in calendar form."""

    def extract_int(pattern: str, group: int) -> Column:
        return regexp_extract(timestamp, pattern, group).try_cast("int")

    # January 4 is always in ISO week 1.
    jan_4 = make_date(extract_int(r"\A\d{4}", 0), lit(1), lit(4))
    week = extract_int(_WEEK_DATE_PATTERN, 2)
    weekday = extract_int(_WEEK_DATE_PATTERN, 3)
    ordinal = extract_int(_ORDINAL_DATE_PATTERN, 1)
    week_date = date_add(jan_4, 7 * (week - 1) + weekday - 1 - F.weekday(jan_4))
    ordinal_date = date_add(jan_4, ordinal - 4)
    date = coalesce(
        when(weekofyear(week_date) == week, week_date),
        when(dayofyear(ordinal_date) == ordinal, ordinal_date),
    )
    normalized = concat(date.cast("string"), regexp_extract(timestamp, "(?s)T.*", 0))
    return when(
        timestamp.rlike(f"{_WEEK_DATE_PATTERN}|{_ORDINAL_DATE_PATTERN}"), normalized
    ).otherwise(timestamp)


def _to_iso_extended_format(timestamp: Column) -> Column:
    """Normalize to ISO 8601 extended format, including minutes, seconds and fractional seconds."""
    with_separators = regexp_replace(
        timestamp, TYPE_PATTERNS[TIMESTAMP], r"$1-$3-$4T$5:$7:$8.$9\0$10"
    )
    return regexp_replace(with_separators, ":(?=[:.])", ":00")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null unless it fully matches an accepted format."""
    castable = text
    if data_type == TIMESTAMP:
        text = _to_iso_calendar_format(text)
        castable = _to_iso_extended_format(text)
    return when(
        text.rlike(rf"\A(?:{TYPE_PATTERNS[data_type]})\z"), castable.try_cast(data_type)
    )


def parse_trimmed(text: Column, data_type: DataType) -> Column:
    """Trim leading and trailing ASCII whitespace, then apply `parse`."""
    return parse(btrim(text, lit(ASCII_SPACE)), data_type)


def vehicle_model(vehicle_id: Column | str) -> Column:
    """Derive the model from the number after the ID's three-character prefix.

    Malformed IDs map to the last entry in `VEHICLE_MODELS`.
    """
    number = trim(substr(vehicle_id, lit(4)))
    # The last two digits determine the value modulo 4, so long numbers cannot overflow the cast.
    remainder = when(
        number.rlike(r"\A[0-9]++\z"), right(number, lit(2)).try_cast("int") % 4
    )
    return coalesce(get(lit(list(VEHICLE_MODELS)), remainder), lit(VEHICLE_MODELS[-1]))

"""Parse loosely typed feeds and raw JSON records into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    assert_true,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, TimestampNTZType

from milepost.errors import LayoutError
from milepost.functions.predicates import any_of, is_true, true_condition_names
from milepost.functions.text import parse, parse_trimmed
from milepost.schemas import BOOLEAN, EVENT, EVENT_FIELDS, STRING, TIMESTAMP, record

ACCEPTED = "accepted"
BAD_FIELD = "bad_field"
MALFORMED = "malformed"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# When read as text, the string "7" is indistinguishable from the number 7, so every string in a
# payload, including keys, is prefixed with this marker before parsing.
_STRING_MARK = "'"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# The parser rejects numbers over 1,000 digits, so long numbers are passed as unprefixed strings.
# The first group skips whole strings, short numbers and everything else since the last match.
_LONG_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\deE.+-]++|[\deE.+-]{1,500}+(?![\deE.+-]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def _cast_field(field: StructField, source_type: DataType) -> Column:
    value = col(field.name)
    if source_type == field.dataType:
        return value
    text = value.cast(STRING)
    if field.dataType == STRING:
        return text
    if field.dataType == TIMESTAMP and source_type == TimestampNTZType():
        return concat(text, lit("Z")).cast(TIMESTAMP)
    return parse_trimmed(text, field.dataType)


def cast_events(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the event fields to their schema types and drop all other columns, keeping every row.

    A value that cannot be cast becomes null and its field is listed in `bad_fields`; with
    `strict` it fails the job instead. Timestamps without a time zone are read as UTC.
    """
    source_types = {field.name: field.dataType for field in feed.schema}
    if missing := [name for name in EVENT_FIELDS if name not in source_types]:
        raise LayoutError(f"the feed lacks the event fields {', '.join(missing)}")

    fields_to_cast = [
        field.name for field in EVENT if source_types[field.name] != field.dataType
    ]
    typed = feed.select(
        *(
            _cast_field(field, source_types[field.name]).alias(field.name)
            for field in EVENT
        ),
        *(isnotnull(name).alias(f"_had_{name}") for name in fields_to_cast),
    )
    bad_fields = true_condition_names(
        {name: col(f"_had_{name}") & isnull(name) for name in fields_to_cast}
    )
    events = typed.select(
        *EVENT_FIELDS, bad_fields.cast(ArrayType(STRING)).alias("bad_fields")
    )
    if not strict:
        return events
    error_message = concat(
        lit("cannot convert the value of "), array_join("bad_fields", ", ")
    )
    # Assert inside a filter so that column pruning cannot remove the check.
    return events.filter(isnull(assert_true(size("bad_fields") == 0, error_message)))


def typed_events(feed: DataFrame) -> DataFrame:
    """Return only the event fields, cast to their schema types. An invalid cast fails the job."""
    source_types = {field.name: field.dataType for field in feed.schema}
    matches_schema = all(
        source_types.get(field.name) == field.dataType for field in EVENT
    )
    return (feed if matches_schema else cast_events(feed, strict=True)).select(
        *EVENT_FIELDS
    )


def _parse_with_sentinel(payload_col: str) -> Column:
    """Parse the payload as the first element of an array, followed by a sentinel with its hash.

    Spark's parser ignores anything after the first JSON value. The sentinel is parsed intact as the
    second and last element only if the payload is exactly one complete value. Values are read as
    strings, which never fails, so only the last occurrence of a duplicate key has any effect.
    """
    marked = regexp_replace(payload_col, _JSON_STRING, f'"{_STRING_MARK}$1"')
    marked = regexp_replace(marked, _LONG_NUMBER, '$1"$2"')
    sentinel = xxhash64(payload_col).cast(STRING)
    wrapped_json = concat(
        lit('{"items":['), marked, lit(',{"seal":'), sentinel, lit("}]}")
    )
    item_schema = record(
        seal=STRING, **{_STRING_MARK + name: STRING for name in EVENT_FIELDS}
    )
    return from_json(
        wrapped_json,
        record(items=ArrayType(item_schema), rejected=STRING),
        _STRICT_JSON,
    )


def _is_single_json_object(payload_col: str, parsed: Column) -> Column:
    items = parsed["items"]
    has_sentinel = get(items, 1)["seal"] == xxhash64(payload_col).cast(STRING)
    is_complete = (array_size(items) == 2) & isnotnull(get(items, 0)) & has_sentinel
    return is_true(is_complete & isnull(parsed["rejected"]))


def _decode_json_value(raw: Column, data_type: DataType) -> Column:
    """Decode a JSON value as `data_type`, returning null on a type mismatch."""
    if data_type in (STRING, TIMESTAMP):
        text = when(raw.startswith(_STRING_MARK), substr(raw, lit(2)))
        return text if data_type == STRING else parse(text, data_type)
    return (
        when(raw.isin("true", "false"), raw == "true")
        if data_type == BOOLEAN
        else parse(raw, data_type)
    )


def parse_json_events(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse one JSON event per row, adding `outcome` and the event fields.

    The outcome is 'malformed' unless the payload is exactly one JSON object, 'bad_field' if an
    event field has the wrong type, and 'accepted' otherwise. Only accepted rows are populated.
    Missing keys are null, unknown keys are ignored, and duplicate keys take their last value.
    A payload nested about 1,000 levels deep exceeds Spark's parser limit and is 'malformed'.
    """
    # A generator is evaluated once per row, however many expressions and filters read its output.
    parsed = df.withColumn("_json", explode(array(_parse_with_sentinel(payload_col))))
    document = col("_json")
    raw = {
        name: get(document["items"], 0)[_STRING_MARK + name] for name in EVENT_FIELDS
    }
    has_type_mismatch = any_of(
        isnotnull(raw[name]) & isnull(name) for name in EVENT_FIELDS
    )
    outcome = (
        when(~_is_single_json_object(payload_col, document), MALFORMED)
        .when(has_type_mismatch, BAD_FIELD)
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    return (
        parsed.withColumns(
            {name: _decode_json_value(raw[name], EVENT[name].dataType) for name in raw}
        )
        .withColumn("outcome", outcome)
        .select(
            *df.columns,
            "outcome",
            *(when(is_accepted, col(name)).alias(name) for name in EVENT_FIELDS),
        )
    )

"""Strict, typed parsing of untrusted JSON. Missing or malformed values become null instead of raising."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a full ISO 8601 timestamp with a time zone. A plain cast would also accept "2022" and "now".
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# Captures a number's integer part, fractional part and exponent. A plain cast would also accept "NaN".
NUMBER_PATTERN = r"^[-+]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([-+]?\d++))?\z"

# Captures the text before the next number outside a string literal, followed by that number.
_NEXT_UNQUOTED_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*+:)'

# Prefix marking a string that was originally an unquoted number. Unicode reserves this noncharacter for internal use.
_UNQUOTED_NUMBER_MARKER = "\uffff"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def quote_numbers(text: Column | str) -> Column:
    """Rewrite unquoted JSON numbers as marker-prefixed strings so the `as_` functions receive every digit.

    Spark's parsers would otherwise round them, or take minutes to parse a value like 1e99999999.
    """
    return F.regexp_replace(
        text, _NEXT_UNQUOTED_NUMBER_PATTERN, f'$1"{_UNQUOTED_NUMBER_MARKER}$2"'
    )


def parse_json_object(text: Column | str, data_type: str) -> Column:
    """Parse text as a struct or map, returning null unless it is exactly one JSON object.

    Duplicate keys are allowed; a struct keeps the last value. Spark's parser ignores trailing content after the
    first value, so the text is wrapped in an envelope and must be followed by a sentinel field.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"end":true}'))
    parsed = F.from_json(
        wrapped, f"values array<{data_type}>, end boolean", _STRICT_JSON_OPTIONS
    )
    return bind(
        parsed,
        lambda envelope: F.when(
            envelope["end"] & (F.size(envelope["values"]) == 1), envelope["values"][0]
        ),
    )


def as_json_string(value: Column) -> Column:
    """Cast a variant to a string, returning null unless it was a string in the original JSON."""
    text = value.cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING")
        & ~text.startswith(_UNQUOTED_NUMBER_MARKER),
        text,
    )


def as_id(value: Column) -> Column:
    """Cast a variant to a string ID, whether the original JSON value was a string or a number."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_raw_text(value.cast("string"))
    )


def as_raw_text(text: Column) -> Column:
    """Strip the unquoted-number marker, if present, to recover the original text."""
    return F.ltrim(text, F.lit(_UNQUOTED_NUMBER_MARKER))


def as_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as 2022-09-07T23:00:00.171Z."""
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def as_double(text: Column) -> Column:
    """Parse a number in plain or scientific notation as a double."""
    return F.when(
        as_raw_text(text).rlike(NUMBER_PATTERN), as_raw_text(text).try_cast("double")
    )


def as_decimal(text: Column, data_type: str, rounded_places: int = 0) -> Column:
    """Parse a number in plain or scientific notation as a decimal, returning null if it does not fit `data_type`.

    Up to `rounded_places` decimal places beyond the type's scale are accepted and rounded. Unusual numbers are
    range-checked from their digits and exponent first, because casting an extreme value can hang.
    """
    precision, scale = map(int, re.findall(r"\d+", data_type))
    number = as_raw_text(text)
    integer_part, fractional_part, exponent = (
        F.regexp_extract(number, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fractional_part), F.lit("0"))
    power_of_ten = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast(
        "long"
    ) - F.length(fractional_part)
    magnitude = F.length(digits) + power_of_ten
    decimal_places = F.length(F.rtrim(digits, F.lit("0"))) - magnitude
    return (
        F.when(
            number.rlike(rf"^\d{{1,{precision}}}+(?:\.\d{{0,{scale}}}+)?\z"),
            number.try_cast(data_type),
        )
        .when(number.isNull() | ~number.rlike(NUMBER_PATTERN), None)
        .when(digits == "", F.lit(0).cast(data_type))
        .when(
            (magnitude <= precision - scale)
            & (decimal_places <= scale + rounded_places),
            number.try_cast(data_type),
        )
    )

"""Parsing and validation of the feed's numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The feed's marker for a missing sensor value, and the accepted number formats.
NOT_AVAILABLE = "NA"
READING_PATTERN = r"-?[0-9]{1,9}(\.[0-9]+)?"
COORDINATE_PATTERN = r"-?[0-9]{1,4}(\.[0-9]+)?"
COUNT_PATTERN = r"-?[0-9]+"


def _full_match(text: Column, pattern: str) -> Column:
    # Anchoring with `$` would accept a trailing newline.
    return text.rlike(rf"\A{pattern}\z")


def is_numeric(text: Column) -> Column:
    """Check whether a reading is a plain decimal number. Returns null for null."""
    return _full_match(text, READING_PATTERN)


def is_missing(text: Column) -> Column:
    """Check whether a reading is null or the feed's missing-value marker."""
    return text.isNull() | (text == NOT_AVAILABLE)


def parse_number(text: Column) -> Column:
    """Parse a reading as a decimal, or return null if it is not numeric."""
    return when(is_numeric(text), text.try_cast("decimal(38,28)"))


def parse_rounded_integer(text: Column) -> Column:
    """Parse a reading and round half away from zero, or return null if it is not numeric."""
    return when(is_numeric(text), text.try_cast("decimal(10,0)").cast("bigint"))


def reading_value(text: Column) -> Column:
    """Convert a reading to its stored value: 0 if missing, rounded if numeric, null if invalid."""
    return when(is_missing(text), 0).otherwise(parse_rounded_integer(text))


def is_coordinate(text: Column) -> Column:
    """Check whether a latitude or longitude is a plain decimal number. Returns null for null."""
    return _full_match(text, COORDINATE_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if the text is not one."""
    return when(_full_match(text, COUNT_PATTERN), text.try_cast("bigint"))

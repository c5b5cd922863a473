"""Column expressions for parsing snapshot JSON. They never fail on malformed or oversized input.

If an object has duplicate keys, the last value is used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smogmill.schema import ddl

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_POSSIBLE_FLOAT_PATTERN = r":\s*+-?[0-9]++[.eE]"
_NUMERIC_FIELD_PATTERN = (
    r'("[a-z_]++"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
)


def quote_json_numbers(document: Column) -> Column:
    """Quote a document's numeric field values if the JSON parser could otherwise reformat them.

    Readings are compared as strings, and the parser turns 12.50 into 12.5 and 0.0005 into 5.0E-4.
    Most documents already quote their decimals and are returned unchanged.
    """
    quoted = regexp_replace(document, _NUMERIC_FIELD_PATTERN, '$1"$2"')
    return when(document.rlike(_POSSIBLE_FLOAT_PATTERN), quoted).otherwise(document)


def is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Returns false for null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(_parse_json(wrapped, "array<string>"), 1).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Returns false for null."""
    return is_well_formed(text) & text.rlike(r"\A\s*\{")


def parse_document(
    document: Column, fields: Sequence[str], record_fields: Sequence[str]
) -> Column:
    """Parse a document into a struct of the given top-level fields, as strings, and `records`."""
    top_level_types = dict.fromkeys(fields, "string")
    record_ddl = ddl(dict.fromkeys(record_fields, "string"))
    text = quote_json_numbers(document)
    schema = top_level_types | {
        "records": f"array<struct<{record_ddl}>>",
        _CORRUPT_RECORD_COLUMN: "string",
    }
    single_pass = _parse_json(text, ddl(schema))

    # Fall back to parsing each element separately if the document does not match the schema.
    fallback_records = zip_with(
        extract_type_tagged_records(text),
        _parse_array_elements(text, "records"),
        lambda tagged, element: when(
            tagged.startswith("{"), _parse_json(element, record_ddl)
        ),
    )
    top_level_columns = (
        _parse_json(text, ddl(top_level_types))[name].alias(name) for name in fields
    )
    fallback = struct(*top_level_columns, fallback_records.alias("records"))

    def fall_back_if_corrupt(parsed: Column) -> Column:
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(fallback)

    return _evaluate_once(single_pass, fall_back_if_corrupt)


def parse_records(document: Column, fields: Sequence[str]) -> Column:
    """Parse the `records` array with the given fields as strings.

    Returns null if the array is missing or malformed. Non-object elements become null.
    """
    return parse_document(document, (), fields)["records"]


def count_records(document: Column) -> Column:
    """Return the length of the `records` array, or null if it is missing or malformed."""
    return array_size(parse_records(document, ["last_update"])).cast("bigint")


def extract_type_tagged_records(document: Column) -> Column:
    """Return each element of `records` as text, with every string and key prefixed with `s`.

    The first character of a value then identifies its JSON type, even after quotes are stripped.
    """
    return _parse_array_elements(
        regexp_replace(document, _JSON_STRING_PATTERN, '"s$1"'), "srecords"
    )


def field_types(tagged: Column) -> Column:
    """Return an array with the `field_name` and `json_type` of each field in a type-tagged record.

    `tagged` is an element returned by `extract_type_tagged_records`. The types are string, number,
    boolean, null, array and object. Returns null if the record is not an object.
    """

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        first_occurrences = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(array_distinct(keys) == keys, entries).otherwise(first_occurrences)

    fields = when(tagged.startswith("{"), _parse_json(tagged, "map<string, string>"))
    return transform(
        _evaluate_once(reverse(map_entries(fields)), deduplicate_by_key), describe_field
    )


def _parse_json(text: Column, schema: str) -> Column:
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _parse_array_elements(document: Column, key: str) -> Column:
    return _parse_json(_parse_json(document, f"{key} string")[key], "array<string>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound to a lambda variable so that it is evaluated only once."""
    return transform(array(value), func)[0]

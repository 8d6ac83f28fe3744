"""Strict parsing of JSON message payloads."""

import re
import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from tillwatch.functions.basic import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_FIELD = "transaction_id"

# Generated randomly per application so that producers cannot forge it in a message.
_SENTINEL = secrets.token_hex(16)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def decode_utf8(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(as_column(raw).cast("string"))


def parse_body(payload: Column, object_type: str) -> Column:
    """Parse a payload as the given struct or map type, for use with ``extract_single_object``.

    ``from_json`` ignores anything after the first value, and returns the same nulls for ``{}`` as
    for malformed input. The payload is therefore parsed inside an array, followed by a sentinel.
    The sentinel is the second element only if the payload was exactly one well-formed object.
    """
    wrapped = concat(lit("["), payload, lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL}"}}]'))
    return from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: ColumnOrName) -> Column:
    """Return the object from ``parse_body``, or null if the payload was not one valid object."""
    is_valid = (array_size(parsed) == 2) & (
        get(parsed, 1)[_SENTINEL_FIELD] == _SENTINEL
    )
    return when(is_valid, get(parsed, 0))


def preserve_number_literals(
    fields: Column, payload: Column, names: Sequence[str]
) -> Column:
    """Reparse the named string fields from ``payload``, preserving their numeric literals.

    ``from_json`` reformats numbers in string fields as doubles: 12345678.50 becomes 1.23456785E7,
    and long numbers lose precision. In the rare case that ``fields`` may be affected, the payload
    is reparsed with each number wrapped in a string. Otherwise the result is null. Pass each field
    of the result to ``unwrap_field``.
    """
    needs_reparse = concat_ws(" ", *(fields[name] for name in names)).rlike(
        r"\d\.\d|Infinity|\b0\b"
    )
    number_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)([-\d][-+.\deE]*+)'
    wrapped = regexp_replace(payload, number_pattern, f'$1"{_SENTINEL}<$3>"')
    string_schema = ", ".join(f"{name} string" for name in names)
    return when(needs_reparse, from_json(wrapped, string_schema, _STRICT_JSON_OPTIONS))


def unwrap_field(field: Column) -> Column:
    """Strip the sentinel wrappers from a field returned by ``preserve_number_literals``."""
    return regexp_replace(field, f'"?{_SENTINEL}<([^>]*)>"?', "$1")


def may_have_extra_fields(payload: Column, expected_names: Iterable[str]) -> Column:
    """Check for possible extra fields with a regex, which is cheaper than parsing.

    The result is false only for a flat object whose fields are all in ``expected_names``.
    """
    name_pattern = "|".join(map(re.escape, expected_names))
    return ~payload.rlike(
        rf'\A\{{(?: ?"(?:{name_pattern})": ?(?:{_JSON_STRING}|[-+.\w]++)[,}}])*+\z'
    )


def parse_field_texts(payload: Column) -> Column:
    """Parse a payload with ``parse_body``, mapping top-level field names to string values."""
    return parse_body(payload, "map<string,string>")


def parse_field_tags(payload: Column) -> Column:
    """Parse like ``parse_field_texts``, prefixing every key and string value for use by ``shape``.

    The prefix distinguishes the string ``"2"`` from the number ``2``, which are identical as text.
    """
    return parse_field_texts(regexp_replace(payload, _JSON_STRING, '"s$1"'))


def shape(tagged_fields: ColumnOrName) -> Column:
    """Return an object's schema signature: its top-level field names and one-character type codes.

    There are few distinct signatures, so group by this before calling ``extract_field_types`` to
    avoid repeated work.
    """
    fields = extract_single_object(tagged_fields)
    type_codes = transform(map_values(fields), lambda value: substring(value, 1, 1))
    # Normalise the type code to 0 for numbers and n for nulls.
    type_codes = translate(array_join(type_codes, "", "n"), "-123456789", "0" * 10)
    return struct(map_keys(fields).alias("names"), type_codes.alias("initials"))


def extract_field_types(signature: ColumnOrName) -> Column:
    """Convert a ``shape`` result to an array of ``(field_name, json_type, position)`` structs.

    Duplicate field names keep only their last occurrence.
    """
    names = as_column(signature)["names"]
    type_codes = as_column(signature)["initials"]
    fields = transform(
        names,
        lambda name, position: struct(
            substr(name, lit(2)).alias("field_name"),
            _infer_json_type(substr(type_codes, position + 1, lit(1))).alias(
                "json_type"
            ),
            position.alias("position"),
        ),
    )

    def is_last_occurrence(field: Column) -> Column:
        later_names = F.slice(names, field["position"] + 2, array_size(names))
        return ~array_contains(later_names, get(names, field["position"]))

    all_distinct = array_size(array_distinct(names)) == array_size(names)
    return when(all_distinct, fields).otherwise(F.filter(fields, is_last_occurrence))


def _infer_json_type(type_code: Column) -> Column:
    return (
        when(type_code == "s", "string")
        .when(type_code == "n", "null")
        .when(type_code == "{", "object")
        .when(type_code == "[", "array")
        .when(type_code.isin("t", "f"), "boolean")
        .otherwise("number")
    )

"""Strict parsing of JSON stored in a string column."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from casemill.schemas import BOOLEAN, STRING, record, texts

# Random suffixes prevent the parser's internal field names from colliding with input fields.
_ITEMS, _END, _BROKEN = (
    f"{name}_{uuid.uuid4().hex}" for name in ("items", "end", "broken")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _BROKEN,
}


def _prefix_string_values(text: Column | str, field_names: Sequence[str]) -> Column:
    """Prefix the string values of ``field_names`` with ``s``, also matching Unicode-escaped keys."""
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in field_names
    )
    # A two-character lookahead rules out most quotes before the full key patterns are tried.
    first_chars, second_chars = (
        "".join(sorted({f'{name}"'[index] for name in field_names})) for index in (0, 1)
    )
    return regexp_replace(
        text,
        rf'"(?=[{first_chars}\\][{second_chars}\\u])(?:{"|".join(key_patterns)})"\s*+:\s*+"',
        "$0s",
    )


def parse_object(
    text: Column | str, schema: StructType, not_strings: Sequence[str] = ()
) -> Column:
    """Parse ``text`` into a struct, returning null unless it is exactly one JSON object matching ``schema``.

    By itself, ``from_json`` returns partial results for malformed input and ignores anything after
    the first value. To detect both cases, the input is wrapped in an array whose second element is
    a sentinel that the parser must reach without errors.

    A string-typed field accepts any JSON value, even with duplicate keys, and holds the raw JSON. List
    it in ``not_strings`` if it will be parsed further, so that a string such as ``"2"`` is not mistaken
    for its unquoted value.
    """
    envelope_schema = record(
        **{_ITEMS: ArrayType(record(schema, **{_END: BOOLEAN})), _BROKEN: STRING}
    )
    prefixed_text = _prefix_string_values(text, not_strings) if not_strings else text
    parsed = from_json(
        concat(lit(f'{{"{_ITEMS}":['), prefixed_text, lit(f',{{"{_END}":true}}]}}')),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        items = envelope[_ITEMS]
        return when(
            envelope[_BROKEN].isNull() & (size(items) == 2) & get(items, 1)[_END],
            get(items, 0),
        )

    # Bind the parsed value to a lambda variable so that repeated references don't reparse the JSON.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def extract_json_fields(raw_json: Column, field_names: Sequence[str]) -> Column:
    """Extract the raw values of ``field_names`` as a struct, returning null unless the input is a JSON object."""
    return when(raw_json.startswith("{"), from_json(raw_json, texts(*field_names)))


def parse_json_integer(raw_json: Column, kind: str = "bigint") -> Column:
    """Parse a JSON integer as type ``kind``. Return null on overflow or for non-integers like ``"2"`` and ``2.0``."""
    return when(raw_json.rlike(r"\A-?\d+\z"), raw_json.try_cast(kind))

"""Parse RFC 4180 CSV files stored in a string column.

``from_csv`` parses a single record and cannot find record boundaries when quoted fields contain line
breaks. All repetition quantifiers here are possessive, so matching takes linear time and constant
stack space regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_FILE_PATTERN = rf"\A\x{{FEFF}}?+{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def has_valid_quoting(file_text: Column) -> Column:
    """Return whether every quote in the file either delimits a field or is escaped by doubling inside one."""
    return file_text.rlike(_FILE_PATTERN)


def split_data_records(file_text: Column) -> Column:
    """Split a file into raw records, skipping the header and empty lines. Return null if quoting is invalid."""
    records = regexp_extract_all(file_text, lit(_RECORD_PATTERN), 0)
    return when(
        has_valid_quoting(file_text), F.slice(records, 2, octet_length(file_text))
    )


def split_raw_fields(record_text: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(record_text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return (
        when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )

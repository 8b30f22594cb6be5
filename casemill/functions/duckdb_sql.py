"""DuckDB reference SQL for the column-level business rules.

Each package has a ``duckdb_sql`` module that defines the expected results of its queries over the
input tables, favoring simple SQL over scalability. The tests compare the Spark output with those results.
"""

from casemill import vocabulary as V

AS_OF_SQL = f"TIMESTAMP '{V.AS_OF}'"
WHITESPACE = r"\t-\r\x{85}\p{Z}"
WHITESPACE_OR_SEPARATOR = WHITESPACE + r"\x1C-\x1F"


def listed(values) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def strip_sql(text: str, char_class: str = WHITESPACE) -> str:
    """Build SQL that strips leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{char_class}]+|[{char_class}]+$', '', 'g')"


def trim_field_sql(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace and separators from a complaint field."""
    return strip_sql(text, WHITESPACE_OR_SEPARATOR)


def clean_text_sql(text: str) -> str:
    """Build SQL that cleans ``text`` according to the local rules."""
    non_null_text = f"coalesce({text}, '')"
    collapsed = f"regexp_replace({trim_field_sql(non_null_text)}, '[{WHITESPACE_OR_SEPARATOR}]+', ' ', 'g')"
    return rf"regexp_replace({collapsed}, '[^\p{{L}}\p{{N}}_ .,!?''-]', '', 'g')"


def word_count_sql(text: str) -> str:
    """Build SQL that counts the words in ``text``."""
    return f"len(regexp_extract_all({text}, '[^{WHITESPACE_OR_SEPARATOR}]+'))::INT"


def title_case_sql(text: str) -> str:
    """Build SQL that converts ``text`` to title case."""
    cased_chars = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({text}, '[{cased_chars}]+|[^{cased_chars}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {text} = '' THEN '' ELSE {title_cased} END"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a UTC timestamp, returning null if it is invalid."""
    text = f"trim({text}, ' ')"
    hour_minute_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    offset = rf"regexp_extract({text}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"coalesce(TRY_CAST({offset}[:3] AS INT) * 60 + TRY_CAST({offset}[1] || {offset}[5:] AS INT), 0)"
    return rf"""CASE
        WHEN regexp_matches({text}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]{hour_minute_pattern}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hour_minute_pattern})?)?')
        THEN TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes({offset_minutes})
    END"""


def hours_between_sql(start: str, end: str) -> str:
    """Build SQL for the fractional number of hours from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def days_since_sql(start: str) -> str:
    """Build SQL that counts whole 24-hour periods from ``start`` to the as-of time."""
    return (
        f"floor((epoch_us({AS_OF_SQL}) - epoch_us({start}::TIMESTAMP)) / 86400e6)::INT"
    )


def keyword_count_sql(text: str, keywords) -> str:
    """Build SQL that counts how many of ``keywords`` occur in ``text``, ignoring case."""
    return (
        "("
        + " + ".join(
            f"contains(lower(coalesce({text}, '')), '{keyword}')::INT"
            for keyword in keywords
        )
        + ")"
    )


def keyword_severity_sql(text: str) -> str:
    """Build SQL for the highest severity with a keyword match in ``text``, or null if none matches."""
    when_clauses = (
        f"WHEN {keyword_count_sql(text, keywords)} > 0 THEN '{severity}'"
        for severity, keywords in V.SEVERITY_KEYWORDS.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def sentiment_sql(text: str) -> str:
    """Build SQL that classifies ``text`` as Negative, Positive or Neutral."""
    polarity = f"sign({keyword_count_sql(text, V.POSITIVE_WORDS)} - {keyword_count_sql(text, V.NEGATIVE_WORDS)})"
    return f"CASE {polarity} WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END"


def customer_segment_sql(customer_type: str, registration_date: str) -> str:
    """Build SQL that derives the customer segment from customer type and tenure."""
    return f"""CASE
        WHEN {customer_type} = 'Premium' THEN 'High Value'
        WHEN {customer_type} = 'Standard' AND {days_since_sql(registration_date)} > 365 THEN 'Loyal Standard'
        WHEN {customer_type} = 'Standard' THEN 'Standard'
        ELSE 'Basic'
    END"""


def finished(status: str) -> str:
    """Build a predicate that checks whether ``status`` is Resolved or Closed, ignoring case."""
    return f"lower({status}) IN ('resolved', 'closed')"


def first_record_per_key_sql(table: str, key: str) -> str:
    """Build a subquery that deduplicates raw rows by ``key``, keeping the lowest record number."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY record_no) = 1)"

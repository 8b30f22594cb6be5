"""Check column functions against known examples and Python's own string, date, CSV and JSON handling."""

import csv
import io
import re
import statistics
import unicodedata
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    lower,
    size,
    struct,
    transform,
)

from casemill.functions import complaints, csv_text, customers, dates, text
from casemill.functions.draws import KeyedRandom
from casemill.functions.json_text import parse_json_integer, parse_object
from casemill.schemas import texts
from casemill.transforms.cloud import with_sentiment
from tests.support import evaluate, create_df, tuples

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

EDGE_CASE_CHARS = "aZ9 _.,!?'-&\"\\\t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\u0301éÉßǆЖ包½€\U0001f621\U0001d400"
edge_case_texts = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=12), min_size=60, max_size=60
)


def assert_examples(
    spark, expression, examples: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(examples, evaluate(spark, expression, examples, data_type)))
        == examples
    )


def test_clean_text_examples(spark):
    examples = {
        None: "",
        "  a   b ": "a b",
        "a & b": "a  b",
        "café #1!": "café 1!",
        "& a": " a",
        "\u00a0a\u2003": "a",
    }
    assert_examples(spark, text.clean_text("v"), examples)


@hypothesis_settings
@given(values=edge_case_texts)
def test_text_functions_match_python(spark, values):
    def reference_clean(value: str) -> str:
        return "".join(
            c
            for c in " ".join(value.split())
            if unicodedata.category(c)[0] in "LN" or c in "_ .,!?'-"
        )

    expression = struct(
        text.clean_text("v"),
        text.strip("v", also=text.SEPARATORS),
        text.title_case(col("v")),
        text.word_count(text.normalize_whitespace("v")),
    )
    actual = [tuple(result.values()) for result in evaluate(spark, expression, values)]
    assert actual == [
        (reference_clean(v), v.strip(), v.title(), len(v.split())) for v in values
    ]


def test_normalizes_all_whitespace_characters(spark):
    assert evaluate(
        spark, text.normalize_whitespace("v"), [text.WHITESPACE + text.SEPARATORS]
    ) == [" " * 29]


def test_separators_are_not_whitespace_in_contact_details(spark):
    assert_examples(spark, text.strip("v"), {"\u2003Low\x1f\x85": "Low\x1f"})
    assert_examples(spark, customers.clean_name("v"), {"\x1cann ": "\x1cAnn"})
    assert_examples(spark, customers.clean_email("v"), {"\xa0A@b\x1f": "a@b\x1f"})
    assert_examples(spark, customers.clean_phone("v"), {"1\x1f2\xa03": "12\xa03"})


def test_all_severity_keywords(spark):
    keywords = {
        "Critical": ["outage", "breach", "safety", "emergency", "urgent", "critical"],
        "High": ["billing error", "major", "disruption", "serious", "important"],
        "Medium": ["feature", "minor", "improvement", "moderate"],
        "Low": ["inquiry", "question", "cosmetic", "suggestion"],
    }
    examples = {
        word: severity for severity, words in keywords.items() for word in words
    }
    assert_examples(spark, complaints.keyword_severity(col("v")), examples)


def test_all_sentiment_keywords(spark):
    examples = [
        (word, "Negative")
        for word in "bad terrible awful horrible worst hate angry frustrated".split()
    ]
    examples += [
        (word, "Positive")
        for word in "good great excellent amazing love happy satisfied".split()
    ]
    scored_df = with_sentiment(
        create_df(spark, "complaint_text string", [(word,) for word, _ in examples])
    )
    assert tuples(scored_df, "complaint_text", "sentiment") == sorted(examples)


def test_matches_keyword_at_end_of_long_text(spark):
    severity = complaints.keyword_severity(lower(text.clean_text("v")))
    assert evaluate(spark, severity, ["so \t " * 200_000 + "OUTAGE"]) == ["Critical"]


def test_highest_severity_keyword_takes_precedence_even_as_substring(spark):
    examples = {
        "minor outage": "Critical",
        "unimportant": "High",
        "suggestion for improvement": "Medium",
        "hi": None,
    }
    assert_examples(spark, complaints.keyword_severity(col("v")), examples)


def test_parses_valid_dates(spark):
    examples = {
        " 02/29/2024 ": datetime(2024, 2, 29),
        "2025-06-01": datetime(2025, 6, 1),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-06-01T10:00:00.25Z": datetime(2025, 6, 1, 10, 0, 0, 250_000),
        "2025-06-01T00:10:00+05:30": datetime(2025, 5, 31, 18, 40),
        "2025-06-01T00:10:00-00:30": datetime(2025, 6, 1, 0, 40),
    }
    assert_examples(spark, dates.parse_timestamp("v"), examples)


def test_invalid_dates_parse_to_null(spark):
    malformed = [
        None,
        "",
        "2025",
        "2025-6-1",
        "2025-06-01Z",
        "2025-06-01T10:00",
        "\t2025-06-01",
        "2025-06-01\n",
    ]
    malformed += [
        "2025-06-01T10:00:00.1234567",
        "2025-06-01T10:00:00+0530",
        "6/1/2025",
        "٢٠٢٥-06-01",
    ]
    out_of_range = [
        "2025-02-29",
        "13/01/2025",
        "0000-01-01",
        "2025-06-01T24:00:00",
        "2025-06-01T10:00:60",
    ]
    out_of_range += [
        "2025-06-01T10:00:00+24:00",
        "2025-02-30T10:00:00+01:00",
        "0001-01-01T00:00:00+01:00",
    ]
    assert_examples(
        spark, dates.parse_timestamp("v"), dict.fromkeys(malformed + out_of_range)
    )


@hypothesis_settings
@given(
    values=st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=40,
    )
)
def test_converts_iso_timestamps_to_utc(spark, values):
    iso_strings = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))).isoformat()
        for ts, offset in values
    ]
    expected = [ts - timedelta(minutes=offset) for ts, offset in values]
    assert evaluate(spark, dates.parse_timestamp("v"), iso_strings) == expected


def test_age_counts_elapsed_days_not_calendar_days(spark):
    now = datetime(2025, 3, 10, 0, 30)
    epsilon = timedelta(microseconds=1)
    examples = {
        now - timedelta(hours=1): 0,
        now - timedelta(2): 2,
        now - timedelta(2) + epsilon: 1,
        now + epsilon: -1,
    }
    assert_examples(
        spark,
        dates.whole_days_between(col("v"), dates.timestamp_ntz_lit(now)),
        examples,
        "timestamp_ntz",
    )


def test_day_and_month_names_preserve_nulls(spark):
    names = array(dates.day_name(col("v")), dates.month_name(col("v")))
    examples = {datetime(2025, 12, 7): ["Sunday", "December"], None: [None, None]}
    assert_examples(spark, names, examples, "timestamp_ntz")


def test_demographic_lookup_does_not_trim_values(spark):
    input_rows = [
        (1, "SENIOR", "NorthWest", "VIP", "F"),
        (2, "99+ years", " north", "gold tier", "agender"),
        (3, None, None, None, None),
        (4, "", "", "", "PREFER NOT TO SAY"),
    ]
    df = create_df(
        spark,
        "n int, age_group string, region string, customer_type string, gender string",
        input_rows,
    )
    assert tuples(df.withColumns(customers.normalize_demographics())) == [
        (1, "65+", "North", "Premium", "Female"),
        (2, "99+ years", " North", "Gold Tier", "Agender"),
        (3, "Unknown", "Unknown", "Standard", "Prefer not to say"),
        (4, "", "", "", "Prefer not to say"),
    ]


def test_contact_details(spark):
    # The email addresses and phone numbers are synthetic.
    assert_examples(
        spark, customers.email_domain("v"), {"a@b@c": "b", "a@": "", "no-at-sign": None}
    )
    assert_examples(
        spark,
        customers.clean_phone("v"),
        {"+9 (55) 01-2 ext. 9": "+9 (55) 01-2  9", "n/a": ""},
    )


def test_loyal_segment_starts_after_full_year(spark):
    segment = customers.customer_segment(lit("Standard"), col("v"))
    assert_examples(
        spark,
        segment,
        {365: "Standard", 366: "Loyal Standard", None: "Standard"},
        "int",
    )


def _csv_table():
    records = csv_text.split_data_records(col("v"))
    return transform(
        records,
        lambda record: transform(
            csv_text.split_raw_fields(record), csv_text.field_value
        ),
    )


@hypothesis_settings
@given(
    tables=st.lists(
        st.lists(st.lists(st.text('a ,"\\\r\n', max_size=5), min_size=1, max_size=4)),
        min_size=20,
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trips_from_python_writer(spark, tables, line_end):
    def to_csv(rows) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([["header"], *rows])
        return buffer.getvalue()

    expected = [[[value or None for value in row] for row in rows] for rows in tables]
    assert evaluate(spark, _csv_table(), list(map(to_csv, tables))) == expected


def test_malformed_quoting_invalidates_entire_file(spark):
    # Intentionally malformed files.
    assert_examples(
        spark, _csv_table(), dict.fromkeys(['h\na\n"open', 'h\na\n"b"c', 'h\na\nb"c"'])
    )


def test_large_csv_files_and_fields_do_not_overflow_stack(spark):
    files = ["h\n" + 'a,"b"\n' * 200_000, 'h\n"' + 'x""\n' * 200_000 + '"']
    assert evaluate(spark, size(_csv_table()), files) == [200_000, 1]


def test_accepts_only_single_well_formed_json_object(spark):
    valid = '{"a": "x"}'
    # Intentionally invalid documents.
    invalid = [
        valid[:-1],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        valid + "]}",
        f"[{valid}]",
        "{'a': 'x'}",
    ]
    invalid += [
        '{"a": "x", "b": NaN}',
        '{"a": "x", "b": "\\q"}',
        '{"a": "x",}',
        "null",
        "",
        None,
    ]
    invalid += [valid + ',{"_end":true}]}', valid + '],"items":[' + valid]
    assert_examples(
        spark,
        parse_object("v", texts("a"))["a"],
        {f" {valid}\n": "x"} | dict.fromkeys(invalid),
    )


def test_parse_json_integer_rejects_non_integers_and_overflow(spark):
    examples = {"7": 7, "-7": -7} | dict.fromkeys(
        ['"7"', "7.5", "7.0", "7e0", "true", "[7]", "null", "2147483648"]
    )
    for key in ("n", "\\u006E"):
        parsed = parse_object(
            format_string(f'{{"{key}" : %s}}', "v"), texts("n"), not_strings=["n"]
        )
        assert_examples(spark, parse_json_integer(parsed["n"], kind="int"), examples)


def test_keyed_random_matches_expected_distributions(spark):
    rng = KeyedRandom(col("id"), seed=3)
    df = spark.range(20_000).select(
        rng.normal("n"), rng.integer("i", 1, 4), rng.weighted("w", {"a": 5, "b": 95})
    )
    normals, integers, weighted = zip(*df.collect())
    assert statistics.mean(normals) == pytest.approx(0, abs=0.03)
    assert statistics.stdev(normals) == pytest.approx(1, abs=0.03)
    assert set(integers) == {1, 2, 3, 4}
    assert weighted.count("a") == pytest.approx(1000, abs=120)
    (uuid,) = spark.range(1).select(rng.uuid("u")).first()
    assert re.fullmatch(
        "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-a[0-9a-f]{3}-[0-9a-f]{12}", uuid
    )

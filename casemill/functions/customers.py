"""Rules for customers: demographics, contact details and segments."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

from casemill import vocabulary as V
from casemill.functions.text import WHITESPACE, strip, title_case, map_label

LOYAL_AFTER_DAYS = 365


def _normalize_label(
    column: str, labels: Iterable[str], aliases: Mapping[str, str], default: str
) -> Column:
    label_mapping = {label.lower(): label for label in labels} | dict(aliases)
    return coalesce(
        map_label(lower(column), label_mapping), title_case(col(column)), lit(default)
    )


def normalize_demographics() -> dict[str, Column]:
    """Return expressions that normalize the four demographic columns, keyed by column name.

    Alias lookup is case-insensitive but does not trim whitespace. Unrecognized values are kept so
    the quality report can flag them: age groups unchanged, the others in title case. Nulls are
    replaced with a default.
    """
    age_group = map_label(lower("age_group"), V.AGE_GROUP_ALIASES)
    return {
        "age_group": coalesce(age_group, "age_group", lit(V.UNKNOWN)),
        "region": _normalize_label("region", V.REGIONS, V.REGION_ALIASES, V.UNKNOWN),
        "customer_type": _normalize_label(
            "customer_type", V.CUSTOMER_TYPES, V.CUSTOMER_TYPE_ALIASES, "Standard"
        ),
        "gender": _normalize_label(
            "gender", V.GENDERS, V.GENDER_ALIASES, "Prefer not to say"
        ),
    }


def clean_name(name: Column | str) -> Column:
    """Trim a name and convert it to title case."""
    return title_case(strip(name))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def clean_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return strip(lower(email))


def email_domain(email: Column | str) -> Column:
    """Extract the domain after the first ``@``, up to any second one. Return null if there is no ``@``."""
    return get(split(email, "@"), 1)


def clean_phone(phone: Column | str) -> Column:
    """Remove everything except digits, whitespace and ``+-()`` from a phone number."""
    return regexp_replace(phone, rf"[^\p{{Nd}}{WHITESPACE}()+-]+", "")


def customer_segment(customer_type: Column, tenure_days: Column) -> Column:
    """Derive the marketing segment. Customer types are matched exactly, and the default is Basic."""
    standard_segment = when(tenure_days > LOYAL_AFTER_DAYS, "Loyal Standard").otherwise(
        "Standard"
    )
    return (
        when(customer_type == "Premium", "High Value")
        .when(customer_type == "Standard", standard_segment)
        .otherwise("Basic")
    )

"""Column expressions for Unicode text: trimming, cleaning, case conversion and word counts."""

import string
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    contains,
    create_map,
    initcap,
    lit,
    regexp_replace,
    rlike,
    split,
    trim,
    try_element_at,
    when,
)

# In complaint fields, the separators U+001C to U+001F are also treated as whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Unicode whitespace characters; the highest is U+3000.
WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in SEPARATORS
)

_WHITESPACE_CHAR_CLASS = r"\t-\r\x1C-\x20\x85\p{Z}"
_CASED_LETTERS_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"

# Java regexes check listed characters with one table lookup, but ranges and Unicode categories sequentially.
# As a fast path, patterns that scan whole strings first rule out these characters, which cover nearly all input.
_ALLOWED_ASCII_CHARS = string.ascii_letters + string.digits + r"_ .,!?'\-"


def strip(text: Column | str, also: str = "") -> Column:
    """Strip Unicode whitespace and the characters in ``also`` from both ends (``trim`` only removes ASCII spaces)."""
    return btrim(text, lit(WHITESPACE + also))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each whitespace or separator character with an ASCII space."""
    return regexp_replace(
        text, f"[^{_ALLOWED_ASCII_CHARS}](?<=[{_WHITESPACE_CHAR_CLASS}])", " "
    )


def clean_text(text: Column | str) -> Column:
    """Trim, collapse whitespace, then keep only letters, numbers, spaces and ``_.,!?-'``.

    Null becomes an empty string. Spaces are not collapsed again after filtering, so ``a & b`` keeps both spaces.
    """
    is_clean = rlike(text, lit(rf"\A[{_ALLOWED_ASCII_CHARS}]*+\z")) & ~contains(
        text, lit("  ")
    )
    collapsed = trim(regexp_replace(normalize_whitespace(text), "  +", " "))
    filtered = regexp_replace(
        collapsed, rf"[[^{_ALLOWED_ASCII_CHARS}]&&[^\p{{L}}\p{{N}}]]", ""
    )
    return coalesce(when(is_clean, trim(text)).otherwise(filtered), lit(""))


def word_count(normalized_text: Column | str) -> Column:
    """Count the words in text whose whitespace is already normalized to ASCII spaces."""
    return array_size(array_remove(split(normalized_text, " "), ""))


def title_case(text: Column) -> Column:
    """Capitalize each sequence of cased letters: ``d'ORREL 7b`` becomes ``D'Orrel 7B``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each sequence.
    """
    padded = regexp_replace(text, _CASED_LETTERS_PATTERN, " $0")
    title_cased = regexp_replace(initcap(padded), f" ({_CASED_LETTERS_PATTERN})", "$1")
    return when(text.rlike(r"\A[A-Z][a-z]*+\z"), text).otherwise(title_cased)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of ``keywords`` as a substring."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def count_keyword_matches(text: Column, keywords: Iterable[str]) -> Column:
    """Count how many of ``keywords`` occur in ``text``, counting each at most once."""
    return reduce(add, (text.contains(keyword).cast("int") for keyword in keywords))


def map_label(label: Column, mapping: Mapping) -> Column:
    """Look up ``label`` in ``mapping``, returning null if it is not found."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), label)

"""Helpers for cleaning, comparing and labelling text."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    rtrim,
    struct,
    when,
)

from fieldtally.functions.logic import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    first_matching_label,
)
from fieldtally.rules import LabelRule

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# Placeholders for missing values in the published files.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "None")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def missing_to_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def fold(text: ColumnOrName) -> Column:
    """Normalize text for warehouse comparisons by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def normalized_key(columns: Iterable[str]) -> Column:
    """Build a composite struct key from normalized columns, in which nulls compare equal and sort first."""
    return struct(*(fold(name).alias(name) for name in columns))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the value contains a non-space character."""
    return rtrim(text) != ""


def is_npi(text: ColumnOrName) -> Column:
    """Check whether the value matches the National Provider Identifier (NPI) format: exactly ten digits."""
    return as_column(text).rlike(r"\A[0-9]{10}\z")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each letter that follows a non-letter, as in ``O'Fallon`` and ``Winston-Salem``.

    ``initcap`` splits words on spaces, so a temporary space is inserted after each non-letter.
    This is slow, so it is skipped for text that is already in title case.
    """
    text = as_column(text)
    converted = regexp_replace(
        initcap(regexp_replace(text, r"(\P{L})", "$1 ")), r"(\P{L}) ", "$1"
    )
    return when(text.rlike(r"\A(?:\p{Lu}\p{Ll}*+(?:\P{L}++|\z))*+\z"), text).otherwise(
        converted
    )


def label_by_rules(
    text: Column,
    rules: Iterable[LabelRule],
    default: str,
    normalize_case: Callable[[str], str],
) -> Column:
    """Return the first matching rule's label. ``normalize_case`` converts rule terms to the case of ``text``."""

    def matches_rule(rule: LabelRule) -> Column:
        combine = all_of if rule.match_all else any_of
        return combine(text.contains(normalize_case(term)) for term in rule.terms)

    return first_matching_label(
        ((matches_rule(rule), rule.label) for rule in rules), default
    )

"""String and date column expressions. Whitespace matching is Unicode-aware; digits are ASCII only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    lpad,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def first_token(text: Column | str) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return regexp_substr(text, lit(f"{NON_SPACE}+"))


def after_first_token(text: Column | str) -> Column:
    """Return the trimmed text after the first token, or null if there is none."""
    return trim_to_null(regexp_replace(text, rf"\A{SPACE}*{NON_SPACE}+", ""))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return regexp_substr(text, lit(f"(?s){NON_SPACE}(?:.*{NON_SPACE})?"))


def iso_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date in year 1 or later, returning null for invalid input."""
    return when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date, returning null for invalid input."""
    with_hyphens = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return when(is_full_match(text, "[0-9]{8}"), with_hyphens.try_cast("date"))


def natural_sort_key(name: Column | str) -> Column:
    """Build a natural sort key, so that x_2 sorts before x_10. Ties are broken by the original name."""

    def zero_pad(token: Column) -> Column:
        return when(
            is_full_match(token, "[0-9]{1,19}"), lpad(token, 20, "0")
        ).otherwise(token)

    tokens = regexp_extract_all(name, lit("[0-9]+|[^0-9]+"), 0)
    return array(array_join(transform(tokens, zero_pad), ""), name)


def apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text

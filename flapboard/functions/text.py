"""Parse the feed's loosely typed scalars. Invalid values return null or a default and never raise.

Whitespace matching is Unicode-aware throughout, via the ``(?U)`` regex flag.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    substring,
    translate,
    upper,
    when,
)

# Boolean strings used by the feed, matched case-insensitively.
TRUE_STRINGS = ("1", "true", "yes")
FALSE_STRINGS = ("0", "false", "no")

_MAX_BIGINT = 2**63 - 1


def clean_text(text: Column | str, width: int | None = None) -> Column:
    """Trim ``text`` and optionally truncate it to the target column's ``width``; null if blank."""
    trimmed = get(regexp_extract_all(text, lit(r"(?Us)(\S(?:.*\S)?)")), 0)
    return trimmed if width is None else substring(trimmed, 1, width)


def coalesce_non_empty(preferred: Column | str, fallback: Column | str) -> Column:
    """Return ``preferred``, or ``fallback`` if it is null or empty. Whitespace is not empty."""
    return coalesce(nullif(preferred, lit("")), fallback)


def as_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint; null if it is not an integer.

    Values that overflow become the maximum bigint, so that range checks reject them.
    """
    number = coalesce(
        text.try_cast("bigint"), clean_text(text).try_cast("bigint"), lit(_MAX_BIGINT)
    )
    return when(text.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"), number)


def says_true(text: Column | str) -> Column:
    """Check whether ``text`` matches ``TRUE_STRINGS``; anything else, including null, is false."""
    return coalesce(_matches_any_word(text, TRUE_STRINGS), lit(False))


def as_flag(text: Column | str) -> Column:
    """Parse ``text`` as a boolean; null if it is not recognized."""
    return when(_matches_any_word(text, TRUE_STRINGS), True).when(
        _matches_any_word(text, FALSE_STRINGS), False
    )


def as_coordinate(text: Column | str) -> Column:
    """Parse degrees to six decimals; null if non-numeric, too large, or 0 (unknown in the feed)."""
    trimmed = clean_text(text)
    return when(trimmed.try_cast("double") != 0, trimmed.try_cast("decimal(9,6)"))


def case_key(text: Column | str) -> Column:
    """Build a key that is equal for two strings exactly when their Unicode case foldings are.

    Lowercasing then uppercasing normalizes sharp s, final sigma and ligatures as case folding does.
    It would also conflate dotless i with i, so dotless i is mapped to a noncharacter in between.
    """
    return upper(
        translate(lower(text), "\N{LATIN SMALL LETTER DOTLESS I}", chr(0xFFFF))
    )


def _matches_any_word(text: Column | str, words: tuple[str, ...]) -> Column:
    return rlike(text, lit(rf"^(?U:\s*)(?i:{'|'.join(words)})(?U:\s*)$"))

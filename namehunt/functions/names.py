"""Name length, pattern and script tests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The candidate jobs' original name pattern, a Java regular expression.  It
#: counts code points but lets ``$`` match before one final line terminator,
#: so ``"ab\n"`` passes and ``"a\n"`` does not.
TWO_CHAR_PATTERN = r"^.{2}$"


def char_length(name: Column) -> Column:
    """Number of Unicode code points; an emoji outside the basic plane counts once."""
    return F.char_length(name)


def has_length(name: Column, n: int = 2) -> Column:
    """True when ``name`` has exactly ``n`` code points; null for a null name."""
    return F.char_length(name) == F.lit(n)


def matches_two_char_pattern(name: Column) -> Column:
    """The original ``rlike('^.{2}$')`` test with its line-terminator behaviour."""
    return name.rlike(TWO_CHAR_PATTERN)


def name_script(name: Column) -> Column:
    """Classify a name as 'null', 'hangul', 'latin', 'mixed' or 'other'.

    'hangul' means every character is a precomposed syllable (U+AC00..U+D7A3),
    'latin' every character an ASCII letter or digit, 'mixed' only those two
    kinds with both present.  The empty name is 'other'.
    """
    return (F.when(name.isNull(), F.lit("null"))
            .when(name.rlike("^[\\uAC00-\\uD7A3]+\\z"), F.lit("hangul"))
            .when(name.rlike("^[A-Za-z0-9]+\\z"), F.lit("latin"))
            .when(name.rlike("^[\\uAC00-\\uD7A3A-Za-z0-9]+\\z"), F.lit("mixed"))
            .otherwise(F.lit("other")))

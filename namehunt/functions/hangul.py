"""Hangul syllable arithmetic as native column expressions.

A precomposed syllable has code point ``0xAC00 + (initial * 21 + medial) * 28 + final``;
``final`` is 0 when the syllable has no final consonant (an open syllable).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SYLLABLE_FIRST = 0xAC00
SYLLABLE_LAST = 0xD7A3
INITIALS = 19
VOWELS = 21
#: The absent final consonant is one of them.
FINALS = 28
OPEN_SYLLABLE_COUNT = INITIALS * VOWELS


def open_syllables() -> str:
    """All 399 open syllables, in code point order."""
    return "".join(chr(SYLLABLE_FIRST + FINALS * i) for i in range(OPEN_SYLLABLE_COUNT))


def is_open_syllable_name(name: Column) -> Column:
    """True when every character is a precomposed syllable with no final consonant.

    Deleting the open syllables with ``translate`` leaves the empty string only
    for qualifying names; the empty name qualifies and null stays null.  No
    normalisation is applied, so decomposed or compatibility jamo fail.
    """
    return F.translate(name, open_syllables(), "") == F.lit("")


def code_points(name: Column) -> Column:
    """The name's characters as an array of one-code-point strings.

    ``(?s).`` matches one code point, surrogate pairs and line breaks included,
    so an emoji stays whole, unlike a split on the empty pattern.
    """
    return F.regexp_extract_all(name, F.lit("(?s)."), 0)


def is_hangul_syllable(cp: Column) -> Column:
    return cp.between(SYLLABLE_FIRST, SYLLABLE_LAST)


def final_consonant_index(cp: Column) -> Column:
    """``(cp - 0xAC00) % 28`` for a syllable code point, otherwise null."""
    return F.when(is_hangul_syllable(cp), ((cp - F.lit(SYLLABLE_FIRST)) % F.lit(FINALS)).cast("int"))

"""Hangul names that sound almost alike.

A precomposed syllable joins three sounds: an initial consonant, a vowel and a
final consonant, which may be absent.  Two names are one sound apart when all
their sounds but one agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from namehunt.functions.hangul import FINALS, INITIALS, SYLLABLE_FIRST, SYLLABLE_LAST, VOWELS

MAX_SYLLABLES = 4


def _without_each_sound(names: DataFrame, syllables: int) -> DataFrame:
    """Each distinct name once for each of its sounds: the place and value of the sound, and the ``rest`` of the name.

    The sounds of a name are the digits of one whole number, so taking one out is a subtraction.
    """
    count = INITIALS * VOWELS * FINALS
    number = F.lit(0).cast("long")
    for place in range(1, syllables + 1):
        number = number * count + F.ascii(F.substring("name", place, 1)) - SYLLABLE_FIRST
    spoken = names.where(F.col("name").rlike(f"^[\\x{{{SYLLABLE_FIRST:X}}}-\\x{{{SYLLABLE_LAST:X}}}]{{{syllables}}}\\z"))
    numbered = spoken.select("name").distinct().withColumn("number", number)
    left_out, unit = [], 1
    for place, choices in enumerate([FINALS, VOWELS, INITIALS] * syllables):
        sound = F.col("number") % (unit * choices) - F.col("number") % unit
        left_out.append(F.struct(F.lit(place).alias("place"), sound.alias("sound"), (F.col("number") - sound).alias("rest")))
        unit *= choices
    return numbered.select("name", F.inline(F.array(*left_out)))


def one_sound_apart(names: DataFrame, others: DataFrame, syllables: int = 2) -> DataFrame:
    """Pairs of a name and one of the ``others`` (``similar_to``) that differ in exactly one sound.

    Both tables have a column ``name``.  Only names of exactly ``syllables`` precomposed
    syllables take part, as they are written; null and all other names have no pairs.
    Repeated names count once, and equal names are no pair.

    Names meet where they agree in all sounds but one.  At most 28 different names
    can do so, however many there are in all, so no group of the join grows with the input.
    """
    if not 1 <= syllables <= MAX_SYLLABLES:
        raise ValueError(f"names must have 1 to {MAX_SYLLABLES} syllables")
    left = _without_each_sound(names, syllables).alias("a")
    right = _without_each_sound(others, syllables).withColumnRenamed("name", "similar_to").alias("b")
    return left.join(right, ["place", "rest"]).where("a.sound != b.sound").select("name", "similar_to")

"""Candidate rows read from CSV: parsing, validation and multiplicities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from namehunt.functions.hangul import is_open_syllable_name

#: A plain decimal integer: optional sign and digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int(text: Column) -> Column:
    """Integer value of ``text`` after trimming spaces; null when it is not a 32-bit integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def parse_candidates(raw: DataFrame) -> DataFrame:
    """Raw ``page, level, name`` strings with typed columns, a validity flag and a reason.

    ``reason`` is the first failing of 'page', 'level' and 'name', null for valid rows.
    """
    page, level = parse_int(F.col("page")), parse_int(F.col("level"))
    reason = (F.when(page.isNull(), F.lit("page"))
              .when(level.isNull(), F.lit("level"))
              .when(F.col("name").isNull(), F.lit("name")))
    return raw.select(page.alias("page"), level.alias("level"), "name",
                      reason.isNull().alias("valid"), reason.alias("reason"),
                      F.col("page").alias("raw_page"), F.col("level").alias("raw_level"))


def kept_candidates(raw: DataFrame) -> DataFrame:
    """Typed candidate rows whose page and level parse and whose name is not null."""
    page, level = parse_int(F.col("page")), parse_int(F.col("level"))
    return (raw.select(page.alias("page"), level.alias("level"), "name")
            .where(F.col("page").isNotNull() & F.col("level").isNotNull() & F.col("name").isNotNull()))


def open_syllable_rows(rows: DataFrame) -> DataFrame:
    """Rows whose name is made only of open Hangul syllables, other columns untouched."""
    return rows.where(is_open_syllable_name(F.col("name")))


def name_counts(kept: DataFrame) -> DataFrame:
    """Per name: kept rows (repeats counted) and distinct pages.

    The distinct-page count is planned as two aggregations with map-side
    combining, so a name held by a large share of rows does not gather its
    rows in one task.
    """
    return kept.groupBy("name").agg(F.count(F.lit(1)).alias("rows"),
                                    F.countDistinct("page").alias("pages"))


def fanout_size(kept: DataFrame) -> DataFrame:
    """Rows, distinct names and the row count of the all-pairs join on name (sum of k*k)."""
    per_name = kept.groupBy("name").agg(F.count(F.lit(1)).alias("k"))
    return per_name.agg(F.sum("k").cast("bigint").alias("kept_rows"),
                        F.count(F.lit(1)).alias("distinct_names"),
                        F.sum(F.col("k") * F.col("k")).cast("bigint").alias("fanout_rows"))


def character_positions(raw: DataFrame) -> DataFrame:
    """One row per code point of each distinct non-null name, with its final-consonant index."""
    from namehunt.functions.hangul import code_points, final_consonant_index, is_hangul_syllable

    names = raw.select("name").where(F.col("name").isNotNull()).distinct()
    chars = names.select("name", F.posexplode(code_points(F.col("name"))).alias("p", "ch"))
    cp = F.ascii(F.col("ch"))
    return chars.select("name", (F.col("p") + 1).cast("int").alias("pos"), cp.alias("code_point"),
                        is_hangul_syllable(cp).alias("syllable"), final_consonant_index(cp).alias("final_index"))

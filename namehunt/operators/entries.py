"""Flattening decoded messages into entry rows and filtering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from namehunt.functions.hangul import is_open_syllable_name
from namehunt.functions.names import has_length, matches_two_char_pattern
from namehunt.schemas import ENTRY_FIELD_NAMES, entry_schema
from namehunt.sources.topic import decode_messages, text_value

PROJECT_FIELDS = ["character_level", "character_name"]


def explode_entries(decoded: DataFrame, fields: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per non-null ranking element with its 0-based position and typed fields."""
    fields = ENTRY_FIELD_NAMES if fields is None else fields
    keep = [c for c in decoded.columns if c not in ("ranking",)] if keep is None else keep
    typed = {f.name: text_value if isinstance(f.dataType, StringType) else (lambda value: value)
             for f in entry_schema(fields)}
    exploded = decoded.select(*keep, F.posexplode("ranking").alias("pos", "_e"))
    # As one row of its own, an entry is converted once, whatever later filters ask for.
    entry = F.struct(*(typed[f](F.col("_e")[f]).alias(f) for f in fields))
    return exploded.where(F.col("_e").isNotNull()).select(*keep, "pos", F.inline(F.array(entry)))


def flatten_topic(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every entry of every decodable record: partition, offset, pos, page and entry fields."""
    fields = ENTRY_FIELD_NAMES if fields is None else fields
    decoded = decode_messages(records, fields, keep=["partition", "offset"])
    rows = explode_entries(decoded, fields, keep=["partition", "offset", "page"])
    return rows.select("partition", "offset", "pos", "page", *fields)


def project_entries(records: DataFrame) -> DataFrame:
    """Every entry reduced to ``page, level, name``, repeats and nulls kept."""
    decoded = decode_messages(records, PROJECT_FIELDS, keep=[])
    return (explode_entries(decoded, PROJECT_FIELDS, keep=["page"])
            .select("page", F.col("character_level").alias("level"), F.col("character_name").alias("name")))


def filter_level(entries: DataFrame, max_level: int = 61) -> DataFrame:
    """Entries at or below ``max_level`` (inclusive, no lower bound); null levels dropped."""
    return entries.where(F.col("level") <= F.lit(max_level))


def filter_name_length(entries: DataFrame, n: int = 2) -> DataFrame:
    """Entries whose name has exactly ``n`` code points; null names dropped."""
    return entries.where(has_length(F.col("name"), n))


def filter_name_pattern(entries: DataFrame) -> DataFrame:
    """Entries passing the original ``^.{2}$`` regular expression."""
    return entries.where(matches_two_char_pattern(F.col("name")))


def filter_open_syllables(entries: DataFrame, name_col: str = "name") -> DataFrame:
    """Entries whose name is made only of open Hangul syllables (the empty name included)."""
    return entries.where(is_open_syllable_name(F.col(name_col)))


def select_candidates(entries: DataFrame, max_level: int = 61, name_length: int = 2) -> DataFrame:
    """The candidate rule: level at or below the ceiling and a name of the given length."""
    return entries.where((F.col("level") <= F.lit(max_level)) & has_length(F.col("name"), name_length))


def topic_candidates(records: DataFrame, max_level: int = 61, name_length: int = 2) -> DataFrame:
    """Candidates ``page, level, name`` straight from topic records, repeats kept."""
    return select_candidates(project_entries(records), max_level, name_length)

"""Seeded hashes used for repeatable samples and the stand-in classifier."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def md5_prefix_int(tag: str, value: Column) -> Column:
    """Integer value of the first 8 hex digits of ``md5(tag + ':' + value)`` (UTF-8)."""
    digest = F.md5(F.concat(F.lit(f"{tag}:"), value))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sample_order_key(seed: int, *parts: Column) -> Column:
    """Lowercase hex MD5 of ``seed:part1:part2:...`` with null parts written as empty text."""
    pieces: list[Column] = [F.lit(str(seed))]
    for part in parts:
        pieces += [F.lit(":"), F.coalesce(part.cast("string"), F.lit(""))]
    return F.md5(F.concat(*pieces))

"""Column functions on hand-made names and scores, odd values included."""

import pytest
from pyspark.sql import functions as F

from namehunt.functions import (
    final_consonant_index, has_length, is_open_syllable_name, matches_two_char_pattern, name_script,
    score_bin, score_range_label, signed_score,
)
from namehunt.functions.hangul import OPEN_SYLLABLE_COUNT, open_syllables

NAMES = [
    ("가나", True, True, True),
    ("가각", True, True, False),
    ("각가", True, True, False),
    ("히", False, False, True),
    ("가나다", False, False, True),
    ("힣", False, False, False),
    ("꯿", False, False, False),
    ("힤", False, False, False),
    ("ㄱㅏ", True, True, False),
    ("가", True, True, False),
    ("가a", True, True, False),
    ("ab", True, True, False),
    ("가 ", True, True, False),
    ("\U0001F600\U0001F600", True, True, False),
    ("\U0001F600", False, False, False),
    ("ab\n", False, True, False),
    ("ab\r\n", False, True, False),
    ("a\n", True, False, False),
    ("", False, False, True),
    (None, None, None, None),
]


def test_name_predicates(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "name string")
    got = df.select("name", has_length(F.col("name"), 2).alias("len2"),
                    matches_two_char_pattern(F.col("name")).alias("pattern"),
                    is_open_syllable_name(F.col("name")).alias("open")).collect()
    assert [(r.name, r.len2, r.pattern, r.open) for r in got] == [tuple(x) for x in NAMES]


def test_open_syllable_table_by_rule():
    table = open_syllables()
    assert len(table) == OPEN_SYLLABLE_COUNT == 399
    every = [chr(c) for c in range(0xAC00, 0xD7A4)]
    assert len(every) == 11172
    assert [c for c in every if (ord(c) - 0xAC00) % 28 == 0] == list(table)


def test_final_consonant_index(spark):
    df = spark.createDataFrame([(0xAC00,), (0xAC01,), (0xD7A3,), (0x41,), (None,)], "cp int")
    got = [r[0] for r in df.select(final_consonant_index(F.col("cp"))).collect()]
    assert got == [0, 1, 27, None, None]


def test_name_script(spark):
    rows = [("가나",), ("ab1",), ("가a",), ("가 ",), ("",), (None,), ("가\n",), ("é",)]
    df = spark.createDataFrame(rows, "name string")
    got = [r[0] for r in df.select(name_script(F.col("name"))).collect()]
    assert got == ["hangul", "latin", "mixed", "other", "other", "null", "other", "other"]


SCORES = [(-1.0, 0), (-0.9, 0), (-0.7, 2), (-0.3, 6), (0.0, 9), (0.1, 10), (0.3, 12), (0.9, 18),
          (0.95, 19), (1.0, 19), (1.01, None), (-1.01, None), (float("nan"), None), (None, None)]


def test_score_bins(spark):
    df = spark.createDataFrame([(s,) for s, _ in SCORES], "score double")
    got = [r[0] for r in df.select(score_bin(F.col("score"))).collect()]
    assert got == [b for _, b in SCORES]


def test_bin_labels(spark):
    df = spark.range(0, 20).select(F.col("id").cast("int").alias("bin"))
    labels = [r[0] for r in df.select(score_range_label(F.col("bin"))).collect()]
    assert labels[0] == "(-1.0, -0.9]" and labels[9] == "(-0.1, -0.0]"
    assert labels[10] == "(-0.0, 0.1]" and labels[19] == "(0.9, 1.0]"
    assert spark.range(1).select(score_range_label(F.lit(None).cast("int"))).first()[0] is None


@pytest.mark.parametrize("label,expected", [("POSITIVE", 0.8), ("NEGATIVE", -0.8), ("NEUTRAL", -0.8),
                                            ("positive", -0.8)])
def test_signed_score(spark, label, expected):
    got = spark.range(1).select(signed_score(F.lit(label), F.lit(0.8))).first()[0]
    assert got == expected

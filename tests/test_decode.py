"""Decoding hand-made topic records, damaged ones included."""

import json
import os

from pyspark.sql import functions as F

from namehunt.operators import entries as E
from namehunt.plans.fetch_jobs import with_usable
from namehunt.plans.topic_jobs import classify_messages, roundtrip, validate
from namehunt.schemas import TOPIC_RECORD
from namehunt.sources.files import current_version
from namehunt.sources.topic import decode_messages


def entry(name, level, **extra):
    base = {"date": "2024-03-01T00:00+09:00", "ranking": 1, "character_name": name, "world_name": "w",
            "class_name": "c", "sub_class_name": "", "character_level": level, "character_exp": 3000000000,
            "character_popularity": 1, "character_guildname": None}
    base.update(extra)
    return base


def record(offset, value):
    raw = None if value is None else (value if isinstance(value, bytes) else value.encode("utf-8"))
    return (None, raw, "t", 0, offset, None, 0)


# Made-up messages for the test, covering each kind of damage.
VALID = json.dumps({"page": 5, "ranking": [entry("가나", 60, extra_field=1), entry("ab", 70)]})
RAW_UTF8 = json.dumps({"page": 6, "ranking": [entry("다라", 61)]}, ensure_ascii=False)
MISTYPED_LEVEL = json.dumps({"page": 7, "ranking": [entry("마바", "61"), entry("사아", 50)]})
PAGE_TEXT = json.dumps({"page": "8", "ranking": [entry("자차", 40)]})
NULL_ELEMENT = json.dumps({"page": 9, "ranking": [None, entry("카타", 30)]})
EMPTY = json.dumps({"page": 10, "ranking": []})
NO_RANKING = json.dumps({"page": 11})
NO_PAGE = json.dumps({"ranking": [entry("파하", 20)]})
TRUNCATED = VALID.encode("utf-8")[:-40]
CUT_MID_CHARACTER = RAW_UTF8.encode("utf-8")[:RAW_UTF8.encode("utf-8").index("다".encode()) + 1]

NOT_AN_ENTRY = json.dumps({"page": 12, "ranking": [entry("거너", 10), 5, entry("더러", 11)]})
NUMBER_FOR_TEXT = json.dumps({"page": 13, "ranking": [entry(12, 10)]})
TRAILING = VALID + " junk"
TWO_OBJECTS = VALID + VALID

CLOSED_TOO_EARLY = VALID + "] junk"
SINGLE_QUOTES = "{'page': 5, 'ranking': []}"
LINE_BREAK_IN_TEXT = '{"page": 5, "ranking": [], "note": "a\nb"}'
NOT_A_NUMBER = '{"page": 5, "ranking": [], "note": NaN}'
#: A wrong type, an element that is no entry, and a key that an unknown field repeats.
REPEATED_KEY = json.dumps({"page": 14, "ranking": [entry("머버", "10", extra=1), entry("서어", 11)]}).replace(
    '"extra": 1', '"extra": {"a": 1, "a": 2}')
RANKING_TEXT = json.dumps({"page": 15, "ranking": "[1, 2]"})

RECORDS = [VALID, RAW_UTF8, MISTYPED_LEVEL, PAGE_TEXT, NULL_ELEMENT, EMPTY, NO_RANKING, NO_PAGE,
           TRUNCATED, CUT_MID_CHARACTER, None, "[1, 2]", NOT_AN_ENTRY, NUMBER_FOR_TEXT, TRAILING, TWO_OBJECTS, "", "  "]

STRICT_RECORDS = [CLOSED_TOO_EARLY, SINGLE_QUOTES, LINE_BREAK_IN_TEXT, NOT_A_NUMBER, REPEATED_KEY, RANKING_TEXT]


def topic(spark):
    return spark.createDataFrame([record(i, v) for i, v in enumerate(RECORDS)], TOPIC_RECORD)


def test_project_entries(spark):
    got = sorted((tuple(r) for r in E.project_entries(topic(spark)).collect()), key=str)
    assert got == sorted([(5, 60, "가나"), (5, 70, "ab"), (6, 61, "다라"), (7, None, "마바"), (7, 50, "사아"),
                          (9, 30, "카타"), (None, 40, "자차"), (None, 20, "파하"), (12, 10, "거너"), (12, 11, "더러"),
                          (13, 10, None)], key=str)


def test_candidates(spark):
    got = sorted((tuple(r) for r in E.topic_candidates(topic(spark)).collect()), key=str)
    assert got == sorted([(5, 60, "가나"), (6, 61, "다라"), (7, 50, "사아"), (9, 30, "카타"),
                          (None, 40, "자차"), (None, 20, "파하"), (12, 10, "거너"), (12, 11, "더러")], key=str)


def test_truncated_records_have_no_page(spark):
    rows = {r.offset: r for r in decode_messages(topic(spark), keep=["offset"]).collect()}
    assert rows[8].page is None and rows[8].ranking is None
    assert rows[9].page is None and rows[9].ranking is None
    assert rows[0].ranking[0].character_exp == 3000000000


def test_classify(spark):
    got = {r.offset: (r.status, r.page, r.entries) for r in classify_messages(topic(spark)).collect()}
    assert got == {0: ("ok", 5, 2), 1: ("ok", 6, 1), 2: ("mistyped", 7, 2), 3: ("mistyped", None, 1),
                   4: ("ok", 9, 1), 5: ("no_entries", 10, 0), 6: ("no_entries", 11, 0), 7: ("no_page", None, 1),
                   8: ("not_json", None, None), 9: ("not_json", None, None), 10: ("null_value", None, None),
                   11: ("not_json", None, None), 12: ("mistyped", 12, 2), 13: ("mistyped", 13, 1),
                   14: ("not_json", None, None), 15: ("not_json", None, None), 16: ("not_json", None, None),
                   17: ("not_json", None, None)}


def test_damaged_records_are_quarantined(spark, scratch):
    statuses = validate(topic(spark), scratch)
    bad = {r.offset for r in statuses.collect() if r.status != "ok"}
    kept = spark.read.parquet(current_version(spark, os.path.join(scratch, "quarantine"))).collect()
    raw = {i: None if v is None else v if isinstance(v, bytes) else v.encode() for i, v in enumerate(RECORDS)}
    assert {r.offset: None if r.value is None else bytes(r.value) for r in kept} == {i: raw[i] for i in bad}


def test_roundtrip_equals_flatten(spark):
    df = topic(spark)
    assert sorted(map(tuple, roundtrip(df).collect()), key=str) == sorted(map(tuple, E.flatten_topic(df).collect()),
                                                                           key=str)


def test_positions_count_null_elements(spark):
    rows = E.flatten_topic(topic(spark)).where(F.col("page") == 9).collect()
    assert [(r.pos, r.character_name) for r in rows] == [(1, "카타")]


def test_only_one_complete_standard_object_is_a_message(spark):
    rows = spark.createDataFrame([record(i, v) for i, v in enumerate(STRICT_RECORDS)], TOPIC_RECORD)
    got = {r.offset: (r.status, r.page, r.entries) for r in classify_messages(rows).collect()}
    assert got == {0: ("not_json", None, None), 1: ("not_json", None, None), 2: ("not_json", None, None),
                   3: ("not_json", None, None), 4: ("mistyped", 14, 2), 5: ("mistyped", 15, 0)}
    entries = E.project_entries(rows).collect()
    assert sorted(map(tuple, entries), key=str) == [(14, 11, "서어"), (14, None, "머버")]


def test_only_a_ranking_list_makes_a_response_usable(spark):
    bodies = {'{"ranking": [1, null, {"a": 2}]}': 3, '{"ranking": []}': 0, '{"ranking": "[1, 2]"}': None,
              '{"ranking": [1]}] x': None, '{"ranking": null}': None, '{"error": 1}': None, "<html>": None, None: None}
    rows = spark.createDataFrame([(200, body) for body in bodies], "status int, body string")
    assert {r.body: r.list_len for r in with_usable(rows).collect()} == bodies

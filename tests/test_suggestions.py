"""Shortlists of each world and names that sound alike, on made-up names."""

import itertools
import json
import random

import pytest

from namehunt import jobs
from namehunt.functions.hangul import FINALS, INITIALS, SYLLABLE_FIRST, VOWELS
from namehunt.operators.similar_names import one_sound_apart
from namehunt.plans.character_jobs import shortlists
from namehunt.schemas import COHORT_EXPORT, TOPIC_RECORD


def spoken(*sounds):
    """The name with these sounds, three for each syllable."""
    return "".join(chr(SYLLABLE_FIRST + (a * VOWELS + b) * FINALS + c) for a, b, c in itertools.batched(sounds, 3))


@pytest.mark.parametrize("syllables", [1, 2, 4])
def test_pairs_match_a_comparison_of_all_names(spark, syllables):
    draw = random.Random(syllables)
    pick = lambda: tuple(draw.choice([0, n - 1, draw.randrange(n)]) for n in (INITIALS, VOWELS, FINALS) * syllables)
    low, high = [pick() for _ in range(300)], [pick() for _ in range(200)]
    for name in low[:60]:  # names that differ in one sound from one of the others
        place = draw.randrange(len(name))
        high.append(name[:place] + ((name[place] + 1) % INITIALS,) + name[place + 1:])
    table = lambda names: spark.createDataFrame([(spoken(*n),) for n in names] * 2, "name string")
    found = [tuple(r) for r in one_sound_apart(table(low), table(high), syllables).collect()]
    expected = {(spoken(*a), spoken(*b)) for a in low for b in high if sum(x != y for x, y in zip(a, b)) == 1}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) >= 50


def test_only_whole_syllables_count(spark):
    odd = [None, "", "가", "가나다", "가a", "ㄱㅏ", "가나 ", "가나\n", "😀가", "힤가"]
    table = spark.createDataFrame([(n, 1) for n in odd], "name string, place int")
    other = spark.createDataFrame([("가나",), ("가다",), ("각나",), ("힣가",)], "name string")
    assert [tuple(r) for r in one_sound_apart(table, other).collect()] == []
    assert sorted(map(tuple, one_sound_apart(other, other).collect())) == [
        ("가나", "가다"), ("가나", "각나"), ("가다", "가나"), ("각나", "가나")]
    assert one_sound_apart(other.where("false"), other).count() == 0
    with pytest.raises(ValueError):
        one_sound_apart(other, other, 5)


def message(offset, *entries):
    ranking = [dict(zip(("date", "world_name", "character_name", "character_level"), e)) for e in entries]
    return (None, json.dumps({"page": 1, "ranking": ranking}).encode(), "t", 0, offset, None, 0)


def test_shortlists_take_the_last_level_and_the_best_score(spark):
    records = spark.createDataFrame([
        message(0, ("2024-03-01", "A", "ab", 10), ("2024-03-01", "A", "cd", 61), ("2024-03-01", "A", "ef", 5)),
        message(1, ("2024-03-03", "A", "ab", 62), ("2024-03-03", "A", "cd", 60), ("2024-03-03", "A", "cd", 61)),
        message(2, ("2024-03-01", "B", "ab", 1), ("2024-03-01", "B", "gh", 1), ("2024-03-01", None, "gh", 1),
                ("2024-03-01", "B", "ijk", 1), ("2024-03-01", "B", "lm", None), ("2024-03-01", "B", "no", 1)),
        message(2, ("2024-03-01", "B", "ab", 1)),
    ], TOPIC_RECORD)
    scores = [("ab", 0.96), ("ab", 0.99), ("cd", 0.97), ("ef", 0.97), ("gh", 1.5), ("gh", float("nan")), ("gh", 0.94),
              ("ijk", 1.0), ("lm", 1.0), ("no", 0.95), ("no", None)]
    exports = spark.createDataFrame([("low", n, 1, 1, s) for n, s in scores] + [("high", "gh", 1, 1, 1.0)], COHORT_EXPORT)
    rows = lambda **kw: sorted(map(tuple, shortlists(records, exports, **kw).collect()))
    assert rows() == [
        ("A", 1, "cd", 61, "2024-03-03", 0.97), ("A", 2, "ef", 5, "2024-03-01", 0.97),
        ("B", 1, "ab", 1, "2024-03-01", 0.99), ("B", 2, "no", 1, "2024-03-01", 0.95)]
    assert [r[:3] for r in rows(size=1)] == [("A", 1, "cd"), ("B", 1, "ab")]
    assert shortlists(records.where("false"), exports).count() == 0


def test_large_worlds_are_cut_before_the_shuffle(spark, data_dir, capsys):
    from namehunt.plans.character_jobs import world_shortlists

    world_shortlists(spark, f"{data_dir}/sf0.001").explain()
    assert capsys.readouterr().out.count("WindowGroupLimit") == 2  # in each task, and once more for each world


def test_suggestions_from_the_command_line(spark, data_dir, scratch):
    for job in ("shortlist", "alternatives"):
        jobs.main([job, "--input", f"{data_dir}/sf0.01", "--output", f"{scratch}/{job}"])
        assert spark.read.parquet(f"{scratch}/{job}/table/v=*").count() > 0

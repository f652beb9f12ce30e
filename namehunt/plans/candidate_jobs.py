"""Jobs over candidate rows: CSV round trips, parsing, scoring and the open-syllable cohort."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.operators import candidates as C
from namehunt.operators import scoring as S
from namehunt.schemas import CANDIDATE_CSV
from namehunt.session import run_folder
from namehunt.sources.files import publish, publish_report, read_csv
from namehunt.sources.tables import read_table
from namehunt.plans._reference_sql import KEPT_CANDIDATES, duck_hash, duck_int, duck_score
from namehunt.plans.topic_jobs import OPEN_SYLLABLE_NAME_DUCK

log = logging.getLogger("namehunt")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "candidate_csv")


def read_candidate_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless candidate CSV folder read positionally as three strings."""
    return read_csv(spark, path, CANDIDATE_CSV, header=False)


# ---------------------------------------------------------------- jobs reading a CSV folder

def score_candidates_job(spark: SparkSession, csv_path: str, out_root: str,
                         factory: S.ClassifierFactory | None = None) -> DataFrame:
    """Read the candidate CSV, score each distinct name once, and publish the rows, highest score first."""
    kept = C.kept_candidates(read_candidate_csv(spark, csv_path))
    return publish_report(S.score_rows(kept, factory).select("name", "page", "level", "score"), out_root, S.by_score())


def open_syllable_candidates_job(spark: SparkSession, csv_path: str, out_root: str) -> DataFrame:
    """Read the candidate CSV and publish the rows whose name has only open syllables."""
    return publish_report(C.open_syllable_rows(read_candidate_csv(spark, csv_path)), out_root)


# ---------------------------------------------------------------- jobs over the candidate rows

def candidate_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate rows written as a headerless CSV folder and read back positionally."""
    folder = publish(_raw(spark, base_dir), run_folder(spark, "candidate_csv"), fmt="csv",
                     options={"header": "false"})
    return read_candidate_csv(spark, folder)


def parse_candidate_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed candidate rows with validity; valid rows and a raw-text quarantine are published."""
    root = run_folder(spark, "parse_candidate_csv")
    parsed = C.parse_candidates(_raw(spark, base_dir))
    folder = publish(parsed, os.path.join(root, "parsed"))
    back = spark.read.schema(parsed.schema).parquet(folder)
    publish(back.where("valid").select("page", "level", "name"), os.path.join(root, "candidates"))
    publish(back.where(~F.col("valid")).select(F.col("raw_page").alias("page"), F.col("raw_level").alias("level"),
                                               "name", "reason"),
            os.path.join(root, "quarantine"), fmt="csv", options={"header": "true"})
    return back.select("page", "level", "name", "valid", "reason")


def candidate_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name: kept candidate rows and distinct pages, the multiplicity behind the scoring join."""
    return C.name_counts(C.kept_candidates(_raw(spark, base_dir)))


def fanout_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows, distinct names and the size of the all-pairs join on name."""
    return C.fanout_size(C.kept_candidates(_raw(spark, base_dir)))


def final_consonant_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct candidate name split into code points with final-consonant indexes."""
    return C.character_positions(_raw(spark, base_dir))


def name_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, confidence and signed score of every distinct candidate name, scored once."""
    return S.name_scores(_raw(spark, base_dir))


def score_open_syllable_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored candidates restricted to open-syllable names: the report's third cohort."""
    kept = C.open_syllable_rows(C.kept_candidates(_raw(spark, base_dir)))
    return publish_report(S.score_rows(kept).select("name", "page", "level", "score"),
                          run_folder(spark, "score_open_syllable_candidates"), S.by_score())


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs


CANDIDATE_CSV_ROUNDTRIP_SQL = "SELECT page, level, name FROM candidate_csv"
PARSE_CANDIDATE_CSV_SQL = (
    f"SELECT {duck_int('page')} AS page, {duck_int('level')} AS level, name,"
    f" ({duck_int('page')} IS NOT NULL AND {duck_int('level')} IS NOT NULL AND name IS NOT NULL) AS valid,"
    f" CASE WHEN {duck_int('page')} IS NULL THEN 'page' WHEN {duck_int('level')} IS NULL THEN 'level'"
    " WHEN name IS NULL THEN 'name' END AS reason FROM candidate_csv")
CANDIDATE_NAME_COUNTS_SQL = (
    f"WITH {KEPT_CANDIDATES} SELECT name, count(*) AS rows, count(DISTINCT page) AS pages FROM kept GROUP BY name")
FANOUT_ROW_COUNT_SQL = (
    f"WITH {KEPT_CANDIDATES}, k AS (SELECT name, count(*) AS k FROM kept GROUP BY name)"
    " SELECT CAST(sum(k) AS BIGINT) AS kept_rows, count(*) AS distinct_names, CAST(sum(k * k) AS BIGINT) AS fanout_rows FROM k")
FINAL_CONSONANT_INDEX_SQL = (
    "WITH n AS (SELECT DISTINCT name FROM candidate_csv WHERE name IS NOT NULL AND name <> ''),"
    " c AS (SELECT name, CAST(u.i AS INTEGER) AS pos, unicode(u.ch) AS code_point"
    " FROM n, UNNEST(string_split(name, '')) WITH ORDINALITY AS u(ch, i))"
    " SELECT name, pos, code_point, code_point BETWEEN 44032 AND 55203 AS syllable,"
    " CASE WHEN code_point BETWEEN 44032 AND 55203 THEN CAST((code_point - 44032) % 28 AS INTEGER) END AS final_index FROM c")
NAME_SCORES_SQL = (
    "WITH n AS (SELECT DISTINCT name FROM candidate_csv WHERE name IS NOT NULL)"
    f" SELECT name, CASE WHEN {duck_hash('label', 'name')} % 2 = 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label,"
    f" CAST(5000 + {duck_hash('conf', 'name')} % 5000 AS DOUBLE) / 10000 AS confidence, {duck_score()} AS score FROM n")
SCORE_CANDIDATES_SQL = (
    f"WITH {KEPT_CANDIDATES} SELECT name, page, level, {duck_score()} AS score FROM kept"
    " ORDER BY score DESC, name, page, level")
OPEN_SYLLABLE_CANDIDATES_SQL = (
    f"SELECT page, level, name FROM candidate_csv WHERE name IS NOT NULL AND {OPEN_SYLLABLE_NAME_DUCK}")
SCORE_OPEN_SYLLABLE_CANDIDATES_SQL = (
    f"WITH {KEPT_CANDIDATES} SELECT name, page, level, {duck_score()} AS score FROM kept"
    f" WHERE {OPEN_SYLLABLE_NAME_DUCK}")

"""Report jobs over the scored cohort exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.operators import reports as R
from namehunt.operators.similar_names import one_sound_apart
from namehunt.schemas import COHORT_EXPORT
from namehunt.session import run_folder
from namehunt.sources.files import publish, read_csv
from namehunt.sources.tables import read_table
from namehunt.plans._reference_sql import USABLE, duck_bin, duck_label, duck_nan

from pyspark.sql import types as T

NAME_ONLY = T.StructType([T.StructField("name", T.StringType(), True)])


def _exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cohort_exports")


def _cohort(df: DataFrame, cohort: str) -> DataFrame:
    return df.where(F.col("cohort") == F.lit(cohort))


def score_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported row with its 0.1-wide score bin and label."""
    return R.with_bins(_exports(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str, cohort: str = "low") -> DataFrame:
    """Rows per non-empty score bin of one cohort, highest bin first."""
    return R.histogram(_cohort(_exports(spark, base_dir), cohort))


def cohort_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per score bin for each cohort with the bin's share of its cohort."""
    return R.cohort_histograms(_exports(spark, base_dir))


def cohort_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort: rows, usable scores, names, mean score, positive and top shares."""
    return R.cohort_summary(_exports(spark, base_dir))


def compare_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one cohort's names score higher than another's, for each two cohorts."""
    return R.compare_cohorts(_exports(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate score quantiles per cohort (rank error at most 0.01 of the cohort)."""
    return R.score_quantiles(_exports(spark, base_dir))


def filter_score(spark: SparkSession, base_dir: str, cohort: str = "low", threshold: float = 0.95) -> DataFrame:
    """Exported rows of a cohort scoring at least the recommendation threshold."""
    return R.filter_score(_cohort(_exports(spark, base_dir), cohort), threshold).select("name", "score")


def recommend(exports: DataFrame, out_root: str, cohort: str = "low", threshold: float = 0.95,
              n: int = 50, seed: int = 42) -> DataFrame:
    """Sample ``n`` names scoring at least ``threshold``; export them as one CSV file with header."""
    rows = R.filter_score(_cohort(exports, cohort).where(F.col("name").isNotNull()), threshold)
    picked = R.seeded_sample(rows, n, seed).select("name")
    folder = publish(picked, out_root, fmt="csv", options={"header": "true"}, single_file=True)
    return read_csv(exports.sparkSession, folder, NAME_ONLY, header=True)


def recommend_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable sample of 50 low-level names scoring at least 0.95."""
    return recommend(_exports(spark, base_dir), run_folder(spark, "recommend_names"))


def name_alternatives(exports: DataFrame) -> DataFrame:
    """Low-level names that differ in a single sound from a name that a high-level player bears."""
    return one_sound_apart(_cohort(exports, "low"), _cohort(exports, "high"))


def similar_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternatives to taken favourites among the exported names."""
    return name_alternatives(_exports(spark, base_dir))


def score_extremes(spark: SparkSession, base_dir: str, cohort: str = "low", k: int = 11) -> DataFrame:
    """The k highest- and k lowest-scoring distinct names of a cohort."""
    return R.score_extremes(_cohort(_exports(spark, base_dir), cohort), k)


def cohort_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported rows written as one CSV file with header and read back with declared types."""
    folder = publish(_exports(spark, base_dir), run_folder(spark, "cohort_csv"), fmt="csv",
                     options={"header": "true"}, single_file=True)
    return read_csv(spark, folder, COHORT_EXPORT, header=True)


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs


SCORE_BINS_SQL = (f"SELECT cohort, name, page, level, score, {duck_bin()} AS bin, {duck_label(duck_bin())} AS score_range"
                  " FROM cohort_exports")
SCORE_HISTOGRAM_SQL = (
    f"SELECT bin, {duck_label()} AS score_range, count(*) AS entries FROM"
    f" (SELECT {duck_bin()} AS bin FROM cohort_exports WHERE cohort = 'low') t WHERE bin IS NOT NULL GROUP BY bin")
COHORT_HISTOGRAMS_SQL = (
    f"SELECT cohort, bin, {duck_label()} AS score_range, count(*) AS entries,"
    " count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share FROM"
    f" (SELECT cohort, {duck_bin()} AS bin FROM cohort_exports) t WHERE bin IS NOT NULL GROUP BY cohort, bin")
COHORT_SCORE_SUMMARY_SQL = (
    "SELECT cohort, count(*) AS rows, count(*) FILTER (WHERE u) AS scored, count(DISTINCT name) AS names,"
    " avg(score) FILTER (WHERE u) AS mean_score,"
    " (count(*) FILTER (WHERE u AND score > 0)) / NULLIF(count(*) FILTER (WHERE u), 0) AS positive_share,"
    " (count(*) FILTER (WHERE u AND score >= 0.95)) / NULLIF(count(*) FILTER (WHERE u), 0) AS top_share"
    f" FROM (SELECT *, {USABLE} AS u FROM cohort_exports) t GROUP BY cohort")
FILTER_SCORE_SQL = "SELECT name, score FROM cohort_exports WHERE cohort = 'low' AND score >= 0.95 AND NOT " + duck_nan()
RECOMMEND_NAMES_SQL = (
    "SELECT name FROM cohort_exports WHERE cohort = 'low' AND name IS NOT NULL AND score >= 0.95 AND NOT " + duck_nan() +
    " ORDER BY md5('42:' || coalesce(CAST(page AS VARCHAR), '') || ':' || coalesce(CAST(level AS VARCHAR), '')"
    " || ':' || name), page, level, name LIMIT 50")
SCORE_EXTREMES_SQL = (
    "WITH p AS (SELECT DISTINCT name, score FROM cohort_exports WHERE cohort = 'low' AND name IS NOT NULL"
    " AND score IS NOT NULL AND NOT " + duck_nan() + ")"
    " SELECT 'high' AS side, CAST(row_number() OVER (ORDER BY score DESC, name) AS INTEGER) AS rank, name, score"
    " FROM p QUALIFY rank <= 11"
    " UNION ALL SELECT 'low', CAST(row_number() OVER (ORDER BY score, name) AS INTEGER), name, score FROM p"
    " QUALIFY row_number() OVER (ORDER BY score, name) <= 11")
SIMILAR_NAMES_SQL = """
WITH syllables AS (
  SELECT DISTINCT cohort, name, unicode(name[1]) - 44032 AS a, unicode(name[2]) - 44032 AS b
  FROM cohort_exports WHERE regexp_full_match(name, '[가-힣]{2}')
), sounds AS (
  SELECT cohort, name, [a // 588, a // 28 % 21, a % 28, b // 588, b // 28 % 21, b % 28] AS s FROM syllables
)
SELECT l.name, h.name AS similar_to FROM sounds l JOIN sounds h ON l.cohort = 'low' AND h.cohort = 'high'
WHERE len(list_filter(list_zip(l.s, h.s), lambda p: p[1] <> p[2])) = 1"""
COHORT_CSV_ROUNDTRIP_SQL = "SELECT cohort, name, page, level, score FROM cohort_exports"
COMPARE_COHORTS_SQL = (
    "WITH s AS (SELECT DISTINCT cohort, name, score + 0.0 AS score FROM cohort_exports"
    f" WHERE name IS NOT NULL AND score BETWEEN -1 AND 1 AND NOT {duck_nan()}),"
    " p AS (SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, a.score AS x, b.score AS y"
    " FROM s a JOIN s b ON a.cohort < b.cohort),"
    " g AS (SELECT DISTINCT c.cohort_a, c.cohort_b, s.score AS mark FROM (SELECT DISTINCT cohort_a, cohort_b FROM p) c"
    " JOIN s ON s.cohort IN (c.cohort_a, c.cohort_b)),"
    " d AS (SELECT cohort_a, cohort_b, max(abs("
    "(SELECT avg(CAST(score <= mark AS INTEGER)) FROM s WHERE cohort = cohort_a)"
    " - (SELECT avg(CAST(score <= mark AS INTEGER)) FROM s WHERE cohort = cohort_b))) AS max_gap FROM g GROUP BY ALL)"
    " SELECT cohort_a, cohort_b, (SELECT count(*) FROM s WHERE cohort = cohort_a) AS scores_a,"
    " (SELECT count(*) FROM s WHERE cohort = cohort_b) AS scores_b,"
    " avg(CASE WHEN x > y THEN 1.0 WHEN x = y THEN 0.5 ELSE 0.0 END) AS higher_share, max_gap"
    " FROM p JOIN d USING (cohort_a, cohort_b) GROUP BY ALL")

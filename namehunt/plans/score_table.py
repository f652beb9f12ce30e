"""The per-name score table: which names still need scoring, and merging new scores in.

Exported scores are kept as they are; the classifier runs only on candidate
names that have no usable exported score and are not yet in the table, so a
stopped scoring run resumes with exactly the names it had left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.functions.scores import is_usable_score
from namehunt.operators import candidates as C
from namehunt.operators import name_classifier as N
from namehunt.operators import scoring as S
from namehunt.session import run_folder
from namehunt.sources.files import current_version, publish
from namehunt.sources.tables import read_table
from namehunt.plans._reference_sql import KEPT_CANDIDATES, USABLE, duck_score

SCORE_TABLE = "name string, score double, source string"

def exported_scores(exports: DataFrame, cohort: str = "low") -> DataFrame:
    """Per name, the greatest usable score among the cohort's exported rows."""
    return (exports.where((F.col("cohort") == F.lit(cohort)) & F.col("name").isNotNull()
                          & is_usable_score(F.col("score")))
            .groupBy("name").agg(F.max("score").alias("score")))

def candidate_rows_per_name(raw: DataFrame) -> DataFrame:
    return C.kept_candidates(raw).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))

def unscored(raw: DataFrame, exports: DataFrame, cohort: str = "low") -> DataFrame:
    """Candidate names without a usable exported score, with their kept candidate rows."""
    return candidate_rows_per_name(raw).join(exported_scores(exports, cohort).select("name"), "name", "left_anti")

def unscored_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate names still lacking a usable score: the input of a resumed scoring run."""
    return unscored(read_table(spark, base_dir, "candidate_csv"), read_table(spark, base_dir, "cohort_exports"))

def merge_scores(raw: DataFrame, exports: DataFrame, root: str, factory: S.ClassifierFactory | None = None,
                 cohort: str = "low") -> DataFrame:
    """Add missing names to the score table at ``root`` and return the table.

    Names already in the table are never rescored or overwritten.  New names
    take their exported score when they have one and a classifier score
    otherwise, and the classifier sees each such name once.
    """
    spark = raw.sparkSession
    exported = exported_scores(exports, cohort)
    names = (C.kept_candidates(raw).select("name")
             .unionByName(exports.where((F.col("cohort") == F.lit(cohort)) & F.col("name").isNotNull())
                          .select("name"))
             .distinct())
    folder = current_version(spark, root)
    existing = spark.read.schema(SCORE_TABLE).parquet(folder) if folder else None
    if existing is not None:
        names = names.join(existing.select("name"), "name", "left_anti")
    from_export = names.join(exported, "name").select("name", "score", F.lit("export").alias("source"))
    to_score = names.join(exported.select("name"), "name", "left_anti")
    from_model = S.name_scores(to_score, factory).select("name", "score", F.lit("classifier").alias("source"))
    table = from_export.unionByName(from_model)
    if existing is not None:
        table = existing.unionByName(table)
    return spark.read.schema(SCORE_TABLE).parquet(publish(table, root))

def merge_name_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The completed per-name score table: exported scores kept, classifier scores added."""
    return merge_scores(read_table(spark, base_dir, "candidate_csv"), read_table(spark, base_dir, "cohort_exports"),
                        run_folder(spark, "name_scores"))


def learn_classifier(exports: DataFrame, root: str) -> bool:
    """Learn from the names of the high and low cohorts which are preferred, and store the classifier at ``root``.

    A name in both cohorts is an example of either kind.  Returns whether there were examples of both kinds.
    """
    examples = exports.where(F.col("name").isNotNull() & F.col("cohort").isin("high", "low"))
    weights = N.learn_weights(examples.select("name", (F.col("cohort") == "high").alias("preferred")))
    if weights is not None:
        N.save_classifier(weights, root)
    return weights is not None


def learn_name_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every candidate name, the learned probability that a high-level player would bear it."""
    root = run_folder(spark, "name_classifier")
    if not learn_classifier(read_table(spark, base_dir, "cohort_exports"), root):
        return spark.createDataFrame([], "name string, probability double")
    names = S.distinct_names(C.kept_candidates(read_table(spark, base_dir, "candidate_csv")))
    return N.name_probabilities(names, N.load_classifier(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking the jobs

_EXPORTED = (
    f"exported AS (SELECT name, max(score) AS score FROM cohort_exports WHERE cohort = 'low' AND name IS NOT NULL"
    f" AND {USABLE} GROUP BY name)")
UNSCORED_NAMES_SQL = (
    f"WITH {KEPT_CANDIDATES}, {_EXPORTED} SELECT name, count(*) AS rows FROM kept"
    " WHERE name NOT IN (SELECT name FROM exported) GROUP BY name")
MERGE_NAME_SCORES_SQL = (
    f"WITH {KEPT_CANDIDATES}, {_EXPORTED}, names AS (SELECT name FROM kept UNION"
    " SELECT name FROM cohort_exports WHERE cohort = 'low' AND name IS NOT NULL)"
    " SELECT n.name, coalesce(x.score, " + duck_score("n.name") + ") AS score,"
    " CASE WHEN x.score IS NOT NULL THEN 'export' ELSE 'classifier' END AS source"
    " FROM names n LEFT JOIN exported x ON n.name = x.name")

"""Start the jobs from the command line: ``python -m namehunt JOB --input FOLDER... --output FOLDER``.

Under ``spark-submit`` the same arguments follow ``namehunt/__main__.py``.  Each job
reads what earlier ones wrote and publishes a new version of its own output, which
takes the place of the earlier one.  A job that fails ends the run.
"""

from __future__ import annotations

import argparse
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.operators import candidates as C
from namehunt.operators import reports as R
from namehunt.operators import scoring as S
from namehunt.operators.name_classifier import WEIGHTS, load_classifier
from namehunt.plans import character_jobs, entry_reports, fetch_jobs, report_jobs, topic_jobs
from namehunt.plans.score_table import learn_classifier
from namehunt.schemas import CANDIDATE, SCORED_CANDIDATE, TOPIC_RECORD
from namehunt.session import build_session, checkpoint_dir, run_folder
from namehunt.sources.files import publish, publish_report, read_current, read_if_written
from namehunt.sources.tables import read_table, table_path
from namehunt.sources.topic import send_unsent, write_messages_kafka
from namehunt.streaming.topic_stream import LIVE_CANDIDATE, ingest_live, read_topic_stream_kafka

KAFKA = "kafka://"


def _topic(spark: SparkSession, inputs: list[str]) -> DataFrame:
    """Records of all inputs: folders with a ``rank_topic`` table, and outputs of the collect job."""
    found = [read_current(spark, folder, TOPIC_RECORD) for folder in inputs]
    tables = [read_table(spark, folder, "rank_topic") if own is None else own for folder, own in zip(inputs, found)]
    return reduce(DataFrame.unionByName, tables)


def _current(spark: SparkSession, folder: str, schema, **kw) -> DataFrame:
    table = read_current(spark, folder, schema, **kw)
    if table is None:
        raise FileNotFoundError(f"no job has published to {folder} yet")
    return table


def collect(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Send one message for each page of the fetch log, as UTF-8 bytes without a key.

    ``output`` is a folder, or ``kafka://SERVERS/TOPIC``.  What was sent to a topic is
    noted in the shared folder, and a later run sends only the rest.
    """
    fetches = spark.read.parquet(*(table_path(folder, "api_fetches") for folder in inputs))
    value = F.encode("value", "UTF-8")
    if output.startswith(KAFKA):
        servers, topic = output.removeprefix(KAFKA).split("/")
        return send_unsent(fetch_jobs.page_messages(fetches).withColumn("value", value),
                           os.path.join(checkpoint_dir(spark), "sent", topic),
                           lambda messages: write_messages_kafka(messages, servers, topic))
    empty = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD}
    records = fetch_jobs.page_messages(fetches).select(*(empty | {"value": value.alias("value")}).values())
    publish(records, output)
    return _current(spark, output, TOPIC_RECORD)


def ingest(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Low-level characters with two-character names from the topic, as a headerless CSV folder.

    With ``kafka://SERVERS/TOPIC`` as the only input, the candidates of records that are
    new since the last run are added to a table in ``output``.
    """
    if inputs[0].startswith(KAFKA):
        source, = inputs
        return ingest_live(read_topic_stream_kafka(spark, *source.removeprefix(KAFKA).split("/")), output)
    return topic_jobs.ingest(_topic(spark, inputs), output)


def _candidates(spark: SparkSession, inputs: list[str]) -> DataFrame:
    def ingested(folder: str) -> DataFrame:
        live = read_if_written(spark, os.path.join(folder, "live"), LIVE_CANDIDATE)
        return _current(spark, folder, CANDIDATE, fmt="csv") if live is None else live.select(*CANDIDATE.names)

    return reduce(DataFrame.union, map(ingested, inputs))


def plan(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """The pages that the fetch log still lacks, with their request URLs."""
    fetches = spark.read.parquet(*(table_path(folder, "api_fetches") for folder in inputs))
    return publish_report(fetch_jobs.missing_requests(fetches), output)


def _exports(spark: SparkSession, inputs: list[str]) -> DataFrame:
    return reduce(DataFrame.union, (read_table(spark, folder, "cohort_exports") for folder in inputs))


def learn(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Learn from scored exports which names high-level players prefer; the score job can use the result."""
    if not learn_classifier(_exports(spark, inputs), output):
        raise ValueError("learning needs names of both the high and the low cohort")
    return _current(spark, output, WEIGHTS)


def score(spark: SparkSession, inputs: list[str], output: str, classifier: str | None = None) -> DataFrame:
    """Every candidate of the ingest job with its name's score, highest first.

    ``classifier`` is the output of the learn job; without it, a stand-in gives the scores.
    """
    factory = None if classifier is None else load_classifier(spark, classifier)
    scored = S.score_rows(_candidates(spark, inputs), factory).select("name", "page", "level", "score")
    return publish_report(scored, output, S.by_score())


def open_syllables(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """The candidates whose name has only open syllables."""
    return publish_report(C.open_syllable_rows(_candidates(spark, inputs)), output)


def histograms(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Scores of the low, high and open-syllable cohorts of the topic, counted in bins."""
    cohorts = S.materialize(entry_reports.topic_cohorts(_topic(spark, inputs)))
    return publish_report(R.cohort_histograms(S.score_rows(cohorts), with_labels=False), output)


def recommend(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """A repeatable sample of 50 scored candidates with a score of at least 0.95."""
    tables = (_current(spark, os.path.join(folder, "table"), SCORED_CANDIDATE) for folder in inputs)
    return publish_report(R.seeded_sample(R.filter_score(reduce(DataFrame.union, tables), 0.95), 50, 42), output)


def shortlist(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """For each world, the best-scored names that will be released there."""
    records = reduce(DataFrame.unionByName, (read_table(spark, folder, "rank_topic") for folder in inputs))
    names = character_jobs.shortlists(records, _exports(spark, inputs))
    return publish_report(names, output, [F.col("world_name"), F.col("place")])


def alternatives(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Low-level names that differ in a single sound from a high-level player's name."""
    return publish_report(report_jobs.name_alternatives(_exports(spark, inputs)), output)


def run_all(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """All jobs in turn, each with its own folder below ``output``; returns what was written.

    One row for each output: its rows, and its distinct names if it has any.
    """
    to = lambda name: os.path.join(output, name)
    topic = [*inputs, to("messages")]
    written = {"messages": collect(spark, inputs, to("messages")),
               "candidates": ingest(spark, topic, to("candidates")),
               "scored": score(spark, [to("candidates")], to("scored")),
               "open_candidates": open_syllables(spark, [to("candidates")], to("open_candidates")),
               "histograms": histograms(spark, topic, to("histograms")),
               "recommended": recommend(spark, [to("scored")], to("recommended"))}
    counts = [table.agg(F.lit(name).alias("output"), F.count("*").alias("rows"), (
        F.countDistinct("name") if "name" in table.columns else F.lit(None).cast("bigint")).alias("names"))
        for name, table in written.items()]
    return reduce(DataFrame.union, counts)


JOBS = {"collect": collect, "ingest": ingest, "score": score, "open-syllables": open_syllables,
        "histograms": histograms, "recommend": recommend, "all": run_all, "plan": plan, "learn": learn,
        "shortlist": shortlist, "alternatives": alternatives}


def run_all_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain over the tables in ``base_dir``, written below the shared folder."""
    return run_all(spark, [base_dir], run_folder(spark, "all-jobs"))


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="namehunt", description="Find, score and recommend character names.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", nargs="+", required=True, help="folders of tables or of earlier jobs' outputs")
    parser.add_argument("--output", required=True, help="folder to publish to")
    parser.add_argument("--classifier", help="output of the learn job, for the score job")
    chosen = parser.parse_args(arguments)
    if chosen.classifier and chosen.job != "score":
        parser.error("only the score job takes a classifier")
    extra = {"classifier": chosen.classifier} if chosen.classifier else {}
    JOBS[chosen.job](build_session(), chosen.input, chosen.output, **extra).show(20, truncate=False)

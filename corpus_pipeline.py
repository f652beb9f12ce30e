"""From raw documents to a mixed and encoded training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is stored before the next stage reads
it.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from namehunt.llm import byte_bpe, exact_dedup, ngram_join, source_mixing, toxicity
from namehunt.llm.inputs import fresh_name, numbered_rows, read_documents, tokenizer_file, written
from namehunt.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    score = fresh_name(docs, "score")
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.score_toxicity(docs, labels, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; white space makes no difference."""
    return exact_dedup.EqualTexts(docs).distinct()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word n-grams: the one with the smallest id.

    One without an id stays only if no document of the group has any.
    """
    row = fresh_name(docs, "row")
    # Ids can be repeated or missing, so rows are told apart by a number of their own.
    docs = numbered_rows(docs, row)
    groups = ngram_join.join_similar(docs, ngram_join.Similarity(words=5, percent=80), doc_id=row)
    linked = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias(row), "component_id"), "linked")
    members = linked.union(linked.select("component_id", "component_id").distinct()).join(
        docs.select(row, F.col("doc_id").alias("id")), row)
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col(row))
    first = members.groupBy("component_id").agg(F.min(order)[row].alias("first"))
    dropped = written(members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row), "near-copies")
    return docs.join(dropped, row, "left_anti").drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order in which each source keeps its target weight.

    The order is that of the stored files and of the rows in them.
    """
    slot, place = fresh_name(docs, "slot"), fresh_name(docs, "place")
    return source_mixing.mix(docs, slot=slot, place=place).orderBy(slot, place).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its ``file`` and ``row`` in the mixed order.

    Both are null for documents that do not come from files.
    """
    try:
        docs.select("_metadata.file_name")
        stored = True
    except AnalysisException:
        stored = False
    order = {"file": F.col("_metadata.file_name") if stored else F.lit(None).cast("string"),
             "row": F.col("_metadata.row_index") if stored else F.lit(None).cast("long")}
    placed = docs.select("doc_id", "source", "text", *(column.alias(name) for name, column in order.items()))
    encoded = byte_bpe.encode(placed, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("file", "row", "doc_id", "source",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one gives."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

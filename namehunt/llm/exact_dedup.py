"""Exact deduplication of texts by naming their blocks with integers.

Two texts are equal when they are identical after each run of white space is
replaced by one space.  Every text is cut into blocks of a fixed size, and the
distinct blocks are sorted and named with integers.  Adjacent names are then
paired and the distinct pairs named in the same way, until one name is left for
each document.  Equal names mean equal texts: unlike a hash, a name cannot be
shared by two texts.

Texts are shuffled once, to find the distinct blocks, and copies within a task
are merged before that.  The names find their way back to the documents by a
hash of the block; blocks that share a hash are named by their full text.

Names are worked out over distinct values, so a text with many copies costs no
more than another.  Joining them back to the copies is an ordinary join of two
stored tables, whose crowded keys adaptive execution splits.

A null text counts as empty, and empty texts are equal.  Very long texts only
add levels of names.  Columns of any name are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from namehunt.llm.inputs import fresh_name, numbered_rows, read_documents, whole_text, written

BLOCK_CHARS = 4096
#: Stands for the missing right half of a pair.
NO_NAME = -1


def one_spaced(text: str | Column) -> Column:
    """The whole text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", " ")


def block_hash(block: str) -> Column:
    return F.xxhash64(block)


def names_of(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values``, each with an integer ``name``.

    They are dealt out by their hash and sorted within each task, so no values are sent to the driver.
    """
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def with_names(rows: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with the name of their values."""
    return rows.join(written(names_of(rows.select(*by)), "pair-names"), by).drop(*by)


def with_block_names(rows: DataFrame) -> DataFrame:
    """Replace the text in ``block`` with its name, without shuffling the texts of all rows for it."""
    rows = rows.withColumn("hash", block_hash("block"))
    names = written(names_of(rows.select("block", "hash")).select("hash", "name"), "block-names")
    unclear = written(names.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    if unclear.isEmpty():
        return rows.drop("block").join(names, "hash").drop("hash")
    clear = rows.drop("block").join(names.join(unclear, "hash", "left_anti"), "hash").drop("hash")
    others = with_names(rows.join(unclear, "hash", "left_semi").drop("hash"), ["block"])
    # Names below that of a missing half are free.
    return clear.unionByName(others.withColumn("name", NO_NAME - 1 - F.col("name")))


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Name each ``text``, found by its ``row``: equal texts, and only they, get equal ``level`` and ``name``.

    The column ``id`` is passed on.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.char_length("text") <= block_chars, F.array("text")).otherwise(cut)
    # Counted before they are taken apart; else each block would carry all blocks of its text along.
    # No text is without blocks; the outer form spares Spark a filter for that, which would cut the texts twice.
    counted = texts.select("row", "id", blocks.alias("cut")).select("row", "id", "cut", F.size("cut").alias("blocks"))
    placed = counted.select("row", "id", "blocks", F.posexplode_outer("cut").alias("at", "block"))
    level = written(with_block_names(placed), "names")
    longest = level.agg(F.max("blocks")).first()[0] or 0
    named, height = [], 0
    while True:
        named.append(level.where("blocks = 1").select("row", "id", F.lit(height).alias("level"), "name"))
        if longest <= 1:
            break
        half = lambda side: F.max(F.when(F.col("at") % 2 == side, F.col("name")))
        pairs = level.where("blocks > 1").groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.first("id").alias("id"), F.ceil(F.first("blocks") / 2).alias("blocks"), half(0).alias("left"),
            F.coalesce(half(1), F.lit(NO_NAME)).alias("right"))
        level = written(with_names(pairs, ["left", "right"]), "names")
        longest, height = -(-longest // 2), height + 1
    result = named[0]
    for more in named[1:]:
        result = result.union(more)
    return result


class EqualTexts:
    """The groups of equal texts in ``docs``.

    ``groups`` says for each row how many equals it has, itself included, and which
    of them stays: the one with the smallest id, the first of equal ids, and one
    without an id only if no row has any.
    """

    def __init__(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS):
        self.row, self.doc_id, self.text = fresh_name(docs, "row"), doc_id, text
        self.docs = numbered_rows(docs, self.row)
        named = name_texts(self.docs.select(F.col(self.row).alias("row"), F.col(doc_id).alias("id"),
                                            one_spaced(text).alias("text")), block_chars)
        order = F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))
        groups = written(named.groupBy("level", "name").agg(F.min(order).alias("first"),
                                                            F.count("*").alias("group_size")), "groups")
        self.groups = named.join(groups, ["level", "name"]).select(
            F.col("row").alias(self.row), "group_size", F.col("first.id").alias("keep_id"),
            (F.col("row") == F.col("first.row")).alias("kept"))

    def classes(self) -> DataFrame:
        """One row per document: its id, the id that stays, the group's size, whether it stays, and its digest."""
        digests = self.docs.select(F.col(self.row), F.col(self.doc_id).alias("doc_id"),
                                   F.sha2(one_spaced(self.text), 256).alias("text_sha256"))
        return digests.join(self.groups, self.row).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

    def distinct(self) -> DataFrame:
        """The documents that stay, with all their columns."""
        dropped = written(self.groups.where("NOT kept").select(self.row), "copies")
        return self.docs.join(dropped, self.row, "left_anti").drop(self.row)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equals stays."""
    return EqualTexts(read_documents(spark, folder).select("doc_id", "text")).classes()

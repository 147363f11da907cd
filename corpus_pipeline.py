"""The corpus pipeline: from raw documents to a weighted mix for language-model training.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that go on to the next.
``source_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import benchmark_matches
from churnscope.llm.line_dedup import drop_lines, repeated_lines
from churnscope.llm.mixing import mix_sources
from churnscope.llm.near_duplicates import near_duplicates
from churnscope.llm.storage import read_table, stored
from churnscope.llm.toxicity import score_toxicity


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without those that ``gone`` names; documents without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    scores = score_toxicity(docs, read_table(spark, source_dir, "labels"))
    return _without(docs, scores.where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line."""
    return drop_lines(docs, repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, source_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each.

    Documents without an id take part like all others, and different documents with one id each get
    their own number.  Rows that are equal in every column become one, with the copies of all of them.
    """
    docs = docs.drop("copies")
    content = F.xxhash64(*(F.col(name) for name in docs.columns if name != "doc_id"))
    docs = docs.withColumn("_row", F.struct("doc_id", content.alias("content")))
    taken = (mix_sources(docs.select(F.col("_row").alias("doc_id"), "source", "text")).where("copies > 0")
             .groupBy(F.col("doc_id").alias("_row")).agg(F.sum("copies").cast("int").alias("copies")))
    return docs.join(taken, "_row").dropDuplicates(["_row"]).drop("_row")


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines),
          ("near duplicates", drop_near_duplicates), ("benchmark leaks", drop_benchmark_leaks),
          ("source mix", mix)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is stored before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

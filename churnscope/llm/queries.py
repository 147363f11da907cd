"""Jobs over a folder of tables, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import (alignment, decontamination, language_id, line_dedup, mixing, near_duplicates,
                            repeated_spans, scaled_sketch, token_counts, toxicity, url_blocks, warc)
from churnscope.llm.storage import read_table

#: Block and allow rules for page addresses: verdict, host, path.
URL_RULES = (url_blocks.Rule("block", "net", "/"), url_blocks.Rule("allow", "example.net", "/en/"),
             url_blocks.Rule("block", "example.com", "/de/"), url_blocks.Rule("allow", "org", "/fr/"))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document line under the 50k byte-pair vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.section_token_counts(read_table(spark, source_dir, "documents"), ranks)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block or allow each page address."""
    return url_blocks.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy of it."""
    return scaled_sketch.compare_with_edits(read_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose word shingles are at least 75% the same."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every page in web archives and read the records back."""
    return warc.archive_round_trip(read_table(spark, source_dir, "pages"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_matches(read_table(spark, source_dir, "documents"),
                                             read_table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_toxicity(read_table(spark, source_dir, "documents"),
                                   read_table(spark, source_dir, "labels"))


def repeated_text_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once."""
    return repeated_spans.remove_repeated_spans(read_table(spark, source_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two vocabularies in ``TOKENIZER_DIR`` cut each document, and how usual its token links are."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.identify_languages(read_table(spark, source_dir, "documents"))

"""One function per published query: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.llm import (
    credentials, decontaminate, katz, mixing, near_dedup, pii, quality, repeats, reputation, sharding, wrappers,
)
from aislehouse.llm.tables import corpus_table


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(corpus_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and where it starts."""
    return decontaminate.leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.document_shards(corpus_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_text(corpus_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; the vocabulary comes from the folder ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return credentials.secrets_report(corpus_table(spark, tables_dir, "documents"), ranks)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by four-word shingles."""
    return near_dedup.near_duplicates(corpus_table(spark, tables_dir, "documents"), width=4)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere too."""
    return repeats.remove_repeats(corpus_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rule or host reputation."""
    return reputation.judge_pages(corpus_table(spark, tables_dir, "pages"), corpus_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of every document."""
    return quality.quality_ledger(corpus_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling weight, probability and draw of every document."""
    return mixing.mixing_weights(corpus_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of six in seven of them, chosen by id.

    A document without an id has no remainder, so the model learns from it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return katz.katz_scores(corpus_table(spark, tables_dir, "documents"), ~F.coalesce(held_out, F.lit(False)))

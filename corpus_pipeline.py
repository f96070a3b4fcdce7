"""From raw documents to training shards, stage by stage.

Quality rules first, since they are cheap and leave less to compare; then one
document of each near-duplicate group; then no document that gives away a
benchmark; then a sample in the target mix; and last its shuffle into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.llm import decontaminate, mixing, near_dedup, quality, sharding
from aislehouse.llm.tables import corpus_table, stored


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule in force."""
    return quality.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return decontaminate.drop_leaking(docs, corpus_table(spark, sf_dir, "benchmark"))


def sample_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics are in the target mix."""
    return mixing.sample_to_mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its row number, shard and slot."""
    return sharding.shuffle_into_shards(docs, "doc_id", [F.crc32(F.col("text").cast("binary"))])


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("target mix", sample_target_mix),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``.

    What each stage keeps is written to the shared folder before the next one
    reads it, so a lost executor never sets the run back by more than a stage.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

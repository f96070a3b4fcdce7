"""Audits of the landed feeds: inventory, lateness, resends, null spellings, and what became of each record."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.text import trim_blanks
from aislehouse.operators.silver import pos_first_versions
from aislehouse.schemas import POS_FIELD_NAMES


def landed_file_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per landed file of each feed: landing time (earliest) and record count."""
    parts = [df.select("landing_file", F.lit(feed).alias("feed"), "landed_at") for feed, df in feeds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("landing_file", "feed").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records"))


def late_arrival_report(bronze_pos: DataFrame, bronze_iot: DataFrame) -> DataFrame:
    """Rows per feed and whole days between the event day and the day its file landed."""
    pos = bronze_pos.select(F.lit("pos").alias("feed"),
                            F.date_diff(F.to_date("landed_at"), F.col("transaction_date")).alias("lag_days"))
    iot = bronze_iot.select(F.lit("iot").alias("feed"),
                            F.date_diff(F.to_date("landed_at"), F.to_date("events_ts")).alias("lag_days"))
    return pos.unionByName(iot).groupBy("feed", F.col("lag_days").cast("int").alias("lag_days")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def resend_audit(bronze_pos: DataFrame) -> DataFrame:
    """Sales ids sent more than once: copies, files, distinct versions, first file, changed."""
    keyed = bronze_pos.where(F.col("transaction_id").isNotNull())
    g = keyed.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*POS_FIELD_NAMES)).alias("versions"),
        F.min_by("source_file", F.struct("landed_at", "source_file")).alias("first_file"),
    )
    return g.where(F.col("copies") > 1).select("*", (F.col("versions") > 1).alias("changed"))


# Spellings of a missing value to profile; "n/a" is profiled but is not a null token.
PROFILED_TOKENS: list[tuple[str, bool]] = [("", True), ("NULL", True), ("null", True), ("N/A", True),
                                            ("n/a", False)]


def null_token_profile(lines: DataFrame) -> DataFrame:
    """How often each field of the sales feed is spelled as each missing-value token.

    One aggregation pass counts all 19 x 5 combinations; the single result row
    is unpivoted and zero counts dropped.
    """
    aggs, cells = [], []
    for i, name in enumerate(POS_FIELD_NAMES):
        for j, (tok, is_null) in enumerate(PROFILED_TOKENS):
            alias = f"_c{i}_{j}"
            aggs.append(F.count_if(trim_blanks(F.col(name)) == tok).alias(alias))
            cells.append(F.struct(F.lit(name).alias("column_name"), F.lit(tok).alias("token"),
                                  F.col(alias).alias("occurrences"), F.lit(is_null).alias("is_null_token")))
    return lines.agg(*aggs).select(F.explode(F.array(*cells)).alias("_r")).select("_r.*") \
        .where(F.col("occurrences") > 0)


def layer_reconciliation(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """What became of the landed records of each feed, per landing day.

    ``feeds`` has for each feed a frame of its records and the name of their key.
    The frame has ``landed_at``, the key, ``loaded`` (the record reached bronze)
    and ``eligible`` (silver may take it).  Silver takes each key from its
    earliest eligible record, and every record without a key.
    """
    parts = []
    for feed, (records, key) in feeds.items():
        day, eligible = F.to_date("landed_at").alias("landed_on"), F.col("loaded") & F.col("eligible")
        counts = records.groupBy(day).agg(
            F.count(F.lit(1)).alias("landed"), F.count_if("loaded").alias("loaded"),
            F.count_if(eligible & F.col(key).isNull()).alias("inserted"))
        firsts = records.where(eligible & F.col(key).isNotNull()).groupBy(key).agg(F.min("landed_at").alias("landed_at")) \
            .groupBy(day).agg(F.lit(0).alias("landed"), F.lit(0).alias("loaded"), F.count(F.lit(1)).alias("inserted"))
        parts.append(counts.unionByName(firsts).select(F.lit(feed).alias("feed"), "*"))
    totals = reduce(DataFrame.unionByName, parts).groupBy("feed", "landed_on").agg(
        *[F.sum(c).alias(c) for c in ("landed", "loaded", "inserted")])
    return totals.select("feed", "landed_on", "landed", (F.col("landed") - F.col("loaded")).alias("rejected"),
                         "loaded", "inserted", (F.col("loaded") - F.col("inserted")).alias("not_inserted"))


# A day's mart is first built at midnight this many days later, when the next day's regular files are in.
MART_BUILT_AFTER = 2


def late_arrival_merge_impact(bronze_pos: DataFrame) -> DataFrame:
    """Per store and day: sales lines that landed after that day's mart was first built, and what they changed.

    Only lines that silver takes (the first version of their sale) change the mart.
    """
    built = F.date_add("transaction_date", MART_BUILT_AFTER).cast("timestamp_ntz")
    is_late, keys = F.col("landed_at") >= built, ["store_id", "transaction_date"]
    sent = bronze_pos.where(is_late).groupBy(*keys).agg(F.count(F.lit(1)).alias("late_lines"))
    used = ["transaction_id", *keys, "total_amount", "landed_at", "source_file", "record_index"]
    merged = pos_first_versions(bronze_pos.select(*used)).where(is_late).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("merged_lines"), F.count_distinct(F.to_date("landed_at")).alias("rebuild_days"),
        F.sum("total_amount").alias("late_revenue"), F.max("landed_at").alias("last_landed_at"))
    merged = merged.select(*[F.col(c).alias(f"_{c}") if c in keys else c for c in merged.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    return sent.join(merged, same, "left").select(
        *keys, "late_lines", F.coalesce("merged_lines", F.lit(0)).alias("merged_lines"),
        F.coalesce("rebuild_days", F.lit(0)).alias("rebuild_days"), "late_revenue", "last_landed_at")

"""Incremental refresh of the daily sales mart: only days that silver changed are built anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.plans import marts
from aislehouse.schemas import struct
from aislehouse.sources import tables
from aislehouse.streaming.layout import Layout
from aislehouse.streaming.merge import BATCH, KEYS, SILVER_STORED, read_silver

DAY = "report_date"


def _is_in(day: Column, days: list[dt.date | None]) -> Column:
    """Whether ``day`` is one of ``days``; sales without a date have a day of their own."""
    known = [d for d in days if d is not None]
    return F.coalesce(day.isin(known), F.lit(None in days))


def changed_days(spark: SparkSession, layout: Layout, since: str) -> list[dt.date | None]:
    """Days of the sales rows that silver gained, or replaced, after its batch ``since``.

    At most one value for each calendar day comes to Spark's driver.
    """
    rows, key = tables.read(spark, layout.silver("pos"), SILVER_STORED["pos"]), KEYS["pos"]
    changed = rows.where(F.col(BATCH) > since).select("transaction_date")
    if tables.exists(spark, layout.replaced("pos")):
        gone = tables.read(spark, layout.replaced("pos"), struct((key, T.StringType()), (BATCH, T.StringType())))
        gone = gone.where(F.col(BATCH) > since).select(key, F.col(BATCH).alias("_since"))
        changed = changed.unionByName(rows.join(gone, key).where(F.col(BATCH) < F.col("_since")).select("transaction_date"))
    return [r[0] for r in changed.distinct().collect()]


def refresh_daily_sales(spark: SparkSession, layout: Layout, as_of: dt.date | None = None) -> DataFrame:
    """Bring the stored daily sales mart up to date and return it, with ``rebuilt`` for the days built anew.

    The mart is partitioned by day.  Days that silver changed since the last refresh
    are aggregated again and overwrite their partitions; all others stay as they are.
    The position in silver moves last, so a refresh cut short builds the same days
    again, and one with nothing new to read builds none.
    """
    path, state = layout.gold("daily_sales_by_day"), layout.state("daily_sales_refreshed")
    position = tables.read(spark, state, struct(("upto", T.StringType()))).first() if tables.exists(spark, state) else None
    newest = max(tables.folders(spark, layout.silver("pos"), f"{BATCH}="), default="")
    silver = read_silver(spark, layout, "pos")
    days = None if position is None else changed_days(spark, layout, position["upto"]) if newest > position["upto"] else []
    if days is None or days:
        mart = marts.daily_sales(silver if days is None else silver.where(_is_in(F.col("transaction_date"), days)), as_of)
        if days is not None:
            # A day that lost all its sales keeps an empty row, or its old partition would stay.
            listed = spark.createDataFrame([(d,) for d in days], struct((DAY, T.DateType())))
            empty = listed.join(mart.select(F.col(DAY).alias("_day")), F.col(DAY).eqNullSafe(F.col("_day")), "left_anti")
            mart = mart.unionByName(empty, allowMissingColumns=True)
        mart.hint("rebalance", F.col(DAY)).write.mode("overwrite").partitionBy(DAY) \
            .option("partitionOverwriteMode", "static" if days is None else "dynamic").parquet(path)
    spark.createDataFrame([(newest,)], struct(("upto", T.StringType()))).coalesce(1).write.mode("overwrite").parquet(state)
    schema = marts.daily_sales(silver, as_of).schema
    stored = spark.read.schema(schema).parquet(path).where("total_transaction_done IS NOT NULL").select(schema.names)
    rebuilt = F.lit(True) if days is None else _is_in(F.col(DAY), days)
    return marts.ordered(stored.withColumn("rebuilt", rebuilt), DAY, "store_id")

"""One rerunnable refresh of the whole lakehouse: landed files to bronze, silver and gold.

Each step remembers its progress, so running the refresh again only does new
work: bulk loads skip files already in bronze, merges resume from their
checkpoints, and the marts are rebuilt whole from silver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.plans import marts
from aislehouse.sources import tables
from aislehouse.streaming import ingest as I
from aislehouse.streaming import merge as M
from aislehouse.streaming.layout import Layout

MARTS = {
    "daily_sales": (("pos",), lambda silver: marts.daily_sales(silver["pos"])),
    "gross_margin": (("pos", "erp"), lambda silver: marts.gross_margin(silver["pos"], silver["erp"])),
    "sensor_daily": (("iot",), lambda silver: marts.sensor_daily(silver["iot"])),
}


def refresh(spark: SparkSession, landed: Mapping[str, DataFrame], layout: Layout, load_id: str) -> DataFrame:
    """Load ``landed`` records (feed -> landed-record frame), merge them, rebuild the marts.

    Returns the row count of every table, one row per table, as a lazy frame.
    """
    for feed, records in landed.items():
        I.bulk_load(spark, records, layout, feed, load_id)
    for feed in landed:
        M.run_merge(spark, feed, layout)
    silver = {feed: M.read_silver(spark, layout, feed) for feed in landed}
    built = []
    for name, (needs, build) in MARTS.items():
        if all(f in silver for f in needs):
            tables.replace(build(silver), layout.gold(name))
            built.append(name)
    return table_counts(spark, layout, list(landed), built)


def refresh_from_files(spark: SparkSession, landing_root: str, layout: Layout,
                       feeds: tuple[str, ...] = ("pos", "iot", "erp")) -> DataFrame:
    """The same refresh from landing folders: each feed's file stream catches up with every
    newly landed file and stops, then the merges and marts run as in :func:`refresh`.

    Streams and merges keep their positions in checkpoints under ``layout``, so
    a rerun loads, merges and counts only what landed since.
    """
    for feed in feeds:
        I.catch_up(spark, feed, landing_root, layout)
    for feed in feeds:
        M.run_merge(spark, feed, layout)
    silver = {feed: M.read_silver(spark, layout, feed) for feed in feeds}
    built = []
    for name, (needs, build) in MARTS.items():
        if all(f in silver for f in needs):
            tables.replace(build(silver), layout.gold(name))
            built.append(name)
    return table_counts(spark, layout, list(feeds), built)


def table_counts(spark: SparkSession, layout: Layout, feeds: list[str], gold: list[str]) -> DataFrame:
    """``layer, table, rows`` for the bronze, quarantine, silver and gold tables of a layout."""
    parts = []
    for feed in feeds:
        parts.append(("bronze", feed, I.read_bronze(spark, layout, feed)))
        parts.append(("quarantine", feed, I.read_quarantine(spark, layout, feed)))
        parts.append(("silver", feed, M.read_silver(spark, layout, feed)))
    for name in gold:
        parts.append(("gold", name, spark.read.parquet(layout.gold(name))))
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows") for layer, table, df in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out

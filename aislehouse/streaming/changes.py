"""Change feeds over the bronze tables.

A bronze change feed is append-only: every new
bronze row is an ``INSERT`` that is not half of an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislehouse.schemas import BRONZE_ERP, BRONZE_IOT, BRONZE_POS, names
from aislehouse.sources import tables
from aislehouse.streaming.ingest import LOAD, read_bronze, read_loads
from aislehouse.streaming.layout import Layout
from aislehouse.streaming.merge import commit_stream, consumed_loads, loads_in


PUBLISHED = {"pos": BRONZE_POS, "iot": BRONZE_IOT, "erp": BRONZE_ERP}


def as_changes(bronze: DataFrame, feed: str = "pos") -> DataFrame:
    """Bronze rows of a feed as append-only changes (``_action`` INSERT, ``_is_update`` false)."""
    return bronze.select(*names(PUBLISHED[feed]), F.lit("INSERT").alias("_action"), F.lit(False).alias("_is_update"))


def start_change_feed(spark: SparkSession, layout: Layout, sink_path: str, checkpoint: str,
                      trigger: dict | None = None, feed: str = "pos") -> StreamingQuery:
    """Publish new bronze rows of a feed as a change stream to ``sink_path``.

    The stream follows the commit records of the feed's loads and publishes
    each load whole, into the folder ``load=<id>``.  A load that is published
    already is left as it is, so no row appears twice after a restart.
    """
    def each_batch(commits: DataFrame, batch_id: int) -> None:
        for load in loads_in(commits):
            out = f"{sink_path}/{LOAD}={load}"
            if not tables.has_files(spark, out):
                as_changes(read_loads(spark, layout, feed, [load]), feed).write.mode("overwrite").parquet(out)

    return commit_stream(spark, layout, feed).writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def pending_changes(spark: SparkSession, layout: Layout, feed: str = "pos") -> DataFrame:
    """Bronze rows of the loads the merge of a feed has not consumed yet, without consuming them.

    This is a batch read against the merge's record of consumed loads, so
    running it moves no stream position.
    """
    pending = read_bronze(spark, layout, feed).join(consumed_loads(spark, layout, feed), LOAD, "left_anti")
    return as_changes(pending, feed)

"""Triggered merges of committed bronze loads into silver, resumable from a checkpoint.

A merge streams the commit records of a feed's loads and reads those loads
whole, so it never sees half a load or one load twice.  Each micro-batch of
loads is merged in ``foreachBatch``:

* new sales and sensor rows go to the folder ``batch=<id>`` of the silver
  table.  Where such a row comes from an earlier version than the row silver
  holds, the key is also written to the table of replaced keys, and readers
  leave out rows with that key from older batches.  A batch is matched against
  older batches only, so one cut short writes the same rows when it runs again;
* purchase orders are updated in place: each batch rewrites only the hash
  buckets of ``order_id`` it touches (see :mod:`aislehouse.streaming.order_table`).

Stopping the query at any point and starting it again on the same
checkpoint resumes with the first uncommitted batch.  Change feeds and merges
of one table must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aislehouse.operators.merge import (
    SILVER_IOT_KEPT, SILVER_POS_KEPT, iot_change_effects, merge_iot_batch, merge_pos_batch, pos_change_effects,
)
from aislehouse.schemas import SILVER_IOT, SILVER_POS, names, struct
from aislehouse.sources import tables
from aislehouse.streaming.ingest import ANY_AGE, COMMITS, LOAD, read_bronze, read_loads
from aislehouse.streaming.layout import Layout
from aislehouse.streaming.order_table import change_orders, merge_orders, read_orders

BATCH = "batch"
PUBLISHED = {"pos": SILVER_POS, "iot": SILVER_IOT}
SILVER_STORED = {
    "pos": T.StructType(list(SILVER_POS_KEPT.fields)).add(BATCH, T.StringType(), True),
    "iot": T.StructType(list(SILVER_IOT_KEPT.fields)).add(BATCH, T.StringType(), True),
}
KEYS = {"pos": "transaction_id", "iot": "event_id"}
MERGES = {"pos": merge_pos_batch, "iot": merge_iot_batch}
CHANGES = {"pos": pos_change_effects, "iot": iot_change_effects}
TWO_MINUTES = {"processingTime": "2 minutes"}
# Loads merged in one batch, at most; the rest wait for the next one.
LOADS_PER_BATCH = 100

# Called inside the batch with the rows it added to silver, the rows those replaced (None if there are
# none) and the batch id.
OnChange = Callable[[DataFrame, DataFrame | None, int], None]


def _batch_folder(batch_id: int) -> str:
    return f"m{batch_id:012d}"


def consumed_path(layout: Layout, feed: str) -> str:
    return layout.state(f"merge_{feed}_consumed")


def consumed_loads(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """Loads the merge of ``feed`` has consumed."""
    schema = struct((LOAD, T.StringType()), (BATCH, T.StringType()))
    return tables.read(spark, consumed_path(layout, feed), schema).select(LOAD).distinct()


# ---- sales and sensor events -----------------------------------------------------------------

def current_rows(spark: SparkSession, layout: Layout, feed: str, before: str | None = None) -> DataFrame:
    """Stored silver rows in force (those before the batch folder ``before``)."""
    key, schema = KEYS[feed], SILVER_STORED[feed]
    rows = tables.read(spark, layout.silver(feed), schema)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    if not tables.exists(spark, layout.replaced(feed)):
        return rows
    gone = tables.read(spark, layout.replaced(feed), struct((key, T.StringType()), (BATCH, T.StringType())))
    if before is not None:
        gone = gone.where(F.col(BATCH) < before)
    gone = gone.select(F.col(key).alias("_key"), F.col(BATCH).alias("_since"))
    return rows.join(gone, (F.col(key) == F.col("_key")) & (F.col(BATCH) < F.col("_since")), "left_anti")


def read_silver(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """The current silver rows of a feed, in the published columns."""
    if feed == "erp":
        return read_orders(spark, layout)
    return current_rows(spark, layout, feed).select(*names(PUBLISHED[feed]))


def _in_key_range(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` between the least and the greatest key of ``batch``.

    The range reaches the Parquet scan, which skips files and row groups outside it.
    Ids grow with time, so a batch of recent sales leaves out most of a table whose
    files have separate id ranges (see :mod:`aislehouse.streaming.compaction`).
    """
    least, greatest = batch.agg(F.min(key), F.max(key)).first()
    return target.where(F.col(key).between(least, greatest))


def _write_replaced(keys: DataFrame, layout: Layout, feed: str, folder: str) -> None:
    keys.select(KEYS[feed]).distinct().write.mode("overwrite").parquet(f"{layout.replaced(feed)}/{BATCH}={folder}")


def merge_batch(spark: SparkSession, feed: str, loads: list[str], batch_id: int, layout: Layout,
                now=None, on_change: OnChange | None = None) -> None:
    """Merge one batch of committed loads of ``feed`` into its silver table, once."""
    folder = _batch_folder(batch_id)
    consumed = f"{consumed_path(layout, feed)}/{BATCH}={folder}"
    if tables.has_files(spark, consumed):
        return
    batch = read_loads(spark, layout, feed, loads)
    if feed == "erp":
        merge_orders(spark, layout, batch, folder, now)
    else:
        older = any(name < folder for name in tables.folders(spark, layout.silver(feed), f"{BATCH}="))
        target = _in_key_range(current_rows(spark, layout, feed, before=folder), batch, KEYS[feed]) if older else None
        out = f"{layout.silver(feed)}/{BATCH}={folder}"
        MERGES[feed](batch, target, now).write.mode("overwrite").parquet(out)
        added = spark.read.schema(SILVER_STORED[feed]).parquet(out)
        replacing, removed = added.where("replaces"), None
        if older and not replacing.isEmpty():
            _write_replaced(replacing, layout, feed, folder)
            removed = target.join(replacing.select(KEYS[feed]).distinct(), KEYS[feed], "left_semi")
        if on_change is not None:
            on_change(added, removed, batch_id)
    spark.createDataFrame([(i,) for i in loads], struct((LOAD, T.StringType()))).coalesce(1) \
        .write.mode("overwrite").parquet(consumed)


def next_folder(spark: SparkSession, layout: Layout, feed: str, change_id: str) -> str:
    """A batch folder in order after every merge and change so far, and before the next merge."""
    places = (layout.silver(feed), layout.replaced(feed), consumed_path(layout, feed))
    newest = max((name for p in places for name in tables.folders(spark, p, f"{BATCH}=")), default="m")
    batch, _, last = newest.partition(".")
    return f"{batch}.{int(last[:6] or 0) + 1:06d}-{change_id}"


def apply_changes(spark: SparkSession, layout: Layout, feed: str, changes: DataFrame, change_id: str,
                  now=None) -> None:
    """Apply a change feed to the silver table of ``feed``.

    Readers, marts and later merges see the result.  Applying a change again
    under the same ``change_id`` does nothing; one cut short is written anew.
    """
    if feed == "erp":
        change_orders(spark, layout, changes, f"change-{change_id}", now)
        return
    taken = tables.folders(spark, layout.silver(feed), f"{BATCH}=")
    folder = next((name for name in taken if name.endswith(f"-{change_id}")), None) \
        or next_folder(spark, layout, feed, change_id)
    if tables.has_files(spark, f"{layout.replaced(feed)}/{BATCH}={folder}"):
        return
    removed, added = CHANGES[feed](current_rows(spark, layout, feed, before=folder), changes, now)
    kept = T.StructType(SILVER_STORED[feed].fields[:-1])
    tables.conform(added, kept).write.mode("overwrite").parquet(f"{layout.silver(feed)}/{BATCH}={folder}")
    _write_replaced(removed, layout, feed, folder)


def reload_silver(spark: SparkSession, layout: Layout, feed: str, now=None) -> None:
    """Empty the silver table of sales or sensor events, keeping its schema, and refill it from all of bronze."""
    folder = next_folder(spark, layout, feed, "reload")
    tables.truncate(spark, layout.silver(feed), SILVER_STORED[feed])
    bronze = read_bronze(spark, layout, feed)
    MERGES[feed](bronze, None, now).write.mode("overwrite").parquet(f"{layout.silver(feed)}/{BATCH}={folder}")


# ---- streams -----------------------------------------------------------------------------------

def commit_stream(spark: SparkSession, layout: Layout, feed: str, loads_per_batch: int = LOADS_PER_BATCH) -> DataFrame:
    """Commit records of a feed's loads as a stream, one row for each load."""
    return spark.readStream.schema(COMMITS).option("basePath", layout.commits(feed)) \
        .option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", str(loads_per_batch)) \
        .parquet(layout.commits(feed))


def loads_in(commits: DataFrame) -> list[str]:
    """The load ids of one batch of commit records (as many as a batch may have)."""
    return sorted({r[0] for r in commits.select(LOAD).collect()})


def start_merge(spark: SparkSession, feed: str, layout: Layout, checkpoint: str | None = None,
                trigger: dict | None = None, now=None, on_change: OnChange | None = None,
                name: str | None = None, loads_per_batch: int = LOADS_PER_BATCH) -> StreamingQuery:
    """Start the triggered merge of ``feed`` (every two minutes unless ``trigger`` says otherwise)."""
    def each_batch(commits: DataFrame, batch_id: int) -> None:
        loads = loads_in(commits)
        if loads:
            merge_batch(spark, feed, loads, batch_id, layout, now, on_change)

    writer = commit_stream(spark, layout, feed, loads_per_batch).writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint or layout.checkpoint(f"merge_{feed}"))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or TWO_MINUTES)).start()


def run_merge(spark: SparkSession, feed: str, layout: Layout, checkpoint: str | None = None, now=None,
              on_change: OnChange | None = None) -> None:
    """Merge every pending bronze row of ``feed`` now, then stop."""
    start_merge(spark, feed, layout, checkpoint, {"availableNow": True}, now, on_change).awaitTermination()

"""Compaction of silver sales: many small merge files become few, each with its own range of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.sources import tables
from aislehouse.streaming.layout import Layout
from aislehouse.streaming.merge import BATCH, KEYS, SILVER_STORED, current_rows, next_folder

# Rows that a file gets on average, and at most.
ROWS_PER_FILE, MOST_ROWS = 500_000, 1_000_000


def compact_sales(spark: SparkSession, layout: Layout) -> None:
    """Rewrite the silver sales table into files with separate ranges of transaction ids.

    Every row keeps its values.  No merge may run meanwhile.  A rewrite cut short has
    to be run again before the next merge: it carries on from its stored result.
    """
    state, key = layout.state("sales_compaction"), KEYS["pos"]
    folder = tables.unfinished_step(spark, state) or next_folder(spark, layout, "pos", "compact")
    kept = T.StructType(SILVER_STORED["pos"].fields[:-1])

    def put(rows: DataFrame) -> None:
        files = -(-rows.count() // ROWS_PER_FILE)
        # The batch folder is later than every merge so far, so keys replaced before stay replaced.
        rows.repartitionByRange(files, key).sortWithinPartitions(key).withColumn(BATCH, F.lit(folder)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", MOST_ROWS) \
            .option("compression", "zstd").partitionBy(BATCH).parquet(layout.silver("pos"))

    tables.rewrite(spark, state, folder, kept, lambda: current_rows(spark, layout, "pos").drop(BATCH), put)


def id_ranges(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows, rows without an id, and the least and greatest id of each file of silver sales."""
    rows = spark.read.schema(SILVER_STORED["pos"]).parquet(layout.silver("pos"))
    key = F.col(KEYS["pos"])
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(key.isNull()).alias("null_ids"),
        F.min(key).alias("first_id"), F.max(key).alias("last_id"))
    # One row for each file, so numbering them in one task is cheap.
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("first_id"), "file"))
    return files.select(order.cast("bigint").alias("file_no"), "rows", "null_ids", "first_id", "last_id")

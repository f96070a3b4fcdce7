"""The silver order table: one row for each order, updated in place.

The table is partitioned by hash buckets of the order id.  A step, which is a
merge batch or a change feed, reads the buckets that its orders fall in, and
Spark overwrites just these partitions with their new content (see
:func:`aislehouse.sources.tables.rewrite` for steps that fail or repeat).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.operators.merge import SILVER_ERP_KEPT, apply_erp_changes, merge_erp_batch
from aislehouse.schemas import ERP_FIELD_NAMES, SILVER_ERP, names
from aislehouse.sources import tables
from aislehouse.streaming.layout import Layout

BUCKET = "bucket"
STORED = T.StructType(SILVER_ERP_KEPT.fields + [T.StructField(BUCKET, T.IntegerType())])


def bucket_of(buckets: int) -> Column:
    """The hash bucket of an order; rows without an id are spread by their other fields."""
    nameless = F.when(F.col("order_id").isNull(), F.struct(*ERP_FIELD_NAMES))
    return F.pmod(F.xxhash64("order_id", nameless), F.lit(buckets)).cast("int")


def read_orders(spark: SparkSession, layout: Layout) -> DataFrame:
    """The current orders, in the published columns."""
    return tables.read(spark, layout.silver("erp"), STORED).where("NOT deleted").select(*names(SILVER_ERP))


def _update(spark: SparkSession, layout: Layout, step: str, rows: DataFrame,
            combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the buckets that ``rows`` fall in by ``combine(rows, their content)``, once for each ``step``."""
    bucket = bucket_of(layout.order_buckets)

    def new_content() -> DataFrame:
        # At most one int for each bucket comes to Spark's driver.
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        target = tables.read(spark, layout.silver("erp"), STORED).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        return combine(rows, target).select("*", bucket.alias(BUCKET))

    def put(content: DataFrame) -> None:
        # Rebalancing gathers a bucket's rows in few files, and splits a large bucket over several tasks.
        content.hint("rebalance", F.col(BUCKET)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(layout.silver("erp"))

    tables.rewrite(spark, layout.state("orders"), step, STORED, new_content, put)


def merge_orders(spark: SparkSession, layout: Layout, versions: DataFrame, step: str, now=None) -> None:
    """Merge a batch of stored order versions."""
    _update(spark, layout, step, versions, lambda rows, target: merge_erp_batch(rows, target, now))


def change_orders(spark: SparkSession, layout: Layout, changes: DataFrame, step: str, now=None) -> None:
    """Apply a change feed; later merges and marts see the result."""
    _update(spark, layout, step, changes, lambda rows, target: apply_erp_changes(target, rows, now))

"""The three feeds and the change feeds as landed-record tables.

A landed-record table holds one row per record of a landed file, with the
file's path (``landing_file``) and landing time (``landed_at``).  The file
readers in :mod:`aislehouse.sources.files` produce the same shapes from real
landing folders, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POS_LINES = "pos_lines"
SENSOR_EVENTS = "sensor_events"
PURCHASE_ORDERS = "purchase_orders"
POS_CHANGES = "pos_changes"
ORDER_CHANGES = "order_changes"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_record_index(df: DataFrame) -> DataFrame:
    """Add ``record_index``, the record's position in the scanned Parquet file.

    It orders records that land in the same file; the scan provides it as a
    hidden metadata column, so it costs no shuffle.
    """
    return df.select("*", F.col("_metadata.row_index").alias("record_index"))


def keep_fields(df: DataFrame, fields: list[str], keep: set[str]) -> DataFrame:
    """Replace the ``fields`` not in ``keep`` by typed NULLs, so the scan does not read them."""
    types = dict(df.dtypes)
    return df.select(*[F.col(c) if c in keep or c not in fields else F.lit(None).cast(types[c]).alias(c)
                       for c in df.columns])


def pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines: 19 text fields as in the file, ``landing_file``, ``landed_at``, ``record_index``."""
    return with_record_index(read_table(spark, tables_dir, POS_LINES))


def sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor events: ``landing_file``, ``landed_at``, one JSON event as text in ``body``, ``record_index``."""
    return with_record_index(read_table(spark, tables_dir, SENSOR_EVENTS))


def purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order versions: 19 typed fields, ``landing_file``, ``landed_at``, ``record_index``."""
    return with_record_index(read_table(spark, tables_dir, PURCHASE_ORDERS))


def pos_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change feed for silver sales: ``change_seq``, 19 typed fields, lineage, action, flag."""
    return read_table(spark, tables_dir, POS_CHANGES)


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change feed for silver orders: ``change_seq``, 19 typed fields, lineage, action, flag."""
    return read_table(spark, tables_dir, ORDER_CHANGES)

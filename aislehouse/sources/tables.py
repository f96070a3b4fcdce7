"""Layer tables stored as Parquet folders on shared storage.

Plain Parquet has no transactions, so every write here is either an append of
new files or a replacement of a whole folder, and callers that must survive a
retry write to a folder named after their batch (see
:mod:`aislehouse.operators.merge`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.session import new_workspace


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` holds a finished Parquet file."""
    fs, hpath = _fs(spark, f"{path}/part-*")
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders right under ``path``, in order."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(name[len(prefix):] for name in found if name.startswith(prefix))


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row and column of a table; an absent table reads as empty with ``schema``."""
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for work that reads it many times."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a query result, replacing the table whole (the mart refresh)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def truncate(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Empty a table and keep its schema: a schema-only file replaces all data."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def unfinished_step(spark: SparkSession, state: str) -> str | None:
    """The step of :func:`rewrite` that was cut short after its result was stored, if there is one."""
    if not exists(spark, f"{state}_result/_SUCCESS"):
        return None
    return next((s for s in folders(spark, f"{state}_result", "step=") if not has_files(spark, f"{state}_done/step={s}")), None)


def rewrite(spark: SparkSession, state: str, step: str, schema: T.StructType, compute: Callable[[], DataFrame],
            put: Callable[[DataFrame], None]) -> None:
    """Replace a table, or parts of it, by what ``compute`` makes of its present content.

    Spark cannot overwrite what it is reading, so the result is stored first, in
    the folder ``<state>_result``, and ``put`` then writes it to the table.  A step
    cut short carries on from the stored result, so nothing is lost half way; a
    finished one leaves a record in ``<state>_done``, so repeating it does nothing.
    """
    done, result = f"{state}_done/step={step}", f"{state}_result"
    if has_files(spark, done):
        return
    if unfinished_step(spark, state) != step:
        compute().withColumn("step", F.lit(step)).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .option("compression", "zstd").partitionBy("step").parquet(result)
    if exists(spark, f"{result}/step={step}"):
        put(spark.read.schema(schema).parquet(f"{result}/step={step}"))
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(done)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order with its types; absent columns become typed NULLs."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_widened(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table whose older files lack columns added later.

    Parquet files are never rewritten to add a column: reading with the wider
    schema (and schema merging) returns NULL for the new columns in older files.
    """
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(path)

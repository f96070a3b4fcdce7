"""Reading corpus tables, and storing steps that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislehouse.session import new_workspace


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read files instead of repeating the work, and a lost
    executor costs nothing but the reading.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lean(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, for steps that shuffle about as much as the corpus has.

    Spark drops the shuffle files of the step once its table is written, so that
    only one step's files are on the disks at a time.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)

"""Scans of landing folders of real files.

Each reader returns the landed-record shape of :mod:`aislehouse.sources.landed`:
the record's fields plus ``landing_file`` (the path relative to the landing
root, taken from the hidden ``_metadata`` column) and ``landed_at`` (the
file's modification time, as local time without zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.schemas import ERP_RAW, POS_RAW


def _relative(path_col: Column, root: str) -> Column:
    """File path relative to ``root`` (the ``file:`` scheme and root prefix removed)."""
    root = root.rstrip("/")
    bare = F.regexp_replace(path_col, r"^file:(//)?", "")
    prefix = F.regexp_replace(F.lit(root), r"^file:(//)?", "")
    return F.when(F.startswith(bare, F.concat(prefix, F.lit("/"))),
                  F.substring(bare, F.length(prefix) + 2, 1 << 30)).otherwise(bare)


def lineage(df: DataFrame, root: str, row_index: bool = False) -> DataFrame:
    """Add ``landing_file``, ``landed_at`` and ``record_index`` from the scan's file metadata.

    ``record_index`` (the record's position in its file) is only known to
    Parquet scans; other formats leave it NULL.
    """
    index = F.col("_metadata.row_index") if row_index else F.lit(None).cast("bigint")
    return df.select(
        "*",
        _relative(F.col("_metadata.file_path"), root).alias("landing_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        index.alias("record_index"),
    )


def file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Landed files under ``root``: relative path, size in bytes and modification time.

    The file contents are never selected, so the binary-file source lists and
    stats the files without reading them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(
        _relative(F.col("path"), root).alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def csv_reader(spark: SparkSession, stream: bool = False):
    """Reader for the sales CSV layout: one header line, 19 fields by position, all text.

    Fields are read as text in PERMISSIVE mode (FAILFAST would also reject
    lines with extra trailing fields); typing happens in the bronze load so
    that unparseable lines can be quarantined rather than lost.
    """
    reader = spark.readStream if stream else spark.read
    return (reader.format("csv").schema(POS_RAW).option("header", "true").option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .option("escape", '"').option("nullValue", "\u0000").option("emptyValue", ""))


def read_pos_csv(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines from every ``*.csv`` file under ``root``."""
    return lineage(csv_reader(spark).load(root), root)


def split_json_arrays(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split whole JSON files into array elements and files that are not one JSON array.

    ``docs`` holds one whole file per row in ``value``.  The first result has
    one row per element (``body`` text and its position ``record_index``);
    the second one row per unreadable file with the reason, so that no file
    is dropped silently.
    """
    # The JSON parser stops after the first complete value, so "[...][...]" would read as its
    # first array alone.  Inside one more pair of brackets a second array (or any trailing
    # text) is a syntax error, so the wrapped text parses exactly when the file is one array.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    single = F.when(F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1,
                    F.try_variant_get(wrapped, "$[0]", "array<variant>"))
    parsed = docs.select("landing_file", "landed_at", single.alias("_elements"))
    elements = parsed.where(F.col("_elements").isNotNull()).select(
        "landing_file", "landed_at", F.posexplode("_elements").alias("record_index", "element"),
    ).select("landing_file", "landed_at", F.to_json("element").alias("body"),
             F.col("record_index").cast("bigint").alias("record_index"))
    unreadable = parsed.where(F.col("_elements").isNull()).select(
        F.col("landing_file").alias("source_file"), "landed_at",
        F.lit("not a single JSON array").alias("reason"))
    return elements, unreadable


def explode_json_arrays(docs: DataFrame) -> DataFrame:
    """One row per element of each file's outer JSON array (see :func:`split_json_arrays`)."""
    return split_json_arrays(docs)[0]


def json_reader(spark: SparkSession, stream: bool = False):
    reader = spark.readStream if stream else spark.read
    return (reader.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json"))


def read_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Sensor events from every ``*.json`` file under ``root``, each file one array.

    A file is one row until it is split, so this scales with the number of
    files; it suits the feed's many small files.
    """
    return explode_json_arrays(lineage(json_reader(spark).load(root), root).drop("record_index"))


def parquet_reader(spark: SparkSession, stream: bool = False):
    """Reader binding purchase-order fields by name; a field missing from a file reads NULL."""
    reader = spark.readStream if stream else spark.read
    return (reader.schema(ERP_RAW).format("parquet")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))


def read_order_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order records from every ``*.parquet`` file under ``root``."""
    return lineage(parquet_reader(spark).load(root), root, row_index=True)

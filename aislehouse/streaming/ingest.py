"""Bronze ingest of landed files, as bulk loads or as file streams.

A *load* writes the records of some landed files to the bronze table and the
names of its files to the file log, each into the folder ``load=<id>``.  Bad
sales and order records are in the same files as the good ones, marked, and
readers tell them apart, so each record is parsed and written once.  The
commit record comes last.  Readers, merges and change feeds only see committed loads, and a load
never changes once it is committed: writing it again does nothing, while a
load cut short by a failure is written anew.

The file stream source remembers processed files in its checkpoint, so a
stopped stream resumes with the next unseen file, and a file rewritten under
an old name is not read again.  A bulk load leaves out the files in the log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aislehouse.operators.bronze import (
    REJECT_FIELD, REJECTED, erp_records, iot_bronze, json_raw, pos_records,
)
from aislehouse.schemas import BRONZE_ERP, BRONZE_IOT, BRONZE_JSON, BRONZE_POS, POS_FIELD_NAMES, names, struct
from aislehouse.session import FILE_LISTING
from aislehouse.sources import files, tables
from aislehouse.streaming.layout import Layout

LOAD = "load"


def _with_load(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for name, dtype in extra:
        out = out.add(name, dtype, True)
    return out


# Arrival lineage kept with bronze rows: the file's landing time and the
# record's position in it.  Together with the file name they give load order.
ARRIVAL = (("landed_at", T.TimestampNTZType()), ("record_index", T.LongType()))

# Stored shapes: the published columns, the arrival lineage, and the load folder.
BRONZE_POS_STORED = _with_load(BRONZE_POS, *ARRIVAL, (LOAD, T.StringType()))
BRONZE_IOT_STORED = _with_load(BRONZE_IOT, *ARRIVAL, (LOAD, T.StringType()))
BRONZE_ERP_STORED = _with_load(BRONZE_ERP, *ARRIVAL, (LOAD, T.StringType()))
STORED = {"pos": BRONZE_POS_STORED, "iot": BRONZE_IOT_STORED, "erp": BRONZE_ERP_STORED,
          "json": _with_load(BRONZE_JSON, (LOAD, T.StringType()))}
# What the files of a load hold: for sales and orders also why a record is quarantined.
WHY = {"pos": struct(*[(n, T.StringType()) for n in POS_FIELD_NAMES], (REJECT_FIELD, T.StringType())),
       "erp": struct(("column_name", T.StringType()), ("length", T.IntegerType()))}
RECORDS = {feed: _with_load(schema, (REJECTED, WHY[feed])) if feed in WHY else schema for feed, schema in STORED.items()}
# Quarantined columns of each feed; whole sensor files are quarantined in a table of their own.
QUARANTINED = {"pos": [f"{REJECTED}.{n}" for n in POS_FIELD_NAMES] + ["source_file", f"{REJECTED}.{REJECT_FIELD}", LOAD],
               "erp": ["order_id", "source_file", f"{REJECTED}.column_name", f"{REJECTED}.length", LOAD]}
IOT_REJECTS_STORED = struct(("source_file", T.StringType()), ("landed_at", T.TimestampNTZType()),
                            ("reason", T.StringType()), (LOAD, T.StringType()))
COMMITS = struct(("committed_at", T.TimestampNTZType()), (LOAD, T.StringType()))
FILE_LOG = struct(("source_file", T.StringType()), (LOAD, T.StringType()))


def write_load(layout: Layout, feed: str, load_id: str, records: DataFrame, landing_files: DataFrame | None = None,
               unreadable: DataFrame | None = None) -> None:
    """Write one load whole, then commit it; a load that is committed already stays as it is.

    ``landing_files`` holds the file name of each landed record (repeats are fine);
    without it the names come from the stored records.  ``unreadable`` files go to
    the quarantine table.
    """
    spark = records.sparkSession
    commit, bronze = f"{layout.commits(feed)}/{LOAD}={load_id}", f"{layout.bronze(feed)}/{LOAD}={load_id}"
    if tables.has_files(spark, commit):
        return
    records.write.mode("overwrite").parquet(bronze)
    if unreadable is not None:
        unreadable.write.mode("overwrite").parquet(f"{layout.quarantine(feed)}/{LOAD}={load_id}")
    if landing_files is None:
        landing_files = spark.read.schema(struct(("source_file", T.StringType()))).parquet(bronze)
    landing_files.toDF("source_file").distinct().write.mode("overwrite").parquet(f"{layout.file_log(feed)}/{LOAD}={load_id}")
    # One row in one file, so a stream over the commit records sees all of it or nothing.
    spark.range(1).coalesce(1).select(F.localtimestamp().alias("committed_at")).write.mode("overwrite").parquet(commit)


def _committed(spark: SparkSession, layout: Layout, feed: str, path: str, schema: T.StructType) -> DataFrame:
    commits = tables.read(spark, layout.commits(feed), COMMITS)
    return tables.read(spark, path, schema).join(commits, LOAD, "left_semi").select(*names(schema))


def _accepted(records: DataFrame, feed: str) -> DataFrame:
    """The bronze rows among stored records."""
    return records.where(F.col(REJECTED).isNull()).select(*names(STORED[feed])) if feed in WHY else records


def read_bronze(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """The stored bronze rows of a feed, with arrival lineage and ``load``; empty when nothing loaded."""
    return _accepted(_committed(spark, layout, feed, layout.bronze(feed), RECORDS[feed]), feed)


def read_loads(spark: SparkSession, layout: Layout, feed: str, loads: list[str]) -> DataFrame:
    """The stored bronze rows of some committed loads; only their folders are listed and read."""
    root = layout.bronze(feed)
    records = spark.read.schema(RECORDS[feed]).option("basePath", root).parquet(*[f"{root}/{LOAD}={i}" for i in loads])
    return _accepted(records, feed)


def read_quarantine(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """Sales lines that do not parse, over-long order records, or unreadable sensor files, with the reason."""
    if feed == "iot":
        return _committed(spark, layout, feed, layout.quarantine(feed), IOT_REJECTS_STORED)
    records = _committed(spark, layout, feed, layout.bronze(feed), RECORDS[feed])
    return records.where(F.col(REJECTED).isNotNull()).select(*QUARANTINED[feed])


def loaded_files(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """Names of the landed files that committed loads have taken."""
    return _committed(spark, layout, feed, layout.file_log(feed), FILE_LOG).select("source_file").distinct()


# ---- one load of each feed -------------------------------------------------------------------

def load_pos(lines: DataFrame, layout: Layout, load_id: str, now=None) -> None:
    """Write one load of sales lines, typed; those that do not parse are quarantined."""
    write_load(layout, "pos", load_id, pos_records(lines, now))


def load_iot(events: DataFrame, layout: Layout, load_id: str, now=None) -> None:
    """Write one load of sensor events to bronze (envelope lifted, whole event kept)."""
    write_load(layout, "iot", load_id, iot_bronze(events, now))


def load_iot_documents(docs: DataFrame, layout: Layout, load_id: str, now=None) -> None:
    """Write one load of whole sensor files: their events to bronze, unreadable files to quarantine."""
    staged = docs.persist()
    try:
        events, unreadable = files.split_json_arrays(staged)
        write_load(layout, "iot", load_id, iot_bronze(events, now), staged.select("landing_file"), unreadable)
    finally:
        staged.unpersist()


def load_json_raw(events: DataFrame, layout: Layout, load_id: str, now=None) -> None:
    """Write one load of whole sensor documents to the one-column raw table."""
    write_load(layout, "json", load_id, json_raw(events), events.select("landing_file"))


def load_erp(orders: DataFrame, layout: Layout, load_id: str, now=None) -> None:
    """Write one load of order records; those over a length limit are quarantined."""
    write_load(layout, "erp", load_id, erp_records(orders, now))


LOADERS: dict[str, Callable] = {"pos": load_pos, "iot": load_iot, "erp": load_erp, "json": load_json_raw}


def bulk_load(spark: SparkSession, records: DataFrame, layout: Layout, feed: str, load_id: str,
              now=None) -> None:
    """Load the landed records of files not loaded before (a rerun adds nothing).

    The set of loaded files is one row per file; Spark broadcasts it when its
    stored size is small and otherwise shuffles both sides by file.  The first
    load has nothing to leave out, so its records are not shuffled.
    """
    if tables.exists(spark, layout.commits(feed)):
        seen = loaded_files(spark, layout, feed)
        records = records.join(seen, records["landing_file"] == seen["source_file"], "left_anti")
    LOADERS[feed](records, layout, load_id, now)


# ---- file streams ----------------------------------------------------------------------------

def _stream_load_id(batch_id: int) -> str:
    return f"s{batch_id:012d}"


# A file stream forgets, and then skips, files older than this compared with the newest
# one it has seen.  Copies keep their file times, so a late file may be of any age.
ANY_AGE = "36500d"

# Folder of each feed under the landing root.
FEED_FOLDERS = {"pos": "pos", "iot": "iot", "erp": "parquet"}


def landed_stream(spark: SparkSession, feed: str, landing_root: str,
                  max_files_per_trigger: int | None = None, archive: str | None = None) -> DataFrame:
    """Newly landed files of a feed as a stream, oldest files first.

    Sales and order files give landed records; sensor files give one row per
    whole file.  Files are read from the feed's folder under ``landing_root``
    and named by their path relative to ``landing_root``.  With ``archive``, Spark
    moves the files of each batch into that folder once the next batch is planned,
    so finding new files takes no longer as old ones add up.
    """
    reader = {"pos": files.csv_reader, "iot": files.json_reader, "erp": files.parquet_reader}[feed](spark, True)
    reader = reader.option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    raw = reader.load(f"{landing_root.rstrip('/')}/{FEED_FOLDERS[feed]}")
    records = files.lineage(raw, landing_root, row_index=(feed == "erp"))
    # Sensor files stay whole here: the loader splits them into events and unreadable files.
    return records.drop("record_index") if feed == "iot" else records


def start_ingest(spark: SparkSession, feed: str, landing_root: str, layout: Layout,
                 checkpoint: str | None = None, trigger: dict | None = None, now=None,
                 max_files_per_trigger: int | None = None, name: str | None = None,
                 archive: str | None = None) -> StreamingQuery:
    """Start the file stream that ingests one feed into bronze.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "2 minutes"}`` for a continuously running job or
    ``{"availableNow": True}`` to catch up with every landed file and stop.
    ``archive`` is a folder outside ``landing_root`` for files that are in bronze.
    """
    records = landed_stream(spark, feed, landing_root, max_files_per_trigger, archive)
    loader = load_iot_documents if feed == "iot" else LOADERS[feed]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        loader(batch, layout, _stream_load_id(batch_id), now)

    writer = records.writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint or layout.checkpoint(f"ingest_{feed}"))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@contextmanager
def light_listing(spark: SparkSession) -> Iterator[None]:
    """List files by the settings in ``FILE_LISTING`` meanwhile.

    A file stream lists the files of each batch one by one, by default in a task for
    each of them, and every task reports to Spark's driver where the blocks of its files are.
    """
    before = {key: spark.conf.get(key) for key in FILE_LISTING}
    for key, value in FILE_LISTING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def catch_up(spark: SparkSession, feed: str, landing_root: str, layout: Layout,
             checkpoint: str | None = None, now=None) -> None:
    """Load every file landed since the stream's stored position, then stop (a rerun adds nothing)."""
    with light_listing(spark):
        start_ingest(spark, feed, landing_root, layout, checkpoint, {"availableNow": True}, now).awaitTermination()

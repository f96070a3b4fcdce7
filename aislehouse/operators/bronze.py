"""Bronze loads: landed records to typed append-only rows, with quarantine.

Inputs are landed-record frames (:mod:`aislehouse.sources.landed` or
:mod:`aislehouse.sources.files`).  Outputs carry the bronze columns plus the
file's ``landed_at`` and the record's ``record_index`` in it, which order
versions; the published bronze tables leave them out.  Everything is a single narrow projection over the
scan: no shuffle, so a load scales with the number of scan tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.parse import parse_decimal, parse_iso_date, parse_whole
from aislehouse.functions.text import clean_text
from aislehouse.functions.variant import json_text, json_timestamp
from aislehouse.schemas import ERP_FIELD_NAMES, ERP_LENGTH_LIMITS, POS_FIELD_NAMES, POS_FIELDS

# Typed sales fields, in the order a failing field is reported, with their parsers.
POS_PARSED_FIELDS = [
    ("transaction_date", parse_iso_date), ("quantity", parse_whole),
    ("unit_price", parse_decimal), ("discount_pct", parse_whole),
    ("total_amount", parse_decimal), ("loyalty_points", parse_whole),
]
REJECT_FIELD = "field"
# Why a stored record is quarantined; NULL for bronze rows.
REJECTED = "rejected"


def _now(now) -> Column:
    return F.localtimestamp() if now is None else F.lit(now).cast("timestamp_ntz")


def pos_text(lines: DataFrame) -> DataFrame:
    """Trim every field and turn null tokens into NULL; keep the file lineage."""
    return lines.select(
        *[clean_text(F.col(n)).alias(n) for n in POS_FIELD_NAMES], "landing_file", "landed_at", "record_index",
    )


def classify_pos(lines: DataFrame) -> DataFrame:
    """Clean text, typed values (``_v_<field>``) and the first field that fails to parse.

    Each field is parsed once, and the failing field is found from the parsed
    values.  It is emitted through a one-element ``explode``: a filter on it then
    stays above the generator instead of being pushed into the scan with the
    parse inlined, so the parse runs wherever the rows are, not only in the scan tasks.
    """
    typed = pos_text(lines).select("*", *[fn(F.col(n)).alias(f"_v_{n}") for n, fn in POS_PARSED_FIELDS])
    failing = F.coalesce(*[F.when(F.col(n).isNotNull() & F.col(f"_v_{n}").isNull(), F.lit(n)) for n, _ in POS_PARSED_FIELDS])
    return typed.select("*", F.explode(F.array(failing)).alias(REJECT_FIELD))


def pos_records(lines: DataFrame, now=None) -> DataFrame:
    """Every landed line once, typed, with ``rejected``: its text and first failing field if it does not parse."""
    classified = classify_pos(lines)
    why = F.when(F.col(REJECT_FIELD).isNotNull(), F.struct(*POS_FIELD_NAMES, REJECT_FIELD)).alias(REJECTED)
    return _typed(classified, now, why)


def _typed(classified: DataFrame, now, *more: Column) -> DataFrame:
    typed = {n for n, _ in POS_PARSED_FIELDS}
    cols = [(F.col(f"_v_{n}") if n in typed else F.col(n)).cast(t).alias(n) for n, t in POS_FIELDS]
    return classified.select(*cols, _now(now).alias("load_ts"), F.col("landing_file").alias("source_file"),
                             "landed_at", "record_index", *more)


def pos_accepted(classified: DataFrame, now=None) -> DataFrame:
    """Typed bronze sales rows of the lines that parse, plus ``landed_at``."""
    return _typed(classified.where(F.col(REJECT_FIELD).isNull()), now)


def pos_rejected(classified: DataFrame) -> DataFrame:
    """Quarantined lines: the 19 fields as cleaned text, the file and the first failing field."""
    return classified.where(F.col(REJECT_FIELD).isNotNull()).select(
        *POS_FIELD_NAMES, F.col("landing_file").alias("source_file"), REJECT_FIELD,
    )


def pos_bronze(lines: DataFrame, now=None) -> DataFrame:
    """Bronze sales rows (with ``landed_at``) from landed sales lines."""
    return pos_accepted(classify_pos(lines), now)


def pos_rejects(lines: DataFrame) -> DataFrame:
    return pos_rejected(classify_pos(lines))


def iot_bronze(events: DataFrame, now=None) -> DataFrame:
    """Bronze sensor rows: envelope fields lifted from the event, whole event kept as a variant."""
    doc = F.try_parse_json(F.col("body"))
    return events.select(doc.alias("raw_payload"), "landing_file", "landed_at", "record_index").select(
        json_text(F.col("raw_payload"), "$.event_id").alias("event_id"),
        json_text(F.col("raw_payload"), "$.event_type").alias("event_type"),
        json_text(F.col("raw_payload"), "$.store_id").alias("store_id"),
        json_text(F.col("raw_payload"), "$.store_name").alias("store_name"),
        json_timestamp(F.col("raw_payload"), "$.timestamp").alias("events_ts"),
        json_text(F.col("raw_payload"), "$.device_id").alias("device_id"),
        "raw_payload",
        F.col("landing_file").alias("source_file"),
        _now(now).alias("loaded_at"),
        "landed_at", "record_index",
    )


def json_raw(events: DataFrame) -> DataFrame:
    """Each event whole, as one variant column; nothing lifted, cast or dropped."""
    return events.select(F.try_parse_json(F.col("body")).alias("raw_col"))


def erp_overlength(orders: DataFrame) -> Column:
    """Struct of the first column over its length limit (``column_name``, ``length``), or NULL."""
    expr = None
    for name, limit in ERP_LENGTH_LIMITS:
        over = F.length(F.col(name)) > limit
        hit = F.struct(F.lit(name).alias("column_name"), F.length(F.col(name)).cast("int").alias("length"))
        expr = F.when(over, hit) if expr is None else expr.when(over, hit)
    return expr


def erp_records(orders: DataFrame, now=None) -> DataFrame:
    """Every landed order record once, with ``rejected``: its first over-long column and the length, if it has one."""
    return orders.select(
        *ERP_FIELD_NAMES, F.col("landing_file").alias("source_file"),
        _now(now).alias("load_time"), "landed_at", "record_index", erp_overlength(orders).alias(REJECTED),
    )


def erp_bronze(orders: DataFrame, now=None) -> DataFrame:
    """Bronze order rows of records within every length limit, values unchanged, plus ``landed_at``."""
    return erp_records(orders, now).where(F.col(REJECTED).isNull()).drop(REJECTED)


def erp_length_violations(orders: DataFrame) -> DataFrame:
    """Quarantined order records: id, file, first over-long column and its length."""
    hit = erp_overlength(orders)
    return orders.select("order_id", F.col("landing_file").alias("source_file"), hit.alias("_hit")) \
        .where(F.col("_hit").isNotNull()) \
        .select("order_id", "source_file", "_hit.column_name", "_hit.length")

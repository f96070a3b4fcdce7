"""Silver-layer operators: clean, flatten, stage and pick versions.

Version selection ("first version of each key in load order", "last version
of each order") is an aggregation with ``min_by`` / ``max_by`` over a sort
key, not a window.  The aggregate combines map-side (sorting each task's rows
by key), so each map task ships at most one row per key however often the key
repeats, and a hot key never gathers all its rows in one task.
Rows whose key is NULL never match anything, so each of them is kept as its
own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.orders import load_order, status_rank
from aislehouse.functions.sales import (
    clamp_non_negative, clamp_positive, line_total, payment_code, transaction_timestamp,
)
from aislehouse.functions.variant import json_array, json_number, json_rounded_long, json_text
from aislehouse.schemas import (
    ERP_FIELD_NAMES, ERP_UPDATABLE, POS_FIELD_NAMES, names, SILVER_ERP, BRONZE_ERP, BRONZE_POS,
)


def now_or(now) -> Column:
    """The moment ``now``, or the time of the run when it is None."""
    return F.localtimestamp() if now is None else F.lit(now).cast("timestamp_ntz")


def _group_key(key: str) -> list[Column]:
    """Grouping columns that put every NULL-key row in a group of its own."""
    return [F.col(key), F.when(F.col(key).isNull(), F.monotonically_increasing_id()).alias("_solo")]


def keep_one_per_key(df: DataFrame, key: str, order: Column, last: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the least (or greatest) by ``order``; NULL keys all kept.

    Rows tied on ``order`` are interchangeable: any one of them is kept.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    pick = F.max_by if last else F.min_by
    return (df.groupBy(*_group_key(key))
            .agg(pick(F.struct(*rest), order).alias("_row"))
            .select(key, "_row.*").select(*cols))


def arrival_order() -> Column:
    """Load order of records: landing time, file, then position in the file."""
    return load_order(F.col("landed_at"), F.col("source_file"), record_index=F.col("record_index"))


# ---- point of sale -------------------------------------------------------------------------

def clean_pos(bronze: DataFrame, now=None, keep: Sequence[str] = ()) -> DataFrame:
    """Silver-shaped sales rows, one per bronze row (plus any ``keep`` columns).

    A single projection: the line total reads the quantity, price and discount
    as loaded, before the clamps of the same projection replace them.
    """
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    replaced = {
        "category": F.upper(F.col("category")),
        "quantity": clamp_positive(q),
        "unit_price": clamp_positive(p),
        "discount_pct": clamp_non_negative(d),
        "payment_method": payment_code(F.col("payment_method")),
    }
    return bronze.select(
        *[replaced.get(n, F.col(n)).alias(n) for n in POS_FIELD_NAMES],
        "load_ts", "source_file",
        transaction_timestamp(F.col("transaction_date"), F.col("transaction_time")).alias("transactions_ts"),
        line_total(q, p, d).alias("line_total"),
        now_or(now).alias("processing_time"),
        *keep,
    )


def pos_first_versions(bronze: DataFrame) -> DataFrame:
    """Each transaction id's row from its earliest file in load order (landed_at, file)."""
    return keep_one_per_key(bronze, "transaction_id", arrival_order())


def pos_silver(bronze: DataFrame, now=None) -> DataFrame:
    """The silver sales rows for a bronze frame carrying ``landed_at``: first versions, cleaned."""
    return clean_pos(pos_first_versions(bronze).select(*names(BRONZE_POS)), now)


# ---- sensors -------------------------------------------------------------------------------

def has_readings(payload: Column) -> Column:
    return F.size(json_array(payload, "$.readings")) > 0


def iot_first_versions(bronze: DataFrame) -> DataFrame:
    """Each event id's earliest version in load order that carries readings."""
    with_readings = bronze.where(has_readings(F.col("raw_payload")))
    return keep_one_per_key(with_readings, "event_id", arrival_order())


def flatten_iot(bronze: DataFrame, now=None, keep: Sequence[str] = ()) -> DataFrame:
    """One silver sensor row per element of each event's ``readings`` array (plus any ``keep`` columns).

    Empty or absent arrays give no rows; repeated elements are kept.  Device
    metadata is read from the event, rounded half away from zero.
    """
    raw = F.col("raw_payload")
    exploded = bronze.select(
        "event_id", "event_type", "store_id", "store_name", "events_ts", "device_id",
        json_text(raw, "$.metadata.firmware").alias("firmware"),
        json_rounded_long(raw, "$.metadata.battery_pct").alias("battery_pct"),
        json_rounded_long(raw, "$.metadata.store_floor").alias("store_floor_sensor"),
        F.explode(json_array(raw, "$.readings")).alias("_reading"),
        "source_file", "loaded_at", *keep,
    )
    r = F.col("_reading")
    return exploded.select(
        "event_id", "event_type", "store_id", "store_name", "events_ts", "device_id",
        "firmware", "battery_pct", "store_floor_sensor",
        json_text(r, "$.sensor").alias("sensor"),
        json_number(r, "$.value").alias("sensor_value"),
        json_text(r, "$.unit").alias("sensor_unit"),
        "source_file", "loaded_at", now_or(now).alias("processing_time"), *keep,
    )


def iot_silver(bronze: DataFrame, now=None) -> DataFrame:
    """Silver sensor rows for a bronze frame carrying ``landed_at``."""
    return flatten_iot(iot_first_versions(bronze), now)


# ---- purchase orders -----------------------------------------------------------------------

def erp_order(df: DataFrame) -> Column:
    """Load order of order versions: landing time, file, status progress, position in the file."""
    return load_order(F.col("landed_at"), F.col("source_file"), F.col("order_status"), F.col("record_index"))


def erp_apply_order() -> Column:
    """Order in which versions act on the silver order: load order, and by value where that leaves ties.

    Versions of one file with equal status progress are compared field by field,
    NULLs first, so the result does not depend on where they stand in the file.
    """
    return F.struct("landed_at", "source_file", status_rank(F.col("order_status")).alias("rank"), *ERP_FIELD_NAMES)


def stage_erp(bronze: DataFrame, now=None, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze order rows unchanged, stamped with the processing time (plus any ``keep`` columns)."""
    return bronze.select(*names(BRONZE_ERP), now_or(now).alias("processing_time"), *keep)


def erp_latest_versions(bronze: DataFrame) -> DataFrame:
    """Each order's last version in load order (all bronze columns, ``landed_at`` kept)."""
    return keep_one_per_key(bronze, "order_id", erp_order(bronze), last=True)


def erp_fold_versions(bronze: DataFrame, now=None) -> DataFrame:
    """One order (``SILVER_ERP_KEPT``) for each order id of some versions.

    Every column comes from the first version except the four delivery fields,
    which come from the last; a version that lands late still wins.  NULL ids
    are kept one row each.
    """
    base = [c for c in names(BRONZE_ERP) if c != "order_id"]
    arrival = F.struct("landed_at", "source_file")
    folded = (bronze.withColumn("_at", erp_apply_order()).groupBy(*_group_key("order_id"))
              .agg(F.min_by(F.struct(*base), "_at").alias("_first"),
                   F.max_by(F.struct(*ERP_UPDATABLE), "_at").alias("_last"),
                   F.min(arrival).alias("first_at"), F.max(arrival).alias("last_at")))
    cols = [F.col(f"_last.{c}" if c in ERP_UPDATABLE else f"_first.{c}").alias(c) for c in base]
    return folded.select("order_id", *cols, now_or(now).alias("processing_time"), "first_at", "last_at",
                         F.lit(False).alias("deleted"))


def erp_fold(bronze: DataFrame, now=None) -> DataFrame:
    """The silver orders of :func:`erp_fold_versions` in the published columns."""
    return erp_fold_versions(bronze, now).select(*names(SILVER_ERP))

"""Merges of changes into silver tables, as pure DataFrame functions.

Plain Parquet has no ``MERGE``, so a merge returns the rows to write and the
caller writes them idempotently (see :mod:`aislehouse.streaming.merge`).
Merges match on the key with plain equality: a NULL key never matches, so
such rows are always inserted.

Stored silver rows keep the load order of the version they came from.  A
merge compares it, so the result does not depend on how the loads were cut
into batches or in which order those were merged.

Matching a batch against a large target probes the target's key column with
the batch's distinct keys.  Spark broadcasts the keys when their measured size
allows it and shuffles both sides by key otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.operators.silver import (
    now_or, arrival_order, clean_pos, erp_fold_versions, flatten_iot, iot_first_versions,
    keep_one_per_key, pos_first_versions, stage_erp,
)
from aislehouse.schemas import (
    BRONZE_ERP, BRONZE_IOT, ERP_UPDATABLE, SILVER_ERP, SILVER_IOT, SILVER_POS, names, struct,
)
from aislehouse.sources.tables import conform

# Arrival of the version a sales or sensor row came from, and whether the row takes the place of an
# older row with its key.  Rows set by a change feed have no arrival: no late file replaces them.
KEPT = ["landed_at", "record_index", "replaces"]
KEPT_FIELDS = (("landed_at", T.TimestampNTZType()), ("record_index", T.LongType()), ("replaces", T.BooleanType()))
SILVER_POS_KEPT = T.StructType(SILVER_POS.fields + struct(*KEPT_FIELDS).fields)
SILVER_IOT_KEPT = T.StructType(SILVER_IOT.fields + struct(*KEPT_FIELDS).fields)

# When an order's first and last version landed.  Orders set by a change feed have no arrival: no file
# replaces what they were inserted with, and any file updates their delivery fields.
ARRIVAL = struct(("landed_at", T.TimestampNTZType()), ("source_file", T.StringType()))
# A deleted order leaves a row that says so, and that readers skip.
SILVER_ERP_KEPT = T.StructType(SILVER_ERP.fields + struct(
    ("first_at", ARRIVAL), ("last_at", ARRIVAL), ("deleted", T.BooleanType())).fields)


def present_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of ``batch`` that already occur in ``target``."""
    keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
    return target.select(key).join(keys, key, "left_semi").distinct()


def earlier_or_unseen(versions: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``versions`` whose key ``target`` lacks or holds in a later version, with ``replaces``.

    ``versions`` has one row for each non-NULL key.  A ``target`` of None is an empty table.
    """
    if target is None:
        return versions.withColumn("replaces", F.lit(False))
    keys = versions.where(F.col(key).isNotNull()).select(key)
    held = target.select(key, arrival_order().alias("_held")).join(keys, key, "left_semi") \
        .groupBy(F.col(key).alias("_key")).agg(F.min("_held").alias("_held"))
    matched = versions.join(held, F.col(key) == F.col("_key"), "left")
    return matched.where(F.col("_key").isNull() | (arrival_order() < F.col("_held"))) \
        .withColumn("replaces", F.col("_key").isNotNull()).drop("_key", "_held")


# ---- merges of loads -----------------------------------------------------------------------

def merge_pos_batch(batch: DataFrame, target: DataFrame | None, now=None) -> DataFrame:
    """New silver sales rows (``SILVER_POS_KEPT``) from a batch of stored bronze rows.

    Each id is reduced to its earliest version in the batch and cleaned.  It is
    inserted if ``target`` lacks the id, and takes the place of the target's
    row if that came from a later version.  NULL ids are always inserted.
    """
    return clean_pos(earlier_or_unseen(pos_first_versions(batch), target, "transaction_id"), now, keep=KEPT)


def merge_iot_batch(batch: DataFrame, target: DataFrame | None, now=None) -> DataFrame:
    """New silver sensor rows (``SILVER_IOT_KEPT``) from a batch of stored bronze rows.

    As :func:`merge_pos_batch`, for each event's earliest version with
    readings.  An event's readings are one unit and come from one version.
    """
    return flatten_iot(earlier_or_unseen(iot_first_versions(batch), target, "event_id"), now, keep=KEPT)


def merge_erp_batch(batch: DataFrame, target: DataFrame, now=None) -> DataFrame:
    """``target`` (``SILVER_ERP_KEPT``) after a batch of stored order versions.

    An order takes its four delivery fields from its last version in load
    order, NULLs included, and every other column from its first.  What the
    target has already stays as it is, so the same batch changes nothing twice.
    """
    rows = target.withColumn("_new", F.lit(False)).unionByName(
        erp_fold_versions(batch, now).withColumn("_new", F.lit(True)))
    base = [c for c in names(BRONZE_ERP) if c != "order_id" and c not in ERP_UPDATABLE]
    first, last = [*base, "first_at"], [*ERP_UPDATABLE, "processing_time", "last_at"]
    solo = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id()).alias("_solo")
    return (rows.groupBy("order_id", solo)
            .agg(F.min_by(F.struct(*first), F.struct("deleted", "first_at", "_new")).alias("_first"),
                 F.max_by(F.struct(*last), F.struct(~F.col("deleted"), "last_at", ~F.col("_new"))).alias("_last"),
                 F.bool_and("deleted").alias("deleted"))
            .select("order_id", "_first.*", "_last.*", "deleted").select(*names(SILVER_ERP_KEPT)))


# ---- change feeds --------------------------------------------------------------------------
#
# A change has ``change_seq``, ``_action`` and ``_is_update``.  Of sales and sensor
# events only the latest change (largest ``change_seq``) of each key counts, and
# every clause sees the target as it was before.  Changes of orders act one after
# the other.

def _effects(latest: DataFrame, target: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Keys a change feed removes from ``target``, and the change rows it adds.

    For a key present in the target, ``INSERT`` flagged as an update replaces
    its rows and an unflagged ``DELETE`` removes them; other combinations do
    nothing.  Absent keys, and every change with a NULL key, are inserted by
    an unflagged ``INSERT``.
    """
    action, update = F.col("_action"), F.col("_is_update")
    replacing = (action == "INSERT") & update
    present = present_keys(latest, target, key)
    hit = latest.join(present, key, "left_semi")
    miss = latest.join(present, key, "left_anti")
    removed = hit.where(replacing | ((action == "DELETE") & ~update)).select(key)
    return removed, hit.where(replacing).unionByName(miss.where((action == "INSERT") & ~update))


def pos_change_effects(target: DataFrame, changes: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Transaction ids a sales change feed removes from ``target``, and the silver rows it adds."""
    latest = keep_one_per_key(changes, "transaction_id", F.col("change_seq"), last=True)
    removed, added = _effects(latest, target, "transaction_id")
    return removed, clean_pos(added, now)


def iot_change_effects(target: DataFrame, changes: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Event ids a sensor change feed removes from ``target``, and the silver rows it adds.

    An event's readings are one unit: an update replaces all of them.
    """
    latest = keep_one_per_key(changes, "event_id", F.col("change_seq"), last=True)
    removed, added = _effects(latest, target, "event_id")
    return removed, flatten_iot(added.select(*names(BRONZE_IOT)), now)


def apply_pos_changes(target: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """The silver sales table after a change feed."""
    removed, added = pos_change_effects(target, changes, now)
    return target.join(removed, "transaction_id", "left_anti").select(*names(SILVER_POS)) \
        .unionByName(added.select(*names(SILVER_POS)))


def apply_iot_changes(target: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """The silver sensor table after a change feed."""
    removed, added = iot_change_effects(target, changes, now)
    return target.join(removed, "event_id", "left_anti").select(*names(SILVER_IOT)) \
        .unionByName(added.select(*names(SILVER_IOT)))


def apply_erp_changes(target: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """``target`` (``SILVER_ERP_KEPT``) after a change feed whose changes act in order of ``change_seq``.

    An unflagged ``DELETE`` removes the order; a flagged one is the old image of
    an update and says nothing.  Any ``INSERT`` sets the four delivery fields of
    a present order, to NULL as well.  An unflagged ``INSERT`` adds an absent
    order, so a deleted one can return, and one row for each NULL id.

    What a log does to an order follows from three of its changes: the last
    removal, the first unflagged insert after it, and the last insert.  They are
    found by aggregation, so an order with a long log gathers in no task.
    """
    action, update, seq = F.col("_action"), F.col("_is_update"), F.col("change_seq")
    fields = [c for c in names(BRONZE_ERP) if c != "order_id"]
    keyed = changes.where(F.col("order_id").isNotNull())
    removed = keyed.where((action == "DELETE") & ~update).groupBy("order_id").agg(F.max(seq).alias("_removed"))
    inserts = keyed.where(action == "INSERT").join(removed, "order_id", "left") \
        .where(F.col("_removed").isNull() | (seq > F.col("_removed")))
    added = inserts.groupBy("order_id").agg(
        F.min_by(F.struct(*fields), F.when(~update, seq)).alias("_added"),
        F.max_by(F.struct(*ERP_UPDATABLE), seq).alias("_set"))
    effects = removed.join(added, "order_id", "full").withColumnRenamed("order_id", "_key")

    rows = target.join(effects, F.col("order_id") == F.col("_key"), "full")
    stays = F.coalesce(~F.col("deleted"), F.lit(False)) & F.col("_removed").isNull()
    returns = ~stays & F.col("_added").isNotNull()
    told = (stays | returns) & F.col("_set").isNotNull()

    def value(name: str) -> Column:
        if name == "order_id":
            return F.coalesce("order_id", "_key")
        if name == "processing_time":
            return F.when(told, now_or(now)).otherwise(F.col(name))
        if name in ERP_UPDATABLE:
            return F.when(told, F.col(f"_set.{name}")).otherwise(F.col(name))
        return F.when(returns, F.col(f"_added.{name}")).otherwise(F.col(name))

    no_arrival = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVAL])
    kept = rows.where(F.col("deleted").isNotNull() | returns).select(
        *[value(n).alias(n) for n in names(SILVER_ERP)],
        *[F.when(returns, no_arrival).otherwise(F.col(c)).alias(c) for c in ("first_at", "last_at")],
        (~stays & ~returns).alias("deleted"))
    nameless = stage_erp(changes.where(F.col("order_id").isNull() & (action == "INSERT") & ~update), now)
    return kept.unionByName(nameless.select(
        "*", no_arrival.alias("first_at"), no_arrival.alias("last_at"), F.lit(False).alias("deleted")))

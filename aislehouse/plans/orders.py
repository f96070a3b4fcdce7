"""Purchase-order reports over order versions and the silver orders."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.orders import status_key, status_rank
from aislehouse.operators.silver import erp_apply_order, erp_latest_versions
from aislehouse.schemas import ERP_FIELD_NAMES, ERP_UPDATABLE

PERIOD_END = dt.date(2024, 3, 31)


def supplier_delivery_performance(latest: DataFrame) -> DataFrame:
    """Per supplier, over each order's latest version: orders, delivered, late share, lead time, fill rate."""
    delivered = F.col("is_late").isNotNull()
    both = delivered & F.col("quantity_received").isNotNull() & F.col("quantity_ordered").isNotNull()
    g = latest.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(F.col("is_late")).alias("late"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.sum(F.when(both, F.col("quantity_received"))).alias("_recv"),
        F.sum(F.when(both, F.col("quantity_ordered"))).alias("_ord"),
    )
    return g.select(
        "supplier_id", "orders", "delivered", "late",
        F.try_divide(F.col("late"), F.nullif(F.col("delivered"), F.lit(0))).alias("late_rate"),
        "avg_lead_time_days",
        F.try_divide(F.col("_recv"), F.nullif(F.col("_ord"), F.lit(0))).cast("double").alias("fill_rate"),
    )


def week_start(d) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def warehouse_late_rate(latest: DataFrame) -> DataFrame:
    """Weekly late-delivery rate per warehouse, by week of the promised delivery day."""
    rows = latest.where(F.col("is_late").isNotNull() & F.col("expected_delivery").isNotNull())
    g = rows.groupBy("warehouse_id", week_start(F.col("expected_delivery")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("is_late")).alias("late"))
    return g.select("*", (F.col("late") / F.col("delivered")).alias("late_rate"))


def order_status_snapshot(bronze_erp: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Order counts, units and cost by status as the order book stood at ``as_of``.

    Only versions whose file had landed by then count; the filter runs before
    the version choice, so it prunes the input of the aggregation.
    """
    landed = bronze_erp.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = erp_latest_versions(landed)
    return latest.groupBy(status_key(F.col("order_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_ordered").cast("bigint").alias("units_ordered"),
        F.sum("total_cost").alias("total_cost"))


def receipt_shortfall(latest: DataFrame) -> DataFrame:
    """Orders whose latest version received fewer units than ordered, with the missing value."""
    short = F.col("quantity_ordered") - F.col("quantity_received")
    return latest.where(F.col("quantity_received").isNotNull()
                        & (F.col("quantity_received") < F.col("quantity_ordered"))).select(
        "order_id", "supplier_id", "product_sku", "quantity_ordered", "quantity_received",
        short.alias("shortfall"), (short * F.col("unit_cost")).alias("shortfall_value"))


def store_key(c) -> F.Column:
    """A store id trimmed and upper-cased, so sales ``S017`` and orders ``s017`` meet."""
    return F.upper(F.trim(c))


def stock_flow_by_sku(latest: DataFrame, silver_pos: DataFrame) -> DataFrame:
    """Per store and product: units received (delivered or delayed orders) against units sold."""
    received = latest.where(status_key(F.col("order_status")).isin("delivered", "delayed")) \
        .select(store_key(F.col("store_id")).alias("store_key"), "product_sku", "quantity_received") \
        .where(F.col("store_key").isNotNull() & F.col("product_sku").isNotNull()) \
        .groupBy("store_key", "product_sku").agg(F.sum("quantity_received").cast("bigint").alias("units_received"))
    sold = silver_pos.select(store_key(F.col("store_id")).alias("store_key"), "product_sku", "quantity") \
        .where(F.col("store_key").isNotNull() & F.col("product_sku").isNotNull()) \
        .groupBy("store_key", "product_sku").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    both = received.join(sold, ["store_key", "product_sku"], "full_outer")
    r = F.coalesce(F.col("units_received"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return both.select("store_key", "product_sku", r.alias("units_received"), s.alias("units_sold"),
                       (r - s).alias("net_units"))


def supplier_cost_trend(silver_erp: DataFrame) -> DataFrame:
    """Monthly mean unit cost per supplier and category (trimmed, lower-cased)."""
    return silver_erp.groupBy(
        "supplier_id", F.lower(F.trim(F.col("category"))).alias("category_key"),
        F.trunc(F.to_date("order_date"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.avg("unit_cost").alias("avg_unit_cost"),
          F.sum("quantity_ordered").cast("bigint").alias("units_ordered"))


AGE_BANDS = [(6, "0-6"), (13, "7-13"), (29, "14-29")]


def open_orders_aging(latest: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Open (pending or shipped) orders by warehouse and age band at ``as_of``."""
    age = F.date_diff(F.lit(as_of), F.to_date("order_date"))
    band = None
    for upper, name in AGE_BANDS:
        band = F.when(age <= upper, F.lit(name)) if band is None else band.when(age <= upper, F.lit(name))
    band = band.otherwise(F.lit("30+"))
    open_ = latest.where(status_key(F.col("order_status")).isin("pending", "shipped"))
    return open_.groupBy("warehouse_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.min("order_date").alias("oldest_order_date"))


def order_version_history(bronze_erp: DataFrame) -> DataFrame:
    """Per order: versions, landing span, status path in load order and out-of-order arrival.

    Exact repeats are collapsed by an aggregation first; the window then sorts
    one row per distinct (file, status) of each order, and only status changes
    are collected into the path.
    """
    status = status_key(F.col("order_status"))
    rank = status_rank(F.col("order_status"), unranked=0)
    totals = bronze_erp.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*ERP_FIELD_NAMES)).alias("versions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    )
    steps = bronze_erp.select("order_id", "landed_at", "source_file", rank.alias("rank"), status.alias("status")) \
        .distinct()
    w = Window.partitionBy("order_id").orderBy("landed_at", "source_file", "rank", "status")
    ranked = F.when(F.col("rank") > 0, F.col("rank"))
    marked = steps.select(
        "order_id", "landed_at", "source_file", "rank", "status",
        F.lag("status").over(w).alias("_prev"), F.row_number().over(w).alias("_pos"),
        F.max(ranked).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_max_before"),
    )
    changes = marked.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.when(
            (F.col("_pos") == 1) | ~F.col("status").eqNullSafe(F.col("_prev")),
            F.struct(F.col("_pos"), F.col("status"))))).alias("_path"),
        F.max(F.coalesce((ranked < F.col("_max_before")), F.lit(False))).alias("out_of_order"),
    )
    # NULL statuses are skipped; an order with none has no path.
    path = F.nullif(F.array_join(F.transform(F.col("_path"), lambda s: s["status"]), ">"), F.lit(""))
    return totals.join(changes, "order_id").select(
        "order_id", "rows", "versions", "first_landed", "last_landed",
        path.alias("status_path"), "out_of_order")


def store_dimension(silver_pos: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """Conformed stores from sales and orders: most frequent name, city and region, sales span, orders."""
    sales = silver_pos.select(store_key(F.col("store_id")).alias("store_key"), "store_name", "store_city",
                              "store_region", "transaction_date").where(F.col("store_key").isNotNull())
    attrs = sales.select("store_key", F.explode(F.array(
        *[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in ("store_name", "store_city", "store_region")]
    )).alias("_a")).select("store_key", "_a.attr", "_a.value").where(F.col("value").isNotNull())
    counted = attrs.groupBy("store_key", "attr", "value").agg(F.count(F.lit(1)).alias("_n"))
    # Most frequent value; ties go to the smallest value (binary order = code point order).
    mode = counted.groupBy("store_key").agg(*[
        F.min_by(F.when(F.col("attr") == a, F.col("value")),
                 F.when(F.col("attr") == a, F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))))
        .alias(a) for a in ("store_name", "store_city", "store_region")])
    span = sales.groupBy("store_key").agg(F.min("transaction_date").alias("first_sale"),
                                          F.max("transaction_date").alias("last_sale"))
    orders = silver_erp.select(store_key(F.col("store_id")).alias("store_key")) \
        .where(F.col("store_key").isNotNull()).groupBy("store_key").agg(F.count(F.lit(1)).alias("orders"))
    dims = span.join(mode, "store_key", "left").join(orders, "store_key", "full_outer")
    return dims.select("store_key", "store_name", "store_city", "store_region", "first_sale", "last_sale",
                       F.coalesce(F.col("orders"), F.lit(0)).alias("orders"))


def restock_gaps(silver_erp: DataFrame, silver_pos: DataFrame) -> DataFrame:
    """For each delivered order: the product's last sale in that store before the delivery and the first from it on.

    An as-of join in both directions.  Sales and deliveries are first reduced to
    the days they fall on, so the window over a product of a store sorts one row
    for each day, however many sales and orders the product has.
    """
    key = store_key(F.col("store_id")).alias("store_key")
    keys = ["store_key", "product_sku"]
    orders = silver_erp.where("actual_delivery IS NOT NULL AND store_id IS NOT NULL AND product_sku IS NOT NULL") \
        .select("order_id", key, "product_sku", "actual_delivery")
    sold = silver_pos.where((F.col("quantity") > 0) & F.col("transaction_date").isNotNull()) \
        .select(key, "product_sku", F.col("transaction_date").alias("day"), F.lit(True).alias("sold"))
    asked = orders.select(*keys, F.col("actual_delivery").alias("day"), F.lit(False).alias("sold"))
    days = sold.unionByName(asked).groupBy(*keys, "day").agg(
        F.bool_or("sold").alias("sold"), F.bool_or(~F.col("sold")).alias("asked"))
    sale_day, by_day = F.when(F.col("sold"), F.col("day")), Window.partitionBy(*keys).orderBy("day")
    near = days.select(
        *keys, F.col("day").alias("actual_delivery"), "asked",
        F.max(sale_day).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last_sale_before"),
        F.min(sale_day).over(by_day.rowsBetween(0, Window.unboundedFollowing)).alias("next_sale")).where("asked")
    return orders.join(near, [*keys, "actual_delivery"]).select(
        "order_id", *keys, "actual_delivery", "last_sale_before", "next_sale",
        F.date_diff("actual_delivery", "last_sale_before").alias("days_unsold"),
        F.date_diff("next_sale", "actual_delivery").alias("days_to_sale"))


def order_book_changes(bronze_erp: DataFrame) -> DataFrame:
    """Per day, the orders whose delivery fields changed in the silver order table, with old and new values.

    A version counts for the day it landed.  Each order and day is reduced to the
    fields of its first and last version; a day's old values are those of the
    order's day before, or of its first version on its first day.
    """
    applied = bronze_erp.withColumn("_at", erp_apply_order())
    fields = F.struct(*ERP_UPDATABLE)
    days = applied.groupBy("order_id", F.to_date("landed_at").alias("changed_on")).agg(
        F.min_by(fields, "_at").alias("_first"), F.max_by(fields, "_at").alias("_new"))
    before = F.lag("_new").over(Window.partitionBy("order_id").orderBy("changed_on"))
    changed = days.withColumn("_old", F.coalesce(before, "_first"))
    differs = [~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in ERP_UPDATABLE]
    return changed.where(reduce(or_, differs)).select(
        "changed_on", "order_id", *[F.col(f"_{age}.{c}").alias(f"{age}_{c}") for c in ERP_UPDATABLE for age in ("old", "new")])


def fifo_cost_of_sales(silver_erp: DataFrame, silver_pos: DataFrame) -> DataFrame:
    """Cost of goods sold and value of the remaining stock per store and product, first in, first out.

    Units sold while nothing is in stock stay uncosted.  Their number is the most by
    which sales up to some day exceed receipts up to it.  All other units sold took
    the oldest ones received, so the cost is that of the first so many units.  Sums
    over a product's history are taken over its days, not over its single sales.
    """
    key = store_key(F.col("store_id")).alias("store_key")
    keys = ["store_key", "product_sku"]
    named = F.col("store_id").isNotNull() & F.col("product_sku").isNotNull()
    receipts = silver_erp.where(named & (F.col("quantity_received") > 0) & F.col("actual_delivery").isNotNull()
                                & F.col("total_cost").isNotNull()).select(
        key, "product_sku", F.col("actual_delivery").alias("day"), "order_id",
        F.col("quantity_received").alias("units"), "total_cost")
    sold = silver_pos.where(named & (F.col("quantity") > 0) & F.col("transaction_date").isNotNull()).select(
        key, "product_sku", F.col("transaction_date").alias("day"), F.lit(0).alias("received"), F.col("quantity").alias("sold"))
    days = sold.unionByName(receipts.select(*keys, "day", F.col("units").alias("received"), F.lit(0).alias("sold"))) \
        .groupBy(*keys, "day").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("*", F.sum(F.col("sold") - F.col("received")).over(so_far).alias("short"),
                       (F.sum("received").over(so_far) - F.col("received")).alias("before"))
    totals = days.groupBy(*keys).agg(
        F.sum("received").alias("units_received"), F.sum("sold").alias("units_sold"),
        (F.sum("sold") - F.greatest(F.max("short"), F.lit(0))).alias("units_costed"))

    # Each receipt's place in the order in which units are taken.
    in_day = Window.partitionBy(*keys, "day").orderBy("order_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = receipts.select("*", (F.sum("units").over(in_day) - F.col("units")).alias("ahead")) \
        .join(days.select(*keys, "day", "before"), [*keys, "day"]).join(totals.select(*keys, "units_costed"), keys)
    taken = F.least(F.greatest(F.col("units_costed") - F.col("before") - F.col("ahead"), F.lit(0)), F.col("units"))
    values = placed.withColumn("taken", taken).groupBy(*keys).agg(
        F.sum(F.col("total_cost") * F.col("taken") / F.col("units")).alias("cost_of_sales"),
        F.sum(F.col("total_cost") * (F.col("units") - F.col("taken")) / F.col("units")).alias("closing_value"))
    return totals.join(values, keys, "left").fillna(0.0, ["cost_of_sales", "closing_value"]).select(
        *keys, "units_received", "units_sold", "units_costed", "cost_of_sales",
        (F.col("units_received") - F.col("units_costed")).alias("closing_units"), "closing_value")

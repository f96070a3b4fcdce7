"""Sales reports over the silver sales rows.

Shared conventions: revenue is the sum of the till's ``total_amount`` (NULLs
skipped, NULL when there are none); units is the sum of the clamped
``quantity``.  Every report is a grouped aggregate; ratios against a total
use a scalar subquery or a window over already-aggregated rows instead of
pulling raw rows into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def revenue():
    """Sum of the till's amounts; NULLs skipped, NULL when there are none."""
    return F.sum("total_amount")


def units():
    """Sum of the clamped quantities."""
    return F.sum("quantity").cast("bigint")


def transactions():
    """Non-NULL transaction ids, which are unique in the silver table."""
    return F.count("transaction_id")
PERIOD_END = dt.date(2024, 3, 31)


def kpi_summary(silver: DataFrame) -> DataFrame:
    """Total revenue, units, distinct transactions and average order value, one row."""
    return silver.agg(
        revenue().alias("total_revenue"), units().alias("total_units"), transactions().alias("transactions"),
    ).select("*", F.try_divide(F.col("total_revenue"), F.nullif(F.col("transactions"), F.lit(0)))
             .alias("average_order_value"))


def customer_analysis(silver: DataFrame) -> DataFrame:
    """Per loyalty customer: spend, transactions, points, first and last purchase time."""
    return silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        revenue().alias("total_spend"), transactions().alias("transactions"),
        F.sum("loyalty_points").cast("bigint").alias("loyalty_points"),
        F.min("transactions_ts").alias("first_purchase"), F.max("transactions_ts").alias("last_purchase"),
    )


def product_performance(silver: DataFrame) -> DataFrame:
    """Per product: revenue, units, mean clamped discount and distinct customers."""
    return silver.groupBy("product_sku").agg(
        revenue().alias("revenue"), units().alias("units"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.count_distinct("customer_id").alias("customers"),
    )


def product_returns(first_versions: DataFrame) -> DataFrame:
    """Per product: units sold and returned, their ratio and the money refunded.

    Takes quantities as loaded; a quantity below 0 is a return.
    """
    back = F.col("quantity") < 0
    totals = first_versions.groupBy("product_sku").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(back, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_returned"),
        F.sum(F.when(back, -F.col("total_amount"))).alias("refund_amount"),
    )
    rate = F.try_divide("units_returned", F.nullif(F.col("units_sold"), F.lit(0)))
    return totals.select("product_sku", "units_sold", "units_returned", rate.alias("return_rate"), "refund_amount")


def store_performance(silver: DataFrame) -> DataFrame:
    """Per store over the whole period: revenue, units, transactions, customers.

    Customers are counted distinct over the period, which a sum of daily
    counts would overstate.
    """
    return silver.groupBy("store_id").agg(
        revenue().alias("revenue"), units().alias("units"), transactions().alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def category_analysis(silver: DataFrame) -> DataFrame:
    """Per category: revenue, units and share of all revenue."""
    groups = silver.groupBy("category").agg(revenue().alias("revenue"), units().alias("units"))
    # The grand total is a scalar subquery over the (few) category rows: computed
    # once and used as a constant; it reuses the groups' exchange.
    total = groups.agg(F.sum("revenue")).scalar()
    return groups.select(
        "category", "revenue", "units",
        F.try_divide(F.col("revenue"), F.nullif(total, F.lit(0.0))).alias("revenue_share"),
    )


def payment_mix(silver: DataFrame) -> DataFrame:
    """Per store and coded payment method: transactions, revenue, share of the store's transactions."""
    groups = silver.groupBy("store_id", "payment_method").agg(
        F.count("transaction_id").alias("transactions"), revenue().alias("revenue"))
    # The window runs over the aggregated rows: a handful of methods per store.
    store_total = F.sum("transactions").over(Window.partitionBy("store_id"))
    return groups.select(
        "store_id", "payment_method", "transactions", "revenue",
        F.try_divide(F.col("transactions"), F.nullif(store_total, F.lit(0))).alias("share"),
    )


def hourly_sales_profile(silver: DataFrame) -> DataFrame:
    """Per store and hour of day: transactions, units and revenue over all days."""
    return silver.where(F.col("transactions_ts").isNotNull()).groupBy(
        "store_id", F.hour("transactions_ts").alias("hour"),
    ).agg(F.count("transaction_id").alias("transactions"), units().alias("units"), revenue().alias("revenue"))


def discount_effect(silver: DataFrame) -> DataFrame:
    """Per category and cleaned discount level: lines, units, revenue, mean clamped price."""
    return silver.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("lines"), units().alias("units"), revenue().alias("revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


LEVELS = {0: "store", 1: "city", 3: "region", 7: "total"}


def store_region_rollup(silver: DataFrame) -> DataFrame:
    """Revenue, units and transactions rolled up store -> city -> region -> total.

    ``grouping_id`` tells a rolled-up NULL from a NULL inside the data.
    """
    level = None
    for gid, name in LEVELS.items():
        level = (F.when(F.col("_gid") == gid, F.lit(name)) if level is None
                 else level.when(F.col("_gid") == gid, F.lit(name)))
    return silver.rollup("store_region", "store_city", "store_id").agg(
        revenue().alias("revenue"), units().alias("units"), transactions().alias("transactions"),
        F.grouping_id().alias("_gid"),
    ).select(level.alias("level"), "store_region", "store_city", "store_id",
             "revenue", "units", "transactions")


def customer_monthly_cohorts(silver: DataFrame) -> DataFrame:
    """Customers and revenue by month of first purchase (cohort) and month of activity.

    Rows are first reduced to one per customer and month, so the cohort window
    sees at most one row per month of each customer, however busy.
    """
    monthly = silver.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()) \
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("activity_month")) \
        .agg(revenue().alias("revenue"))
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return monthly.select("*", cohort.alias("cohort_month")).groupBy("cohort_month", "activity_month").agg(
        F.count("customer_id").alias("customers"), F.sum("revenue").alias("revenue"),
    )


def customer_rfm(silver: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Recency (days to ``as_of``), frequency (transactions) and monetary value per customer."""
    return silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"), transactions().alias("frequency"), revenue().alias("monetary"),
    ).select("customer_id", F.date_diff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
             "frequency", "monetary")


def revenue_mismatch_audit(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Sales whose till amount differs from the computed line total by more than ``tolerance``."""
    diff = F.col("total_amount") - F.col("line_total")
    return silver.where(F.abs(diff) > tolerance).select(
        "transaction_id", "store_id", "transaction_date", "total_amount", "line_total",
        diff.alias("difference"))


def approx_unique_customers(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store and day (fixed-size sketch per group)."""
    return silver.groupBy("store_id", "transaction_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def basket_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most n / ``accuracy``.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return silver.where(F.col("total_amount").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"),
    ).select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def product_copurchase(silver: DataFrame, min_baskets: int = 3, block_items: int = 1000) -> DataFrame:
    """Pairs of different products bought in at least ``min_baskets`` common baskets.

    A basket is one customer in one store on one day.  Products found in fewer
    than ``min_baskets`` baskets cannot be part of a qualifying pair, so they
    are removed before the self-join on the basket; the join then emits only
    pairs (a < b) that can count.  A basket of more than ``block_items``
    products is split into blocks that are joined two by two, so its pairs
    spread over many tasks.
    """
    basket = ["customer_id", "store_id", "transaction_date"]
    items = silver.where(F.col("customer_id").isNotNull() & F.col("product_sku").isNotNull()
                         & F.col("transaction_date").isNotNull()) \
        .select(*basket, "product_sku").distinct()
    frequent = items.groupBy("product_sku").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_baskets).select("product_sku")
    kept = items.join(frequent, "product_sku", "left_semi")
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*basket)) / block_items)
    # Each product goes to every pair of blocks that has its own; products of one block meet in its pair with itself.
    placed = kept.select("*", blocks.alias("_blocks")) \
        .select("*", F.pmod(F.xxhash64("product_sku"), F.col("_blocks")).alias("_block"),
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_other")) \
        .select(*basket, "product_sku", "_block", F.least("_block", "_other").alias("_low"),
                F.greatest("_block", "_other").alias("_high"))
    a = placed.withColumnRenamed("product_sku", "sku_a").alias("a")
    b = placed.withColumnRenamed("product_sku", "sku_b").alias("b")
    # A NULL store still names one basket, so the store matches NULL-safely.
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in basket] \
        + [F.col("a._low") == F.col("b._low"), F.col("a._high") == F.col("b._high")]
    once = (F.col("a._block") != F.col("b._block")) | (F.col("a._low") == F.col("a._high"))
    pairs = a.join(b, same, "inner").where((F.col("sku_a") < F.col("sku_b")) & once)
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_baskets)

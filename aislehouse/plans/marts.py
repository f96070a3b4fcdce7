"""The three gold marts and the cost aggregate behind gross margin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.schemas import MART_SENSORS


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending sort with NULLs last, the order the marts are stored in."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def daily_sales(silver_pos: DataFrame, as_of=None) -> DataFrame:
    """Revenue, units, transactions, cart size and customers per day, store and category.

    Revenue is the till's ``total_amount``; transactions are counted, not
    counted distinct; the cart size is the mean amount of a line.
    """
    build_date = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    g = silver_pos.groupBy(
        F.col("transaction_date").alias("report_date"),
        "store_region", "store_city", "store_name", "store_id", "category",
    ).agg(
        F.sum("total_amount").alias("total_revenue_generated"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.count("transaction_id").alias("total_transaction_done"),
        F.avg("total_amount").alias("average_cart_size"),
        F.count_distinct("customer_id").alias("total_unique_customer"),
    ).withColumn("date_update", build_date)
    return ordered(g, "report_date", "store_id")


def unit_cost(silver_erp: DataFrame, keys: Sequence[Column] | None = None) -> DataFrame:
    """Unweighted mean of ``total_cost / quantity_received`` per store and category.

    Orders with a NULL or zero received quantity (or a NULL cost) are skipped
    rather than failing the mart; a group with none left has a NULL cost.
    """
    keys = keys or [F.col("store_id"), F.col("category")]
    ratio = F.try_divide(F.col("total_cost"), F.nullif(F.col("quantity_received"), F.lit(0)))
    return silver_erp.groupBy(*keys).agg(F.avg(ratio).alias("per_item_cost"))


def list_cost(silver_erp: DataFrame) -> DataFrame:
    """Mean listed ``unit_cost`` per exact store and category."""
    return silver_erp.groupBy("store_id", "category").agg(F.avg("unit_cost").alias("per_item_cost"))


def _sales_side(silver_pos: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return silver_pos.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _pair(sales: DataFrame, cost: DataFrame, fold) -> DataFrame:
    """Pair every sales group with every cost group whose folded keys equal its own.

    Store id and category come from the cost side and the store name from the
    sales side; groups without a partner are dropped.  The result is sorted by
    the sales side's store id, then category, as the mart is stored.
    """
    s, c = sales.alias("s"), cost.alias("c")
    cond = (fold(F.col("s.store_id")) == fold(F.col("c.store_id"))) & \
           (fold(F.col("s.category")) == fold(F.col("c.category")))
    cost_total = F.col("units") * F.col("per_item_cost")
    profit = F.col("revenue") - cost_total
    joined = s.join(c, cond, "inner").select(
        F.col("c.store_id").alias("store_id"),
        F.col("s.store_name").alias("store_name"),
        F.col("c.category").alias("category"),
        F.col("s.revenue").alias("revenue"), F.col("s.units").alias("units"),
        F.col("s.customers").alias("customers"), F.col("c.per_item_cost").alias("per_item_cost"),
        F.col("s.store_id").alias("_sales_store"),
    )
    out = joined.select(
        "store_id", "store_name", "category",
        F.col("revenue").alias("total_revenue_generated"),
        cost_total.alias("total_cost_generated"),
        profit.alias("gross_profit_margin"),
        (F.try_divide(profit, F.nullif(F.col("revenue"), F.lit(0.0))) * 100).alias("gross_margin_percentage"),
        F.col("units").alias("number_of_units_sold"),
        F.col("customers").alias("unique_customer_id"),
        "_sales_store",
    )
    return out.orderBy(F.asc_nulls_last("_sales_store"), F.asc_nulls_last("category")).drop("_sales_store")


def gross_margin(silver_pos: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """Sales revenue against purchase cost per store and category.

    Both sides are aggregated before the join (which also keeps the sums
    right), then matched ignoring case.  Store id and category come from the
    cost side, so two spellings of one category give two rows.
    """
    sales = _sales_side(silver_pos, [F.col("store_id"), F.col("store_name"), F.col("category")])
    cost = unit_cost(silver_erp)
    return _pair(sales, cost, F.lower)


def gross_margin_reconciliation(silver_pos: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """For each sales group: its revenue, how many rows the gross margin mart has for it, and the revenue that adds.

    The mart drops groups without a cost group of their store and category, and
    repeats those with several spellings of one.
    """
    sales = silver_pos.groupBy("store_id", "store_name", "category").agg(F.sum("line_total").alias("revenue"))
    folded = [F.lower(F.col(c)).alias(f"_{c}") for c in ("store_id", "category")]
    costs = unit_cost(silver_erp).groupBy(*folded).agg(
        F.count(F.lit(1)).alias("mart_rows"), F.count_if(F.col("per_item_cost").isNull()).alias("uncosted_rows"))
    same = (F.lower("store_id") == F.col("_store_id")) & (F.lower("category") == F.col("_category"))
    found = sales.join(costs, same, "left").fillna(0, ["mart_rows", "uncosted_rows"])
    return found.select("store_id", "store_name", "category", "revenue", "mart_rows", "uncosted_rows",
                        (F.col("revenue") * (F.col("mart_rows") - 1)).alias("excess_revenue"))


def gross_margin_list_cost(silver_pos: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """Gross margin costed at the mean listed unit cost; keys trimmed and case-folded for the join."""
    sales = _sales_side(silver_pos, [F.col("store_id"), F.col("store_name"), F.col("category")])
    cost = list_cost(silver_erp)
    return _pair(sales, cost, lambda c: F.lower(F.trim(c)))


def gross_margin_normalized(silver_pos: DataFrame, silver_erp: DataFrame) -> DataFrame:
    """Gross margin with store and category trimmed and upper-cased before grouping."""
    sk = F.upper(F.trim(F.col("store_id"))).alias("store_id")
    ck = F.upper(F.trim(F.col("category"))).alias("category")
    sales = _sales_side(silver_pos, [sk, F.col("store_name"), ck])
    cost = unit_cost(silver_erp, [sk, ck])
    return _pair(sales, cost, lambda c: c)


def pivot_avg(df: DataFrame, keys: Sequence[Column], on: str, value: str,
              pivots: Sequence[tuple[str, str]]) -> DataFrame:
    """Mean of ``value`` per listed ``on`` value, one aliased column each.

    The value list is fixed, so no job runs to discover it, and a group with
    none of the listed values still yields a row of NULLs.
    """
    return df.groupBy(*keys).agg(*[
        F.avg(F.when(F.col(on) == v, F.col(value))).alias(alias) for v, alias in pivots
    ])


def sensor_daily(silver_iot: DataFrame) -> DataFrame:
    """Mean footfall, weight, temperature, power and humidity per day and store.

    Sensor names match exactly and units are ignored.
    """
    keys = [F.to_date("events_ts").alias("event_date"), F.col("store_id"), F.col("store_name")]
    return ordered(pivot_avg(silver_iot, keys, "sensor", "sensor_value", MART_SENSORS),
                   "event_date", "store_id")

"""Data-quality reports: one row per rule with failing and total row counts.

All row-level rules of a report are counted in one aggregation pass
(``count_if`` per rule); the resulting single row is unpivoted into one row
per rule.  Rules that need a per-key count ("repeated key") are computed as
a grouped count whose sum is attached as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.orders import STATUS_RANKS, status_key
from aislehouse.functions.variant import json_array, json_number, json_text
from aislehouse.schemas import MART_SENSOR_NAMES


def rows_with_repeated_key(df: DataFrame, key: str) -> Column:
    """Scalar: number of rows whose non-NULL ``key`` occurs in more than one row."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()


def rule_report(df: DataFrame, rules: Mapping[str, Column], extra: Mapping[str, Column] | None = None,
                total: Column | None = None) -> DataFrame:
    """``rule, failed, total`` for each row-level rule (a boolean column) and each extra scalar count."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    one = df.agg(*aggs, F.count(F.lit(1)).alias("_total"))
    total = F.col("_total") if total is None else total
    if extra:
        one = one.select("*", *[c.alias(n) for n, c in extra.items()])
    names = list(rules) + list(extra or {})
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("failed"), total.cast("bigint").alias("total"))
        for n in names])).alias("_r")).select("_r.*")


def pos_quality_report(bronze_pos: DataFrame) -> DataFrame:
    """Eight rules over bronze sales rows."""
    q, p, d, amt = (F.col(c) for c in ("quantity", "unit_price", "discount_pct", "total_amount"))
    expected = q * p * (1 - d / 100)
    rules = {
        "null_key": F.col("transaction_id").isNull(),
        "clamped_quantity": q.isNull() | (q <= 0),
        "clamped_price": p.isNull() | (p <= 0),
        "clamped_discount": d.isNull() | (d < 0),
        "discount_over_100": d > 100,
        "revenue_mismatch": F.abs(amt - expected) > 0.01,
        "missing_customer": F.col("customer_id").isNull(),
    }
    extra = {"repeated_key": rows_with_repeated_key(bronze_pos, "transaction_id")}
    return rule_report(bronze_pos, rules, extra)


KNOWN_STATUSES = sorted(STATUS_RANKS)


def erp_quality_report(bronze_erp: DataFrame) -> DataFrame:
    """Six rules over bronze purchase-order rows."""
    st = status_key(F.col("order_status"))
    qr = F.col("quantity_received")
    late_expected = F.col("actual_delivery") > F.col("expected_delivery")
    lead_expected = F.date_diff(F.col("actual_delivery"), F.to_date("order_date"))
    rules = {
        "nothing_received": st.isin("delivered", "delayed") & (qr.isNull() | (qr == 0)),
        "unknown_status": st.isNull() | ~st.isin(KNOWN_STATUSES),
        "late_flag_mismatch": F.col("is_late") != late_expected,
        "lead_time_mismatch": F.col("lead_time_days") != lead_expected,
        "cost_mismatch": F.abs(F.col("total_cost") - F.col("unit_cost") * F.col("quantity_ordered")) > 0.01,
    }
    extra = {"repeated_version": rows_with_repeated_key(bronze_erp, "order_id")}
    return rule_report(bronze_erp, rules, extra)


def iot_quality_report(bronze_iot: DataFrame) -> DataFrame:
    """Four event rules (over events) and two reading rules (over every readings element)."""
    raw = F.col("raw_payload")
    event_rules = {
        "no_readings": F.coalesce(F.size(json_array(raw, "$.readings")), F.lit(0)) == 0,
        "missing_timestamp": F.col("events_ts").isNull(),
        "missing_metadata": F.try_variant_get(raw, "$.metadata", "variant").isNull()
        | F.is_variant_null(F.try_variant_get(raw, "$.metadata", "variant")),
    }
    events = rule_report(bronze_iot, event_rules,
                         {"repeated_event": rows_with_repeated_key(bronze_iot, "event_id")})
    readings = bronze_iot.select(F.explode(json_array(raw, "$.readings")).alias("r"))
    reading_rules = {
        "bad_value": json_number(F.col("r"), "$.value").isNull(),
        "unlisted_sensor": ~F.coalesce(json_text(F.col("r"), "$.sensor").isin(MART_SENSOR_NAMES), F.lit(False)),
    }
    return events.unionByName(rule_report(readings, reading_rules))

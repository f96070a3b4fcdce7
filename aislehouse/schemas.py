"""Declared schemas of the feeds and of every layer table.

Column names follow the stored tables exactly, including historic spellings
(``transactions_ts`` in silver, and a load-time column named ``load_ts``,
``loaded_at`` or ``load_time`` depending on the feed).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 19 fields of a point-of-sale line, in file order, with their parsed types.
POS_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", S), ("store_id", S), ("store_name", S), ("store_city", S),
    ("store_region", S), ("cashier_id", S), ("customer_id", S),
    ("transaction_date", DATE), ("transaction_time", S),
    ("product_sku", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("quantity", L), ("unit_price", D), ("discount_pct", L), ("total_amount", D),
    ("payment_method", S), ("loyalty_points", L),
]
POS_FIELD_NAMES = [n for n, _ in POS_FIELDS]

# The feed as it lands: every field is text.
POS_RAW = struct(*[(n, S) for n in POS_FIELD_NAMES])

BRONZE_POS = struct(*POS_FIELDS, ("load_ts", TS), ("source_file", S))
SILVER_POS = struct(*POS_FIELDS, ("load_ts", TS), ("source_file", S),
                    ("transactions_ts", TS), ("line_total", D), ("processing_time", TS))
POS_CHANGE_COLUMNS = ["_action", "_is_update"]

# Purchase-order record fields, bound by name.
ERP_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", S), ("order_date", TS), ("store_id", S), ("store_city", S),
    ("supplier_id", S), ("supplier_name", S), ("supplier_city", S),
    ("product_sku", S), ("category", S), ("quantity_ordered", L), ("quantity_received", L),
    ("unit_cost", D), ("total_cost", D), ("order_status", S),
    ("expected_delivery", DATE), ("actual_delivery", DATE), ("warehouse_id", S),
    ("lead_time_days", L), ("is_late", B),
]
ERP_FIELD_NAMES = [n for n, _ in ERP_FIELDS]
ERP_RAW = struct(*ERP_FIELDS)
BRONZE_ERP = struct(*ERP_FIELDS, ("source_file", S), ("load_time", TS))
SILVER_ERP = struct(*ERP_FIELDS, ("source_file", S), ("load_time", TS), ("processing_time", TS))

# Maximum text lengths of purchase-order columns, in the order they are checked.
ERP_LENGTH_LIMITS: list[tuple[str, int]] = [
    ("order_id", 20), ("store_id", 20), ("store_city", 50), ("supplier_id", 25),
    ("supplier_name", 150), ("supplier_city", 50), ("product_sku", 50),
    ("category", 60), ("order_status", 30), ("warehouse_id", 25),
]
# Delivery fields a later version of an order may change in silver.
ERP_UPDATABLE = ["order_status", "quantity_received", "actual_delivery", "is_late"]

IOT_ENVELOPE = ["event_id", "event_type", "store_id", "store_name"]
BRONZE_IOT = struct(
    ("event_id", S), ("event_type", S), ("store_id", S), ("store_name", S),
    ("events_ts", TS), ("device_id", S), ("raw_payload", T.VariantType()),
    ("source_file", S), ("loaded_at", TS),
)
SILVER_IOT = struct(
    ("event_id", S), ("event_type", S), ("store_id", S), ("store_name", S),
    ("events_ts", TS), ("device_id", S), ("firmware", S), ("battery_pct", L),
    ("store_floor_sensor", L), ("sensor", S), ("sensor_value", D), ("sensor_unit", S),
    ("source_file", S), ("loaded_at", TS), ("processing_time", TS),
)
BRONZE_JSON = struct(("raw_col", T.VariantType()))

# Sensors that the daily mart pivots into columns, with their column names.
MART_SENSORS: list[tuple[str, str]] = [
    ("footfall", "avg_footfall"), ("weight_kg", "avg_weight"), ("temp_c", "avg_temp"),
    ("power_kw", "avg_power"), ("humidity_pct", "avg_humidity"),
]
MART_SENSOR_NAMES = [s for s, _ in MART_SENSORS]


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

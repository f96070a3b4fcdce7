"""Hand-worked cases for parsing, cleaning and JSON flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aislehouse.operators import bronze as B
from aislehouse.operators import silver as S
from aislehouse.schemas import POS_FIELD_NAMES

NOW = dt.datetime(2024, 6, 1, 12, 0, 0)
LANDED = dt.datetime(2024, 1, 6, 1, 0, 0)


def pos_line(**fields):
    """A landed sales line with defaults for every field (values made up for the test)."""
    base = dict(transaction_id="T1", store_id="S01", store_name="North", store_city="Town",
                store_region="East", cashier_id="K1", customer_id="C1", transaction_date="2024-01-05",
                transaction_time="10:00:00", product_sku="SKU1", product_name="Bread", category="grocery",
                subcategory="bakery", quantity="2", unit_price="50", discount_pct="10",
                total_amount="90", payment_method="Credit Card", loyalty_points="9")
    base.update(fields)
    return tuple(base[n] for n in POS_FIELD_NAMES) + (fields.get("landing_file", "pos/f1.csv"), LANDED, 0)


def lines_df(spark, rows):
    cols = POS_FIELD_NAMES + ["landing_file", "landed_at", "record_index"]
    schema = ", ".join(f"{c} string" for c in POS_FIELD_NAMES) + \
        ", landing_file string, landed_at timestamp_ntz, record_index bigint"
    return spark.createDataFrame(rows, schema).select(*cols)


def test_worked_example_silver_and_mart(spark):
    from aislehouse.plans import marts
    rows = [
        pos_line(transaction_id="T1", quantity="2", unit_price="50", discount_pct="10", total_amount="90",
                 payment_method="Credit Card"),
        pos_line(transaction_id="T2", category="Grocery", quantity="-1", unit_price="20", discount_pct="0",
                 total_amount="20", payment_method="debit card"),
        pos_line(transaction_id="T3", customer_id="C2", category="GROCERY", quantity="4", unit_price="25",
                 discount_pct="-10", total_amount="100", payment_method="wallet"),
        pos_line(transaction_id="T4", customer_id=" N/A ", quantity="NULL", unit_price="30", discount_pct="0",
                 total_amount="", payment_method="Cash"),
    ]
    silver = S.pos_silver(B.pos_bronze(lines_df(spark, rows), NOW), NOW)
    got = {r.transaction_id: r for r in silver.collect()}
    assert (got["T1"].quantity, got["T1"].discount_pct, got["T1"].line_total, got["T1"].payment_method) == (2, 10, 90.0, "CC")
    assert (got["T2"].quantity, got["T2"].line_total, got["T2"].payment_method) == (0, -20.0, "DC")
    assert (got["T3"].discount_pct, got["T3"].line_total, got["T3"].payment_method) == (0, 110.0, "wallet")
    assert (got["T4"].quantity, got["T4"].line_total, got["T4"].customer_id, got["T4"].total_amount) == (0, None, None, None)
    assert {r.category for r in got.values()} == {"GROCERY"}
    mart = marts.daily_sales(silver, as_of=dt.date(2024, 6, 1)).collect()
    assert len(mart) == 1
    m = mart[0]
    assert (m.total_revenue_generated, m.total_units_sold, m.total_transaction_done,
            m.average_cart_size, m.total_unique_customer) == (210.0, 6, 4, 70.0, 2)


def test_null_tokens_and_rejects(spark):
    # Deliberately corrupted numbers and dates, made up for the test.
    rows = [
        pos_line(transaction_id="A", quantity="1O"),
        pos_line(transaction_id="B", unit_price="12.5.0"),
        pos_line(transaction_id="C", discount_pct="ten", quantity="x"),
        pos_line(transaction_id="D", transaction_date="2024-02-30"),
        pos_line(transaction_id="E", quantity="n/a"),
        pos_line(transaction_id="F", quantity="  null ", loyalty_points="N/A"),
    ]
    rejects = {r.transaction_id: r.field for r in B.pos_rejects(lines_df(spark, rows)).collect()}
    # "n/a" is not a null token, so it must parse as a number and fails.
    assert rejects == {"A": "quantity", "B": "unit_price", "C": "quantity", "D": "transaction_date", "E": "quantity"}
    accepted = B.pos_bronze(lines_df(spark, rows), NOW).collect()
    assert [(r.transaction_id, r.quantity, r.loyalty_points) for r in accepted] == [("F", None, None)]


def test_invalid_time_gives_null_timestamp(spark):
    rows = [pos_line(transaction_id="A", transaction_time="25:00:00"),
            pos_line(transaction_id="B", transaction_time="9:00"),
            pos_line(transaction_id="C", transaction_time="23:59:59")]
    got = {r.transaction_id: r.transactions_ts for r in S.clean_pos(B.pos_bronze(lines_df(spark, rows))).collect()}
    assert got == {"A": None, "B": None, "C": dt.datetime(2024, 1, 5, 23, 59, 59)}


def events_df(spark, bodies, landed=LANDED, files=None):
    files = files or ["iot/f1.json"] * len(bodies)
    return spark.createDataFrame(
        [(f, landed, b, i) for i, (f, b) in enumerate(zip(files, bodies))],
        "landing_file string, landed_at timestamp_ntz, body string, record_index bigint")


def test_worked_example_sensor(spark):
    from aislehouse.plans import marts
    # Sensor events made up for the test.
    e1 = ('{"event_id": "E1", "event_type": "reading", "store_id": "S01", "store_name": "North", '
          '"timestamp": "2024-01-05T09:00:00", "device_id": "D1", '
          '"metadata": {"firmware": "1.2", "battery_pct": 87.6, "store_floor": 1}, '
          '"readings": [{"sensor": "temp_c", "value": 20, "unit": "C"}, '
          '{"sensor": "footfall", "value": "12", "unit": "people"}, {"sensor": "co2_ppm", "value": 400, "unit": "ppm"}]}')
    e2 = ('{"event_id": "E2", "store_id": "S01", "store_name": "North", "timestamp": "2024-01-05T10:00:00.250", '
          '"readings": [{"sensor": "temp_c", "value": 24, "unit": "C"}]}')
    e3 = '{"event_id": "E3", "store_id": "S01", "store_name": "North", "timestamp": "2024-01-05T11:00:00", "readings": []}'
    bronze = B.iot_bronze(events_df(spark, [e1, e2, e3]), NOW)
    assert bronze.count() == 3
    silver = S.iot_silver(bronze, NOW)
    rows = silver.collect()
    assert len(rows) == 4
    assert {r.battery_pct for r in rows if r.event_id == "E1"} == {88}
    assert {r.events_ts for r in rows if r.event_id == "E2"} == {dt.datetime(2024, 1, 5, 10, 0, 0, 250000)}
    mart = marts.sensor_daily(silver).collect()
    assert len(mart) == 1
    assert (mart[0].avg_footfall, mart[0].avg_temp, mart[0].avg_weight) == (12.0, 22.0, None)


def test_sensor_value_kinds(spark):
    # A made-up event whose values cover every kind the feed sends, including bad ones.
    body = ('{"event_id": "E1", "readings": [{"sensor": "a", "value": " 1.5 "}, {"sensor": "b", "value": "err"}, '
            '{"sensor": "c", "value": null}, {"sensor": "d"}, {"sensor": "e", "value": true}, '
            '{"sensor": "f", "value": -2}, {"sensor": "g", "value": "NaN"}], '
            '"metadata": {"battery_pct": "-2.5", "store_floor": null}}')
    rows = S.flatten_iot(B.iot_bronze(events_df(spark, [body]))).collect()
    values = {r.sensor: r.sensor_value for r in rows}
    assert values == {"a": 1.5, "b": None, "c": None, "d": None, "e": None, "f": -2.0, "g": None}
    assert {(r.battery_pct, r.store_floor_sensor) for r in rows} == {(-3, None)}


def test_first_version_with_readings_wins(spark):
    # Three made-up versions of one event.
    empty = '{"event_id": "E1", "readings": []}'
    full = '{"event_id": "E1", "readings": [{"sensor": "temp_c", "value": 1}]}'
    later = '{"event_id": "E1", "readings": [{"sensor": "temp_c", "value": 2}]}'
    df = spark.createDataFrame(
        [("iot/a.json", dt.datetime(2024, 1, 1), empty, 0), ("iot/b.json", dt.datetime(2024, 1, 2), full, 0),
         ("iot/c.json", dt.datetime(2024, 1, 3), later, 0)],
        "landing_file string, landed_at timestamp_ntz, body string, record_index bigint")
    rows = S.iot_silver(B.iot_bronze(df)).collect()
    assert [(r.sensor_value, r.source_file) for r in rows] == [(1.0, "iot/b.json")]


def test_length_limits(spark):
    from aislehouse.schemas import ERP_RAW
    # Made-up order records, one with over-long text.
    base = {f.name: None for f in ERP_RAW.fields}
    ok = dict(base, order_id="PO1", supplier_name="x" * 150)
    bad = dict(base, order_id="PO2", supplier_name="ü" * 151, warehouse_id="W" * 30)
    df = spark.createDataFrame([ok, bad], ERP_RAW).select(
        "*", F.lit("parquet/a.parquet").alias("landing_file"), F.lit(LANDED).alias("landed_at"),
        F.lit(0).cast("bigint").alias("record_index"))
    assert [r.order_id for r in B.erp_bronze(df).collect()] == ["PO1"]
    assert [tuple(r) for r in B.erp_length_violations(df).collect()] == [("PO2", "parquet/a.parquet", "supplier_name", 151)]

"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aislehouse.plans import orders, sales, sensors
from aislehouse.schemas import ERP_RAW

SALES = ("transaction_id string, customer_id string, store_id string, store_name string, store_city string, "
         "store_region string, product_sku string, transaction_date date, quantity bigint, total_amount double")
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        ("1", "ann", "S1", "One", "Oslo", "N", "p", dt.date(2024, 1, 5), 2, 10.0),
        ("2", "ann", "S1", "One", "Oslo", "N", "q", dt.date(2024, 1, 5), 1, 5.0),
        ("3", "ann", "S1", "Uno", "Oslo", "N", "p", dt.date(2024, 3, 9), 1, None),
        ("4", "bob", "S2", "Two", None, "N", "p", dt.date(2024, 2, 1), 3, 7.0),
        ("5", "bob", "S2", "Two", None, "N", "q", dt.date(2024, 2, 1), 1, 1.0),
        ("6", "bob", "S2", "Duo", None, "N", "p", dt.date(2024, 2, 1), 1, 1.0),
        (None, None, "S3", None, None, None, "q", dt.date(2024, 2, 2), 4, 2.0),
        ("8", "cid", None, "Lost", "Rome", "S", "p", None, 5, 100.0),
    ]
    return spark.createDataFrame(rows, SALES)


def test_cohorts_follow_the_first_month_of_each_customer(silver):
    got = {tuple(r) for r in sales.customer_monthly_cohorts(silver).collect()}
    assert got == {(JAN, JAN, 1, 15.0), (JAN, MAR, 1, None), (FEB, FEB, 1, 9.0)}


def test_rollup_tells_missing_cities_from_rolled_up_ones(silver):
    rows = [tuple(r) for r in sales.store_region_rollup(silver).collect()]
    got = {r[:4]: r[4:] for r in rows}
    assert len(got) == len(rows) == 4 + 4 + 3 + 1
    assert got["total", None, None, None] == (126.0, 18, 7)
    assert got["region", "N", None, None] == (24.0, 9, 6)
    assert got["city", "N", None, None] == (9.0, 5, 3)
    assert got["store", "N", None, "S2"] == (9.0, 5, 3)
    assert got["region", None, None, None] == got["store", None, None, "S3"] == (2.0, 4, 0)


def test_a_basket_counts_once_for_a_pair(silver):
    assert [tuple(r) for r in sales.product_copurchase(silver, 1).collect()] == [("p", "q", 2)]
    assert sales.product_copurchase(silver, 3).count() == 0


def test_silence_is_longer_than_six_hours(spark):
    times = [at(1, 0), at(1, 0), at(1, 6), at(1, 12, 1), at(2, 0, 31)]
    rows = [("a", t) for t in times] + [("b", at(1, 0)), ("b", None), (None, at(3, 0)), (None, at(9, 0))]
    events = spark.createDataFrame(rows, "device_id string, events_ts timestamp_ntz")
    got = [tuple(r) for r in sensors.device_silence_gaps(events).orderBy("gap_start").collect()]
    assert [g[:3] for g in got] == [("a", at(1, 6), at(1, 12, 1)), ("a", at(1, 12, 1), at(2, 0, 31))]
    assert [g[3] for g in got] == pytest.approx([6 + 1 / 60, 12.5])


def test_order_history_follows_the_load_order(spark):
    names = ERP_RAW.fieldNames()

    def version(order: str, status: str, file: str, day: int, cost: float = 1.0) -> tuple:
        known = {"order_id": order, "order_status": status, "unit_cost": cost}
        return (*[known.get(n) for n in names], file, at(day, 0))

    rows = [
        version("A", "pending", "f1", 1), version("A", "pending", "f1", 1), version("A", " Shipped", "f2", 2),
        version("A", "shipped", "f3", 3, 2.0), version("A", "delivered", "f4", 4),
        version("B", "delivered", "f1", 1), version("B", "pending", "f2", 2),
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ERP_RAW.fields)
    bronze = spark.createDataFrame(rows, f"{schema}, source_file string, landed_at timestamp_ntz")
    got = {r.order_id: tuple(r)[1:] for r in orders.order_version_history(bronze).collect()}
    assert got == {
        "A": (5, 4, at(1, 0), at(4, 0), "pending>shipped>delivered", False),
        "B": (2, 2, at(1, 0), at(2, 0), "delivered>pending", True),
    }


def test_stores_come_from_sales_and_orders(spark, silver):
    ordered = spark.createDataFrame([(" s1",), ("S1",), ("s9",), (None,)], "store_id string")
    got = {tuple(r) for r in orders.store_dimension(silver, ordered).collect()}
    assert got == {
        ("S1", "One", "Oslo", "N", dt.date(2024, 1, 5), dt.date(2024, 3, 9), 2),
        ("S2", "Two", None, "N", dt.date(2024, 2, 1), dt.date(2024, 2, 1), 0),
        ("S3", None, None, None, dt.date(2024, 2, 2), dt.date(2024, 2, 2), 0),
        ("S9", None, None, None, None, None, 1),
    }

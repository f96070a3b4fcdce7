"""First-in-first-out costing against a ledger that moves single units."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from aislehouse.plans.orders import fifo_cost_of_sales


def ledger(receipts, sales):
    """Each unit sold takes the oldest one in stock, or stays uncosted."""
    found = defaultdict(lambda: [0, 0, 0, 0.0, 0, 0.0])
    stock = defaultdict(list)
    moves = [(day, 0, order, store.strip().upper(), sku, units, cost) for order, store, sku, day, units, cost in receipts]
    moves += [(day, 1, "", store.strip().upper(), sku, units, 0.0) for store, sku, day, units in sales]
    for _, sold, _, store, sku, units, cost in sorted(moves):
        own, held = found[store, sku], stock[store, sku]
        own[sold] += units
        if not sold:
            held += [cost / units] * units
        else:
            own[2] += min(units, len(held))
            own[3] += sum(held[:units])
            del held[:units]
        own[4], own[5] = len(held), sum(held)
    return found


def test_costs_equal_a_ledger_of_units(spark):
    # Made-up receipts and sales of a few products, some sold before they arrive.
    rng = random.Random(12)
    day = lambda: dt.date(2024, 1, rng.randint(1, 20))
    receipts = [(f"O{i:03}", rng.choice(["s01", "S01 ", "s02"]), rng.choice("ABC"), day(), rng.randint(1, 9), rng.randint(1, 99) / 4)
                for i in range(90)]
    sales = [(rng.choice(["S01", "S02", "S03"]), rng.choice("ABCD"), day(), rng.randint(1, 7)) for _ in range(140)]
    erp = spark.createDataFrame([*receipts, ("O900", "s01", "A", None, 5, 1.0), ("O901", "s01", None, day(), 5, 1.0), ("O902", "s01", "A", day(), 0, 1.0)],
                                "order_id string, store_id string, product_sku string, actual_delivery date, quantity_received bigint, total_cost double")
    pos = spark.createDataFrame([*sales, ("S01", "A", None, 5), (None, "A", day(), 5), ("S01", "A", day(), 0)],
                                "store_id string, product_sku string, transaction_date date, quantity bigint")
    found = {(r.store_key, r.product_sku): list(r)[2:] for r in fifo_cost_of_sales(erp, pos).collect()}
    want = ledger(receipts, sales)
    assert set(found) == set(want)
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert any(r[1] > r[2] for r in found.values()) and any(r[4] for r in found.values())

"""Merge semantics: change application, partial updates, replays and batch cuts."""

from __future__ import annotations

import datetime as dt

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.operators import bronze as B
from aislehouse.operators import silver as S
from aislehouse.operators.merge import (
    SILVER_ERP_KEPT, SILVER_POS_KEPT, apply_pos_changes, merge_erp_batch, merge_pos_batch,
)
from aislehouse.plans import marts
from aislehouse.schemas import ERP_RAW, POS_FIELDS, SILVER_ERP, SILVER_POS, names
from tests.test_cleaning import NOW, lines_df, pos_line


def change_rows(spark, changes):
    """Change-feed rows: (seq, id, quantity, action, is_update); other fields made up for the test."""
    rows = []
    for seq, tid, qty, action, upd in changes:
        fields = {n: None for n, _ in POS_FIELDS}
        fields.update(transaction_id=tid, store_id="S01", quantity=qty, unit_price=10.0, discount_pct=0,
                      total_amount=10.0 * (qty or 0), category="grocery", transaction_date=dt.date(2024, 1, 5),
                      transaction_time="10:00:00")
        rows.append((seq, *[fields[n] for n, _ in POS_FIELDS], NOW, "changes/c.parquet", action, upd))
    schema = "change_seq bigint, " + ", ".join(
        f"{n} {t.simpleString()}" for n, t in POS_FIELDS) + \
        ", load_ts timestamp_ntz, source_file string, _action string, _is_update boolean"
    return spark.createDataFrame(rows, schema)


def silver_of(spark, ids):
    rows = [pos_line(transaction_id=t, quantity="1") for t in ids]
    return S.pos_silver(B.pos_bronze(lines_df(spark, rows), NOW), NOW)


def test_change_feed_clauses(spark):
    target = silver_of(spark, ["K1", "K2", "K3", "K4", "K5"])
    changes = change_rows(spark, [
        (1, "N1", 3, "INSERT", False),    # absent id, plain insert: inserted
        (2, "K1", 5, "INSERT", False),    # present id, plain insert: nothing
        (3, "K2", 7, "INSERT", True),     # present id, update image: full update
        (4, "K3", 1, "DELETE", False),    # present id, delete: removed
        (5, "K4", 1, "DELETE", True),     # present id, old image of an update: nothing
        (6, None, 2, "INSERT", False),    # NULL id: inserted
        (7, None, 2, "INSERT", False),    # another NULL id: inserted too
        (8, "K5", 9, "INSERT", True),     # K5 updated, then ...
        (9, "K5", 1, "DELETE", False),    # ... deleted by the later change, which alone counts
        (10, "N2", 4, "DELETE", False),   # absent id, delete: nothing
    ])
    out = apply_pos_changes(target, changes, NOW).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.transaction_id, []).append(r)
    assert sorted(k for k in by_id if k) == ["K1", "K2", "K4", "N1"]
    assert len(by_id[None]) == 2
    assert by_id["K1"][0].quantity == 1
    assert by_id["K2"][0].quantity == 7 and by_id["K2"][0].source_file == "changes/c.parquet"
    assert by_id["N1"][0].category == "GROCERY"


def erp_versions(spark, rows):
    """Order versions (values made up for the test): (id, status, received, total_cost, landed, file)."""
    out = []
    for i, (oid, status, received, cost, landed, file) in enumerate(rows):
        rec = {f.name: None for f in ERP_RAW.fields}
        rec.update(order_id=oid, store_id="s01", category="Grocery", order_status=status,
                   quantity_received=received, total_cost=cost, quantity_ordered=10, unit_cost=cost / 10)
        out.append(rec | {"landing_file": file, "landed_at": landed, "record_index": i})
    schema = T.StructType(list(ERP_RAW.fields)).add("landing_file", T.StringType()) \
        .add("landed_at", T.TimestampNTZType()).add("record_index", T.LongType())
    return B.erp_bronze(spark.createDataFrame(out, schema), NOW)


def test_erp_fold_and_gross_margin(spark):
    d1, d2 = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)
    batch1 = erp_versions(spark, [("O1", "delivered", 10, 100.0, d1, "p/1.parquet"),
                                  ("O2", "pending", None, 400.0, d1, "p/1.parquet")])
    batch2 = erp_versions(spark, [("O2", "delivered", 20, 999.0, d2, "p/2.parquet")])
    empty = spark.createDataFrame([], SILVER_ERP_KEPT)
    silver1 = merge_erp_batch(batch1, empty, NOW)
    silver2 = merge_erp_batch(batch2, silver1, NOW)
    o2 = [r for r in silver2.collect() if r.order_id == "O2"][0]
    assert (o2.order_status, o2.quantity_received, o2.total_cost, o2.source_file) == ("delivered", 20, 400.0, "p/1.parquet")
    # The fold over all versions at once gives the same table.
    folded = S.erp_fold(batch1.unionByName(batch2), NOW)
    cols = [c for c in names(SILVER_ERP) if c != "processing_time"]
    assert sorted(silver2.select(cols).collect()) == sorted(folded.select(cols).collect())

    rows = [pos_line(transaction_id="T1", quantity="2", unit_price="50", discount_pct="10"),
            pos_line(transaction_id="T2", quantity="-1", unit_price="20", discount_pct="0"),
            pos_line(transaction_id="T3", customer_id="C2", quantity="4", unit_price="25", discount_pct="-10"),
            pos_line(transaction_id="T4", customer_id="N/A", quantity="NULL", unit_price="30", discount_pct="0")]
    sales = S.pos_silver(B.pos_bronze(lines_df(spark, rows), NOW), NOW)
    m = marts.gross_margin(sales, silver2).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.store_id, r.category) == ("s01", "Grocery")
    assert (r.total_revenue_generated, r.total_cost_generated, r.gross_profit_margin,
            r.gross_margin_percentage, r.number_of_units_sold, r.unique_customer_id) == (180.0, 90.0, 90.0, 50.0, 6, 2)


def test_erp_update_overwrites_with_nulls(spark):
    d1, d2 = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)
    b1 = erp_versions(spark, [("O1", "delivered", 10, 100.0, d1, "p/1.parquet")])
    b2 = erp_versions(spark, [("O1", "delayed", None, 100.0, d2, "p/2.parquet")])
    out = merge_erp_batch(b2, merge_erp_batch(b1, spark.createDataFrame([], SILVER_ERP_KEPT), NOW), NOW).collect()
    assert [(r.order_status, r.quantity_received) for r in out] == [("delayed", None)]


def test_version_rank_inside_one_file(spark):
    d = dt.datetime(2024, 1, 6)
    b = erp_versions(spark, [("O1", "Delivered ", 10, 100.0, d, "p/1.parquet"),
                             ("O1", "pending", None, 100.0, d, "p/1.parquet"),
                             ("O1", "shipped", None, 100.0, d, "p/1.parquet")])
    out = S.erp_fold(b, NOW).collect()
    assert [(r.order_status, r.quantity_received) for r in out] == [("Delivered ", 10)]


def _silver_rows(df):
    cols = [c for c in names(SILVER_POS) if c != "processing_time"]
    return sorted((tuple(r) for r in df.select(cols).collect()), key=repr)


def _kept(df, key):
    """Rows of successive merges in force: those whose key no later merge replaced."""
    gone = df.where("replaces").select(F.col(key).alias("_key"), F.col("step").alias("_since")).distinct()
    return df.join(gone, (F.col(key) == F.col("_key")) & (F.col("step") < F.col("_since")), "left_anti")


# Each example runs Spark jobs, so examples are few and failures are not shrunk.
@settings(max_examples=4, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(order=st.permutations(range(8)), size=st.integers(min_value=2, max_value=5))
def test_batch_cut_does_not_change_silver(spark, order, size):
    """Merging the days' files in any order and any number of batches gives the same silver rows."""
    days = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = []
    for i, day in enumerate(days):
        rows.append(pos_line(transaction_id=f"T{i % 3}", quantity=str(i + 1), landing_file=f"pos/{i}.csv")[:-2]
                    + (day, 0))
        rows.append(pos_line(transaction_id=None, quantity="1", landing_file=f"pos/{i}.csv")[:-2] + (day, 1))
    bronze = B.pos_bronze(lines_df(spark, rows), NOW).cache()
    stored = T.StructType(SILVER_POS_KEPT.fields + [T.StructField("step", T.IntegerType())])
    whole = merge_pos_batch(bronze, spark.createDataFrame([], stored), NOW)
    silver = []
    for step in range(0, 8, size):
        batch = bronze.where(F.col("landed_at").isin([days[i] for i in order[step:step + size]]))
        target = _kept(spark.createDataFrame(silver, stored), "transaction_id")
        silver += merge_pos_batch(batch, target, NOW).withColumn("step", F.lit(step)).collect()
    assert _silver_rows(_kept(spark.createDataFrame(silver, stored), "transaction_id")) == _silver_rows(whole)
    assert sorted(r.quantity for r in whole.where("transaction_id is not null").collect()) == [1, 2, 3]


def test_sensor_change_feed_replaces_readings_as_a_unit(spark):
    from aislehouse.operators.merge import apply_iot_changes
    from tests.test_cleaning import events_df
    # Made-up events and changes.
    one = '{"event_id": "%s", "readings": [%s]}'
    base = B.iot_bronze(events_df(spark, [
        one % ("E1", '{"sensor": "temp_c", "value": 1}, {"sensor": "footfall", "value": 2}'),
        one % ("E2", '{"sensor": "temp_c", "value": 3}'),
        one % ("E3", '{"sensor": "temp_c", "value": 4}')]))
    target = S.iot_silver(base, NOW)
    changed = B.iot_bronze(events_df(spark, [
        one % ("E1", '{"sensor": "temp_c", "value": 9}'),          # update: replaces both readings
        one % ("E2", '{"sensor": "temp_c", "value": 3}'),          # delete
        one % ("E4", '{"sensor": "temp_c", "value": 5}'),          # new event
        one % ("E3", '{"sensor": "temp_c", "value": 7}')]))        # plain insert of a known id: nothing
    flags = spark.createDataFrame([(0, "INSERT", True), (1, "DELETE", False), (2, "INSERT", False),
                                   (3, "INSERT", False)], "record_index bigint, _action string, _is_update boolean")
    changes = changed.join(flags, "record_index").withColumn("change_seq", F.col("record_index"))
    out = sorted((r.event_id, r.sensor, r.sensor_value) for r in apply_iot_changes(target, changes, NOW).collect())
    assert out == [("E1", "temp_c", 9.0), ("E3", "temp_c", 4.0), ("E4", "temp_c", 5.0)]

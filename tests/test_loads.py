"""Loads and merges of whole feeds: retries, any order of loads, and changes applied in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislehouse.operators import silver as S
from aislehouse.operators.bronze import POS_PARSED_FIELDS, pos_records
from aislehouse.plans import marts
from aislehouse.sources import landed
from aislehouse.streaming import changes as C
from aislehouse.streaming import ingest as I
from aislehouse.streaming import merge as M
from aislehouse.streaming.layout import Layout

RECORDS = {"pos": landed.pos_lines, "iot": landed.sensor_events, "erp": landed.purchase_orders}
WHOLE = {"pos": S.pos_silver, "iot": S.iot_silver, "erp": S.erp_fold}
RUN_TIMES = {"processing_time", "load_ts", "loaded_at", "load_time"}


def rows_of(df):
    return sorted(map(repr, df.select(*[c for c in df.columns if c not in RUN_TIMES]).collect()))


@pytest.mark.parametrize("feed", ["pos", "iot", "erp"])
def test_loads_in_any_order_and_retried_give_one_silver(spark, data_root, scratch, feed):
    """Files are spread over three loads by hash, so later loads bring earlier versions."""
    records = RECORDS[feed](spark, f"{data_root}/odd")
    layout = Layout(f"{scratch}/lake")
    part = F.pmod(F.xxhash64("landing_file"), F.lit(3))
    for i in (2, 0, 1):
        I.LOADERS[feed](records.where(part == i), layout, f"b{i}")
        M.run_merge(spark, feed, layout)
    silver, bronze = M.read_silver(spark, layout, feed), I.read_bronze(spark, layout, feed)
    merged = rows_of(silver)
    assert merged == rows_of(WHOLE[feed](bronze).select(*silver.columns))

    sink, checkpoint = f"{scratch}/changes", f"{scratch}/checkpoint"
    C.start_change_feed(spark, layout, sink, checkpoint, feed=feed).awaitTermination()
    for i in (0, 2):
        I.LOADERS[feed](records.where(part == i), layout, f"b{i}")      # retries of committed loads
    M.run_merge(spark, feed, layout)
    C.start_change_feed(spark, layout, sink, checkpoint, feed=feed).awaitTermination()
    assert rows_of(M.read_silver(spark, layout, feed)) == merged
    assert spark.read.parquet(sink).count() == bronze.count() == I.read_bronze(spark, layout, feed).count()
    assert C.pending_changes(spark, layout, feed).isEmpty()


def test_first_load_shuffles_no_records(spark, data_root, scratch, monkeypatch, capsys):
    lines, layout = landed.pos_lines(spark, f"{data_root}/sf0.001"), Layout(f"{scratch}/lake")
    load, plans = I.LOADERS["pos"], []

    def explained(records, *args) -> None:
        records.explain()
        plans.append(capsys.readouterr().out)
        load(records, *args)

    monkeypatch.setitem(I.LOADERS, "pos", explained)
    I.bulk_load(spark, lines, layout, "pos", "b1")
    I.bulk_load(spark, lines, layout, "pos", "b2")
    assert ["Join" in plan for plan in plans] == [False, True]
    assert "Exchange" not in plans[0]
    assert I.read_bronze(spark, layout, "pos").where("load = 'b2'").isEmpty()


def test_applied_changes_reach_marts_and_later_merges(spark, data_root, scratch):
    lines = landed.pos_lines(spark, f"{data_root}/odd")
    changes = landed.pos_changes(spark, f"{data_root}/odd")
    layout = Layout(f"{scratch}/lake")
    early = F.col("landed_at") < "2024-02-15"
    I.bulk_load(spark, lines.where(early), layout, "pos", "b1")
    M.run_merge(spark, "pos", layout)
    M.apply_changes(spark, layout, "pos", changes, "c1")
    applied = M.read_silver(spark, layout, "pos")
    once = rows_of(applied)
    M.apply_changes(spark, layout, "pos", changes, "c1")                # a replay
    assert rows_of(M.read_silver(spark, layout, "pos")) == once
    last = F.max_by(F.struct("_action", "_is_update"), "change_seq").alias("l")
    deleted = changes.groupBy("transaction_id").agg(last) \
        .where("transaction_id is not null and l._action = 'DELETE' and not l._is_update")
    assert not deleted.isEmpty() and applied.join(deleted, "transaction_id", "left_semi").isEmpty()
    sold = marts.daily_sales(M.read_silver(spark, layout, "pos")).agg(F.sum("total_units_sold")).first()[0]
    assert sold == applied.agg(F.sum("quantity")).first()[0]

    from_feed = changes.select("source_file").distinct()
    kept = rows_of(applied.join(from_feed, "source_file", "left_semi"))
    assert kept
    I.bulk_load(spark, lines, layout, "pos", "b2")
    M.run_merge(spark, "pos", layout)
    after = M.read_silver(spark, layout, "pos")
    assert rows_of(after.join(from_feed, "source_file", "left_semi")) == kept
    assert after.where("transaction_id is not null").groupBy("transaction_id").count().where("count > 1").isEmpty()


def test_each_sales_field_is_parsed_once(spark, data_root):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        records = pos_records(landed.pos_lines(spark, f"{data_root}/odd"))
        plan = records._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert plan.count("RLIKE") == len(POS_PARSED_FIELDS)

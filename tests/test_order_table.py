"""The silver order table against a replay of every version and change, one at a time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse import jobs
from aislehouse.functions.orders import STATUS_RANKS
from aislehouse.operators import bronze as B
from aislehouse.schemas import ERP_FIELD_NAMES, ERP_RAW, ERP_UPDATABLE, SILVER_ERP
from aislehouse.streaming.layout import Layout
from aislehouse.streaming.order_table import change_orders, merge_orders, read_orders
from tests.test_cleaning import NOW

LANDED = T.StructType([*ERP_RAW.fields, T.StructField("landing_file", T.StringType()),
                       T.StructField("landed_at", T.TimestampNTZType()), T.StructField("record_index", T.LongType())])
COLUMNS = [*ERP_FIELD_NAMES, "source_file"]


def made_up_versions(rng: random.Random, files: int) -> list[dict]:
    """Made-up order versions with ties inside a file: same status, other values."""
    rows = []
    for file in range(files):
        for i in range(12):
            row = dict.fromkeys(ERP_FIELD_NAMES) | {
                "order_id": f"O{rng.randint(1, 9)}", "store_id": rng.choice(["s01", "S01", None]),
                "order_status": rng.choice(["pending", "Pending ", "shipped", "delivered", "delayed", "odd", None]),
                "quantity_received": rng.choice([None, 0, 5]), "is_late": rng.choice([None, False, True]),
                "total_cost": rng.choice([None, 1.0, 2.0]), "landing_file": f"p/{file}.parquet",
                "landed_at": dt.datetime(2024, 1, 1 + file // 2), "record_index": i}
            rows.append(row)
    return rows


def apply_order(row: dict) -> tuple:
    rank = STATUS_RANKS.get((row["order_status"] or "").strip().lower(), 0)
    return (row["landed_at"], row["landing_file"], rank, *[(row[c] is not None, row[c]) for c in ERP_FIELD_NAMES])


def replayed(versions: list[dict]) -> dict[str, dict]:
    """Silver orders after every version in turn."""
    silver: dict[str, dict] = {}
    for row in sorted(versions, key=apply_order):
        held = silver.setdefault(row["order_id"], row | {"source_file": row["landing_file"]})
        held |= {c: row[c] for c in ERP_UPDATABLE}
    return silver


def stored(spark, layout) -> list[tuple]:
    return sorted((tuple(r) for r in read_orders(spark, layout).select(*COLUMNS).collect()), key=repr)


def expected(silver: dict[str, dict], nameless: list[dict] = ()) -> list[tuple]:
    return sorted((tuple(r[c] for c in COLUMNS) for r in [*silver.values(), *nameless]), key=repr)


def bronze_of(spark, rows):
    return B.erp_bronze(spark.createDataFrame(rows, LANDED), NOW)


def test_merges_equal_a_replay_in_any_order_of_batches(spark, scratch):
    rng = random.Random(3)
    versions = made_up_versions(rng, 6)
    files = [[r for r in versions if r["landing_file"] == f"p/{i}.parquet"] for i in range(6)]
    for attempt, order in enumerate(([0, 1, 2, 3, 4, 5], [4, 1, 5, 0, 3, 2])):
        layout = Layout(f"{scratch}/{attempt}", order_buckets=4)
        for step in range(0, 6, 2):
            batch = files[order[step]] + files[order[step + 1]]
            rng.shuffle(batch)
            merge_orders(spark, layout, bronze_of(spark, batch), f"m{step}", NOW)
        assert stored(spark, layout) == expected(replayed(versions))
        before = read_orders(spark, layout).select("order_id", "processing_time").collect()
        merge_orders(spark, layout, bronze_of(spark, files[0]), "m0")            # a finished step
        merge_orders(spark, layout, bronze_of(spark, files[0]), "again")         # old versions under a new name
        assert sorted(read_orders(spark, layout).select("order_id", "processing_time").collect()) == sorted(before)


def test_changes_act_one_after_the_other(spark, scratch):
    """Random made-up change logs, with deletes, returns, updates of absent orders and null ids."""
    rng = random.Random(5)
    versions = made_up_versions(rng, 2)
    silver = replayed(versions)
    changes, nameless = [], []
    for seq in range(400):
        row = dict.fromkeys(ERP_FIELD_NAMES) | {
            "order_id": rng.choice([None, *[f"O{i}" for i in range(1, 40)]]), "quantity_received": rng.choice([None, seq]),
            "total_cost": float(seq), "order_status": rng.choice([None, "shipped"]), "source_file": f"c{seq}"}
        action, update = rng.choice(["INSERT", "INSERT", "DELETE"]), rng.random() < 0.5
        changes.append(row | {"change_seq": seq, "_action": action, "_is_update": update, "load_time": NOW})
        held = silver.get(row["order_id"])
        if row["order_id"] is None:
            nameless += [row] if action == "INSERT" and not update else []
        elif action == "DELETE":
            if not update:
                silver.pop(row["order_id"], None)
        elif held:
            silver[row["order_id"]] = held | {c: row[c] for c in ERP_UPDATABLE}
        elif not update:
            silver[row["order_id"]] = row
    schema = T.StructType([*ERP_RAW.fields, T.StructField("source_file", T.StringType()),
                           T.StructField("change_seq", T.LongType()), T.StructField("_action", T.StringType()),
                           T.StructField("_is_update", T.BooleanType()), T.StructField("load_time", T.TimestampNTZType())])
    rng.shuffle(changes)
    feed = spark.createDataFrame(changes, schema)
    layout = Layout(scratch, order_buckets=4)
    merge_orders(spark, layout, bronze_of(spark, versions), "m0")
    for _ in range(2):                                                           # a replay changes nothing
        change_orders(spark, layout, feed, "c0")
        assert stored(spark, layout) == expected(silver, nameless)

    # A later merge sees the result: it updates what is there and adds what was deleted.
    later = [dict.fromkeys(ERP_FIELD_NAMES) | {"order_id": f"O{i}", "order_status": "delivered", "quantity_received": 7,
             "landing_file": "p/9.parquet", "landed_at": dt.datetime(2024, 3, 1), "record_index": i} for i in range(1, 40)]
    merge_orders(spark, layout, bronze_of(spark, later), "m1")
    for row in later:
        held = silver.setdefault(row["order_id"], row | {"source_file": row["landing_file"]})
        silver[row["order_id"]] = held | {c: row[c] for c in ERP_UPDATABLE}
    assert stored(spark, layout) == expected(silver, nameless)


def test_a_step_cut_short_carries_on_from_its_stored_result(spark, scratch):
    layout = Layout(scratch, order_buckets=4)
    first, second = made_up_versions(random.Random(1), 1), made_up_versions(random.Random(2), 2)[12:]
    merge_orders(spark, layout, bronze_of(spark, first), "m0")
    merge_orders(spark, layout, bronze_of(spark, second), "m1")
    whole = stored(spark, layout)
    # As if the run had stopped while Spark replaced the partitions: one is gone, and the step has no record.
    import shutil
    shutil.rmtree(f"{layout.state('orders_done')}/step=m1")
    shutil.rmtree(f"{layout.silver('erp')}/bucket={read_bucket(spark, layout)}")
    assert stored(spark, layout) != whole
    merge_orders(spark, layout, bronze_of(spark, second), "m1")
    assert stored(spark, layout) == whole


def read_bucket(spark, layout) -> int:
    """A bucket that the last step has replaced."""
    return spark.read.parquet(f"{layout.state('orders_result')}/step=m1").first()["bucket"]


def test_stored_merge_equals_one_fold_and_changes_keep_other_orders(spark, data_root):
    tables = f"{data_root}/odd"
    merged = jobs.erp_silver_merge(spark, tables).select(*COLUMNS)
    folded = jobs.erp_silver_frame(spark, tables).select(*COLUMNS)
    assert merged.exceptAll(folded).isEmpty() and folded.exceptAll(merged).isEmpty()
    applied = jobs.erp_change_apply(spark, tables)
    changed = spark.read.parquet(f"{tables}/order_changes.parquet").select("order_id")
    untouched = merged.join(changed, "order_id", "left_anti")
    assert untouched.exceptAll(applied.select(*COLUMNS)).isEmpty()
    assert applied.columns == SILVER_ERP.fieldNames()
    assert applied.where(F.col("order_id").isNotNull()).groupBy("order_id").count().where("count > 1").isEmpty()

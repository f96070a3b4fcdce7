"""Round trips through real landed files, file streams, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from aislehouse.schemas import BRONZE_POS, SILVER_POS, names
from aislehouse.session import FILE_LISTING
from aislehouse.sources import files, tables
from aislehouse.streaming import changes as C
from aislehouse.streaming import ingest as I
from aislehouse.streaming import merge as M
from aislehouse.streaming.layout import Layout

HEADER = ("transaction_id,store_id,store_name,store_city,store_region,cashier_id,customer_id,transaction_date,"
          "transaction_time,product_sku,product_name,category,subcategory,quantity,unit_price,discount_pct,"
          "total_amount,payment_method,loyalty_points\n")


def land(root: str, rel: str, text: str | bytes, when: dt.datetime) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text if isinstance(text, bytes) else text.encode())
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def sale(tid: str, qty: str = "1", name: str = "Bread") -> str:
    # A made-up sales line; the product name holds a comma and a quote to test CSV quoting.
    return f'{tid}, S01 ,North,Town,East,K1,C1,2024-01-05,10:00:00,SKU1,"{name}, ""fresh""",grocery,bakery,{qty},2.5,0,2.5,Cash,1\n'


def test_pos_stream_resumes_and_ignores_rewritten_files(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    land(landing, "pos/d1/a.csv", HEADER + sale("T1") + sale("T2", qty="1O"), dt.datetime(2024, 1, 6, 1))
    I.catch_up(spark, "pos", landing, layout)
    bronze = I.read_bronze(spark, layout, "pos").collect()
    assert [(r.transaction_id, r.store_id, r.product_name, r.source_file) for r in bronze] == \
        [("T1", "S01", 'Bread, "fresh"', "pos/d1/a.csv")]
    assert [(r.transaction_id, r.field) for r in I.read_quarantine(spark, layout, "pos").collect()] == [("T2", "quantity")]

    land(landing, "pos/d2/b.csv", HEADER + sale("T3"), dt.datetime(2024, 1, 7, 1))
    I.catch_up(spark, "pos", landing, layout)          # resumes from the checkpoint
    I.catch_up(spark, "pos", landing, layout)          # nothing new: adds nothing
    land(landing, "pos/d1/a.csv", HEADER + sale("T9"), dt.datetime(2024, 1, 8, 1))
    I.catch_up(spark, "pos", landing, layout)          # a rewritten old name is not read again
    ids = sorted(r.transaction_id for r in I.read_bronze(spark, layout, "pos").collect())
    assert ids == ["T1", "T3"]


def test_many_files_are_listed_in_few_tasks(spark, scratch, monkeypatch):
    landing, layout, start, queries = f"{scratch}/landing", Layout(f"{scratch}/lake"), I.start_ingest, []
    for i in range(150):
        land(landing, f"pos/d1/{i}.csv", HEADER + sale(f"T{i}"), dt.datetime(2024, 1, 6))
    monkeypatch.setattr(I, "start_ingest", lambda *args: queries.append(start(*args)) or queries[-1])
    settings = {key: spark.conf.get(key) for key in FILE_LISTING}
    I.catch_up(spark, "pos", landing, layout)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(queries[0].runId))
              for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 100
    assert {key: spark.conf.get(key) for key in FILE_LISTING} == settings
    assert I.read_bronze(spark, layout, "pos").count() == 150


def test_day_folders_are_listed_without_tasks(spark, scratch, monkeypatch):
    landing, layout, start, queries = f"{scratch}/landing", Layout(f"{scratch}/lake"), I.start_ingest, []
    for i in range(40):
        land(landing, f"pos/d{i}/a.csv", HEADER + sale(f"T{i}"), dt.datetime(2024, 1, 6))
    monkeypatch.setattr(I, "start_ingest", lambda *args: queries.append(start(*args)) or queries[-1])
    I.catch_up(spark, "pos", landing, layout)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(queries[0].runId))
              for s in tracker.getJobInfo(job).stageIds]
    # Listing in tasks would take one for each of the 40 folders.
    assert stages and max(s.numTasks for s in stages if s) < 40
    assert I.read_bronze(spark, layout, "pos").count() == 40


def test_late_files_of_any_age_are_loaded(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    order = pa.BufferOutputStream()
    pq.write_table(pa.table({"order_id": ["PO1"]}), order)
    # Made-up records, one a file.
    feeds = {"pos": ("csv", HEADER + sale("T1")), "iot": ("json", '[{"event_id": "E1"}]'),
             "erp": ("parquet", order.getvalue().to_pybytes())}
    for feed, (kind, content) in feeds.items():
        folder = I.FEED_FOLDERS[feed]
        land(landing, f"{folder}/a.{kind}", content, dt.datetime(2024, 3, 20))
        I.catch_up(spark, feed, landing, layout)
        land(landing, f"{folder}/b.{kind}", content, dt.datetime(2024, 1, 6))
        land(landing, f"{folder}/c.{kind}", content, dt.datetime(2024, 3, 21))
        I.catch_up(spark, feed, landing, layout)
        loaded = {r.source_file for r in I.read_bronze(spark, layout, feed).collect()}
        assert loaded == {f"{folder}/{name}.{kind}" for name in "abc"}


def test_json_array_files(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "iot/d1/x.json", '[{"event_id": "E1", "readings": [{"sensor": "temp_c", "value": 1}]},\n'
                                    ' {"event_id": "E2", "timestamp": "2024-01-05T10:00:00.5"}]', dt.datetime(2024, 1, 6))
    got = files.read_json_arrays(spark, landing).orderBy("record_index").collect()
    assert [(r.landing_file, r.record_index) for r in got] == [("iot/d1/x.json", 0), ("iot/d1/x.json", 1)]
    layout = Layout(f"{scratch}/lake")
    I.catch_up(spark, "iot", landing, layout)
    rows = sorted(I.read_bronze(spark, layout, "iot").collect(), key=lambda r: r.event_id)
    assert [(r.event_id, r.events_ts, r.source_file) for r in rows] == [
        ("E1", None, "iot/d1/x.json"), ("E2", dt.datetime(2024, 1, 5, 10, 0, 0, 500000), "iot/d1/x.json")]


def test_parquet_fields_by_name_and_length_quarantine(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/parquet/d1", exist_ok=True)
    # Made-up order records; the file lacks most fields and one name is over its limit.
    table = pa.table({"quantity_ordered": pa.array([5, 6], pa.int64()), "order_id": ["PO1", "PO2"],
                      "supplier_name": ["ok", "x" * 151]})
    pq.write_table(table, f"{landing}/parquet/d1/po.parquet")
    layout = Layout(f"{scratch}/lake")
    I.catch_up(spark, "erp", landing, layout)
    rows = I.read_bronze(spark, layout, "erp").collect()
    assert [(r.order_id, r.quantity_ordered, r.warehouse_id, r.source_file) for r in rows] == \
        [("PO1", 5, None, "parquet/d1/po.parquet")]
    rejects = I.read_quarantine(spark, layout, "erp").collect()
    assert [(r.order_id, r.column_name, r.length) for r in rejects] == [("PO2", "supplier_name", 151)]


def test_merge_replay_and_change_feed_restart(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    land(landing, "pos/d1/a.csv", HEADER + sale("T1") + sale("T2"), dt.datetime(2024, 1, 6))
    land(landing, "pos/d2/b.csv", HEADER + sale("T1", qty="5") + sale("T3"), dt.datetime(2024, 1, 7))
    I.catch_up(spark, "pos", landing, layout)
    M.run_merge(spark, "pos", layout)
    before = sorted((r.transaction_id, r.quantity) for r in M.read_silver(spark, layout, "pos").collect())
    assert before == [("T1", 1), ("T2", 1), ("T3", 1)]
    # Replaying the merge's first batch rewrites its folder with the same rows.
    M.merge_batch(spark, "pos", [r[0] for r in I.read_bronze(spark, layout, "pos").select(I.LOAD).distinct().collect()], 0, layout)
    after = sorted((r.transaction_id, r.quantity) for r in M.read_silver(spark, layout, "pos").collect())
    assert after == before

    sink, ckpt = f"{scratch}/changes", f"{scratch}/ckpt_changes"
    C.start_change_feed(spark, layout, sink, ckpt).awaitTermination()
    land(landing, "pos/d3/c.csv", HEADER + sale("T4"), dt.datetime(2024, 1, 8))
    I.catch_up(spark, "pos", landing, layout)
    C.start_change_feed(spark, layout, sink, ckpt).awaitTermination()
    feed = spark.read.parquet(sink).collect()
    assert sorted(r.transaction_id for r in feed) == ["T1", "T1", "T2", "T3", "T4"]
    assert {(r._action, r._is_update) for r in feed} == {("INSERT", False)}
    assert C.pending_changes(spark, layout).select("transaction_id").collect()[0][0] == "T4"


def test_ingested_files_are_archived(spark, scratch):
    landing, layout, archive = f"{scratch}/landing", Layout(f"{scratch}/lake"), f"{scratch}/archive"

    def ingest() -> list[str]:
        I.start_ingest(spark, "pos", landing, layout, max_files_per_trigger=2, archive=archive).awaitTermination()
        return sorted(os.listdir(f"{landing}/pos/d1"))

    for i in range(5):
        land(landing, f"pos/d1/{i}.csv", HEADER + sale(f"T{i}"), dt.datetime(2024, 1, 6, i))
    assert ingest() == ["4.csv"]        # the last batch stays until there is a next one
    land(landing, "pos/d1/5.csv", HEADER + sale("T5"), dt.datetime(2024, 1, 7))
    assert ingest() == ["5.csv"]
    moved = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".csv")]
    assert sorted(moved) == [f"{i}.csv" for i in range(5)]
    bronze = I.read_bronze(spark, layout, "pos").collect()
    assert sorted((r.transaction_id, r.source_file) for r in bronze) == [(f"T{i}", f"pos/d1/{i}.csv") for i in range(6)]


def test_inventory_truncate_and_widen(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "pos/d1/a.csv", HEADER + sale("T1"), dt.datetime(2024, 1, 6))
    inv = files.file_inventory(spark, landing).collect()
    assert [(r.path, r.size > 0) for r in inv] == [("pos/d1/a.csv", True)]

    path = f"{scratch}/silver"
    tables.replace(spark.createDataFrame([], SILVER_POS), path)
    tables.truncate(spark, path, SILVER_POS)
    assert spark.read.parquet(path).schema == SILVER_POS and spark.read.parquet(path).count() == 0

    old = spark.createDataFrame([("T1",)], "transaction_id string")
    old.write.parquet(f"{scratch}/bronze/load=a")
    wide = spark.createDataFrame([("T2", "f.csv")], "transaction_id string, source_file string")
    wide.write.parquet(f"{scratch}/bronze/load=b")
    rows = tables.read_widened(spark, f"{scratch}/bronze", BRONZE_POS).select("transaction_id", "source_file")
    assert sorted(rows.collect(), key=lambda r: r[0]) == [("T1", None), ("T2", "f.csv")]
    assert names(BRONZE_POS)[-2:] == ["load_ts", "source_file"]


def test_unreadable_json_files_are_quarantined(spark, scratch):
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    # Made-up sensor files: one good array, two arrays in one file, and an object instead of an array.
    land(landing, "iot/d1/good.json", '[{"event_id": "E1"}]', dt.datetime(2024, 1, 6))
    land(landing, "iot/d1/two.json", '[{"event_id": "E2"}][{"event_id": "E3"}]', dt.datetime(2024, 1, 6, 1))
    land(landing, "iot/d1/obj.json", '{"event_id": "E4"}', dt.datetime(2024, 1, 6, 2))
    I.catch_up(spark, "iot", landing, layout)
    assert [r.event_id for r in I.read_bronze(spark, layout, "iot").collect()] == ["E1"]
    bad = sorted(r.source_file for r in I.read_quarantine(spark, layout, "iot").collect())
    assert bad == ["iot/d1/obj.json", "iot/d1/two.json"]


def test_refresh_from_landing_folders_is_rerunnable(spark, scratch):
    from aislehouse import pipeline
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    # Made-up landed files of all three feeds.
    land(landing, "pos/d1/a.csv", HEADER + sale("T1") + sale("T2"), dt.datetime(2024, 1, 6))
    land(landing, "iot/d1/x.json", '[{"event_id": "E1", "store_id": "S01", "timestamp": "2024-01-05T10:00:00", '
                                    '"readings": [{"sensor": "temp_c", "value": 20}]}]', dt.datetime(2024, 1, 6))
    os.makedirs(f"{landing}/parquet/d1", exist_ok=True)
    pq.write_table(pa.table({"order_id": ["PO1"], "store_id": ["s01"], "category": ["Grocery"],
                             "quantity_received": pa.array([4], pa.int64()), "total_cost": [8.0]}),
                   f"{landing}/parquet/d1/po.parquet")
    first = {(r.layer, r.table): r.rows for r in pipeline.refresh_from_files(spark, landing, layout).collect()}
    assert first[("silver", "pos")] == 2 and first[("silver", "iot")] == 1 and first[("silver", "erp")] == 1
    assert first[("gold", "sensor_daily")] == 1
    land(landing, "pos/d2/b.csv", HEADER + sale("T2", qty="9") + sale("T3"), dt.datetime(2024, 1, 7))
    second = {(r.layer, r.table): r.rows for r in pipeline.refresh_from_files(spark, landing, layout).collect()}
    assert second[("bronze", "pos")] == 4 and second[("silver", "pos")] == 3
    assert second[("gold", "gross_margin")] == 1


def test_order_versions_streamed_in_waves_equal_one_fold(spark, scratch):
    from aislehouse.operators import silver as S
    from aislehouse.schemas import ERP_RAW, SILVER_ERP
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    types = {f.name: f.dataType for f in ERP_RAW.fields}
    arrow = {"order_id": pa.string(), "store_id": pa.string(), "order_status": pa.string(),
             "quantity_received": pa.int64(), "total_cost": pa.float64()}

    def land_orders(rel, rows, when):
        # Made-up order versions: (id, store, status, received, cost).
        cols = list(arrow)
        table = pa.table({c: pa.array([r[i] for r in rows], arrow[c]) for i, c in enumerate(cols)})
        os.makedirs(os.path.dirname(f"{landing}/{rel}"), exist_ok=True)
        pq.write_table(table, f"{landing}/{rel}")
        t = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(f"{landing}/{rel}", (t, t))

    waves = [
        [("parquet/d1/a.parquet", [("O1", "s01", "pending", None, 10.0), ("O2", "S01", "pending", None, 5.0)])],
        [("parquet/d2/b.parquet", [("O1", "s01", "shipped", None, 99.0), ("O3", "s02", "Pending", None, 7.0)])],
        [("parquet/d3/c.parquet", [("O1", "s01", "delivered", 4, 99.0), ("O1", "s01", "pending", None, 1.0),
                                   ("O2", "S01", "delayed", 0, 5.0)])],
    ]
    for i, wave in enumerate(waves):
        for rel, rows in wave:
            land_orders(rel, rows, dt.datetime(2024, 1, 1 + i))
        I.catch_up(spark, "erp", landing, layout)
        M.run_merge(spark, "erp", layout)
    got = M.read_silver(spark, layout, "erp")
    want = S.erp_fold(I.read_bronze(spark, layout, "erp"))
    cols = [c for c in SILVER_ERP.fieldNames() if c not in ("processing_time", "load_time")]
    assert sorted(map(repr, got.select(cols).collect())) == sorted(map(repr, want.select(cols).collect()))
    o1 = got.where("order_id = 'O1'").first()
    assert (o1.order_status, o1.quantity_received, o1.total_cost) == ("delivered", 4, 10.0)
    assert set(types) >= set(arrow)


def test_sensor_events_streamed_in_waves_keep_first_version_with_readings(spark, scratch):
    from aislehouse.operators import silver as S
    from aislehouse.schemas import SILVER_IOT
    landing, layout = f"{scratch}/landing", Layout(f"{scratch}/lake")
    # Made-up events: E1 arrives empty, then with readings, then resent with other readings.
    e1_empty = '{"event_id": "E1", "store_id": "S01", "readings": []}'
    e1_full = '{"event_id": "E1", "store_id": "S01", "readings": [{"sensor": "temp_c", "value": 1}, ' \
              '{"sensor": "temp_c", "value": 1}]}'
    e1_again = '{"event_id": "E1", "store_id": "S01", "readings": [{"sensor": "temp_c", "value": 5}]}'
    nameless = '{"store_id": "S02", "readings": [{"sensor": "footfall", "value": 3}]}'
    waves = [("iot/d1/a.json", f"[{e1_empty}, {nameless}]"), ("iot/d2/b.json", f"[{e1_full}]"),
             ("iot/d3/c.json", f"[{e1_again}, {nameless}]")]
    for i, (rel, text) in enumerate(waves):
        land(landing, rel, text, dt.datetime(2024, 1, 1 + i))
        I.catch_up(spark, "iot", landing, layout)
        M.run_merge(spark, "iot", layout)
    got = M.read_silver(spark, layout, "iot")
    want = S.iot_silver(I.read_bronze(spark, layout, "iot"))
    cols = [c for c in SILVER_IOT.fieldNames() if c not in ("processing_time", "loaded_at")]
    assert sorted(map(repr, got.select(cols).collect())) == sorted(map(repr, want.select(cols).collect()))
    assert sorted((r.event_id, r.sensor_value) for r in got.collect() if r.event_id) == [("E1", 1.0), ("E1", 1.0)]
    assert len([r for r in got.collect() if r.event_id is None]) == 2


def test_batch_file_readers_and_conform(spark, scratch):
    from aislehouse.schemas import BRONZE_POS
    landing = f"{scratch}/landing"
    land(landing, "pos/d1/a.csv", HEADER + sale("T1") + sale("T2"), dt.datetime(2024, 1, 6))
    lines = files.read_pos_csv(spark, landing).collect()
    assert sorted((r.transaction_id, r.landing_file, r.landed_at) for r in lines) == [
        ("T1", "pos/d1/a.csv", dt.datetime(2024, 1, 6)), ("T2", "pos/d1/a.csv", dt.datetime(2024, 1, 6))]
    os.makedirs(f"{landing}/parquet/d1", exist_ok=True)
    # A made-up order file holding only two of the fields.
    pq.write_table(pa.table({"order_id": ["PO1"], "unit_cost": [1.5]}), f"{landing}/parquet/d1/po.parquet")
    orders = files.read_order_parquet(spark, f"{landing}/parquet").collect()
    assert [(r.order_id, r.unit_cost, r.is_late, r.record_index, r.landing_file) for r in orders] == [
        ("PO1", 1.5, None, 0, "d1/po.parquet")]
    conformed = tables.conform(spark.createDataFrame([("T1", "3")], "transaction_id string, quantity string"),
                               BRONZE_POS)
    assert conformed.schema == BRONZE_POS
    assert [(r.transaction_id, r.quantity, r.source_file) for r in conformed.collect()] == [("T1", 3, None)]

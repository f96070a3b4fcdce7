"""Incremental mart refresh and compaction: the same tables as without them, less work."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aislehouse.plans import marts
from aislehouse.schemas import SILVER_POS
from aislehouse.sources import landed
from aislehouse.streaming import compaction, mart_refresh
from aislehouse.streaming import ingest as I
from aislehouse.streaming import merge as M
from aislehouse.streaming.layout import Layout
from tests.test_cleaning import lines_df, pos_line

SILVER = [c for c in SILVER_POS.fieldNames() if c not in ("load_ts", "processing_time")]


def rows_of(df, columns) -> list[str]:
    return sorted(map(repr, df.select(*columns).collect()))


def partition_files(path: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith("report_date=")}


def land(spark, layout, load: str, lines) -> None:
    I.load_pos(lines_df(spark, lines), layout, load)
    M.run_merge(spark, "pos", layout)


def test_refresh_rebuilds_touched_days_only(spark, scratch):
    # Made-up sales: (id, day, file, landing day).
    def sale(tid, day, file, landed_on):
        return pos_line(transaction_id=tid, transaction_date=day, landing_file=file)[:-2] + (dt.datetime(2024, 1, landed_on), 0)

    layout, day1 = Layout(scratch), dt.date(2024, 1, 20)
    path = layout.gold("daily_sales_by_day")
    land(spark, layout, "a", [sale("T1", "2024-01-01", "1", 5), sale("T2", "2024-01-02", "1", 5), sale("T3", None, "1", 5)])
    assert {r.rebuilt for r in mart_refresh.refresh_daily_sales(spark, layout, day1).collect()} == {True}
    before = partition_files(path)

    # A late sale, a resend, one without a date, and an earlier version that moves T2 to another day.
    land(spark, layout, "b", [sale("T4", "2024-01-01", "2", 8), sale("T1", "2024-01-09", "3", 9), sale(None, None, "2", 8),
                              sale("T2", "2024-01-03", "0", 4)])
    mart = mart_refresh.refresh_daily_sales(spark, layout, dt.date(2024, 1, 21))
    whole = marts.daily_sales(M.read_silver(spark, layout, "pos"), day1)
    assert rows_of(mart, [c for c in whole.columns if c != "date_update"]) == \
        rows_of(whole, [c for c in whole.columns if c != "date_update"])
    assert [(str(r.report_date), r.rebuilt) for r in mart.collect()] == [
        ("2024-01-01", True), ("2024-01-03", True), ("None", True)]
    land(spark, layout, "c", [sale("T5", "2024-01-03", "5", 10), sale("T4", "2024-01-01", "6", 10)])
    after = partition_files(path)
    mart = mart_refresh.refresh_daily_sales(spark, layout, dt.date(2024, 1, 22))
    assert {str(r.report_date): (r.rebuilt, r.date_update.day) for r in mart.collect()} == {
        "2024-01-01": (False, 21), "2024-01-03": (True, 22), "None": (False, 21)}
    changed = {day for day, files in partition_files(path).items() if files != after[day]}
    assert changed == {"report_date=2024-01-03"} and before != after
    again = mart_refresh.refresh_daily_sales(spark, layout, dt.date(2024, 1, 23))
    assert not again.where("rebuilt").count() and rows_of(again, whole.columns) == rows_of(mart, whole.columns)


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 200)
    monkeypatch.setattr(compaction, "MOST_ROWS", 400)


def test_compacted_files_are_packed_tightly(spark, data_root, scratch):
    layout = Layout(f"{scratch}/lake")
    I.bulk_load(spark, landed.pos_lines(spark, f"{data_root}/sf0.001"), layout, "pos", "a")
    M.run_merge(spark, "pos", layout)

    def codecs_and_size() -> tuple[set[str], int]:
        paths = [f"{d}/{f}" for d, _, names in os.walk(layout.silver("pos")) for f in names if f.endswith(".parquet")]
        return {pq.ParquetFile(p).metadata.row_group(0).column(0).compression for p in paths}, sum(map(os.path.getsize, paths))

    size = codecs_and_size()[1]
    compaction.compact_sales(spark, layout)
    codecs, compacted = codecs_and_size()
    assert codecs == {"ZSTD"} and compacted < size


def test_compaction_keeps_rows_and_later_merges(spark, data_root, scratch, small_files):
    lines = landed.pos_lines(spark, f"{data_root}/odd")
    plain, compacted = Layout(f"{scratch}/plain"), Layout(f"{scratch}/compacted")
    for layout in (plain, compacted):
        for load, until in (("a", dt.datetime(2024, 2, 1)), ("b", dt.datetime(2024, 3, 1))):
            I.bulk_load(spark, lines.where(F.col("landed_at") < until), layout, "pos", load)
            M.run_merge(spark, "pos", layout)
    before = rows_of(M.read_silver(spark, compacted, "pos"), SILVER_POS.fieldNames())
    compaction.compact_sales(spark, compacted)
    assert rows_of(M.read_silver(spark, compacted, "pos"), SILVER_POS.fieldNames()) == before
    files = compaction.id_ranges(spark, compacted).collect()
    assert len(files) > 2 and sum(f.rows for f in files) == len(before) and max(f.rows for f in files) <= 400
    ranged = [f for f in files if f.first_id is not None]
    assert all(a.last_id < b.first_id for a, b in zip(ranged, ranged[1:]))
    for layout in (plain, compacted):
        I.bulk_load(spark, lines, layout, "pos", "c")
        M.run_merge(spark, "pos", layout)
    assert rows_of(M.read_silver(spark, compacted, "pos"), SILVER) == rows_of(M.read_silver(spark, plain, "pos"), SILVER)

    # As if a second compaction had stopped while the table was being replaced.
    whole = rows_of(M.read_silver(spark, compacted, "pos"), SILVER)
    compaction.compact_sales(spark, compacted)
    steps = sorted(os.listdir(compacted.state("sales_compaction_done")))
    shutil.rmtree(f"{compacted.state('sales_compaction_done')}/{steps[-1]}")
    for folder in os.listdir(compacted.silver("pos")):
        if folder.startswith("batch="):
            shutil.rmtree(f"{compacted.silver('pos')}/{folder}")
    compaction.compact_sales(spark, compacted)
    assert rows_of(M.read_silver(spark, compacted, "pos"), SILVER) == whole


def test_merges_ask_the_scan_for_a_range_of_ids(spark, scratch):
    layout = Layout(scratch)
    land(spark, layout, "a", [pos_line(transaction_id=f"T{i:03}", landing_file="1") for i in range(50)])
    batch = lines_df(spark, [pos_line(transaction_id=t, landing_file="2") for t in ("T007", "T009")])
    found = M._in_key_range(M.current_rows(spark, layout, "pos"), batch, "transaction_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transaction_id,T007)" in plan and found.count() == 3

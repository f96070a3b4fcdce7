"""Jobs without reference SQL, checked against brute-force answers, round trips or each other."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from aislehouse import jobs
from aislehouse.plans import sales
from aislehouse.schemas import BRONZE_POS, SILVER_POS, names
from aislehouse.streaming.layout import Layout
from tests.oracle import differences, run_reference

CUTOFF = "2024-02-15 00:00:00"
RUN_COLUMNS = {"load_ts", "loaded_at", "load_time", "processing_time"}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def rows_of(df, cols=None):
    cols = cols or [c for c in df.columns if c not in RUN_COLUMNS]
    return sorted(map(repr, df.select(cols).collect()))


def bronze_since(spark, tables, since=None):
    bronze = jobs.pos_bronze_frame(spark, tables)
    if since is not None:
        bronze = bronze.where(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz"))
    return bronze.select(*names(BRONZE_POS))


def canonical(text: str) -> str:
    """A JSON document with numbers compared by value (46 equals 46.0) and keys sorted."""
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v
    return json.dumps(norm(json.loads(text)), sort_keys=True)


def test_variant_loads_round_trip(spark, tables):
    events = spark.read.parquet(f"{tables}/sensor_events.parquet").collect()
    want = sorted(canonical(r.body) for r in events)
    for df, col in ((jobs.iot_bronze_load(spark, tables), "raw_payload"), (jobs.json_raw_load(spark, tables), "raw_col")):
        got = sorted(canonical(r[0]) for r in df.select(F.to_json(col)).collect())
        assert got == want


def test_catch_up_adds_only_late_files(spark, tables):
    got = jobs.ingest_catch_up(spark, tables)
    assert rows_of(got) == rows_of(bronze_since(spark, tables, CUTOFF))


def test_pending_changes_are_unconsumed_bronze_rows(spark, tables):
    got = jobs.pending_changes(spark, tables)
    assert {(r._action, r._is_update) for r in got.select("_action", "_is_update").distinct().collect()} <= \
        {("INSERT", False)}
    assert rows_of(got.drop("_action", "_is_update")) == rows_of(bronze_since(spark, tables, CUTOFF))


def test_change_feed_yields_every_bronze_row_once(spark, tables):
    got = jobs.append_change_feed(spark, tables)
    assert rows_of(got.drop("_action", "_is_update")) == rows_of(bronze_since(spark, tables))


def test_added_lineage_columns_are_null_for_old_rows(spark, tables):
    got = jobs.bronze_add_column(spark, tables)
    fields = [n for n in names(BRONZE_POS) if n not in ("load_ts", "source_file")]
    assert rows_of(got, fields) == rows_of(bronze_since(spark, tables), fields)
    lines = spark.read.parquet(f"{tables}/pos_lines.parquet")
    early = {r[0] for r in lines.where(F.col("landed_at") < "2024-01-15").select("landing_file").distinct().collect()}
    files = got.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.count("load_ts").alias("stamped")).collect()
    assert all(r.source_file not in early for r in files)
    assert all(r.stamped == r.n for r in files if r.source_file is not None)
    assert all(r.stamped == 0 for r in files if r.source_file is None)


def test_reload_and_restarted_merge_equal_the_merge(spark, tables):
    merged = rows_of(jobs.pos_silver_merge(spark, tables))
    assert rows_of(jobs.silver_reload(spark, tables)) == merged
    assert rows_of(jobs.merge_restart_resume(spark, tables)) == merged


def test_change_apply_matches_brute_force(spark, tables):
    """The change-feed result against a direct SQL statement of the same rules."""
    got = jobs.pos_change_apply(spark, tables)
    con = duckdb.connect()
    silver = jobs.pos_silver_frame(spark, tables).drop("processing_time").toPandas()
    changes = spark.read.parquet(f"{tables}/pos_changes.parquet").toPandas()
    con.register("silver", silver)
    con.register("changes", changes)
    want = con.execute("""
      WITH latest AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY change_seq DESC) rn
                       FROM changes WHERE transaction_id IS NOT NULL) WHERE rn = 1
        UNION ALL SELECT *, 1 FROM changes WHERE transaction_id IS NULL),
      hit AS (SELECT l.* FROM latest l WHERE l.transaction_id IN (SELECT transaction_id FROM silver)),
      miss AS (SELECT l.* FROM latest l WHERE l.transaction_id IS NULL
               OR l.transaction_id NOT IN (SELECT transaction_id FROM silver WHERE transaction_id IS NOT NULL))
      SELECT transaction_id, quantity, total_amount, source_file FROM silver
        WHERE transaction_id IS NULL OR transaction_id NOT IN (
          SELECT transaction_id FROM hit WHERE (_action = 'INSERT' AND _is_update) OR (_action = 'DELETE' AND NOT _is_update))
      UNION ALL SELECT transaction_id, CASE WHEN quantity > 0 THEN quantity ELSE 0 END, total_amount, source_file
        FROM hit WHERE _action = 'INSERT' AND _is_update
      UNION ALL SELECT transaction_id, CASE WHEN quantity > 0 THEN quantity ELSE 0 END, total_amount, source_file
        FROM miss WHERE _action = 'INSERT' AND NOT _is_update""").df()
    assert differences(got.select("transaction_id", "quantity", "total_amount", "source_file"), want) == []
    assert got.columns == names(SILVER_POS)


def test_approximate_distinct_customers_within_tolerance(spark, tables):
    got = {(r.store_id, r.transaction_date): r.approx_customers
           for r in jobs.approx_unique_customers(spark, tables).collect()}
    exact = {(r.store_id, r.transaction_date): r.n for r in jobs.pos_silver_frame(spark, tables)
             .groupBy("store_id", "transaction_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 20 else 0.1 * n), k


def test_quantiles_within_rank_tolerance(spark, tables):
    silver = jobs.pos_silver_frame(spark, tables).where(F.col("total_amount").isNotNull())
    values = {}
    for r in silver.select("category", "total_amount").collect():
        values.setdefault(r.category, []).append(r.total_amount)
    for r in jobs.basket_value_quantiles(spark, tables).collect():
        xs = sorted(values[r.category])
        n = len(xs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (r.category, q)


def test_refresh_counts_match_the_layers(spark, tables):
    counts = {(r.layer, r.table): r.rows for r in jobs.medallion_refresh(spark, tables).collect()}
    assert counts[("silver", "pos")] == len(rows_of(jobs.pos_silver_merge(spark, tables)))
    assert counts[("bronze", "pos")] == bronze_since(spark, tables).count()
    assert counts[("gold", "sensor_daily")] == len(run_reference(tables, "sensor_daily"))


def test_margin_keeps_its_order_over_several_files(spark, scratch, monkeypatch):
    # Made-up margins in the order of the sales store, which is not a column of the mart.
    layout = Layout(scratch)
    mart = spark.range(0, 200, 1, 8).orderBy(F.desc("id"))
    monkeypatch.setattr(jobs, "_merged", lambda *args: layout)
    monkeypatch.setattr(jobs.M, "read_silver", lambda *args: None)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = jobs._margin_job(spark, "", "gross_margin", lambda sales, orders: mart)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found.columns == ["id"]
    assert [r.id for r in found.collect()] == list(range(199, -1, -1))


@pytest.mark.parametrize("feed", ["iot", "erp"])
def test_other_feeds_publish_and_show_every_bronze_row_once(spark, tables, feed):
    load, late = getattr(jobs, f"{feed}_bronze_load")(spark, tables), jobs._records(spark, tables, feed)
    files = late.where(F.col("landed_at") >= CUTOFF).select(F.col("landing_file").alias("source_file")).distinct()
    assert getattr(jobs, f"{feed}_change_feed")(spark, tables).count() == load.count()
    pending = getattr(jobs, f"{feed}_pending_changes")(spark, tables)
    assert pending.count() == load.join(files, "source_file", "left_semi").count() > 0


def test_product_returns(spark):
    # Made-up sales: a product with returns, one only returned, one never.
    rows = [("A", 4, 8.0), ("A", -1, -2.0), ("B", -2, None), ("C", 3, 1.0), (None, None, 5.0)]
    found = sales.product_returns(spark.createDataFrame(rows, "product_sku string, quantity long, total_amount double"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", 4, 1, 0.25, 2.0), ("B", 0, 2, None, None), ("C", 3, 0, 0.0, None), (None, 0, 0, None, None)}


def test_large_baskets_pair_every_product_once(spark):
    # Made-up baskets: one of 40 products, split into blocks, and one of two.
    rows = [("C1", None, "2024-01-05", f"P{i:02d}") for i in range(40)] + [("C2", "S1", "2024-01-05", p) for p in ("P01", "P00")]
    silver = spark.createDataFrame(rows, "customer_id string, store_id string, transaction_date string, product_sku string")
    got = {(r.sku_a, r.sku_b): r.baskets for r in sales.product_copurchase(silver, 1, block_items=7).collect()}
    want = {(f"P{a:02d}", f"P{b:02d}"): 1 for b in range(40) for a in range(b)}
    assert got == want | {("P00", "P01"): 2}

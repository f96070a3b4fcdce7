"""One function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the landed-record tables (``pos_lines``,
``sensor_events``, ``purchase_orders``, ``pos_changes``) as
``<name>.parquet``.  A job either composes the layers lazily (reports over
silver rows) or, where the query is about storing a layer, runs the load,
merge or mart refresh into a fresh workspace under ``spark.checkpoint.dir``
and returns the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.operators import bronze as B
from aislehouse.operators import quality
from aislehouse.operators import silver as S
from aislehouse import pipeline
from aislehouse.plans import audits, marts, models, orders, sales, sensors
from aislehouse.schemas import (
    BRONZE_ERP, BRONZE_IOT, BRONZE_POS, ERP_FIELD_NAMES, ERP_LENGTH_LIMITS, POS_FIELD_NAMES, names,
)
from aislehouse.session import new_workspace
from aislehouse.sources import landed, tables
from aislehouse.streaming import changes as C
from aislehouse.streaming import compaction, mart_refresh
from aislehouse.streaming import ingest as I
from aislehouse.streaming import merge as M
from aislehouse.streaming.layout import Layout

# Moments the published queries are defined at.
MERGED_BEFORE = dt.datetime(2024, 2, 15)       # the merge has consumed files landed before this
LINEAGE_ADDED = dt.datetime(2024, 1, 15)       # bronze gained its lineage columns here
SNAPSHOT_AT = dt.datetime(2024, 3, 1)          # order book snapshot
MART_BUILT_AT = dt.datetime(2024, 3, 15)       # the daily mart was built from files landed before this


# ---- lazily composed layers --------------------------------------------------------------------

# Silver columns computed from several feed fields.
POS_DERIVED = {"transactions_ts": ("transaction_date", "transaction_time"),
               "line_total": ("quantity", "unit_price", "discount_pct")}


def pos_bronze_frame(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Bronze sales rows (with arrival lineage) derived from the landed lines.

    With ``columns``, feed fields that none of them needs are not read.  The
    transaction id and the six parsed fields are always read: whether a line
    is accepted depends on them.
    """
    lines = landed.pos_lines(spark, d)
    if columns:
        keep = {"transaction_id", *(n for n, _ in B.POS_PARSED_FIELDS)}
        for c in columns:
            keep.update(POS_DERIVED.get(c, (c,)))
        lines = landed.keep_fields(lines, POS_FIELD_NAMES, keep)
    return B.pos_bronze(lines)


def pos_silver_frame(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Silver sales rows: each id's first version in load order, cleaned; NULL ids all kept.

    With ``columns``, only those silver columns are meaningful (others read NULL).
    """
    return S.pos_silver(pos_bronze_frame(spark, d, *columns))


def iot_bronze_frame(spark: SparkSession, d: str) -> DataFrame:
    return B.iot_bronze(landed.sensor_events(spark, d))


def iot_silver_frame(spark: SparkSession, d: str) -> DataFrame:
    return S.iot_silver(iot_bronze_frame(spark, d))


def erp_bronze_frame(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Bronze order rows (with arrival lineage) derived from the landed records.

    With ``columns``, order fields that none of them needs are not read.  The
    id, the status (it orders versions) and every length-limited text field
    (acceptance depends on them) are always read.
    """
    orders = landed.purchase_orders(spark, d)
    if columns:
        keep = {"order_id", "order_status", *(n for n, _ in ERP_LENGTH_LIMITS), *columns}
        orders = landed.keep_fields(orders, ERP_FIELD_NAMES, keep)
    return B.erp_bronze(orders)


def erp_silver_frame(spark: SparkSession, d: str) -> DataFrame:
    """Silver orders.  All fields are read: they decide between versions of one file."""
    return S.erp_fold(erp_bronze_frame(spark, d))


def erp_latest_frame(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    return S.erp_latest_versions(erp_bronze_frame(spark, d, *columns))


def _records(spark: SparkSession, d: str, feed: str) -> DataFrame:
    return {"pos": landed.pos_lines, "iot": landed.sensor_events, "erp": landed.purchase_orders}[feed](spark, d)


def _loaded(spark: SparkSession, d: str, name: str, *feeds: str) -> Layout:
    """A fresh workspace with every landed file of ``feeds`` bulk-loaded into bronze."""
    layout = Layout(new_workspace(spark, name))
    for feed in feeds:
        I.bulk_load(spark, _records(spark, d, feed), layout, feed, "b000001")
    return layout


def _merged(spark: SparkSession, d: str, name: str, *feeds: str) -> Layout:
    """Bulk-load ``feeds`` and run their silver merges to completion."""
    layout = _loaded(spark, d, name, *feeds)
    for feed in feeds:
        M.run_merge(spark, feed, layout)
    return layout


def _stored(spark: SparkSession, df: DataFrame, path: str, *order: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as stored."""
    tables.replace(df, path)
    out = spark.read.parquet(path)
    return marts.ordered(out, *order) if order else out


# ---- bronze loads and quarantines ----------------------------------------------------------------

def pos_bronze_load(spark: SparkSession, d: str) -> DataFrame:
    layout = _loaded(spark, d, "pos_bronze_load", "pos")
    return I.read_bronze(spark, layout, "pos").select(*names(BRONZE_POS))


def pos_load_rejects(spark: SparkSession, d: str) -> DataFrame:
    layout = _loaded(spark, d, "pos_load_rejects", "pos")
    return I.read_quarantine(spark, layout, "pos").drop(I.LOAD)


def iot_bronze_load(spark: SparkSession, d: str) -> DataFrame:
    layout = _loaded(spark, d, "iot_bronze_load", "iot")
    return I.read_bronze(spark, layout, "iot").select(*names(BRONZE_IOT))


def json_raw_load(spark: SparkSession, d: str) -> DataFrame:
    layout = Layout(new_workspace(spark, "json_raw_load"))
    I.bulk_load(spark, landed.sensor_events(spark, d), layout, "json", "b000001")
    return I.read_bronze(spark, layout, "json").select("raw_col")


def erp_bronze_load(spark: SparkSession, d: str) -> DataFrame:
    layout = _loaded(spark, d, "erp_bronze_load", "erp")
    return I.read_bronze(spark, layout, "erp").select(*names(BRONZE_ERP))


def erp_length_violations(spark: SparkSession, d: str) -> DataFrame:
    layout = _loaded(spark, d, "erp_length_violations", "erp")
    return I.read_quarantine(spark, layout, "erp").drop(I.LOAD)


def ingest_catch_up(spark: SparkSession, d: str) -> DataFrame:
    """Files landed before the cutoff are loaded first; the catch-up loads the rest."""
    lines = landed.pos_lines(spark, d)
    layout = Layout(new_workspace(spark, "ingest_catch_up"))
    I.bulk_load(spark, lines.where(F.col("landed_at") < MERGED_BEFORE), layout, "pos", "b000001")
    I.bulk_load(spark, lines, layout, "pos", "b000002")
    I.bulk_load(spark, lines, layout, "pos", "b000003")      # a rerun at once adds nothing
    added = I.read_bronze(spark, layout, "pos").where(F.col(I.LOAD).isin("b000002", "b000003"))
    return added.select(*names(BRONZE_POS))


def bronze_add_column(spark: SparkSession, d: str) -> DataFrame:
    """Early files go to a 19-column table; lineage columns are added by schema, never by rewrite."""
    lines = landed.pos_lines(spark, d)
    layout = Layout(new_workspace(spark, "bronze_add_column"))
    for load, wave in (("b000001", lines.where(F.col("landed_at") < LINEAGE_ADDED)),
                       ("b000002", lines.where(F.col("landed_at") >= LINEAGE_ADDED))):
        records = B.pos_records(wave)
        if load == "b000001":
            records = records.select(*POS_FIELD_NAMES, B.REJECTED)
        I.write_load(layout, "pos", load, records, wave.select("landing_file"))
    widened = tables.read_widened(spark, layout.bronze("pos"), I.RECORDS["pos"])
    return widened.where(F.col(B.REJECTED).isNull()).select(*names(BRONZE_POS))


# ---- silver ----------------------------------------------------------------------------------

def pos_clean(spark: SparkSession, d: str) -> DataFrame:
    return S.clean_pos(pos_bronze_frame(spark, d).select(*names(BRONZE_POS)))


def iot_flatten(spark: SparkSession, d: str) -> DataFrame:
    return S.flatten_iot(iot_bronze_frame(spark, d))


def erp_stage(spark: SparkSession, d: str) -> DataFrame:
    return S.stage_erp(erp_bronze_frame(spark, d).select(*names(BRONZE_ERP)))


def pos_silver_merge(spark: SparkSession, d: str) -> DataFrame:
    layout = _merged(spark, d, "pos_silver_merge", "pos")
    return M.read_silver(spark, layout, "pos")


def iot_silver_merge(spark: SparkSession, d: str) -> DataFrame:
    layout = _merged(spark, d, "iot_silver_merge", "iot")
    return M.read_silver(spark, layout, "iot")


def erp_silver_merge(spark: SparkSession, d: str) -> DataFrame:
    layout = _merged(spark, d, "erp_silver_merge", "erp")
    return M.read_silver(spark, layout, "erp")


def silver_reload(spark: SparkSession, d: str) -> DataFrame:
    """Empty the silver sales table keeping its schema, then refill it from all of bronze."""
    layout = _merged(spark, d, "silver_reload", "pos")
    M.reload_silver(spark, layout, "pos")
    return M.read_silver(spark, layout, "pos")


def pos_change_apply(spark: SparkSession, d: str) -> DataFrame:
    """Apply the supplied change feed to the silver sales table."""
    layout = _merged(spark, d, "pos_change_apply", "pos")
    M.apply_changes(spark, layout, "pos", landed.pos_changes(spark, d), "c000001")
    return M.read_silver(spark, layout, "pos")


def erp_change_apply(spark: SparkSession, d: str) -> DataFrame:
    """Apply the supplied change feed to the silver order table, change by change."""
    layout = _merged(spark, d, "erp_change_apply", "erp")
    M.apply_changes(spark, layout, "erp", landed.order_changes(spark, d), "c000001")
    return M.read_silver(spark, layout, "erp")


def merge_restart_resume(spark: SparkSession, d: str) -> DataFrame:
    """Run the sales merge in waves, stopping and resuming it, with one batch replayed."""
    lines = landed.pos_lines(spark, d)
    layout = Layout(new_workspace(spark, "merge_restart_resume"))
    cuts = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), None]
    start = None
    for i, cut in enumerate(cuts):
        wave = lines if start is None else lines.where(F.col("landed_at") >= start)
        wave = wave if cut is None else wave.where(F.col("landed_at") < cut)
        I.load_pos(wave, layout, f"w{i:06d}")
        M.run_merge(spark, "pos", layout)            # resumes from the checkpoint each time
        start = cut
    # Replay the first batch: its folder is rewritten with the same rows.
    M.merge_batch(spark, "pos", ["w000000"], 0, layout)
    return M.read_silver(spark, layout, "pos")


def _pending_changes(spark: SparkSession, d: str, feed: str) -> DataFrame:
    """Bronze rows that landed after the merge last ran."""
    records = _records(spark, d, feed)
    layout = Layout(new_workspace(spark, f"pending_changes_{feed}"))
    I.bulk_load(spark, records.where(F.col("landed_at") < MERGED_BEFORE), layout, feed, "b000001")
    M.run_merge(spark, feed, layout)
    I.bulk_load(spark, records, layout, feed, "b000002")
    return C.pending_changes(spark, layout, feed)


def pending_changes(spark: SparkSession, d: str) -> DataFrame:
    return _pending_changes(spark, d, "pos")


def iot_pending_changes(spark: SparkSession, d: str) -> DataFrame:
    return _pending_changes(spark, d, "iot")


def erp_pending_changes(spark: SparkSession, d: str) -> DataFrame:
    return _pending_changes(spark, d, "erp")


def _change_feed(spark: SparkSession, d: str, feed: str) -> DataFrame:
    """Publish bronze rows as a change stream in two waves, restarting the feed in between."""
    records = _records(spark, d, feed)
    layout = Layout(new_workspace(spark, f"change_feed_{feed}"))
    sink, ckpt = f"{layout.root}/changes/{feed}", layout.checkpoint(f"change_feed_{feed}")
    I.bulk_load(spark, records.where(F.col("landed_at") < MERGED_BEFORE), layout, feed, "b000001")
    C.start_change_feed(spark, layout, sink, ckpt, feed=feed).awaitTermination()
    I.bulk_load(spark, records, layout, feed, "b000002")
    C.start_change_feed(spark, layout, sink, ckpt, feed=feed).awaitTermination()
    return spark.read.parquet(sink).drop(I.LOAD)


def append_change_feed(spark: SparkSession, d: str) -> DataFrame:
    return _change_feed(spark, d, "pos")


def iot_change_feed(spark: SparkSession, d: str) -> DataFrame:
    return _change_feed(spark, d, "iot")


def erp_change_feed(spark: SparkSession, d: str) -> DataFrame:
    return _change_feed(spark, d, "erp")


def product_returns(spark: SparkSession, d: str) -> DataFrame:
    """Units sold and returned per product, from the sales' first versions before clamping."""
    return sales.product_returns(S.pos_first_versions(pos_bronze_frame(spark, d, "product_sku", "quantity", "total_amount")))


def pos_key_uniqueness(spark: SparkSession, d: str) -> DataFrame:
    return pos_silver_frame(spark, d, "transaction_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("transaction_id").alias("id_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"))


# ---- marts -----------------------------------------------------------------------------------

def daily_sales(spark: SparkSession, d: str) -> DataFrame:
    layout = _merged(spark, d, "daily_sales", "pos")
    mart = marts.daily_sales(M.read_silver(spark, layout, "pos"))
    return _stored(spark, mart, layout.gold("daily_sales"), "report_date", "store_id")


def _merged_in_waves(spark: SparkSession, layout: Layout, lines: DataFrame, cuts: list[dt.datetime]) -> None:
    """Load and merge sales files in waves that landed between ``cuts``."""
    for i, until in enumerate([*cuts, None]):
        wave = lines if until is None else lines.where(F.col("landed_at") < until)
        I.bulk_load(spark, wave, layout, "pos", f"b{i:06d}")
        M.run_merge(spark, "pos", layout)


def daily_sales_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Build the mart from the files landed so far, then refresh it after the others."""
    layout = Layout(new_workspace(spark, "daily_sales_refresh"))
    lines = landed.pos_lines(spark, d)
    I.bulk_load(spark, lines.where(F.col("landed_at") < MART_BUILT_AT), layout, "pos", "b000001")
    M.run_merge(spark, "pos", layout)
    mart_refresh.refresh_daily_sales(spark, layout)
    I.bulk_load(spark, lines, layout, "pos", "b000002")
    M.run_merge(spark, "pos", layout)
    return mart_refresh.refresh_daily_sales(spark, layout)


def silver_sales_compaction(spark: SparkSession, d: str) -> DataFrame:
    """Merge the sales in several waves, compact the table, and list its files."""
    layout = Layout(new_workspace(spark, "silver_sales_compaction"))
    _merged_in_waves(spark, layout, landed.pos_lines(spark, d), [MERGED_BEFORE, SNAPSHOT_AT])
    compaction.compact_sales(spark, layout)
    return compaction.id_ranges(spark, layout)


def _margin_job(spark: SparkSession, d: str, name: str, build) -> DataFrame:
    layout = _merged(spark, d, name, "pos", "erp")
    mart = build(M.read_silver(spark, layout, "pos"), M.read_silver(spark, layout, "erp"))
    # The place in the order is stored with the rows: files are read back in any order.
    placed = mart.withColumn("_place", F.monotonically_increasing_id())
    return _stored(spark, placed, layout.gold(name), "_place").drop("_place")


def gross_margin(spark: SparkSession, d: str) -> DataFrame:
    return _margin_job(spark, d, "gross_margin", marts.gross_margin)


def gross_margin_list_cost(spark: SparkSession, d: str) -> DataFrame:
    return _margin_job(spark, d, "gross_margin_list_cost", marts.gross_margin_list_cost)


def gross_margin_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return marts.gross_margin_reconciliation(
        pos_silver_frame(spark, d, "store_id", "store_name", "category", "line_total"), erp_silver_frame(spark, d))


def gross_margin_normalized(spark: SparkSession, d: str) -> DataFrame:
    return _margin_job(spark, d, "gross_margin_normalized", marts.gross_margin_normalized)


def sensor_daily(spark: SparkSession, d: str) -> DataFrame:
    layout = _merged(spark, d, "sensor_daily", "iot")
    mart = marts.sensor_daily(M.read_silver(spark, layout, "iot"))
    return _stored(spark, mart, layout.gold("sensor_daily"), "event_date", "store_id")


def erp_unit_cost(spark: SparkSession, d: str) -> DataFrame:
    return marts.unit_cost(erp_silver_frame(spark, d))


# ---- quality and audits ----------------------------------------------------------------------

def pos_quality_report(spark: SparkSession, d: str) -> DataFrame:
    layout = Layout(new_workspace(spark, "pos_quality_report"))
    report = quality.pos_quality_report(pos_bronze_frame(spark, d))
    return _stored(spark, report, f"{layout.root}/reports/pos_quality")


def erp_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.erp_quality_report(erp_bronze_frame(spark, d))


def iot_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.iot_quality_report(iot_bronze_frame(spark, d))


def revenue_mismatch_audit(spark: SparkSession, d: str) -> DataFrame:
    return sales.revenue_mismatch_audit(
        pos_silver_frame(spark, d, "store_id", "transaction_date", "total_amount", "line_total"))


def resend_audit(spark: SparkSession, d: str) -> DataFrame:
    return audits.resend_audit(pos_bronze_frame(spark, d))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    return audits.late_arrival_report(pos_bronze_frame(spark, d), iot_bronze_frame(spark, d))


def late_arrival_merge_impact(spark: SparkSession, d: str) -> DataFrame:
    return audits.late_arrival_merge_impact(
        pos_bronze_frame(spark, d, "store_id", "transaction_date", "total_amount"))


def layer_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Follow each landed record of the three feeds to the layer it reached."""
    fields = ["transaction_id", *(n for n, _ in B.POS_PARSED_FIELDS)]
    lines = B.classify_pos(landed.keep_fields(landed.pos_lines(spark, d), POS_FIELD_NAMES, set(fields)))
    events = iot_bronze_frame(spark, d)
    orders_ = landed.purchase_orders(spark, d)
    loaded, eligible = F.lit(True).alias("loaded"), F.lit(True).alias("eligible")
    return audits.layer_reconciliation({
        "pos": (lines.select("landed_at", "transaction_id", F.col(B.REJECT_FIELD).isNull().alias("loaded"), eligible),
                "transaction_id"),
        "iot": (events.select("landed_at", "event_id", loaded,
                              F.coalesce(S.has_readings(F.col("raw_payload")), F.lit(False)).alias("eligible")), "event_id"),
        "erp": (orders_.select("landed_at", "order_id", B.erp_overlength(orders_).isNull().alias("loaded"), eligible),
                "order_id")})


def sensor_unit_audit(spark: SparkSession, d: str) -> DataFrame:
    return sensors.sensor_unit_audit(iot_silver_frame(spark, d))


def null_token_profile(spark: SparkSession, d: str) -> DataFrame:
    return audits.null_token_profile(landed.pos_lines(spark, d))


def landed_file_inventory(spark: SparkSession, d: str) -> DataFrame:
    return audits.landed_file_inventory({
        "pos": landed.pos_lines(spark, d), "iot": landed.sensor_events(spark, d),
        "erp": landed.purchase_orders(spark, d)})


def store_dimension(spark: SparkSession, d: str) -> DataFrame:
    return orders.store_dimension(
        pos_silver_frame(spark, d, "store_id", "store_name", "store_city", "store_region", "transaction_date"),
        erp_silver_frame(spark, d))


# ---- sales reports ---------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, d: str) -> DataFrame:
    return sales.kpi_summary(pos_silver_frame(spark, d, "total_amount", "quantity"))


def customer_analysis(spark: SparkSession, d: str) -> DataFrame:
    return sales.customer_analysis(
        pos_silver_frame(spark, d, "customer_id", "total_amount", "loyalty_points", "transactions_ts"))


def product_performance(spark: SparkSession, d: str) -> DataFrame:
    return sales.product_performance(
        pos_silver_frame(spark, d, "product_sku", "total_amount", "quantity", "discount_pct", "customer_id"))


def store_performance(spark: SparkSession, d: str) -> DataFrame:
    return sales.store_performance(pos_silver_frame(spark, d, "store_id", "total_amount", "quantity", "customer_id"))


def category_analysis(spark: SparkSession, d: str) -> DataFrame:
    return sales.category_analysis(pos_silver_frame(spark, d, "category", "total_amount", "quantity"))


def payment_mix(spark: SparkSession, d: str) -> DataFrame:
    return sales.payment_mix(pos_silver_frame(spark, d, "store_id", "payment_method", "total_amount"))


def hourly_sales_profile(spark: SparkSession, d: str) -> DataFrame:
    return sales.hourly_sales_profile(
        pos_silver_frame(spark, d, "store_id", "transactions_ts", "quantity", "total_amount"))


def discount_effect(spark: SparkSession, d: str) -> DataFrame:
    return sales.discount_effect(
        pos_silver_frame(spark, d, "category", "discount_pct", "quantity", "total_amount", "unit_price"))


def store_region_rollup(spark: SparkSession, d: str) -> DataFrame:
    return sales.store_region_rollup(
        pos_silver_frame(spark, d, "store_region", "store_city", "store_id", "total_amount", "quantity"))


def customer_monthly_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return sales.customer_monthly_cohorts(
        pos_silver_frame(spark, d, "customer_id", "transaction_date", "total_amount"))


def customer_rfm(spark: SparkSession, d: str) -> DataFrame:
    return sales.customer_rfm(pos_silver_frame(spark, d, "customer_id", "transaction_date", "total_amount"))


def approx_unique_customers(spark: SparkSession, d: str) -> DataFrame:
    return sales.approx_unique_customers(
        pos_silver_frame(spark, d, "store_id", "transaction_date", "customer_id"))


def basket_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sales.basket_value_quantiles(pos_silver_frame(spark, d, "category", "total_amount"))


def product_copurchase(spark: SparkSession, d: str) -> DataFrame:
    return sales.product_copurchase(
        pos_silver_frame(spark, d, "customer_id", "store_id", "transaction_date", "product_sku"))


# ---- sensor reports --------------------------------------------------------------------------

def device_latest_state(spark: SparkSession, d: str) -> DataFrame:
    return sensors.device_latest_state(iot_bronze_frame(spark, d))


def store_footfall_conversion(spark: SparkSession, d: str) -> DataFrame:
    return sensors.store_footfall_conversion(
        pos_silver_frame(spark, d, "store_id", "transaction_date"), iot_silver_frame(spark, d))


def store_energy_daily(spark: SparkSession, d: str) -> DataFrame:
    return sensors.store_energy_daily(iot_silver_frame(spark, d))


def sensor_hourly_profile(spark: SparkSession, d: str) -> DataFrame:
    return sensors.sensor_hourly_profile(iot_silver_frame(spark, d))


def firmware_rollout(spark: SparkSession, d: str) -> DataFrame:
    return sensors.firmware_rollout(iot_bronze_frame(spark, d))


def sensor_anomaly_flags(spark: SparkSession, d: str) -> DataFrame:
    return sensors.sensor_anomaly_flags(iot_silver_frame(spark, d))


def device_silence_gaps(spark: SparkSession, d: str) -> DataFrame:
    return sensors.device_silence_gaps(iot_bronze_frame(spark, d))


def sensor_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sensors.sensor_value_quantiles(iot_silver_frame(spark, d))


# ---- purchase-order reports ------------------------------------------------------------------

def supplier_delivery_performance(spark: SparkSession, d: str) -> DataFrame:
    return orders.supplier_delivery_performance(erp_latest_frame(
        spark, d, "is_late", "lead_time_days", "quantity_received", "quantity_ordered"))


def warehouse_late_rate(spark: SparkSession, d: str) -> DataFrame:
    return orders.warehouse_late_rate(erp_latest_frame(spark, d, "is_late", "expected_delivery"))


def order_status_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return orders.order_status_snapshot(
        erp_bronze_frame(spark, d, "quantity_ordered", "total_cost"), SNAPSHOT_AT)


def receipt_shortfall(spark: SparkSession, d: str) -> DataFrame:
    return orders.receipt_shortfall(
        erp_latest_frame(spark, d, "quantity_ordered", "quantity_received", "unit_cost"))


def stock_flow_by_sku(spark: SparkSession, d: str) -> DataFrame:
    return orders.stock_flow_by_sku(
        erp_latest_frame(spark, d, "quantity_received"),
        pos_silver_frame(spark, d, "store_id", "product_sku", "quantity"))


def supplier_cost_trend(spark: SparkSession, d: str) -> DataFrame:
    return orders.supplier_cost_trend(erp_silver_frame(spark, d))


def open_orders_aging(spark: SparkSession, d: str) -> DataFrame:
    return orders.open_orders_aging(erp_latest_frame(spark, d, "order_date", "quantity_ordered"))


def order_version_history(spark: SparkSession, d: str) -> DataFrame:
    return orders.order_version_history(erp_bronze_frame(spark, d))


def restock_gaps(spark: SparkSession, d: str) -> DataFrame:
    return orders.restock_gaps(
        erp_silver_frame(spark, d), pos_silver_frame(spark, d, "store_id", "product_sku", "quantity", "transaction_date"))


def fifo_cost_of_sales(spark: SparkSession, d: str) -> DataFrame:
    return orders.fifo_cost_of_sales(
        erp_silver_frame(spark, d), pos_silver_frame(spark, d, "store_id", "product_sku", "quantity", "transaction_date"))


def order_book_changes(spark: SparkSession, d: str) -> DataFrame:
    return orders.order_book_changes(erp_bronze_frame(spark, d))


# ---- models ----------------------------------------------------------------------------------

def late_delivery_model(spark: SparkSession, d: str) -> DataFrame:
    return models.late_delivery_model(erp_latest_frame(
        spark, d, "order_date", "quantity_ordered", "unit_cost", "is_late"))


def daily_demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    return models.daily_demand_forecast(
        pos_silver_frame(spark, d, "store_id", "category", "transaction_date", "quantity"))


def customer_segments(spark: SparkSession, d: str) -> DataFrame:
    return models.customer_segments(
        pos_silver_frame(spark, d, "customer_id", "transaction_date", "total_amount"))


# ---- the whole pipeline ----------------------------------------------------------------------

def medallion_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Refresh everything from the landed tables, twice: the rerun finds nothing new to load."""
    layout = Layout(new_workspace(spark, "medallion_refresh"))
    feeds = {feed: _records(spark, d, feed) for feed in ("pos", "iot", "erp")}
    pipeline.refresh(spark, feeds, layout, "r000001")
    return pipeline.refresh(spark, feeds, layout, "r000002")


def temperature_daily_celsius(spark: SparkSession, d: str) -> DataFrame:
    return sensors.temperature_daily_celsius(iot_silver_frame(spark, d))

"""Sensor reports over the bronze and silver sensor rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.variant import json_rounded_long, json_text
from aislehouse.operators.silver import keep_one_per_key
from aislehouse.schemas import MART_SENSOR_NAMES


def sensor_unit_audit(silver_iot: DataFrame) -> DataFrame:
    """Per exact sensor name and unit: readings, numeric values and their range."""
    v = F.col("sensor_value")
    return silver_iot.groupBy("sensor", "sensor_unit").agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("numeric"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
    )


def _listed_readings(silver_iot: DataFrame) -> DataFrame:
    return silver_iot.where(F.col("sensor_value").isNotNull() & F.col("sensor").isin(MART_SENSOR_NAMES))


def sensor_hourly_profile(silver_iot: DataFrame) -> DataFrame:
    """Per store, listed sensor and hour of day: reading count and mean, min and max value."""
    v = F.col("sensor_value")
    return _listed_readings(silver_iot).where(F.col("events_ts").isNotNull()).groupBy(
        "store_id", "sensor", F.hour("events_ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg(v).alias("mean_value"),
          F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def sensor_value_quantiles(silver_iot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each listed sensor per store."""
    q = F.percentile_approx("sensor_value", [0.5, 0.95], accuracy)
    return _listed_readings(silver_iot).groupBy("store_id", "sensor").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"),
    ).select("store_id", "sensor", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def sensor_anomaly_flags(silver_iot: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their device-and-sensor mean.

    The statistics are one row per device and sensor; joining them back keeps
    the readings streaming through the join instead of gathering a busy
    device's readings in one window partition.
    """
    values = silver_iot.where(F.col("sensor_value").isNotNull())
    stats = values.groupBy("device_id", "sensor").agg(
        F.avg("sensor_value").alias("mean_value"), F.stddev_pop("sensor_value").alias("std_value"))
    v, s = values.alias("v"), stats.alias("s")
    joined = v.join(s, F.col("v.device_id").eqNullSafe(F.col("s.device_id"))
                    & F.col("v.sensor").eqNullSafe(F.col("s.sensor")), "inner")
    dev = F.col("v.sensor_value") - F.col("s.mean_value")
    return joined.where((F.col("s.std_value") > 0) & (F.abs(dev) > threshold * F.col("s.std_value"))).select(
        F.col("v.event_id").alias("event_id"), F.col("v.device_id").alias("device_id"),
        F.col("v.sensor").alias("sensor"), F.col("v.events_ts").alias("events_ts"),
        F.col("v.sensor_value").alias("sensor_value"), F.col("s.mean_value").alias("mean_value"),
        F.col("s.std_value").alias("std_value"), (dev / F.col("s.std_value")).alias("z"),
    )


def device_silence_gaps(bronze_iot: DataFrame, hours: int = 6) -> DataFrame:
    """Stretches longer than ``hours`` in which a device sent no events.

    Events are first reduced to the earliest and latest time per device and
    ``hours``-wide time bucket.  No gap that long fits inside one bucket, so
    every such gap runs from the end of one non-empty bucket to the start of
    the next.  The window then sorts at most one row per bucket of a device,
    however many events the device sends.
    """
    ts = F.col("events_ts")
    bucket_micros = hours * 3600 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    buckets = bronze_iot.where(F.col("device_id").isNotNull() & ts.isNotNull()).groupBy(
        "device_id", F.floor(micros / bucket_micros).alias("_bucket"),
    ).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    nxt = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_bucket"))
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return buckets.select("device_id", F.col("_last").alias("gap_start"), nxt.alias("gap_end")) \
        .where(F.col("gap_end").isNotNull()) \
        .select("device_id", "gap_start", "gap_end", (gap_micros / 3.6e9).alias("gap_hours")) \
        .where(F.col("gap_hours") > hours)


def device_latest_state(bronze_iot: DataFrame) -> DataFrame:
    """Each device's latest event (greatest time, then greatest event id) and its metadata."""
    events = bronze_iot.where(F.col("device_id").isNotNull() & F.col("events_ts").isNotNull()) \
        .select("device_id", "events_ts", "event_id", "store_id", "event_type", "raw_payload")
    latest = keep_one_per_key(events, "device_id", F.struct("events_ts", "event_id"), last=True)
    raw = F.col("raw_payload")
    return latest.select(
        "device_id", F.col("events_ts").alias("last_seen"), "store_id", "event_type",
        json_text(raw, "$.metadata.firmware").alias("firmware"),
        json_rounded_long(raw, "$.metadata.battery_pct").alias("battery_pct"),
        json_rounded_long(raw, "$.metadata.store_floor").alias("store_floor"),
    )


def firmware_rollout(bronze_iot: DataFrame) -> DataFrame:
    """Per day and firmware version: distinct devices and stores reporting it."""
    fw = json_text(F.col("raw_payload"), "$.metadata.firmware")
    return bronze_iot.select(F.to_date("events_ts").alias("day"), fw.alias("firmware"), "device_id", "store_id") \
        .where(F.col("day").isNotNull() & F.col("device_id").isNotNull() & F.col("firmware").isNotNull()) \
        .groupBy("day", "firmware").agg(F.count_distinct("device_id").alias("devices"),
                                         F.count_distinct("store_id").alias("stores"))


def store_footfall_conversion(silver_pos: DataFrame, silver_iot: DataFrame) -> DataFrame:
    """Per store and day: transactions against counted footfall, and their ratio."""
    sales = silver_pos.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull()) \
        .groupBy("store_id", F.col("transaction_date").alias("day")) \
        .agg(F.count("transaction_id").alias("transactions"))
    foot = silver_iot.where((F.col("sensor") == "footfall") & F.col("store_id").isNotNull()
                            & F.col("events_ts").isNotNull()) \
        .groupBy("store_id", F.to_date("events_ts").alias("day")) \
        .agg(F.sum("sensor_value").alias("footfall"))
    both = sales.join(foot, ["store_id", "day"], "full_outer")
    return both.select(
        "store_id", "day", F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"), "footfall",
        F.try_divide(F.coalesce(F.col("transactions"), F.lit(0)).cast("double"),
                     F.nullif(F.col("footfall"), F.lit(0.0))).alias("conversion"),
    )


def temperature_daily_celsius(silver_iot: DataFrame) -> DataFrame:
    """Daily store temperatures in Celsius, whatever unit and name casing the sensor reported.

    Readings of the temperature sensor (name compared case-insensitively, so
    ``Temp_C`` counts) in ``C`` are kept and those in ``F`` are converted;
    other units are left out.  Per day and store: readings used, how many were
    converted, and the mean, minimum and maximum in Celsius.
    """
    unit = F.upper(F.trim(F.col("sensor_unit")))
    celsius = F.when(unit == "F", (F.col("sensor_value") - 32) * 5 / 9).when(unit == "C", F.col("sensor_value"))
    rows = silver_iot.where((F.lower(F.trim(F.col("sensor"))) == "temp_c") & F.col("sensor_value").isNotNull()
                            & F.col("events_ts").isNotNull()) \
        .select(F.to_date("events_ts").alias("event_date"), "store_id", unit.alias("_unit"), celsius.alias("_c")) \
        .where(F.col("_c").isNotNull())
    return rows.groupBy("event_date", "store_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_unit") == "F").alias("converted"),
        F.avg("_c").alias("avg_temp_c"), F.min("_c").alias("min_temp_c"), F.max("_c").alias("max_temp_c"))


def store_energy_daily(silver_iot: DataFrame) -> DataFrame:
    """Electricity used per store and day, in kilowatt-hours, from power readings at uneven times.

    A reading holds until the meter's next one; time across midnight counts for
    both days.  The next reading is looked for within the day, and for the last one
    of a day among the first ones of later days, so no task sorts all that a meter
    ever sent.
    """
    meter, power = ["store_id", "device_id"], F.col("sensor") == "power_kw"
    readings = silver_iot.where(power & F.col("sensor_value").isNotNull() & F.col("device_id").isNotNull()
                                & F.col("events_ts").isNotNull()) \
        .groupBy(*meter, F.col("events_ts").alias("since")).agg(F.avg("sensor_value").alias("kw")) \
        .withColumn("day", F.to_date("since"))
    in_day = F.lead("since").over(Window.partitionBy(*meter, "day").orderBy("since"))
    firsts = readings.groupBy(*meter, "day").agg(F.min("since").alias("first"))
    later = firsts.select(*[F.col(c).alias(f"_{c}") for c in (*meter, "day")],
                          F.lead("first").over(Window.partitionBy(*meter).orderBy("day")).alias("later"))
    same = F.col("store_id").eqNullSafe(F.col("_store_id")) & (F.col("device_id") == F.col("_device_id")) & (F.col("day") == F.col("_day"))
    periods = readings.withColumn("next", in_day).join(later, same).select(
        "store_id", "since", "kw", F.coalesce("next", "later").alias("until")).where("until IS NOT NULL")
    parts = periods.select("*", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))).alias("day"))
    starts = F.greatest("since", F.col("day").cast("timestamp_ntz"))
    ends = F.least("until", F.date_add("day", 1).cast("timestamp_ntz"))
    hours = F.timestamp_diff("MICROSECOND", starts, ends) / F.lit(3.6e9)
    return parts.select("store_id", "day", "kw", hours.alias("hours")).where("hours > 0").groupBy("store_id", "day").agg(
        F.sum(F.col("kw") * F.col("hours")).alias("energy_kwh"), F.sum("hours").alias("metered_hours"))

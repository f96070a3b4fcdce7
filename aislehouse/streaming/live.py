"""Aggregates kept current while a merge streams rows into silver.

A live aggregate keeps mergeable partial results (sums and counts) of each
merge batch, one row per group.  The merge's ``foreachBatch`` calls
:meth:`LiveAggregate.update` with the rows it just added, and with those they
replaced, which count negative.  Readers add the batches up.  There is no
watermark, so a late row counts for its own old day.  A replayed batch writes its
own partial results again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.schemas import MART_SENSORS

# Rows in a group; a group without any is dropped.
ROWS = "_rows"


class LiveAggregate:
    """Group keys, a function producing partial columns from rows, and a final projection."""

    def __init__(self, path: str, keys: list[Column], partials: Callable[[], list[Column]],
                 finish: Callable[[DataFrame], DataFrame]):
        self.path, self.keys, self.partials, self.finish = path, keys, partials, finish

    def update(self, spark: SparkSession, rows: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        partial = self._partials_of(rows)
        if replaced is not None:
            names = partial.columns[:len(self.keys)]
            less = [(-F.col(c)).alias(c) for c in partial.columns[len(self.keys):]]
            partial = partial.unionByName(self._partials_of(replaced).select(*names, *less))
        partial.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _partials_of(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.partials(), F.count(F.lit(1)).alias(ROWS))

    def read(self, spark: SparkSession) -> DataFrame:
        partial = spark.read.parquet(self.path).drop("batch")
        names, sums = partial.columns[:len(self.keys)], partial.columns[len(self.keys):]
        return self.finish(partial.groupBy(*names).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(ROWS) > 0))


def _total(value: Column, name: str) -> list[Column]:
    """Partial columns of a sum that is NULL where no row has a value."""
    return [F.sum(value).alias(name), F.count(value).alias(f"{name}_n")]


def sales_running_totals(path: str) -> LiveAggregate:
    """Per store and day: revenue, units and transactions of silver sales."""
    def partials():
        return [*_total(F.col("total_amount"), "revenue"), F.sum("quantity").alias("units"),
                F.count("transaction_id").alias("transactions")]

    def finish(df: DataFrame) -> DataFrame:
        return df.select("store_id", "transaction_date", F.when(F.col("revenue_n") > 0, F.col("revenue")).alias("revenue"),
                         F.col("units").cast("bigint").alias("units"),
                         F.col("transactions").cast("bigint").alias("transactions"))

    return LiveAggregate(path, [F.col("store_id"), F.col("transaction_date")], partials, finish)


def sensor_daily_live(path: str) -> LiveAggregate:
    """Daily store sensor means, kept as per-sensor sums and counts."""
    def partials():
        return [c for sensor, alias in MART_SENSORS
                for c in _total(F.when(F.col("sensor") == sensor, F.col("sensor_value")), alias)]

    def finish(df: DataFrame) -> DataFrame:
        means = [F.try_divide(F.col(a), F.nullif(F.col(f"{a}_n"), F.lit(0))).alias(a) for _, a in MART_SENSORS]
        return df.select("event_date", "store_id", "store_name", *means) \
            .orderBy(F.asc_nulls_last("event_date"), F.asc_nulls_last("store_id"))

    keys = [F.to_date("events_ts").alias("event_date"), F.col("store_id"), F.col("store_name")]
    return LiveAggregate(path, keys, partials, finish)

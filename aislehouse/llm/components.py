"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.tables import stored


#: A node with more than this share of all links is a hub.  A link has two ends, so there are at most 20,000.
HUB_SHARE = 1 / 10_000


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``links`` (a, b) with the ``m`` that ``least`` (a, m, n) has for each ``a`` with its ``n`` links.

    The few hubs are sent to every executor, so their links stay where they are.
    """
    hub = F.col("n") > HUB_SHARE * total
    marked = links.join(F.broadcast(least.where(hub).select("a", F.col("m").alias("_m"))), "a", "left")
    others = marked.where("_m IS NULL").select("a", "b").join(least.where(~hub).select("a", "m"), "a")
    return marked.where("_m IS NOT NULL").select("a", "b", F.col("_m").alias("m")).union(others)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``links`` (a, b).

    Each round hangs the neighbours of a node under the least of them, first the
    larger neighbours and then the smaller ones, so long chains halve in a round.
    It ends when a round changes nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, total = None, links.count()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
        larger = _with_least(both.where("b > a"), least, total).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        smaller = _with_least(larger, low, total).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(smaller.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, total = state, state[0]
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

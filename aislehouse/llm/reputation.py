"""Page verdicts from host reputations learned by empirical Bayes.

Labelled pages are good or bad.  A host's share of bad pages is uncertain when
few of its pages have labels, so it is shrunk towards the share of its
registered domain, which is shrunk towards that of its suffix, and that towards
the share of all labelled pages.  Each level is a beta-binomial model whose
prior strength is estimated from how much the shares of that level differ.  A
host is blocked when even the lower bound of its posterior share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdicts set by hand: (verdict, host and path prefix).  The longest that fits wins.
RULES: tuple[tuple[str, str], ...] = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: A host is blocked when its share of bad pages exceeds ``MAX_BAD`` by ``SURE`` standard deviations.
MAX_BAD, SURE = 0.3, 1.645

LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits the host or a domain above it and starts the path, or null."""
    fits = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(inside & path.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def _prior_strength(groups: DataFrame) -> float:
    """How many labelled pages the prior of one level is worth, by the method of moments.

    ``groups`` has labelled pages ``n``, bad ones ``bad`` and the ``prior`` share.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    seen = groups.where("n > 0 AND prior > 0 AND prior < 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / (F.col("n") * noise)), F.count("*"), F.sum("n")
    )
    spread, count, pages = seen.first()
    if not count or pages <= count:
        return 10.0
    return 1 / min(0.5, max(1e-3, (spread - count) / (pages - count))) - 1


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages, and its standard deviation, for every host.

    ``outcomes`` has one row for each page: ``host`` and ``bad``, which is null
    for pages without a label.  The registered domain is the last two labels of
    the host and the suffix is the last one.
    """
    parts = F.split("host", r"\.")
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
    hosts = stored(
        hosts.withColumn("domain", F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."))
        .withColumn("suffix", F.element_at(parts, -1)),
        "host-outcomes",
    )
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    above = None
    for level in LEVELS:
        keys = list(LEVELS[: LEVELS.index(level) + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:  # one more good and one more bad page, so that no share is 0 or 1
            groups = groups.withColumn("prior", F.lit(((bad or 0) + 1) / ((n or 0) + 2)))
        else:
            groups = groups.join(above, keys[:-1])
        strength = _prior_strength(groups)
        groups = groups.withColumn("share", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength))
        above = groups.select(*keys, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return groups.select("host", "n", "share", deviation.alias("deviation"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    A page shows the document whose number is the first in its path, and is bad
    when that document's label says low quality or toxic.  A rule decides where
    one fits; elsewhere the host's reputation does.  A null url, or one without
    ``://``, has an empty host and path; such pages share one reputation.
    Repeated pages each get the same verdict.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    outcome = labels.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")
    )
    number = F.regexp_extract("path", r"/(\d{1,18})(?!\d)", 1)
    shown = judged.select("host", F.when(number != "", number.cast("long")).alias("_doc"))
    reputations = host_reputations(shown.join(outcome, "_doc", "left").select("host", "bad"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdicts = {r: v for v, r in rules}
    by_rule = F.lit(None).cast("string")
    for r, v in verdicts.items():
        by_rule = F.when(F.col("rule") == r, F.lit(v)).otherwise(by_rule)
    by_host = F.when(F.col("share") - SURE * F.col("deviation") > MAX_BAD, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(reputations, "host").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
        F.col("n").alias("labelled_pages"), F.col("share").alias("bad_share"), "deviation",
    )

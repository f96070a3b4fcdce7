"""Near-duplicate groups by a chosen-path similarity join.

Documents are sets of word shingles.  Equal sets are one from the start.  The
others go down several independent trees: a node sends its documents on by the
least element of each set under a random order (a minwise token), so similar
documents tend to stay together, while documents that share only a phrase part.
A node that has become small is compared exhaustively, on short sketches.  Each
tree misses a few similar pairs; all of them together miss next to none.

Sketches only gather families of possibly similar documents.  Inside a family
every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.llm.components import connected_components
from aislehouse.llm.tables import stored

#: Trees, minwise tokens to branch by (the first ``TREES`` at the roots), and branches of a large node.
TREES, TOKENS, BRANCHES = 8, 24, 2
#: Minwise values kept as one byte each in a sketch.
SKETCH = 64
#: Documents in a node that is compared exhaustively.
SMALL_NODE = 2000
#: Share of equal sketch bytes that may mean a similarity of 0.8; it lies seven deviations lower.
#: From a pivot that is ``CLOSE``, everything similar to a document is itself within reach.
POSSIBLE, CLOSE = 0.45, 0.75
#: Shingles of a family that one task holds; larger families are compared by pairs of such blocks.
BLOCK_SHINGLES = 4_000_000
#: Tables of two numbers a row are sent to every executor up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 2_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, SKETCH, dtype=np.uint64)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; the whole text where it has fewer words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # both touch ASCII only
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    runs = (digest(b" ".join(words[i : i + width])) for i in range(max(1, len(words) - width + 1)))
    return np.unique(np.fromiter(runs, np.uint64))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SKETCH`` random orders."""
    least = np.full(SKETCH, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = (hashes[at : at + 4096, None] ^ _SHIFTS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _sketcher(width: int):
    @F.pandas_udf("n_shingles long, content binary, sketch binary, tokens array<long>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text or "", width)
            if len(hashes):
                least = minwise(hashes)
                sketch = (least >> np.uint64(40)).astype(np.uint8).tobytes()
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes), sketch, least[:TOKENS].view(np.int64)))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "sketch", "tokens"])

    return sketches.asNondeterministic()


def groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each key, as arrays, from batches in which equal keys are adjacent."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        columns = {c: frame[c].to_numpy() for c in frame.columns}
        keys = columns[key]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for end in cuts:
            yield {c: v[start:end] for c, v in columns.items()}
            start = end
        rest = frame.iloc[start:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest.columns}


def star_links(near, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects: each group's members with its first.

    ``near(x, others)`` tells which of the others are similar to x.  Whoever is
    reached leaves the search, so a tight group costs one comparison a member.
    """
    links = []
    todo = np.arange(len(ids))
    while len(todo) > 1:
        root, queue, todo = ids[todo[0]], [todo[0]], todo[1:]
        while queue and len(todo):
            hit = near(queue.pop(), todo)
            reached, todo = todo[hit], todo[~hit]
            queue.extend(reached)
            links += [(int(root), int(i)) for i in ids[reached]]
    return links


def _sketch_links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between possibly similar documents of each small node."""
    for node in groups(batches, "node"):
        sketches = np.frombuffer(b"".join(node["sketch"]), np.uint8).reshape(-1, SKETCH)
        near = lambda x, others: (sketches[others] == sketches[x]).sum(axis=1) >= POSSIBLE * SKETCH
        links = star_links(near, node["doc"])
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SKETCH) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _set_links(similarity: float):
    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Confirmed links inside each block of a family."""
        for block in groups(batches, "block"):
            sets = [np.frombuffer(s, np.uint64) for s in block["hashes"]]
            sizes = np.array([len(s) for s in sets])
            names, flat = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(len(names), bool)

            def near(x: int, others: np.ndarray) -> np.ndarray:
                hit = np.zeros(len(others), bool)
                least, most = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
                like = np.flatnonzero(least >= similarity * most - 1e-9)
                if not len(like):
                    return hit
                own = flat[starts[x] : starts[x + 1]]
                marked[own] = True
                at = others[like]
                if len(at) < len(sizes) // 4:
                    common = np.array([np.count_nonzero(marked[flat[starts[o] : starts[o + 1]]]) for o in at])
                else:
                    common = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)[at]
                marked[own] = False
                union = sizes[at] + sizes[x] - common
                hit[like] = 1000 * common >= round(1000 * similarity) * union
                return hit

            found = star_links(near, block["doc"])
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return links


def _sent(pairs: DataFrame) -> DataFrame:
    """``pairs``, marked to be sent to every executor if there are few enough."""
    return F.broadcast(pairs) if pairs.count() <= BROADCAST_ROWS else pairs


def _families(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of documents with possibly similar others.

    ``sets`` has one row for each distinct set: ``doc``, ``sketch``, ``tokens``.
    """
    roots = F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(t))) for t in range(TREES)])
    members = sets.select("doc", "sketch", F.explode(roots).alias("node"))
    links = None
    while True:
        counts = stored(members.groupBy("node").count().where("count > 1"), "node-sizes")
        shared = members.join(counts, "node")
        small = shared.where(F.col("count") <= SMALL_NODE).select("node", "doc", "sketch")
        found = small.repartition("node").sortWithinPartitions("node").mapInPandas(_sketch_links, "a long, b long")
        links = found if links is None else links.union(found)
        large = counts.where(F.col("count") > SMALL_NODE)
        if large.isEmpty():
            break
        # Everything in a large node is compared with one pivot.  What is close to it is done
        # with: all that is similar to it reaches the pivot too.  The rest branches on.
        crowd = members.join(_sent(large.select("node")), "node")
        pivots = crowd.groupBy("node").agg(F.min("doc").alias("pivot"))
        pivots = pivots.join(sets.select(F.col("doc").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
        likeness = _likeness.asNondeterministic()("sketch", "pivot_sketch")
        crowd = stored(crowd.join(pivots, "node").select("node", "doc", "pivot", likeness.alias("likeness")), "large-nodes")
        links = links.union(crowd.where(F.col("likeness") >= POSSIBLE).select("pivot", "doc"))
        step = lambda j: F.get("tokens", F.pmod(F.xxhash64("node", F.lit(j)), F.lit(TOKENS)).cast("int"))
        branches = F.array(*[F.xxhash64("node", F.lit(j), step(j)) for j in range(BRANCHES)])
        rest = crowd.where(F.col("likeness") < CLOSE).select("node", "doc").join(sets, "doc")
        members = stored(rest.select("doc", "sketch", F.explode(branches).alias("node")), "branches")
    return connected_components(links)


def _blocks(families: DataFrame) -> DataFrame:
    """``doc`` and ``block``: what one task compares.

    A family is one block, or if it has too many shingles, every pair of its parts.
    """
    parts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))).alias("other")
    spread = families.join(parts, "family").withColumn("part", part).select("*", other)
    pair = F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))
    return spread.where("parts = 1 OR part <> other").select("doc", pair.alias("block"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """Shingle count, group and whether it is kept, for every document.

    Documents are linked when their sets of ``width``-word shingles have at least
    this Jaccard ``similarity``; a group is what links connect.  Its document with
    the smallest id is kept and names the group (``component_id``).  Null, empty
    and blank texts have no shingles and link with nothing.  Rows that repeat an
    id count as one document with the links of both.
    """
    rows = stored(docs.select("doc_id", _sketcher(width)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    full = rows.where("n_shingles > 0")
    least = F.min_by(F.struct("n_shingles", "sketch", "tokens"), "doc_id")
    sets = stored(
        full.groupBy("content").agg(F.min("doc_id").alias("doc"), least.alias("s")).select("content", "doc", "s.*"),
        "distinct-sets",
    )
    families = _families(sets.select("doc", "sketch", "tokens"))
    families = families.select(F.col("node").alias("doc"), F.col("component").alias("family"))
    families = stored(families.join(sets.select("doc", "n_shingles"), "doc"), "families")

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t or "", width).tobytes() for t in texts], dtype=object)

    blocks = _sent(stored(_blocks(families), "blocks"))
    members = docs.select(F.col("doc_id").alias("doc"), "text").join(blocks, "doc")
    compared = members.select("block", "doc", hashes.asNondeterministic()("text").alias("hashes"))
    compared = compared.where("hashes <> X''").repartition("block").sortWithinPartitions("block")
    links = compared.mapInPandas(_set_links(similarity), "a long, b long")
    components = connected_components(links).select(F.col("node").alias("doc"), "component")

    groups_ = sets.join(components, "doc", "left").select("content", F.coalesce("component", "doc").alias("component_id"))
    grouped = full.join(groups_, "content").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One document of each near-duplicate group, with its own columns."""
    gone = near_duplicates(docs, similarity, width).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

"""Quality of the learned reports against their stated bars."""

from __future__ import annotations

from aislehouse import jobs


def test_segments_cover_each_customer_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    seg = jobs.customer_segments(spark, tables)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    spend = {s: [r.monetary or 0 for r in rows if r.segment == s] for s in range(4)}
    assert sum(map(len, spend.values())) == len(rows)
    means = [sum(v) / len(v) for v in spend.values()]
    assert means == sorted(means) and means[0] < means[3]

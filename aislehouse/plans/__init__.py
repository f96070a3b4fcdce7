"""Gold marts, reports and models built over silver (and bronze) frames.

Each plan is a pure function of DataFrames.  Aggregations are hash
aggregates with map-side partial aggregation; a distinct count adds one
extra exchange on (group, value).  Joins are between already-aggregated
sides and are left to adaptive execution, which broadcasts a side only
after measuring it below the broadcast threshold.
"""

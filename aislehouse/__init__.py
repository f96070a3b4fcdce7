"""aislehouse: a Spark-native retail lakehouse.

Three store feeds (point-of-sale CSV lines, in-store sensor JSON events and
purchase-order Parquet records) are loaded into a raw *bronze* layer, cleaned,
flattened and merged into a *silver* layer, and summarised into *gold* marts
and reports.  Every step is a DataFrame -> DataFrame function built from
Spark's own operators, shared by batch jobs and Structured Streaming.

Subpackages
-----------
functions   column-level rules (null tokens, parsing, clamps, codes, JSON paths)
sources     readers for landed feeds and for the layer tables we write
operators   bronze loads, silver cleaning, merges, quality rules
plans       marts, reports and models over the silver layer
streaming   file-stream ingest, change feeds, triggered merges, live aggregates
pipeline    one rerunnable refresh from landed files to the marts
jobs        one function per published query, taking (spark, tables_dir)
schemas     declared schemas of the feeds and every layer table
session     recommended settings and the shared working folder
"""

__version__ = "0.1.0"

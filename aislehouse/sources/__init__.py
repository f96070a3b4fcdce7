"""Readers for landed feeds and the layer-table store.

``landed``  the feeds as landed-record tables (one row per file line, array
            element or Parquet record, with ``landing_file`` and ``landed_at``)
``files``   the same shapes read straight from landing folders of CSV, JSON
            array and Parquet files, plus a file inventory
``tables``  layer tables on shared storage: append, replace, truncate, widen
"""

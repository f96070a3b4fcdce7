"""Reference SQL of the reports and layers, for checking the Spark plans.

Each ``<name>.sql`` computes what the job of the same name returns, in plain
SQL (DuckDB dialect) over the landed-record tables registered as views
(``pos_lines``, ``sensor_events``, ``purchase_orders``).  The layers they
share (bronze, silver, version choices) are the common table expressions of
``_layers.sql``.  Queries listed in ``WITHOUT_RUN_COLUMNS`` leave out columns
stamped at run time (load and processing times, build date).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

WITHOUT_RUN_COLUMNS = frozenset({
    "daily_sales", "pos_bronze_load", "pos_clean", "pos_silver_merge", "iot_silver_merge",
    "iot_flatten", "erp_bronze_load", "erp_stage", "erp_silver_merge",
})


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the shared layers, then the query."""
    layers = "\n".join(line for line in (_HERE / "_layers.sql").read_text().splitlines()
                       if not line.startswith("--"))
    body = (_HERE / f"{name}.sql").read_text().strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {layers},\n{body[5:]}"
    return f"WITH {layers}\n{body}"

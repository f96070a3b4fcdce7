"""Typed lookups inside JSON documents held as ``VARIANT`` values.

All lookups are case-sensitive and return NULL when the path is absent or the
value cannot be read as the requested type, so one odd document never fails
a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislehouse.functions.parse import parse_numeric_text

_NUMERIC_VARIANT_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_text(v: Column, path: str) -> Column:
    """Text of a field: strings as they are, numbers and booleans as their literal."""
    return F.try_variant_get(v, path, "string")


def json_number(v: Column, path: str) -> Column:
    """A double from a JSON number or from numeric text; NULL for anything else."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    as_text = F.try_variant_get(v, path, "string")
    return (F.when(kind.rlike(_NUMERIC_VARIANT_RE), F.try_variant_get(v, path, "double"))
            .when(kind == "STRING", parse_numeric_text(as_text)))


def json_rounded_long(v: Column, path: str) -> Column:
    """A number or numeric text rounded half away from zero to a bigint.

    Going through ``decimal`` keeps JSON decimals exact, so 87.5 becomes 88
    and -2.5 becomes -3.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    exact = F.try_variant_get(v, path, "decimal(38,10)")
    from_text = parse_numeric_text(F.try_variant_get(v, path, "string")).try_cast("decimal(38,10)")
    value = (F.when(kind.rlike(_NUMERIC_VARIANT_RE), F.coalesce(exact, F.try_variant_get(v, path, "double").try_cast("decimal(38,10)")))
             .when(kind == "STRING", from_text))
    return F.round(value, 0).try_cast("bigint")


def json_timestamp(v: Column, path: str) -> Column:
    """ISO-8601 local time without zone (fractions of a second kept) as ``timestamp_ntz``."""
    return F.try_variant_get(v, path, "string").try_cast("timestamp_ntz")


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")

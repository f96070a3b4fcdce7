"""Column-level rules shared by batch and streaming code.

Every function here takes and returns ``Column`` objects built from Spark's
built-in expressions, so they stay inside whole-stage code generation.
"""

from aislehouse.functions.text import NULL_TOKENS, null_if_token, trim_blanks, clean_text
from aislehouse.functions.parse import (
    is_whole_number, is_decimal_number, is_iso_date, parse_whole, parse_decimal,
    parse_iso_date, parse_numeric_text,
)
from aislehouse.functions.sales import (
    clamp_positive, clamp_non_negative, payment_code, line_total, transaction_timestamp,
)
from aislehouse.functions.variant import (
    json_text, json_number, json_timestamp, json_rounded_long, json_array,
)
from aislehouse.functions.orders import STATUS_RANKS, status_key, status_rank, load_order

__all__ = [
    "NULL_TOKENS", "null_if_token", "trim_blanks", "clean_text",
    "is_whole_number", "is_decimal_number", "is_iso_date", "parse_whole", "parse_decimal",
    "parse_iso_date", "parse_numeric_text",
    "clamp_positive", "clamp_non_negative", "payment_code", "line_total",
    "transaction_timestamp",
    "json_text", "json_number", "json_timestamp", "json_rounded_long", "json_array",
    "STATUS_RANKS", "status_key", "status_rank", "load_order",
]

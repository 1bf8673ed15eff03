"""Column expressions: text parsing, percentage arithmetic and rounding, all built-in Spark SQL."""

from panelkit.functions.arithmetic import (
    current_period,
    index_to_base,
    pct_gap,
    pct_growth,
    pct_reduction,
    round_half_up,
    safe_ratio,
)
from panelkit.functions.parsing import (
    decimal_text,
    digits_text,
    split_csv_header,
)

__all__ = [
    "current_period",
    "decimal_text",
    "digits_text",
    "index_to_base",
    "pct_gap",
    "pct_growth",
    "pct_reduction",
    "round_half_up",
    "safe_ratio",
    "split_csv_header",
]

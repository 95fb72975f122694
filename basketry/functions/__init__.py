"""Column expressions: lenient parsing, label normalisation and money arithmetic."""

from basketry.functions.money import money_parts, money_sum, money_total, net_amount, percent_of, ratio
from basketry.functions.parsing import (
    DEFAULT_DAY_FORMATS,
    parse_day,
    parse_day_with,
    parse_double,
    parse_whole,
)

__all__ = [
    "DEFAULT_DAY_FORMATS",
    "money_parts",
    "money_sum",
    "money_total",
    "net_amount",
    "parse_day",
    "parse_day_with",
    "parse_double",
    "parse_whole",
    "percent_of",
    "ratio",
]

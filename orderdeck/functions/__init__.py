"""Column expressions shared by the operators: money, dates, text cleaning and parsing."""

from orderdeck.functions.exprs import (
    amount,
    as_money,
    as_money_sum,
    day_range,
    fold_key,
    is_plain_int,
    parse_money,
    parse_quantity,
    strip_text,
    blank_to_null,
    wall_clock_micros,
)

__all__ = [
    "amount",
    "as_money",
    "as_money_sum",
    "day_range",
    "fold_key",
    "is_plain_int",
    "parse_money",
    "parse_quantity",
    "strip_text",
    "blank_to_null",
    "wall_clock_micros",
]

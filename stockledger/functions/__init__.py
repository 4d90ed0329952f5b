"""Reusable column expressions."""

from stockledger.functions.columns import (
    enum_label,
    line_value,
    money,
    month_of,
    name_group,
    pour_bottles,
    same,
    strict_sum,
    wide,
)

__all__ = ["enum_label", "line_value", "money", "month_of", "name_group", "pour_bottles",
           "same", "strict_sum", "wide"]

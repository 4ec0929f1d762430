"""Column-level helpers shared by the operators: dates, money and text keys."""

from shoplens.functions.dates import iso_date, month_label, month_index
from shoplens.functions.numeric import (
    amount,
    round_money,
    rounded_ratio,
)
from shoplens.functions.text import (
    fold_key,
    loose_name_key,
    strip_spaces,
    strip_whitespace,
)

__all__ = [
    "amount",
    "fold_key",
    "iso_date",
    "loose_name_key",
    "month_index",
    "month_label",
    "round_money",
    "rounded_ratio",
    "strip_spaces",
    "strip_whitespace",
]

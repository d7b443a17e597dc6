"""Column expressions shared by all operators."""

from cartwheel.functions.expressions import (
    BAND_LABELS,
    PAID_BAND_UPPER_EDGES,
    band_order,
    category_l1,
    category_l2,
    category_label,
    first_non_null,
    money,
    money_avg,
    money_sum,
    pct,
    price_band,
    ratio,
    round_half_up,
)

__all__ = [
    "BAND_LABELS", "PAID_BAND_UPPER_EDGES", "band_order", "category_l1", "category_l2",
    "category_label", "first_non_null", "money", "money_avg", "money_sum", "pct",
    "price_band", "ratio", "round_half_up",
]

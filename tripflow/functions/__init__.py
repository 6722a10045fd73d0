"""Column expressions shared by the operators."""

from tripflow.functions.scalar import (
    is_missing,
    month_start,
    pickup_date,
    pickup_hour,
    round_cents,
    timestamp_ntz_literal,
)

__all__ = [
    "is_missing",
    "month_start",
    "pickup_date",
    "pickup_hour",
    "round_cents",
    "timestamp_ntz_literal",
]

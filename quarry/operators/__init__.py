"""Reusable DataFrame operators: group-wise top rows, period endpoints,
in-row pairs, connected components, dictionary mention extraction and
bounded prompt packing."""

from quarry.operators.ranking import (
    broadcast_if_small,
    first_row_per_group,
    rows_at_group_max,
    top_k_per_group,
)
from quarry.operators.series import period_endpoints
from quarry.operators.pairs import in_row_pairs
from quarry.operators.graph import connected_components

__all__ = [
    "broadcast_if_small",
    "connected_components",
    "first_row_per_group",
    "in_row_pairs",
    "period_endpoints",
    "rows_at_group_max",
    "top_k_per_group",
]

"""Reusable DataFrame operators shared by the analyses."""

from vidlytics.operators.density import (
    equal_width_bin,
    gaussian_kernel_sum,
    kde_scale,
)
from vidlytics.operators.merge import BROADCAST_MAX_ROWS, join_on, join_small, latest_per_key, upsert
from vidlytics.operators.quantiles import (
    approx_quantile,
    approx_quantiles,
    equal_count_buckets,
    exact_quantiles_by_rank,
    quantiles_by_value,
)
from vidlytics.operators.ranking import best_per_group, rank_within_groups, running_sum, top_k, top_k_per_group
from vidlytics.operators.sequences import last_before, split_in_order

__all__ = [
    "BROADCAST_MAX_ROWS", "approx_quantile", "approx_quantiles", "best_per_group", "equal_count_buckets",
    "equal_width_bin", "exact_quantiles_by_rank", "gaussian_kernel_sum",
    "join_on", "join_small", "kde_scale", "last_before", "latest_per_key", "quantiles_by_value", "rank_within_groups", "running_sum", "split_in_order", "top_k",
    "top_k_per_group", "upsert",
]

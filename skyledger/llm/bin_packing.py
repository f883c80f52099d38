"""Bin packing within a single partition, and a lower bound on the number of bins required."""

import numpy as np

_NUM_THRESHOLD_STEPS = 10
_MAX_THRESHOLDS = 1024


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id, placing items largest first where they leave the least free space."""
    bin_ids = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        # Bit n of the mask is set while some bin has exactly n free, so the lowest set bit that fits is the best fit.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function resizes items so that any set that fitted in a bin still fits, so the resized total bounds
    the bin count. This uses the Fekete-Schepers functions: drop items below a threshold, round items that leave less
    free space than the threshold up to a full bin, then either keep the sizes or round them down with a step function.
    """
    unique_sizes, counts = np.unique(sizes.astype(np.int64), return_counts=True)
    thresholds = np.unique(
        np.linspace(0, capacity // 2, _MAX_THRESHOLDS, dtype=np.int64)
    )[:, None]
    resized = np.where(
        unique_sizes > capacity - thresholds,
        capacity,
        np.where(unique_sizes < thresholds, 0, unique_sizes),
    )
    bounds = [-(-(resized @ counts).max() // capacity)]
    for steps in range(1, _NUM_THRESHOLD_STEPS + 1):
        size = np.arange(capacity + 1)
        step_index, remainder = np.divmod(size * (steps + 1), capacity)
        rounded_sizes = np.where(remainder == 0, size * steps, step_index * capacity)
        bounds.append(-(-(rounded_sizes[resized] @ counts).max() // (capacity * steps)))
    return int(max(bounds))


def repack(sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: the current packing, a repack of underfilled bins, or a full repack."""
    is_underfilled = np.bincount(bin_ids, sizes)[bin_ids] < capacity
    partial_repack = bin_ids.copy()
    partial_repack[is_underfilled] = (
        bin_ids.max() + 1 + best_fit_decreasing(sizes[is_underfilled], capacity)
    )
    return min(
        bin_ids,
        np.unique(partial_repack, return_inverse=True)[1],
        best_fit_decreasing(sizes, capacity),
        key=np.max,
    )

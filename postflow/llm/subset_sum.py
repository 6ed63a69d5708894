"""Bounded subset sum: choose how many documents of each length to select to meet a length budget."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

# Size limit (64 MB) for the knapsack DP table, which has one bit per (document bundle, sum) pair.
_TABLE_BITS = 1 << 29


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """Return how many of the `counts` documents of each length to select to meet `budget`.

    `lengths` must be positive and ascending. The initial allocation is proportional, preserving the
    overall length distribution. A few documents of each length are then deselected, and a bounded
    knapsack fills the remaining budget. The search widens until the budget is met. If there is no
    exact solution, the closest is returned, with ties going to the smaller total.
    """
    initial_allocation = _allocate_proportionally(lengths, counts, budget)
    max_delta = 1
    allocations_by_error = {}
    while True:
        allocation = _refine_allocation(
            lengths, counts, initial_allocation, budget, max_delta
        )
        allocations_by_error.setdefault(
            _total_length(lengths, allocation) - budget, allocation
        )
        if 0 in allocations_by_error or max_delta >= max(counts, default=0):
            return allocations_by_error[min(sorted(allocations_by_error), key=abs)]
        max_delta *= 4


def bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Return the allocation, bounded by `counts`, whose total length is closest to `budget`."""
    bundles = [
        (index, size)
        for index, count in enumerate(counts)
        for size in _binary_split(count)
    ]
    # Bit `s` of `reachable[i]` is set if some subset of the first `i` bundles sums to `s`.
    reachable = [1]
    for index, size in bundles:
        reachable.append(reachable[-1] | reachable[-1] << lengths[index] * size)

    best_below = (reachable[-1] & (2 << budget) - 1).bit_length() - 1
    high_bits = reachable[-1] >> budget
    excess = (high_bits & -high_bits).bit_length() - 1
    total = (
        budget + excess if high_bits and excess < budget - best_below else best_below
    )

    allocation = [0] * len(counts)
    for (index, size), prev_reachable in zip(
        reversed(bundles), reversed(reachable[:-1])
    ):
        if not prev_reachable >> total & 1:
            allocation[index] += size
            total -= lengths[index] * size
    return allocation


def _total_length(lengths: Sequence[int], counts: Sequence[int]) -> int:
    return sum(length * count for length, count in zip(lengths, counts))


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Allocate proportionally, rounding down and carrying the remainder to the next shorter length."""
    total_length = _total_length(lengths, counts)
    allocation = []
    cumulative_length = 0
    allocated_length = 0
    for length, count in zip(reversed(lengths), reversed(counts)):
        cumulative_length += length * count
        allocation.append(
            min(
                (cumulative_length * budget // total_length - allocated_length)
                // length,
                count,
            )
        )
        allocated_length += length * allocation[-1]
    return allocation[::-1]


def _refine_allocation(
    lengths: Sequence[int],
    counts: Sequence[int],
    initial_allocation: Sequence[int],
    budget: int,
    max_delta: int,
) -> list[int]:
    """Adjust each allocated count by up to `max_delta`, for all lengths that fit in the DP table."""
    allocation = list(initial_allocation)
    adjustable_counts = []
    num_bundles = 0
    max_sum = 0
    for index, (length, count, initial_count) in enumerate(
        zip(lengths, counts, initial_allocation)
    ):
        lower = max(initial_count - max_delta, 0)
        upper = min(initial_count + max_delta, count)
        num_bundles = num_bundles + (upper - lower).bit_length()
        max_sum = max_sum + (upper - lower) * length
        if num_bundles * max_sum > _TABLE_BITS:
            break
        allocation[index] = lower
        adjustable_counts.append(upper - lower)
    remaining = budget - _total_length(lengths, allocation)
    for index, extra in enumerate(
        bounded_knapsack(lengths, adjustable_counts, remaining)
    ):
        allocation[index] += extra
    return allocation


def _binary_split(count: int) -> Iterator[int]:
    """Yield sizes 1, 2, 4, ... and a remainder, whose subset sums cover 0 through `count`."""
    size = 1
    while count:
        yield (size := min(size, count))
        count, size = count - size, 2 * size

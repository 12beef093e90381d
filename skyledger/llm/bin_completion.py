"""Bin packing by bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

Best-fit decreasing provides the initial solution. A branch-and-bound search then fills one bin at a time, starting
from the largest remaining item and trying only undominated completions in order of increasing waste. A branch is
pruned once it wastes too much capacity to improve on the best solution.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import suppress

# The sizes of the items in one bin.
Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin it fits in."""
    bins: list[list[int]] = []
    residuals: list[int] = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        if (best_index := bisect_left(residuals, size)) < len(residuals):
            residual = residuals[best_index]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_index]
        else:
            residual = capacity
            bins.append(items := [])
        items.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(items)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    The bound includes the capacity wasted next to large items when there are too few small items to fill it.
    """
    counts, waste, carry = Counter(sizes), 0, 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack items of size 1 to `capacity` into the fewest bins found within `max_steps` search steps.

    The result is optimal if the search finishes within the limit, and is never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    bound = bin_count_lower_bound(sizes, capacity)
    total = sum(sizes)
    remaining = _RemainingItems(sizes, capacity, max_steps)
    # One stack frame per bin on the search path: its untried completions and the total waste of the preceding bins.
    stack, path = [(remaining.fillings(), 0)], []
    with suppress(_StepLimitExceeded):
        while stack and len(best) > bound:
            if len(path) == len(stack):
                remaining.put_back(path.pop())
            completions, prior_waste = stack[-1]
            items = next(completions, None)
            if (
                items is None
                or (waste := prior_waste + capacity - sum(items))
                > (len(best) - 1) * capacity - total
            ):
                stack.pop()
                continue
            remaining.take(items)
            path.append(items)
            if remaining.is_empty():
                best = list(path)
            else:
                stack.append((remaining.fillings(), waste))
    return best


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step limit."""


def _iter_set_bits_descending(bitset: int) -> Iterator[int]:
    """Yield the positions of the set bits, from highest to lowest."""
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


class _RemainingItems:
    """The multiset of unpacked items. Items of equal size are interchangeable, so they are tracked by count."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self._capacity, self._steps = capacity, max_steps
        self.put_back(sizes)

    def is_empty(self) -> bool:
        return not self._present

    def take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._present ^= 1 << size

    def put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._counts[size] += 1
            self._present |= 1 << size

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item, ordered by waste and then by item count.

        Before resuming the generator, the caller must restore the remaining items to their state when it started.
        """
        largest = self._present.bit_length() - 1
        smallest = (self._present & -self._present).bit_length() - 1
        residual = self._capacity - largest
        for total in self._totals(residual):
            for count in range(-(-total // largest), total // smallest + 1):
                for subset in self._subsets(total, count, largest, smallest, largest):
                    if not self._is_dominated(largest, subset, residual - total):
                        yield largest, *subset

    def _spend(self, steps: int) -> None:
        self._steps -= steps
        if self._steps < 0:
            raise _StepLimitExceeded

    def _totals(self, residual: int) -> Iterator[int]:
        """Yield the residual capacity, which can usually be filled exactly, then the smaller reachable subset sums."""
        yield residual
        subset_sums, mask = 1, (1 << residual) - 1
        for size in _iter_set_bits_descending(self._present & mask):
            self._spend(1)
            for _ in range(min(self._counts[size], residual // size)):
                subset_sums |= (subset_sums << size) & mask
        yield from _iter_set_bits_descending(subset_sums & mask)

    def _subsets(
        self, total: int, count: int, max_size: int, min_size: int, reserved_size: int
    ) -> Iterator[Bin]:
        """Yield subsets of `count` items up to `max_size` that sum to `total`, excluding one `reserved_size` item."""
        if count == 0:
            yield from [()] if total == 0 else []
            return
        high = min(max_size, total - (count - 1) * min_size)
        low = -(-total // count)
        for size in _iter_set_bits_descending(
            self._present & ((2 << high) - (1 << low)) if high >= low else 0
        ):
            for copies in range(
                min(self._counts[size] - (size == reserved_size), count, total // size),
                0,
                -1,
            ):
                self._spend(1)
                for rest in self._subsets(
                    total - copies * size,
                    count - copies,
                    size - 1,
                    min_size,
                    reserved_size,
                ):
                    yield (size,) * copies + rest

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added to the bin, or replace one smaller item or several items."""
        self._spend(len(subset) + 1)
        single_sums = multi_sums = 0
        for size in subset:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        self.take((largest, *subset))
        excluded = self._present
        self.put_back((largest, *subset))
        slack_mask = (2 << waste) - 2
        replaceable_sums = _iter_set_bits_descending(1 | single_sums | multi_sums)
        return bool(excluded & multi_sums) or any(
            (excluded >> total) & slack_mask for total in replaceable_sums
        )

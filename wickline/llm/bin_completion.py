"""Executor-side bin packing using bin completion (R. Korf, AAAI 2002), initialized with best fit.

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
considers only undominated completions (those that no swap with an excluded item improves), and
prunes branches that waste too much space to use fewer bins than the best known packing. Sets of
sizes and subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bits |= 1 << (residual - size)
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bin count from total size plus the unavoidable waste beside large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into the fewest bins found within ``max_steps``.

    A step evaluates one completion. The result is optimal given enough steps, and never worse than
    best fit, which provides the initial incumbent and completes the deepest partial solutions.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state = _SearchState(sizes, max_steps)
    bins: list[Bin] = []
    branch_stack: list[int] = []
    waste = branch_index = max_depth = 0
    while len(best) > lower_bound and state.steps > 0:
        slack = (len(best) - 1) * capacity - total_size - waste
        filled_bin = (
            state.take_bin(capacity, slack, branch_index) if state.sizes else None
        )
        if filled_bin:
            bins.append(filled_bin)
            branch_stack.append(branch_index)
            waste = waste + capacity - sum(filled_bin)
            branch_index = 0
            continue
        if len(bins) > max_depth or not state.sizes:
            max_depth = len(bins)
            remaining_bins = best_fit_decreasing(state.counts.elements(), capacity)
            state.steps -= len(remaining_bins)
            best = min(best, bins + remaining_bins, key=len)
        if not bins:
            break
        last_bin = bins.pop()
        state.put_back(last_bin)
        waste = waste - capacity + sum(last_bin)
        branch_index = branch_stack.pop() + 1
    return best


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, sizes: Iterable[int], steps: int):
        self.steps = steps
        self.counts: Counter[int] = Counter()
        self.sizes: list[int] = []
        self._present = 0
        self.put_back(sizes)

    def put_back(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] += 1
            if self.counts[size] == 1:
                insort(self.sizes, size)
                self._present |= 1 << size

    def take_bin(self, capacity: int, slack: int, branch_index: int) -> Bin | None:
        """Remove and return the largest item and its completion at ``branch_index``, if one exists."""
        self.steps -= 1
        largest = self.sizes[-1]
        self._take([largest])
        completion = next(
            islice(self._fillings(capacity - largest, slack), branch_index, None), None
        )
        if completion is None:
            self.put_back([largest])
            return None
        self._take(completion)
        return largest, *completion

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._present ^= 1 << size

    def _fillings(self, residual: int, slack: int) -> Iterator[Bin]:
        """Yield the undominated completions that waste at most ``slack``, fullest first."""
        if slack < 0:
            return
        if self.counts[residual]:
            yield (residual,)
            return
        sums = self._reachable_sums(residual)
        targets = sums[-1]
        while targets and (target := targets.bit_length() - 1) >= residual - slack:
            targets ^= 1 << target
            for completion in self._subsets(target, len(self.sizes), sums):
                self.steps -= 1
                if self.steps < 0:
                    return
                if not self._dominated(completion, residual - target):
                    yield completion

    def _reachable_sums(self, residual: int) -> list[int]:
        """Return subset-sum bitsets, where entry ``i`` uses items of the ``i`` smallest sizes.

        Stops early once larger sizes cannot add any new sums.
        """
        sums = [1]
        full_mask = (1 << residual + 1) - 1
        for size in islice(self.sizes, bisect_right(self.sizes, residual)):
            reachable = sums[-1]
            if reachable >> size == full_mask >> size:
                break
            for _ in range(min(self.counts[size], residual // size)):
                reachable |= reachable << size
            sums.append(reachable & full_mask)
        return sums

    def _subsets(self, target: int, num_sizes: int, sums: list[int]) -> Iterator[Bin]:
        """Yield subsets summing to ``target`` from the ``num_sizes`` smallest sizes, large items first."""
        if not target:
            yield ()
        for index in reversed(range(min(num_sizes, bisect_right(self.sizes, target)))):
            if not sums[min(index + 1, len(sums) - 1)] >> target & 1:
                return
            size = self.sizes[index]
            smaller_sums = sums[min(index, len(sums) - 1)]
            for count in range(min(self.counts[size], target // size), 0, -1):
                if smaller_sums >> (remainder := target - count * size) & 1:
                    for subset in self._subsets(remainder, index, sums):
                        yield (size,) * count + subset

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an excluded item can replace a subset whose total size is no larger."""
        excluded_sizes = self._present
        for size, count in Counter(completion).items():
            if count == self.counts[size]:
                excluded_sizes ^= 1 << size
        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        improving_sizes = (subset_sums | 1) << 1 if waste else 0
        width = 1
        while width < waste:
            improving_sizes |= improving_sizes << min(width, waste - width)
            width *= 2
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))

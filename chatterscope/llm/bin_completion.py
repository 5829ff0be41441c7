"""Bin packing for a single batch of lengths, using bin completion (Korf, 2002 and 2003).

The branch-and-bound search fills one bin at a time, starting from the largest remaining length. It branches only on
undominated completions, fullest first, and prunes a branch once it wastes too much space to beat the incumbent.
Best-fit decreasing provides the initial incumbent and packs the remaining lengths at dead ends.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each length, in descending order, into the fullest bin that can fit it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(bins_by_free_space, (length, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(length)
        insort(bins_by_free_space, (free_space - length, bin_index))
    return list(map(tuple, bins))


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space beside large lengths (Martello and Toth)."""
    small_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small_lengths and small_lengths[-1] <= free_space:
            carry += small_lengths.pop()
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Search state: the unpacked lengths in ascending order, the remaining step budget and the best packing so far."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.left = sorted(lengths)
        self.capacity = capacity
        self.steps = steps
        self.total = sum(lengths)
        self.incumbent = best_fit_decreasing(lengths, capacity)

    def _affordable_waste(self) -> int:
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def _selections(self, target: int, count: int, stop: int) -> Iterator[Bin]:
        """Yield the distinct combinations of ``count`` of the first ``stop`` unpacked lengths that sum to ``target``.

        The most balanced combinations come first, which saves small lengths for filling gaps in later bins.
        """
        remaining = self.left
        self.steps -= 1
        if count == 0:
            if target == 0:
                yield ()
            return
        max_length = target - sum(remaining[: count - 1])
        start = bisect_left(remaining, target / count, 0, stop)
        while self.steps > 0 and start < stop and remaining[start] <= max_length:
            length = remaining[start]
            run_end = bisect_right(remaining, length, start, stop)
            for copies in range(min(run_end - start, count, target // length), 0, -1):
                for rest in self._selections(
                    target - copies * length, count - copies, start
                ):
                    yield (length,) * copies + rest
            start = run_end

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked length could be added to the completion, or replace a smaller item or several."""

        def has_length_between(low: int, high: int) -> bool:
            return bisect_left(self.left, low) < bisect_right(self.left, high)

        if any(
            has_length_between(length + 1, length + waste)
            for length in {0, *completion}
        ):
            return True
        seen_lengths, subset_sums = set(), set()
        for length in completion:
            subset_sums |= {
                length + partial_sum for partial_sum in seen_lengths | subset_sums
            }
            seen_lengths.add(length)
            self.steps -= 1 + len(subset_sums) // 64
        return any(has_length_between(total, total + waste) for total in subset_sums)

    def _counts(self, target: int) -> Iterator[int]:
        """Yield the combination sizes that could sum to ``target``, in ascending order."""
        count = min_sum = 0
        while min_sum <= target:
            yield count
            if count == len(self.left):
                return
            count, min_sum = count + 1, min_sum + self.left[count]

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest unpacked length, with the cumulative waste.

        A yielded bin's lengths are removed from ``self.left`` while its branch is explored.
        """
        largest = self.left.pop()
        free_space = self.capacity - largest
        for waste in range(free_space + 1):
            if self.steps <= 0 or prior_waste + waste > self._affordable_waste():
                break
            for count in self._counts(free_space - waste):
                for completion in self._selections(
                    free_space - waste, count, len(self.left)
                ):
                    for length in completion:
                        del self.left[bisect_left(self.left, length)]
                    if (
                        prior_waste + waste <= self._affordable_waste()
                        and not self._dominated(completion, waste)
                    ):
                        yield (largest, *completion), prior_waste + waste
                    for length in completion:
                        insort(self.left, length)
        self.left.append(largest)

    def run(self) -> list[Bin]:
        min_bins = lower_bound(self.left, self.capacity)
        branches = [self._completions(0)]
        bins = []
        max_depth = 0
        while branches and len(self.incumbent) > min_bins:
            del bins[len(branches) - 1 :]
            if candidate := next(branches[-1], None):
                bins.append(candidate[0])
                if self.left:
                    branches.append(self._completions(candidate[1]))
                else:
                    self.incumbent, max_depth = list(bins), 0
                continue
            branches.pop()
            if len(bins) > max_depth:
                max_depth = len(bins)
                self.steps -= len(self.left)
                self.incumbent = min(
                    self.incumbent,
                    bins + best_fit_decreasing(self.left, self.capacity),
                    key=len,
                )
        return self.incumbent


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack lengths into bins. The result is never worse than best-fit decreasing, and optimal with enough ``steps``."""
    if any(not 0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return _BinCompletionSearch(lengths, capacity, steps).run()

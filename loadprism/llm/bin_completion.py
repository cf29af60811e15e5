"""Bin completion (Korf, 2002): branch-and-bound bin packing over whole bins, for the items of one task.

Best-fit decreasing provides the initial incumbent. The search then opens a bin with the largest remaining
item and branches on its undominated completions. Improving on the incumbent limits the total wasted
capacity across all bins, and a branch is pruned as soon as it exceeds that budget.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

BinCompletion = tuple[int, ...]

#: Step budgets per item: for the initial search of the full tree, and for each search over a subset of the bins.
_STEPS_AT_FIRST, _STEPS_PER_ATTEMPT = 8, 100


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = {}
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := residual_mask >> length:
            residual = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_items = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual = capacity
            bins.append(bin_items := [])
        bin_items.append(length)
        bins_by_residual.setdefault(residual - length, []).append(bin_items)
        residual_mask |= 1 << residual - length
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on the capacity left by large items that small items can't fill."""
    small_items = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = available = 0
    for residual in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small_items and small_items[-1] <= residual:
            available += small_items.pop()
        waste += max(residual - available, 0)
        available = max(available - residual, 0)
    return -(-(sum(lengths) + waste) // capacity)


@dataclass(slots=True)
class _Bin:
    largest: int
    filling: BinCompletion
    #: Untried completions, created lazily when the search backtracks to this bin.
    alternatives: Iterator[BinCompletion] | None = None


class _BinCompletionSearch:
    """Depth-first search over the unpacked items. Sets of lengths and subset sums are stored as bitmasks."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.steps = steps
        self.total = sum(lengths)
        self.counts = Counter(lengths)
        self.ascending = sorted(self.counts)
        self.present = sum(1 << length for length in self.counts)

    def _change(self, lengths: Sequence[int], delta: int) -> None:
        for length in lengths:
            self.counts[length] += delta
            self.present = (
                self.present | 1 << length
                if self.counts[length]
                else self.present ^ 1 << length
            )

    def _is_dominated(self, completion: BinCompletion, waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace a subset of the completion no larger than it."""
        unused = self.present & ~sum(
            1 << n for n in set(completion) if completion.count(n) == self.counts[n]
        )
        single_sums = multi_sums = 0
        for length in completion:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        subset_sums = multi_sums | single_sums | 1
        return bool(unused & multi_sums) or any(
            unused & subset_sums << gain for gain in range(1, waste + 1)
        )

    def _fillings(self, residual: int, max_waste: int) -> Iterator[BinCompletion]:
        """Yield the undominated completions for ``residual`` capacity, ordered by least waste, then largest items."""
        if self.counts[residual]:
            yield (residual,)
            return
        lengths = []
        subset_sums = [1]
        range_mask = (2 << residual) - 1
        for length in self.ascending:
            if length > residual:
                break
            if count := self.counts[length]:
                reachable = subset_sums[-1]
                for _ in range(min(count, residual // length)):
                    reachable |= reachable << length
                lengths.append(length)
                subset_sums.append(reachable & range_mask)
        self.steps -= len(lengths)
        for waste in range(min(residual, max_waste) + 1):
            # Stack entries are (partial completion, remaining sum, number of lengths still usable).
            stack = [((), residual - waste, len(lengths))]
            while stack and self.steps > 0:
                completion, remaining, num_usable = stack.pop()
                self.steps -= 1
                if not remaining:
                    if not self._is_dominated(completion, waste):
                        yield completion
                elif (
                    subset_sums[
                        num_usable := min(num_usable, bisect_right(lengths, remaining))
                    ]
                    >> remaining
                    & 1
                ):
                    length = lengths[num_usable - 1]
                    for copies in range(
                        min(self.counts[length], remaining // length) + 1
                    ):
                        stack.append(
                            (
                                completion + (length,) * copies,
                                remaining - copies * length,
                                num_usable - 1,
                            )
                        )

    def improve(self, incumbent: list[list[int]], lower_bound: int) -> list[list[int]]:
        """Return the best packing found before reaching the lower bound or exhausting the tree or step budget."""
        path: list[_Bin] = []
        waste_budget = (len(incumbent) - 1) * self.capacity - self.total
        while len(incumbent) > lower_bound and self.steps > 0:
            self.steps -= 1
            if waste_budget >= 0 and not self.present:
                waste_budget -= (len(incumbent) - len(path)) * self.capacity
                incumbent = [
                    [closed_bin.largest, *closed_bin.filling] for closed_bin in path
                ]
            completion = None
            if waste_budget >= 0:
                current = _Bin(self.present.bit_length() - 1, ())
                self._change([current.largest], -1)
                if (
                    completion := next(
                        self._fillings(self.capacity - current.largest, waste_budget),
                        None,
                    )
                ) is None:
                    self._change([current.largest], +1)
            while completion is None:
                if not path or self.steps <= 0:
                    return incumbent
                current = path.pop()
                residual = self.capacity - current.largest
                self._change(current.filling, +1)
                waste_budget += residual - sum(current.filling)
                current.alternatives = current.alternatives or islice(
                    self._fillings(residual, waste_budget), 1, None
                )
                completion = next(current.alternatives, None)
                if completion is None or residual - sum(completion) > waste_budget:
                    completion = None
                    self._change([current.largest], +1)
            current.filling = completion
            self._change(completion, -1)
            waste_budget -= self.capacity - current.largest - sum(completion)
            path.append(current)
        return incumbent


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> list[list[int]]:
    """Pack all lengths, each from 1 to ``capacity``, into as few bins as possible within ``steps`` search steps.

    With thousands of bins, the search would never backtrack to its earliest choices. After a short initial search it
    therefore repacks the emptiest bins plus a few others, doubling this neighborhood (up to all bins) when it stalls.
    The result never has more bins than best-fit decreasing, and is optimal unless the step budget is exhausted.
    """
    lower_bound = bin_count_lower_bound(lengths, capacity)
    step_budget = min(steps, _STEPS_AT_FIRST * len(lengths))
    bins = _BinCompletionSearch(lengths, capacity, step_budget).improve(
        best_fit_decreasing(lengths, capacity), lower_bound
    )
    steps, width = steps - step_budget, 4
    # Two items that exactly fill a bin share a bin in some optimal packing, so exclude them from the search.
    exact_pairs = [bin_items for bin_items in bins if sum(bin_items[:2]) == capacity]
    bins = [bin_items for bin_items in bins if sum(bin_items[:2]) < capacity]
    while len(exact_pairs) + len(bins) > lower_bound and steps > 0:
        bins.sort(key=sum)
        neighborhood, other_bins = bins[:width], bins[width:]
        sample_slice = slice(None, None, max(len(other_bins) // width, 1))
        neighborhood += other_bins[sample_slice]
        del other_bins[sample_slice]
        items = [length for bin_items in neighborhood for length in bin_items]
        step_budget = (
            min(steps, _STEPS_PER_ATTEMPT * len(items)) if other_bins else steps
        )
        search = _BinCompletionSearch(items, capacity, step_budget)
        improved = search.improve(neighborhood, bin_count_lower_bound(items, capacity))
        bins, steps = other_bins + improved, steps - step_budget + search.steps
        if not other_bins:
            break
        width *= 1 if len(improved) < len(neighborhood) else 2
    return exact_pairs + bins

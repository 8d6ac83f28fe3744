"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

A *configuration* is a multiset of lengths that fit in one sequence. The configuration linear
program (LP) minimises the fractional number of sequences needed to cover the histogram (Gilmore
and Gomory, "A linear programming approach to the cutting-stock problem", 1961). It is solved with
multiplicative weights: a length's dual price rises while it has too few slots, and a
configuration's amount rises while its total price exceeds the cost of one sequence. New
configurations come from solving a knapsack problem over the prices (column generation). The
amounts are then rounded, and best-fit decreasing packs the few remaining chunks.

Time and memory scale with the capacity, not the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain, compress

import numpy as np

from tillwatch.llm.arrays import sizes_to_offsets, offsets_to_segment_ids

# Chunk lengths in descending order.
Configuration = tuple[int, ...]

MAX_ROUNDINGS = 10
_PRICINGS_PER_ROUNDING = 5
_UPDATES_PER_PRICING = 40
_LENGTHS_PER_KNAPSACK = 32

# Exponents of the multiplicative updates, which converge only if the product is below about 1.
_AMOUNT_RATE = 30.0
_PRICE_RATE = 0.03

# A configuration's initial amount and pruning threshold, as shares of its rarest length's chunks.
_ENTRY_SHARE = 0.02
_EXIT_SHARE = 0.005


def plan_sequences(
    histogram: np.ndarray, max_roundings: int = MAX_ROUNDINGS
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering the histogram exactly.

    ``histogram[length]`` is the chunk count for each length up to the sequence capacity. The LP is
    warm-started from best-fit decreasing and the best plan is kept, so the result never needs more
    sequences than that baseline.
    """
    if not histogram.any():
        return Counter()
    capacity = len(histogram) - 1
    lower_bound = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    best_plan = best_fit_decreasing(histogram)
    program = _LinearProgram(histogram, best_plan)
    for _ in range(max_roundings):
        for _ in range(_PRICINGS_PER_ROUNDING):
            program.admit_priced_configurations()
            program.update_weights()
        best_plan = min(
            _round_solution(program.amounts, histogram), best_plan, key=Counter.total
        )
        if best_plan.total() == lower_bound:
            break
    return best_plan


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Configuration]:
    """Assign each chunk, longest first, to the fullest sequence with enough remaining capacity."""
    capacity = len(histogram) - 1
    sequences = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, configuration, count = sequences.pop(
                bisect_left(sequences, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    configuration + (length,) * per_sequence,
                    num_used,
                ),
            )
            if num_used < count:
                insort(sequences, (free_space, configuration, count - num_used))
            remaining -= per_sequence * num_used
    plan = Counter()
    for _, configuration, count in sequences:
        plan[configuration] += count
    del plan[()]
    return plan


def solve_knapsack(lengths: np.ndarray, prices: np.ndarray) -> list[Configuration]:
    """Solve the unbounded knapsack problem, returning the highest-value solution per capacity."""
    values = np.zeros(len(prices))
    last_lengths = np.zeros(len(prices), np.int64)
    for length in lengths.tolist():
        size, value = length, prices[length]
        while size < len(prices):
            candidate_values = values[:-size] + value
            last_lengths[size:][candidate_values > values[size:]] = length
            np.maximum(values[size:], candidate_values, out=values[size:])
            size, value = 2 * size, 2 * value
    solutions: list[Configuration] = []
    for capacity, length in enumerate(last_lengths.tolist()):
        solutions.append((*solutions[capacity - length], length) if length else ())
    return solutions


class _LinearProgram:
    """The restricted master LP: amounts for active configurations and dual prices for lengths."""

    def __init__(self, histogram: np.ndarray, start: Counter[Configuration]):
        self.histogram = histogram
        self.lengths = np.flatnonzero(histogram)
        self.amounts: dict[Configuration, float] = dict(start)
        self.prices = np.linspace(0, 1, len(histogram))
        self.random = np.random.default_rng(0)

    def admit_priced_configurations(self) -> None:
        """Generate a configuration per length and add promising ones with a small initial amount.

        A single knapsack would fill every configuration with the same lengths, which have too few
        chunks. The lengths are therefore split randomly across several knapsacks, and each
        configuration is completed from one of them.
        """
        num_knapsacks = -(-len(self.lengths) // _LENGTHS_PER_KNAPSACK)
        filler_lengths, seed_lengths = (
            self.random.permutation(self.lengths) for _ in range(2)
        )
        for i in range(num_knapsacks):
            solutions = solve_knapsack(filler_lengths[i::num_knapsacks], self.prices)
            for length in seed_lengths[i::num_knapsacks].tolist():
                configuration = tuple(
                    sorted((length, *solutions[-1 - length]), reverse=True)
                )
                if self.prices.take(configuration).sum() > 1 - 1e-9:
                    available = self.histogram.take(configuration).min() / len(
                        configuration
                    )
                    self.amounts.setdefault(configuration, _ENTRY_SHARE * available)

    def update_weights(self) -> None:
        """Alternate price and amount updates, then prune configurations with negligible shares."""
        offsets = sizes_to_offsets(
            [len(configuration) for configuration in self.amounts]
        )
        config_ids = offsets_to_segment_ids(offsets)
        lengths = np.fromiter(chain(*self.amounts), np.int64)
        amounts = np.array(list(self.amounts.values()), float)
        min_counts = np.minimum.reduceat(self.histogram[lengths], offsets[:-1])
        for _ in range(_UPDATES_PER_PRICING):
            slots = np.bincount(lengths, amounts[config_ids], len(self.prices))
            demand_ratios = np.divide(
                self.histogram, slots, out=np.ones(len(slots)), where=slots > 0
            )
            factors = demand_ratios**_PRICE_RATE
            self.prices *= factors
            # Update amounts with prices extrapolated one step ahead to damp oscillation.
            config_values = np.bincount(config_ids, (self.prices * factors)[lengths])
            amounts = np.clip(
                amounts * config_values**_AMOUNT_RATE, 1e-6 * min_counts, 2 * min_counts
            )
        shares = (
            amounts[config_ids] / np.bincount(lengths, amounts[config_ids])[lengths]
        )
        keep_mask = np.maximum.reduceat(shares, offsets[:-1]) > _EXIT_SHARE
        self.amounts = dict(compress(zip(self.amounts, amounts.tolist()), keep_mask))


def _round_solution(
    amounts: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round amounts down, then round up by largest remainder while enough chunks remain."""
    remaining, plan = histogram.tolist(), Counter()

    def allocate(configuration: Configuration, requested: int) -> None:
        count = min(
            requested,
            *(remaining[n] // configuration.count(n) for n in set(configuration))
        )
        plan[configuration] += count
        for length in configuration:
            remaining[length] -= count

    for configuration, amount in amounts.items():
        allocate(configuration, int(amount))
    for configuration in sorted(amounts, key=lambda c: -(amounts[c] % 1)):
        allocate(configuration, 1)
    return plan + best_fit_decreasing(np.array(remaining))

"""Plan the bin packing of pieces into sequences using only their length histogram.

Each step places a combination of lengths as many times as the counts allow, which exhausts one of
them. Running time and plan size are therefore bounded by the capacity, not the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

Lengths = tuple[int, ...]

_COMPLEMENT_SIZES = (1, 2, 3)


class Layout(NamedTuple):
    """An ordered pattern of piece lengths shared by ``copies`` sequences."""

    lengths: Lengths
    copies: int


class _PieceInventory:
    """Counts of unplaced pieces, with singles, pairs and triples indexed by total length."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self._index: dict[tuple[int, int], list[int]] = {}

    def longest_first(self) -> list[int]:
        return sorted(+self.counts, reverse=True)

    def available(self, lengths: Lengths) -> int:
        """Return how many copies of this combination the remaining pieces can form."""
        return min(
            self.counts[length] // required
            for length, required in Counter(lengths).items()
        )

    def take(self, lengths: Lengths, copies: int) -> Layout:
        for length in lengths:
            self.counts[length] -= copies
        return Layout(lengths, copies)

    def complement(self, gap: int, size: int, besides: Lengths = ()) -> Lengths:
        """Return ``size`` available lengths that sum to ``gap``, or an empty tuple.

        The pieces in ``besides`` are treated as already reserved.
        """
        return next(
            (c for c in self._with_sum(gap, size) if self.available(besides + c)), ()
        )

    def _with_sum(self, total: int, size: int) -> Iterator[Lengths]:
        """Yield combinations of ``size`` lengths that sum to ``total``.

        Evenly sized combinations come first, which saves short pieces for small gaps. The index
        maps a sum to the first elements of its combinations and is populated lazily. Since counts
        only decrease, an element with no remaining combinations is pruned permanently.
        """
        if size == 1:
            if self.counts[total]:
                yield (total,)
            return
        if (total, size) not in self._index:
            self._index[total, size] = [
                n for n in range(1, total // size + 1) if self.counts[n]
            ]
        first_lengths = self._index[total, size]
        for idx in reversed(range(len(first_lengths))):
            first, should_prune = first_lengths[idx], True
            if self.counts[first]:
                for rest in self._with_sum(total - first, size - 1):
                    should_prune = False
                    yield (*rest, first)
            if should_prune:
                del first_lengths[idx]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that pack ``counts[length]`` pieces of each length into few sequences.

    Exact fills waste no space, but can exhaust the short pieces and leave medium ones that pack
    poorly. This depends on the histogram, so several orderings of the same steps are tried and the
    best plan is kept. The search stops early at the lower bound set by the total token count.
    """
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans = []
    for n_tiers, pairs_first in product((1, 2), (True, False)):
        plans.append(
            _build_plan(_PieceInventory(counts), capacity, n_tiers, pairs_first)
        )
        if _count_sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=_count_sequences)


def _count_sequences(layouts: list[Layout]) -> int:
    return sum(layout.copies for layout in layouts)


def _build_plan(
    inventory: _PieceInventory, capacity: int, n_tiers: int, pairs_first: bool
) -> list[Layout]:
    """Start sequences with long pieces, fill their gaps exactly, and pack the rest by best fit.

    Pieces over half the capacity start sequences first, followed by those over a third when
    ``n_tiers`` is 2. With ``pairs_first``, an exact pair or triple is preferred to a single piece
    that leaves a gap. Remaining pieces are then combined into exactly full sequences.
    """

    def fill_gaps(layouts: list[Layout], sizes: Lengths) -> list[Layout]:
        for size in sizes:
            layouts = [
                part
                for layout in layouts
                for part in _fill_gap_exactly(layout, inventory, capacity, size)
            ]
        return layouts

    layouts = []
    for tier in range(1, n_tiers + 1):
        layouts = _best_fit(
            layouts, inventory, capacity, longer_than=capacity // (tier + 1)
        )
        layouts = fill_gaps(layouts, _COMPLEMENT_SIZES if pairs_first else (1,))
        layouts = _best_fit(layouts, inventory, capacity, may_open=False)
    layouts += _build_full_layouts(inventory, capacity)
    return _best_fit(layouts, inventory, capacity)


def _fill_gap_exactly(
    layout: Layout, inventory: _PieceInventory, capacity: int, size: int
) -> Iterator[Layout]:
    """Fill the gap exactly in as many copies of ``layout`` as the inventory allows."""
    gap = capacity - sum(layout.lengths)
    n_unfilled = layout.copies
    while n_unfilled and (complement := inventory.complement(gap, size)):
        copies = inventory.take(
            complement, min(n_unfilled, inventory.available(complement))
        ).copies
        n_unfilled -= copies
        yield Layout(layout.lengths + complement, copies)
    if n_unfilled:
        yield Layout(layout.lengths, n_unfilled)


def _build_full_layouts(inventory: _PieceInventory, capacity: int) -> Iterator[Layout]:
    for longest in inventory.longest_first():
        while inventory.counts[longest] and (
            lengths := _find_exact_fill(longest, inventory, capacity)
        ):
            yield inventory.take(lengths, inventory.available(lengths))


def _find_exact_fill(
    longest: int, inventory: _PieceInventory, capacity: int
) -> Lengths:
    """Add the longest pieces that fit until a complement fills the gap, or return ``()``."""
    lengths = (longest,)
    fillers = (
        n
        for n in inventory.longest_first()
        for _ in range(min(inventory.counts[n], capacity // n))
    )
    while True:
        gap = capacity - sum(lengths)
        for size in _COMPLEMENT_SIZES:
            if complement := inventory.complement(gap, size, besides=lengths):
                return lengths + complement
        filler = next(
            (n for n in fillers if n < gap and inventory.available((*lengths, n))), None
        )
        if filler is None:
            return ()
        lengths += (filler,)


def _best_fit(
    layouts: list[Layout],
    inventory: _PieceInventory,
    capacity: int,
    longer_than: int = 0,
    may_open: bool = True,
) -> list[Layout]:
    """Pack by best-fit decreasing: put each piece, longest first, in the smallest gap it fits."""

    def remaining_capacity(layout: Layout) -> int:
        return capacity - sum(layout.lengths)

    layouts = sorted(layouts, key=remaining_capacity)
    for length in inventory.longest_first():
        while length > longer_than and (n_unplaced := inventory.counts[length]):
            idx = bisect_left(layouts, length, key=remaining_capacity)
            if idx == len(layouts) and not may_open:
                break
            target = layouts.pop(idx) if idx < len(layouts) else Layout((), n_unplaced)
            n_per_sequence = min(remaining_capacity(target) // length, n_unplaced)
            added = inventory.take(
                (length,) * n_per_sequence,
                min(target.copies, n_unplaced // n_per_sequence),
            )
            insort(
                layouts,
                Layout(target.lengths + added.lengths, added.copies),
                key=remaining_capacity,
            )
            if target.lengths and target.copies > added.copies:
                insort(
                    layouts,
                    Layout(target.lengths, target.copies - added.copies),
                    key=remaining_capacity,
                )
    return layouts

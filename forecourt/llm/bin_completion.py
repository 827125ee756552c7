"""Pack the sizes that one task holds into few bins.

See Korf, "A New Algorithm for Optimal Bin Packing" (AAAI 2002). Sets of sizes and of sums are kept
as the bits of an integer.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each size, from the largest down, into the fullest bin that has room for it."""
    bins, by_room, rooms = [], defaultdict(list), 0
    for size in sorted(sizes, reverse=True):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            contents = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, contents = capacity, []
            bins.append(contents)
        contents.append(size)
        by_room[room - size].append(contents)
        rooms |= 1 << (room - size)
    return [tuple(contents) for contents in bins]


def solve_bin_packing(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """The fewest bins found by branch and bound, which is never more than best fit needs.

    Each level of the search fills the bin of the largest size left. A branch ends once its bins
    waste more than a packing that beats the best so far could. The result is optimal unless the
    search is cut short, after looking at ``max_steps`` fillings.
    """
    best = best_fit_decreasing(sizes, capacity)
    total = sum(sizes)
    stock = _RemainingItems(sizes, capacity, max_steps)
    chosen, waste = [], 0
    levels = [stock.completions()]
    while levels and (allowed := (len(best) - 1) * capacity - total) >= 0:
        if len(chosen) == len(levels):
            waste -= capacity - sum(chosen[-1])
            stock.change(chosen.pop(), +1)
        contents = next(levels[-1], None)
        if contents is None or waste + capacity - sum(contents) > allowed:
            levels.pop()
            continue
        waste += capacity - sum(contents)
        stock.change(contents, -1)
        chosen.append(contents)
        if stock.present:
            levels.append(stock.completions())
        else:
            best = chosen.copy()
    return best


class _RemainingItems:
    """The sizes that are in no bin yet."""

    def __init__(self, sizes: Iterable[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = [0] * (capacity + 1)
        self.present = self._mirrored = 0
        self.change(sizes, +1)

    def change(self, sizes: Iterable[int], by: int) -> None:
        """Add (+1) or take (-1) some sizes."""
        for size in sizes:
            before = self._counts[size]
            self._counts[size] += by
            if not before or not self._counts[size]:
                self.present ^= 1 << size
                self._mirrored ^= 1 << (self._capacity - size)

    def completions(self) -> Iterator[Bin]:
        """The undominated bins around the largest size, the fullest first.

        Whenever the next is asked for, the stock must be as it was for the first.
        """
        largest = self.present.bit_length() - 1
        room = self._capacity - largest
        fillings = self._fillings(room)
        while self._steps_left > 0:
            self._steps_left -= 1
            self.change([largest], -1)
            filling = next(fillings, None)
            is_useful = filling is not None and not self._is_dominated(
                filling, room - sum(filling)
            )
            self.change([largest], +1)
            if is_useful:
                yield (largest, *filling)
            elif filling is None:
                return

    def _fillings(self, room: int) -> Iterator[Bin]:
        """The sets of sizes that fit a room, by falling sum. One perfect size beats them all."""
        if self._counts[room]:
            yield (room,)
            return
        # Perfect pairs are cheap to find. Even ones come first, which saves small sizes for later.
        pairs = self.present & self._mirrored >> (self._capacity - room)
        for small in _iter_set_bits_descending(pairs & _bitmask_through(room // 2)):
            if 2 * small < room or self._counts[small] > 1:
                yield (room - small, small)

        sizes = sorted(_iter_set_bits_descending(self.present & _bitmask_through(room)))
        reachable, fitting = [1], _bitmask_through(room)
        for size in sizes:
            sums = reachable[-1]
            for _ in range(min(self._counts[size], room // size)):
                sums |= sums << size
            reachable.append(sums & fitting)
        for total in _iter_set_bits_descending(reachable[-1]):
            for filling in self._adding_up_to(total, sizes, reachable, len(sizes)):
                if total < room or len(filling) != 2:
                    yield filling

    def _adding_up_to(
        self, total: int, sizes: list[int], reachable: list[int], usable: int
    ) -> Iterator[Bin]:
        """The sets of the first ``usable`` sizes that have a sum, found without any dead end.

        ``reachable[n]`` holds the sums that the first ``n`` sizes can make.
        """
        if total == 0:
            yield ()
        for index in reversed(range(bisect_right(sizes, total, hi=usable))):
            if not reachable[index + 1] >> total & 1:
                return
            size = sizes[index]
            for times in range(min(self._counts[size], total // size), 0, -1):
                if reachable[index] >> (rest := total - times * size) & 1:
                    for smaller in self._adding_up_to(rest, sizes, reachable, index):
                        yield (size,) * times + smaller

    def _is_dominated(self, filling: Bin, slack: int) -> bool:
        """Whether a size left out could join a filling, or replace part of it at no loss."""
        left_out = self.present
        for size, times in Counter(filling).items():
            left_out ^= (times == self._counts[size]) << size
        singles, several = 0, 0
        for size in filling:
            several |= (singles | several) << size
            singles |= 1 << size
        larger = (1 | singles | several) << 1 if slack else 0
        spread = 1
        while (step := min(spread, slack - spread)) > 0:
            larger |= larger << step
            spread += step
        return bool(left_out & (several | larger))


def _bitmask_through(number: int) -> int:
    return (2 << number) - 1


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (top := bits.bit_length() - 1)
        bits ^= 1 << top

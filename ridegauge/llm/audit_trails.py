"""Find minimum-cost edit sequences through a small automaton, breaking ties lexicographically.

Each state stores one trail of edits. Trails are linked lists with shared prefixes, so appending an
edit requires no copying and two trails can be compared in logarithmic time.
"""

from collections.abc import Iterable, Mapping

# Base and Mersenne prime modulus of the polynomial rolling hash.
_BASE, _MODULUS = 1_000_003, 2**61 - 1

# (source state, target state, cost, edit). An edit of None is not recorded in the trail.
Transition = tuple[int, int, int, int | None]


class Trail:
    """An edit sequence ending in ``edit``; ``ancestors[k]`` omits the last ``2**k`` edits."""

    __slots__ = "edit", "length", "digest", "ancestors"

    def __init__(self, before: "Trail | None" = None, edit: int = 0):
        self.edit = edit
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * _BASE + edit + 1) % _MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def edits(self) -> list[int]:
        reversed_edits, trail = [], self
        while trail.length:
            reversed_edits.append(trail.edit)
            trail = trail.ancestors[0]
        return reversed_edits[::-1]

    def prefix(self, length: int) -> "Trail":
        trail = self
        while trail.length > length:
            trail = trail.ancestors[(trail.length - length).bit_length() - 1]
        return trail

    def __lt__(self, other: "Trail") -> bool:
        """Find the longest common prefix by hash and compare the edits that follow it.

        Hash matches are confirmed by node identity. If the nodes differ, the hashes may have
        collided, so the trails are compared edit by edit.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                if left.ancestors[level].digest != right.ancestors[level].digest:
                    left = left.ancestors[level]
                    right = right.ancestors[level]
        if left.edit != right.edit and left.ancestors[0] is right.ancestors[0]:
            return left.edit < right.edit
        return self.edits() < other.edits()


def find_min_cost_trails(
    start: int, steps: Iterable[Iterable[Transition]]
) -> Mapping[int, tuple[int, Trail]]:
    """Return the minimum cost and trail for each state reachable with one transition per step.

    Ties go to the lexicographically smallest trail. Neither of two tied trails may be a prefix of
    the other, since their order would then depend on later edits.
    """
    best = {start: (0, Trail())}
    for transitions in steps:
        previous, best = best, {}
        for source, target, transition_cost, edit in transitions:
            if source in previous:
                cost, trail = previous[source]
                cost = cost + transition_cost
                current_best = best.get(target)
                if current_best is None or cost <= current_best[0]:
                    candidate = trail if edit is None else Trail(trail, edit)
                    if (
                        current_best is None
                        or cost < current_best[0]
                        or candidate < current_best[1]
                    ):
                        best[target] = cost, candidate
    return best

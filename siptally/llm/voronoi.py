"""Voronoi partitioning for a Jaccard similarity join over sets that fit in one task.

A *region* is a join between its left and right members; in a self-join every member is on both
sides. Pivots partition a region into Voronoi cells. If two sets at distance ``r`` lie in
different cells, the triangle inequality puts each at most ``2r`` further from the other's pivot
than from its own. Only the sets in that *window* are replicated to a region for the two cells
(Jacox and Samet, "Metric space similarity joins", 2008).

When only connectivity is needed, matching pivots share a cell, and the *core* of sets that match a
pivot needs no self-join. This keeps the cost linear for a large cluster of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from siptally.llm.arrays import (
    lengths_to_offsets,
    mix,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from siptally.llm.components import smallest_reachable

LEFT, RIGHT, BOTH = 1, 2, 3
PIVOTS = 8

# Regions with at most this many sets are compared directly.
_SMALL_REGION = 128
# Tolerance added to every window, well above floating-point rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Members:
    """The sets in a region: their ids, join sides, and flattened shingles with offsets."""

    ids: np.ndarray
    sides: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray, sides: np.ndarray | None = None) -> "Members":
        """Select the members at ``rows``, optionally overriding their join ``sides``."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        shingles = self.shingles[concat_ranges(self.bounds[rows], sizes)]
        sides = self.sides[rows] if sides is None else sides
        return Members(self.ids[rows], sides, shingles, lengths_to_offsets(sizes))

    def overlaps(self, others: "Members") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each set in ``others``, yield its intersection and union sizes with every member."""
        order = np.argsort(self.shingles)
        postings = self.shingles[order]
        member_idx = offsets_to_parent_indices(self.bounds)[order]
        sizes = np.diff(self.bounds)
        for start, stop in zip(others.bounds, others.bounds[1:]):
            shingles = others.shingles[start:stop]
            lo, hi = (
                np.searchsorted(postings, shingles, side) for side in ("left", "right")
            )
            intersection = np.bincount(
                member_idx[concat_ranges(lo, hi - lo)], minlength=len(sizes)
            )
            yield intersection, sizes + len(shingles) - intersection


@dataclass(frozen=True)
class RegionSplit:
    """The matching pairs for a region's pivots, and the member-to-child-region assignments."""

    links: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    sides: np.ndarray


@dataclass(frozen=True)
class MetricJoin:
    """Finds pairs of sets with a similarity of at least ``threshold``, as rows of two ids.

    With ``spanning``, pairs that are already transitively connected may be omitted.
    """

    threshold: Fraction
    spanning: bool

    def _linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def split(self, members: Members, pivots: np.ndarray) -> RegionSplit:
        """Find matches for the rows in ``pivots``, and partition the rest into cells and windows."""
        intersection, union = map(
            np.column_stack, zip(*members.overlaps(members.take(pivots)))
        )
        is_match = self._linked(intersection, union)
        distance = 1 - intersection / union
        rows, columns = np.nonzero(is_match)
        pivot_cells = np.arange(len(pivots))
        if self.spanning:
            pivot_cells = smallest_reachable(len(pivots), *np.nonzero(is_match[pivots]))
            first_per_cell = np.unique(
                rows * PIVOTS + pivot_cells[columns], return_index=True
            )[1]
            # Keep all pivot-to-pivot links, since a cell's connectivity depends on them.
            link_idx = np.union1d(first_per_cell, np.flatnonzero(np.isin(rows, pivots)))
            rows, columns = rows[link_idx], columns[link_idx]
        links = np.column_stack([members.ids[rows], members.ids[pivots[columns]]])

        non_pivots = np.delete(np.arange(len(members.ids)), pivots)
        if not len(non_pivots):
            return RegionSplit(links, non_pivots, non_pivots, non_pivots)
        cell_masks = [pivot_cells == cell for cell in np.unique(pivot_cells)]
        cell_dist = np.column_stack(
            [distance[non_pivots][:, mask].min(axis=1) for mask in cell_masks]
        )
        window = 2 * float(1 - self.threshold) + _EPSILON
        # Each cell has two partitions: the core (even id) and the remaining members (odd id).
        home_part = 2 * cell_dist.argmin(axis=1) + ~is_match[non_pivots].any(axis=1)
        in_window = np.repeat(
            cell_dist - cell_dist.min(axis=1, keepdims=True) <= window, 2, axis=1
        )
        in_window[:, ::2] &= cell_dist <= window
        if self.spanning:
            core_rows = np.flatnonzero(home_part % 2 == 0)
            in_window[core_rows, home_part[core_rows]] = False

        rows, other_part = np.nonzero(in_window)
        home_part = home_part[rows]
        sides = members.sides[non_pivots[rows]]
        self_join_sides = np.select(
            [home_part < other_part, home_part > other_part], [LEFT, RIGHT], BOTH
        )
        sides = np.where(sides == BOTH, self_join_sides, sides)
        children = np.where(
            sides == RIGHT,
            other_part * 2 * PIVOTS + home_part,
            home_part * 2 * PIVOTS + other_part,
        )
        return RegionSplit(links, non_pivots[rows], children, sides)

    def join(self, members: Members, depth: int = 0) -> Iterator[np.ndarray]:
        """Yield a region's matching pairs, recursing while each split at least halves the size."""
        order = np.argsort(mix(members.ids.view(np.uint64) + np.uint64(depth)))
        split = self.split(members, order[:PIVOTS])
        yield split.links
        child_order = np.argsort(split.children, kind="stable")
        for indices in np.split(
            child_order, np.flatnonzero(run_start_mask(split.children[child_order]))[1:]
        ):
            sides = split.sides[indices]
            if len(indices) < 2 or np.bitwise_or.reduce(sides) != BOTH:
                continue
            child = members.take(split.rows[indices], sides)
            if _SMALL_REGION < len(indices) <= len(members.ids) // 2:
                yield from self.join(child, depth + 1)
            else:
                yield from self._compare(child)

    def _compare(self, members: Members) -> Iterator[np.ndarray]:
        left, right = (np.flatnonzero(members.sides & side) for side in (LEFT, RIGHT))
        small_side, large_side = sorted([left, right], key=len)
        components = np.arange(len(members.ids))
        for row, overlap in zip(
            small_side, members.take(large_side).overlaps(members.take(small_side))
        ):
            matches = large_side[self._linked(*overlap)]
            if self.spanning and len(matches):
                matched_components, first_per_component = np.unique(
                    components[matches], return_index=True
                )
                components[np.isin(components, matched_components)] = components[row]
                matches = matches[first_per_component]
            yield np.column_stack(
                [np.full(len(matches), members.ids[row]), members.ids[matches]]
            )

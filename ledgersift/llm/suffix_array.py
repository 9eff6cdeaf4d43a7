"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

Suffixes are initially grouped by their first byte, which is also their initial context. Groups are processed in
descending order: each member appends its context to that of the nearest preceding suffix in a lower group, which then
moves to a new, higher group of suffixes with the same context. By the time a group is processed, its context is the
Lyndon prefix of its members. A second pass visits the groups in ascending order and sorts each one by the smaller
suffixes that follow those prefixes.

Many short texts are sorted at once: each step processes the next group of every text, so the work is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgersift.llm.batches import concat_ranges, find_key_runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by ``offsets``, as positions in ``data``."""
    size = len(data)
    # The extra position is an end-of-text sentinel that ranks below every suffix.
    rank = np.full(size + 1, -1)
    for members, run_keys, next_suffix, ranks in reversed(
        list(_lyndon_groups(data, offsets))
    ):
        rank[
            members[
                np.argsort(run_keys * (size + 1) + rank[next_suffix], kind="stable")
            ]
        ] = ranks
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:-1]] = np.arange(size)
    return suffix_array


class _SuffixGroups:
    """Suffixes grouped by context. Each group covers a range of ranks and uses the lowest as its id."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.of = np.full(size + 1, -1)
        self.ending_at = np.empty(size + 1, np.int64)
        self._end, self._listed_from, self._listed = np.empty((3, size), np.int64)
        # A group's initial members are stored once, in text order. Those that have moved are filtered out on read.
        self._lists = np.empty(2 * size, np.int64)
        self._used = 0
        order = np.argsort(keys, kind="stable")
        self._form(order, keys[order], np.arange(size))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the positions currently in each of the groups, in text order."""
        sizes = self._listed[groups]
        positions = self._lists[concat_ranges(self._listed_from[groups], sizes)]
        return positions[self.of[positions] == groups.repeat(sizes)]

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Move positions to the top ranks of their groups, ordered by how many context ``repeats`` were appended."""
        keys = self.of[positions] * len(self.of) + repeats
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        old_groups = self.of[positions]
        starts, moved_counts = find_key_runs(old_groups)
        old_groups = old_groups[starts]
        self._end[old_groups] = end = self._end[old_groups] - moved_counts
        is_nonempty = end > old_groups
        self.ending_at[end[is_nonempty]] = old_groups[is_nonempty]
        self._form(positions, keys[order], concat_ranges(end, moved_counts))

    def _form(self, positions: np.ndarray, keys: np.ndarray, ranks: np.ndarray) -> None:
        starts, sizes = find_key_runs(keys)
        groups = ranks[starts]
        self.of[positions] = groups.repeat(sizes)
        self._end[groups] = end = groups + sizes
        self.ending_at[end] = groups
        self._listed_from[groups], self._listed[groups] = self._used + starts, sizes
        self._lists[self._used : self._used + len(positions)] = positions
        self._used += len(positions)


def _lyndon_groups(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the members, sort keys and rank ranges of the groups, in descending order.

    Members that are consecutive in the text form a run. They sort first by ``run_keys`` (the group's lowest rank plus
    the number of later members in the run), then by ``next_suffix`` (the suffix that follows the run).
    """
    sentinel, sizes = len(data), np.diff(offsets)
    groups = _SuffixGroups(np.arange(len(sizes)).repeat(sizes) * 256 + data)
    lower = offsets[:-1][sizes > 0]
    upper = offsets[1:][sizes > 0]
    # The unprocessed contexts partition each text. ``prev_ptr`` points to the previous smaller suffix.
    prev_ptr = np.arange(-1, sentinel)
    next_ptr = np.arange(1, sentinel + 2)
    prev_ptr[lower] = next_ptr[upper - 1] = sentinel

    while len(upper):
        current = groups.ending_at[upper]
        members = groups.members(current)
        group_ids = current.repeat(upper - current)
        previous = prev_ptr[members]
        run_first = (groups.of[previous] != group_ids).nonzero()[0]
        run_last = np.concatenate([run_first[1:], [len(members)]]) - 1
        prev_smaller = previous[run_first]
        next_suffix = next_ptr[members[run_last]]
        repeats = run_last - run_first + 1
        run_keys = group_ids + run_last.repeat(repeats) - np.arange(len(members))
        yield members, run_keys, next_suffix.repeat(repeats), concat_ranges(
            current, upper - current
        )

        next_ptr[prev_smaller], prev_ptr[next_suffix] = next_suffix, prev_smaller
        has_prev = prev_smaller != sentinel
        groups.promote(prev_smaller[has_prev], repeats[has_prev])
        unfinished = current > lower
        upper = current[unfinished]
        lower = lower[unfinished]

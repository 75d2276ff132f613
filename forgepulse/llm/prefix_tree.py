"""A trie of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from forgepulse.llm.ragged import lengths_to_offsets, parent_indices


@dataclass
class _Node:
    """A compressed trie node whose edge holds elements shared by all sets in its subtree."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    lowest_number: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A compressed trie over sets of small integers, each sorted in ascending order.

    A set's size may exceed its array length, because elements unique to it can be omitted.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: Sequence[int]
    ):
        """Build the trie from the entries of ``sets`` selected by ``indexed_ids``."""
        self._sets, self._sizes = sets, sizes
        self._roots: list[_Node] = []
        sorted_ids = sorted(
            indexed_ids, key=lambda set_id: sets[set_id].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(set_ids, key=lambda set_id: sets[set_id][depth]):
                subtree_ids = list(branch)
                end = _common_prefix_length(sets[subtree_ids[0]], sets[subtree_ids[-1]])
                node = _Node(
                    edge=sets[subtree_ids[0]][depth:end],
                    longest_rest=max(len(sets[set_id]) for set_id in subtree_ids) - end,
                    smallest_size=sizes[subtree_ids].min(),
                    lowest_number=min(subtree_ids),
                    ending=[
                        set_id for set_id in subtree_ids if len(sets[set_id]) == end
                    ],
                )
                siblings.append(node)
                stack.append((node.children, subtree_ids[len(node.ending) :], end))

    def search(
        self, probes: np.ndarray, threshold: Fraction, allowed_first: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed set's ID with the higher-ID probes that meet the Jaccard threshold.

        Probes traverse the trie as a batch, so overlap with an edge is computed once per subtree.
        A probe is pruned from a subtree when its overlap upper bound is too low, or when its first
        matching element is not set in the ``allowed_first`` mask.
        """
        lengths = [len(self._sets[probe]) for probe in probes]
        elements = np.concatenate([self._sets[probe] for probe in probes])
        probe_idx = parent_indices(lengths)
        membership = np.zeros((len(allowed_first), len(probes)), bool)
        membership[elements, probe_idx] = True
        keys = probe_idx * len(allowed_first) + elements
        ends = lengths_to_offsets(lengths)[1:]
        probe_sizes = self._sizes[probes]

        def meets_threshold(overlap, size_sum):
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        all_probe_idx = np.arange(len(probes))
        stack = [
            (root, all_probe_idx, np.zeros_like(all_probe_idx)) for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            hits = membership[node.edge][:, active]
            n_hits = np.count_nonzero(hits, axis=0)
            disallowed = (
                (overlap == 0)
                & (n_hits > 0)
                & ~allowed_first[node.edge[hits.argmax(0)]]
            )
            overlap = overlap + n_hits

            cursors = np.searchsorted(
                keys, active * len(allowed_first) + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                ends[active] - cursors, node.longest_rest
            )
            is_candidate = meets_threshold(
                max_overlap, probe_sizes[active] + node.smallest_size
            )
            is_candidate &= ~disallowed & (probes[active] > node.lowest_number)
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            for set_id in node.ending:
                is_similar = meets_threshold(
                    overlap, probe_sizes[active] + self._sizes[set_id]
                )
                if len(
                    matches := probes[active[is_similar & (probes[active] > set_id)]]
                ):
                    yield set_id, matches
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length

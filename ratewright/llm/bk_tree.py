"""Burkhard-Keller trees over 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ratewright.llm.arrays import concat_ranges

# The Hamming distance between two fingerprints ranges from 0 to 64.
NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """Array-backed BK-tree rooted at node 0.

    ``edges[n]`` encodes the edge to node n + 1 as ``parent * NUM_DISTANCES + distance``. Edges are
    sorted in ascending order, so a node's children within a distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> tuple["BKTree", np.ndarray]:
        """Build a tree from a non-empty array and return it with each node's input index."""
        nodes = np.zeros(1, np.int64)
        edges = np.zeros(0, np.int64)
        pending = np.arange(1, len(fingerprints))
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            distances = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[nodes[parents]]
            )
            new_edges, first_idx, inverse_idx = np.unique(
                parents * NUM_DISTANCES + distances,
                return_index=True,
                return_inverse=True,
            )
            parents = np.delete(len(nodes) + inverse_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(fingerprints[nodes], edges), nodes

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can contain a match only if the child-to-parent
        distance is within ``radius`` of the probe-to-parent distance.
        """
        probe = np.arange(len(probes))
        node = np.zeros(len(probes), np.int64)
        while len(probe):
            distance = np.bitwise_count(probes[probe] ^ self.fingerprints[node]).astype(
                np.int64
            )
            yield probe[distance <= radius], node[distance <= radius]
            lower_bound = node * NUM_DISTANCES + np.maximum(distance - radius, 0)
            upper_bound = node * NUM_DISTANCES + np.minimum(
                distance + radius + 1, NUM_DISTANCES
            )
            first_edge = self.edges.searchsorted(lower_bound)
            n_children = self.edges.searchsorted(upper_bound) - first_edge
            probe = np.repeat(probe, n_children)
            node = concat_ranges(first_edge + 1, n_children)

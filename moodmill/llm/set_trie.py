"""A prefix tree of sorted token sets for incremental Jaccard similarity search."""

from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np


@dataclass
class _Node:
    """A trie node covering the sets whose prefix is the path to this node followed by its ``edge``.

    ``shortest`` and ``longest`` bound the number of tokens remaining after the edge. ``private`` is the minimum number
    of unstored tokens per set. ``label`` identifies a component known to contain all of these sets, or is None.
    """

    edge: np.ndarray
    shortest: int
    longest: int
    private: int
    label: Hashable | None
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[tuple[Hashable, int]] = field(default_factory=list)


class SetTrie:
    """Groups labelled sets into connected components, linking those with at least ``threshold`` Jaccard similarity.

    Sets that share a label are already linked. Each set is passed as a non-empty array of sorted ``tokens``. Tokens
    unique to the set may be omitted, but must still be counted in its ``size``.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        self._roots: dict[int, _Node] = {}
        self._parents: dict[Hashable, Hashable] = {}
        self.nodes_compared = 0

    def link(self, label: Hashable, tokens: np.ndarray, size: int) -> None:
        """Merge a set's component with those of all similar stored sets, then insert the set."""
        self._parents.setdefault(label, label)
        for other_label, _ in self.similar(tokens, size, outside=label):
            min_root, max_root = sorted((self._find(label), self._find(other_label)))
            self._parents[max_root] = min_root
        self.store(label, tokens, size)

    def links(self) -> list[tuple[Hashable, Hashable]]:
        """Return ``(label, root)`` for each non-root label, where the root is the smallest label in its component."""
        return [
            (label, self._find(label))
            for label in self._parents
            if self._find(label) != label
        ]

    def similar(
        self, tokens: np.ndarray, size: int, outside: Hashable | None = None
    ) -> Iterator[tuple[Hashable, int]]:
        """Yield the label of each similar stored set and the first token it shares with the query set.

        Prefix overlap is computed once for all sets in a subtree. A subtree is pruned if the remaining tokens cannot
        reach the threshold, or if all its sets are in the same component as the label ``outside``.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        stack = [(root, 0, 0, None) for root in self._roots.values()]
        while stack:
            node, overlap, n_unmatched, first_shared = stack.pop()
            if (
                outside is not None
                and node.label is not None
                and self._find(node.label) == self._find(outside)
            ):
                continue
            self.nodes_compared += 1
            positions = tokens.searchsorted(node.edge, "right")
            shared = node.edge[tokens[positions - 1] == node.edge]
            first_shared = (
                int(shared[0]) if len(shared) and not overlap else first_shared
            )
            overlap, n_unmatched = overlap + len(shared), n_unmatched + len(
                node.edge
            ) - len(shared)
            n_remaining = len(tokens) - int(positions[-1])
            max_overlap = overlap + min(n_remaining, node.longest)
            min_union = (
                size + n_unmatched + node.private + max(node.shortest - n_remaining, 0)
            )
            if max_overlap * denominator < min_union * numerator:
                continue
            for other_label, other_size in node.ending:
                if overlap * denominator >= (size + other_size - overlap) * numerator:
                    yield other_label, first_shared
            stack += [
                (child, overlap, n_unmatched, first_shared)
                for child in node.children.values()
            ]

    def store(self, label: Hashable, tokens: np.ndarray, size: int) -> None:
        self._parents.setdefault(label, label)
        n_omitted = size - len(tokens)
        children = self._roots
        while len(tokens):
            node = children.setdefault(
                int(tokens[0]), _Node(tokens, 0, 0, n_omitted, label)
            )
            prefix_len = min(len(tokens), len(node.edge))
            mismatches = np.flatnonzero(tokens[:prefix_len] != node.edge[:prefix_len])
            prefix_len = int(mismatches[0]) if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                child = replace(node, edge=node.edge[prefix_len:])
                node.edge, node.children, node.ending = (
                    node.edge[:prefix_len],
                    {int(child.edge[0]): child},
                    [],
                )
                node.shortest, node.longest = node.shortest + len(
                    child.edge
                ), node.longest + len(child.edge)
            tokens = tokens[prefix_len:]
            children = node.children
            node.shortest, node.longest = min(node.shortest, len(tokens)), max(
                node.longest, len(tokens)
            )
            node.private = min(node.private, n_omitted)
            if node.label is not None and self._find(node.label) != self._find(label):
                node.label = None
        node.ending.append((label, size))

    def _find(self, label: Hashable) -> Hashable:
        parents = self._parents
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

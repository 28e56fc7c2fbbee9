"""Find a task's word pairs at edit distance 1.

The words' minimal acceptor is composed with a single-edit transducer and then with itself.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    concat_ranges,
)

# The label of the arc into the final state. Any other label is a code point plus one.
_END = 0
_LABEL_BITS = 21


class Paths(NamedTuple):
    """Paths through the composed automaton that have already taken an edit arc."""

    origin: np.ndarray  # state shared by both sides just before the edit
    left: np.ndarray  # current state of each side
    right: np.ndarray
    left_no: np.ndarray  # accumulated row offset of each side
    right_no: np.ndarray

    def where(self, indexer: np.ndarray) -> "Paths":
        """Select paths by boolean mask or index array."""
        return Paths(*(field[indexer] for field in self))


class Acceptor:
    """A minimal acyclic automaton with an initial state for each group of words.

    Words must be distinct and sorted by ``group`` and code point. Prefixes with the same suffix
    set share one state (Revuz, 1992). An arc's ``offset`` counts the words reachable through the
    preceding arcs of its state, so the offsets along a path sum to the word's row index (Lucchesi
    and Kowaltowski, 1993).
    """

    def __init__(self, group: np.ndarray, words: pa.Array):
        parent, label, self._first_row, self._depth = _build_trie(group, words)
        self._state = _merge_equivalent_states(parent, label, self._depth)
        self.n_states = np.count_nonzero(self._state == np.arange(len(parent)))
        # Each state is represented by its first trie node, so keep only that node's arcs.
        arcs = np.flatnonzero(self._state[parent] == parent)
        self._source, self._label, self._target = (
            parent[arcs],
            label[arcs],
            self._state[arcs],
        )
        self._offset = self._first_row[arcs] - self._first_row[self._source]
        self._arc_keys = self._source << _LABEL_BITS | self._label
        self._arc_bounds = self._source.searchsorted(np.arange(len(parent) + 1))

    def one_edit_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all word pairs at edit distance 1 within each group.

        Returns the row indices of both words and the position where they first differ. Each pair
        appears once, with the longer word first. Before the edit, both sides share a prefix and a
        state, so each state's edits are traversed only once and the accepted paths are reused for
        every prefix that reaches that state.
        """
        accepted = []
        for paths, excluded in self._edits():
            while len(paths.origin):
                paths, label = self._read_same_label(paths, excluded)
                accepted.append(paths.where(label == _END))
                paths, excluded = paths.where(label != _END), None
        matches = Paths(
            *np.concatenate([np.zeros((5, 0), np.int64), *accepted], axis=1)
        )
        matches = matches.where(np.argsort(matches.origin))
        bounds = matches.origin.searchsorted(np.arange(len(self._state) + 1))
        n_pairs = np.diff(bounds)[self._state]
        pairs = matches.where(concat_ranges(bounds[self._state], n_pairs))
        first_row = np.repeat(self._first_row, n_pairs)
        return (
            first_row + pairs.left_no,
            first_row + pairs.right_no,
            self._depth.repeat(n_pairs),
        )

    def _edits(self) -> Iterator[tuple[Paths, np.ndarray | None]]:
        """Yield the transducer's edit arcs in batches, with any labels excluded from the next step.

        Insertions are covered by deletions on the other side. Only the last label in a run of equal
        labels is deleted, since deleting the others would produce duplicate pairs.
        """
        source = self._source
        target = self._target
        offset = self._offset
        arc = np.flatnonzero(self._label != _END)
        yield Paths(
            source[arc], target[arc], source[arc], offset[arc], 0 * arc
        ), self._label[arc]
        sibling = arc + 1
        while (has_sibling := sibling < self._arc_bounds[source[arc] + 1]).any():
            arc = arc[has_sibling]
            sibling = sibling[has_sibling]
            yield Paths(
                source[arc], *target[[arc, sibling]], *offset[[arc, sibling]]
            ), None
            sibling = sibling + 1

    def _read_same_label(
        self, paths: Paths, excluded: np.ndarray | None
    ) -> tuple[Paths, np.ndarray]:
        """Extend each path by every non-excluded label for which both sides have an arc."""
        starts = self._arc_bounds[paths.left]
        fan_out = self._arc_bounds[paths.left + 1] - starts
        path = np.repeat(np.arange(len(fan_out)), fan_out)
        arc = concat_ranges(starts, fan_out)
        lookup_keys = paths.right[path] << _LABEL_BITS | self._label[arc]
        right_arc = self._arc_keys.searchsorted(lookup_keys)
        is_match = self._arc_keys.take(right_arc, mode="clip") == lookup_keys
        if excluded is not None:
            is_match &= self._label[arc] != excluded[path]
        matched = paths.where(path[is_match])
        arc = arc[is_match]
        right_arc = right_arc[is_match]
        offsets = (
            matched.left_no + self._offset[arc],
            matched.right_no + self._offset[right_arc],
        )
        extended = Paths(
            matched.origin, self._target[arc], self._target[right_arc], *offsets
        )
        return extended, self._label[arc]


def _build_trie(group: np.ndarray, words: pa.Array) -> np.ndarray:
    """Return the parent, label, first row and depth of each trie node, in breadth-first order."""
    text = flat_bytes(words)[0].tobytes().decode()
    ends = np.cumsum(pc.utf8_length(words).to_numpy(), dtype=np.int64)
    labels = np.insert(np.frombuffer(text.encode("utf-32-le"), "<i4") + 1, ends, _END)
    rows = np.arange(len(words))
    position = np.append(0, ends[:-1]) + rows
    node, label, key = np.full(len(rows), -1), np.full(len(rows), -1), group
    levels, n_nodes = [], 0
    while len(rows):
        is_new = np.append(True, key[1:] != key[:-1])
        levels.append(
            np.stack([node, label, rows, np.full(len(rows), len(levels))])[:, is_new]
        )
        node, n_nodes = n_nodes + np.cumsum(is_new) - 1, n_nodes + np.count_nonzero(
            is_new
        )
        node, rows, position = (
            array[label != _END] for array in (node, rows, position)
        )
        label, position = labels[position], position + 1
        key = node << _LABEL_BITS | label
    return np.concatenate(levels, axis=1)


def _merge_equivalent_states(
    parent: np.ndarray, label: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Map each trie node to the first node with the same suffix set.

    Equivalent nodes have the same height, and have identical arcs once all lower nodes are merged.
    """
    height = np.zeros(len(parent), np.int64)
    for level in range(depth[-1], 0, -1):
        nodes = slice(*depth.searchsorted([level, level + 1]))
        np.maximum.at(height, parent[nodes], height[nodes] + 1)
    child_bounds = parent.searchsorted(np.arange(len(parent) + 1))
    state = np.zeros(len(parent), np.int64)
    for level in range(height.max() + 1):
        nodes = np.flatnonzero(height == level)
        fan_out = child_bounds[nodes + 1] - child_bounds[nodes]
        children = concat_ranges(child_bounds[nodes], fan_out)
        arcs = to_binary_array(
            state[children] << _LABEL_BITS | label[children], lengths_to_bounds(fan_out)
        )
        class_ids = arcs.dictionary_encode().indices.to_numpy()
        state[nodes] = nodes[np.unique(class_ids, return_index=True)[1]][class_ids]
    return state

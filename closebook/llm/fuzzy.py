"""Fuzzy matching of words against lexicon terms by edit distance."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

MAX_EDITS = 2

# The number of characters of a word that a 32-bit mask covers at a time.
_WINDOW_SIZE = 31


class AutomatonWindow(NamedTuple):
    """Automaton bitmasks for a subset of words, over the window starting at ``offset``."""

    offset: int
    words: np.ndarray  # indices of the words in the subset
    masks: dict[str, np.ndarray]
    final: (
        np.ndarray
    )  # each word's accepting bit, or 0 if the word ends outside the window


def allowed_edits(term: str) -> int:
    """Return the maximum number of insertions, deletions and substitutions allowed for ``term``."""
    return min(len(term) // 4, MAX_EDITS)


def find_nearest_terms(
    words: Sequence[str], terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each word's nearest term within that term's edit limit.

    The index is -1 if no term matches. Ties are broken by the lowest index.

    Every word has a Levenshtein automaton, stored as one bitmask per edit count: bit ``j`` is set
    if the input so far is within that many edits of the word's first ``j`` characters. All automata
    traverse the trie of terms together, and each is pruned from a branch once it has no active
    states. Only bits near the current depth can be set, so a sliding window over the masks supports
    words of any length.
    """
    if not all(terms):
        raise ValueError("A term cannot be empty.")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    nearest = np.full(len(words), -1)
    distance = np.full(len(words), MAX_EDITS + 1)
    max_length = max(map(len, terms), default=0) + MAX_EDITS
    alphabet = sorted(set("".join(terms)))
    width = min(max_length, _WINDOW_SIZE)

    def build_window(offset: int, indices: np.ndarray) -> AutomatonWindow:
        substrings = [
            words[index][offset : offset + width] for index in indices.tolist()
        ]
        accept_bits = (1 << np.clip(lengths[indices] - offset, 0, 32)) * (
            lengths[indices] >= offset
        )
        masks = _character_masks(substrings, alphabet, width)
        return AutomatonWindow(offset, indices, masks, accept_bits.astype(np.uint32))

    window = build_window(0, np.flatnonzero(lengths <= max_length))
    active = np.arange(len(window.words))
    states = [
        np.full(len(active), (2 << edits) - 1, np.uint32)
        for edits in range(MAX_EDITS + 1)
    ]
    # In sorted order, the terms under each trie node are contiguous.
    stack = [
        (sorted(range(len(terms)), key=terms.__getitem__), 0, window, active, states)
    ]
    while stack:
        term_indices, depth, window, active, states = stack.pop()
        if depth + MAX_EDITS >= window.offset + _WINDOW_SIZE:
            states = [state >> (depth - MAX_EDITS - window.offset) for state in states]
            window, active = build_window(
                depth - MAX_EDITS, window.words[active]
            ), np.arange(len(active))
        for character, branch in groupby(
            term_indices, key=lambda i: terms[i][depth : depth + 1]
        ):
            branch = list(branch)
            branch_states = states[
                : 1 + max(allowed_edits(terms[index]) for index in branch)
            ]
            if character:
                next_states = _advance_states(
                    branch_states, window.masks[character][active]
                )
                if len(still_active := np.flatnonzero(next_states[-1])):
                    next_states = [state[still_active] for state in next_states]
                    stack.append(
                        (branch, depth + 1, window, active[still_active], next_states)
                    )
                continue
            for edits, state in enumerate(branch_states):
                matches = window.words[active[state & window.final[active] > 0]]
                wins_tie = (distance[matches] == edits) & (nearest[matches] > branch[0])
                matches = matches[(distance[matches] > edits) | wins_tie]
                nearest[matches], distance[matches] = branch[0], edits
    return nearest, distance


def _advance_states(states: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one character via a match, insertion, deletion or substitution."""
    next_states = [states[0] << 1 & mask]
    for prev_level, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & mask | prev_level | (prev_level | next_states[-1]) << 1
        )
    return next_states


def _character_masks(words: Sequence[str], alphabet: list[str], width: int) -> dict:
    """Map each character to per-word bitmasks, with bit ``j + 1`` set if it occurs at ``j``."""
    code_points = (
        np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    )
    char_to_row = np.full(max(map(ord, alphabet), default=0) + 2, len(alphabet))
    char_to_row[list(map(ord, alphabet))] = range(len(alphabet))
    masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
    for pos in range(width):
        word_indices = np.flatnonzero(code_points[:, pos])
        masks[
            char_to_row.take(code_points[word_indices, pos], mode="clip"), word_indices
        ] |= (2 << pos)
    return dict(zip(alphabet, masks))

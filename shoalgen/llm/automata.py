"""Byte automata as tables, run over many short runs of text at once.

A table entry packs the next state and a count (of pieces or phrases that end
with the step): ``next << 8 | count``. One step advances every run by one
byte with a handful of array operations.
"""

from __future__ import annotations

from collections import deque

import numpy as np

RUN_BYTES = 256


class Automaton:
    def __init__(self, table: np.ndarray, classes: np.ndarray):
        """``table``: states x 2**bits packed entries; ``classes``: the column of each byte."""
        self.table, self.classes = table.reshape(-1), classes.astype(np.int32)
        self.bits = int(table.shape[1]).bit_length() - 1

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The packed entry that each state has for its code."""
        return self.table[(states << self.bits) | codes]

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``data``: the sum of its steps' counts, and its last state."""
        order = np.argsort(-lengths, kind="stable")
        starts, falling = starts[order], lengths[order]
        state, total = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        codes = self.classes[data]
        longest = int(falling[0]) if len(falling) else 0
        active = len(falling) - np.searchsorted(falling[::-1], np.arange(longest), side="right")
        for step, n in enumerate(active.tolist()):
            entry = self.step(state[:n], codes[starts[:n] + step])
            total[:n] += entry & 255
            state[:n] = entry >> 8
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return total[back], state[back]


class SparseAutomaton(Automaton):
    """An automaton whose states have few edges of their own and share the rest.

    The rows of edges lie over each other in one array, shifted so that no two
    edges meet. A slot names the state that it belongs to; for any other state
    the shared entry holds. A state takes some 12 bytes instead of a whole row.
    """

    def __init__(self, edges: list[dict[int, int]], shared: np.ndarray, classes: np.ndarray):
        """``edges``: for each state the packed entry of each of its codes; ``shared``: an entry for every code."""
        self.shared, self.classes = shared.astype(np.int32), classes.astype(np.int32)
        width = len(shared)
        self.shift = np.zeros(len(edges), np.int32)
        used = bytearray(width)
        owners, entries, slots = [], [], []
        size = at = 0
        for state in sorted((s for s, own in enumerate(edges) if own), key=lambda s: -len(edges[s])):
            codes = sorted(edges[state])
            if len(codes) != size:
                size, at = len(codes), width - 1
            while True:
                at = used.find(0, at + 1)
                if at < 0 or at + width >= len(used):
                    at = len(used) if at < 0 else at
                    used.extend(bytes(max(len(used), 2 * width)))
                shift = at - codes[0]
                if not any(used[shift + c] for c in codes):
                    break
            self.shift[state] = shift
            for c in codes:
                used[shift + c] = 1
                slots.append(shift + c)
                owners.append(state)
                entries.append(edges[state][c])
        # shifts are at most the last slot in use, so a code never reads past the end
        self.slots = np.full(max(slots, default=0) + width + 1, -1 << 32, np.int64)
        self.slots[slots] = np.array(owners, np.int64) << 32 | np.array(entries, np.int64)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        found = self.slots[self.shift[states] + codes]
        return np.where(found >> 32 == states, found.astype(np.int32), self.shared[codes])


def packed_runs(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The indexes at which words, given by their starts in one stream and their
    rows, begin a new run of about ``RUN_BYTES``; runs never cross rows."""
    if not len(starts):
        return np.zeros(0, np.int64)
    block = starts // RUN_BYTES
    return np.flatnonzero(np.concatenate(([True], (block[1:] != block[:-1]) | (rows[1:] != rows[:-1]))))


def longest_match_automaton(pieces: list[bytes]) -> tuple[Automaton, np.ndarray]:
    """Greedy longest-match tokenisation with ``pieces`` as an automaton that
    counts pieces as soon as they are certain, and the pieces still to count
    for a text that ends in each state. Single bytes always count as pieces.

    States are the inner nodes of the pieces' trie. A node's failure link leads
    to what is left after the greedy pieces of its string are taken off; their
    number is stored with the link.
    """
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in [bytes([b]) for b in range(256)] + pieces:
        node = 0
        for b in piece:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][b]
        is_piece[node] = True
    number = np.cumsum([bool(c) for c in children]) - 1
    table = np.zeros((int(number[-1]) + 1, 256), np.int32)
    left = np.zeros(len(table), np.int64)
    waiting = deque([(0, 0, 0)])
    while waiting:
        node, back, popped = waiting.popleft()
        row = table[number[node]]
        if node:
            row[:] = table[back] + popped
            left[number[node]] = left[back] + popped
        for b, child in children[node].items():
            # what a failure at the child leaves: nothing of a whole piece, else the step taken without the child
            link = (0, 1) if is_piece[child] else (int(row[b]) >> 8, int(row[b]) & 255)
            if children[child]:
                waiting.append((child, *link))
                row[b] = number[child] << 8
            else:
                row[b] = link[0] << 8 | link[1]
    return Automaton(table, np.arange(256)), left


def factor_automaton(text: bytes, classes: np.ndarray) -> SparseAutomaton:
    """The suffix automaton of ``text`` as a parser: runs are read as the fewest
    phrases that occur in ``text``, always taking the longest match, and every
    step that begins a new phrase counts one. A byte whose class is unknown to
    ``text`` is a phrase of its own.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in classes[np.frombuffer(text, np.uint8)].tolist():
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = state
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    fresh = np.ones(int(classes.max()) + 1, np.int32)
    for c, target in edges[0].items():
        fresh[c] = target << 8 | 1
    own = [{}] + [{c: target << 8 for c, target in targets.items()} for targets in edges[1:]]
    return SparseAutomaton(own, fresh, classes)

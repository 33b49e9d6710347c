"""Suffix trees of integer sequences, with longest common extensions in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive integers, closed by a terminal 0.

    Nodes are numbers, 0 the root. All edges are in one dictionary, keyed by
    parent and first symbol, which takes far less memory than one for each node.
    """

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size, self.width = len(text), max(text) + 1
        self.edges, self.depths, self.suffixes = _ukkonen(text, self.width)
        self.ranks, shared = self.tour()
        # Leaves of a range have their lowest common ancestor where the tour turned highest between them.
        self.turns = [shared]
        while 2 ** len(self.turns) <= self.size:
            last, step = self.turns[-1], 2 ** (len(self.turns) - 1)
            self.turns.append(np.minimum(last[:-step], last[step:]))

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Euler tour over the children in order of their symbols, the terminal always first.

        Gives the rank of every suffix, and for every leaf in that order the
        depth of the node at which the tour turned to it.
        """
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        parent, symbol = keys // self.width, keys % self.width
        if descending:
            symbol = (self.width - symbol) % self.width
        order = np.lexsort((-symbol, parent))  # last child first, as a stack wants them
        children = np.fromiter(self.edges.values(), np.int64, len(keys))[order]
        first = np.searchsorted(parent[order], np.arange(len(self.depths) + 1)).tolist()
        came_from = np.zeros(len(self.depths), np.int64)
        came_from[children] = np.asarray(self.depths)[parent[order]]
        above, children, suffixes = came_from.tolist(), children.tolist(), self.suffixes
        stack, leaves, shared = [0], [], []
        while stack:
            node = stack.pop()
            shared.append(above[node])
            while suffixes[node] < 0:
                stack += children[first[node] : first[node + 1]]
                node = stack.pop()
            leaves.append(suffixes[node])
        ranks = np.empty(self.size, np.int64)
        ranks[leaves] = np.arange(self.size)
        return ranks, np.array(shared, np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and at ``b``, which differ pair by pair."""
        low, high = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.turns[k][low[at]], self.turns[k][high[at] - 2**k])
        return out


def _ukkonen(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges, depth of every inner node, and the suffix of every leaf (-1 for inner nodes)."""
    edges: dict[int, int] = {}
    begins, ends, links, depths, suffixes = [0], [0], [0], [0], [-1]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begins)
                begins.append(i)
            else:
                span = ends[child] - begins[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = begins[child] + length
                if text[middle] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                split = edges[key] = len(begins)
                begins.append(begins[child])
                ends.append(middle)
                links.append(0)
                depths.append(depths[node] + length)
                suffixes.append(-1)
                begins[child] = middle
                edges[split * width + text[middle]] = child
                edges[split * width + symbol] = len(begins)
                begins.append(i)
            if unlinked:
                links[unlinked] = node if child is None else split
            unlinked = 0 if child is None else split
            ends.append(len(text))
            links.append(0)
            depths.append(0)
            suffixes.append(i - waiting + 1)
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, depths, suffixes

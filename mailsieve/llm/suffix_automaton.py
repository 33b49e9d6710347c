"""Generalised suffix automaton over several word sequences."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of words that occurs in any of the added items.

    State 0 is the empty run. ``step`` follows one more word of a text and
    keeps the longest suffix read so far that occurs in an item. States,
    transitions and links grow linearly with the words added.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[set] = [set()]  # items in which the state's runs occur
        self.whole: list[list] = [[]]  # (length, item) of items shorter than the window that end here

    def _new(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        self.items.append(set())
        self.whole.append([])
        return len(self.link) - 1

    def _split(self, source: int, word, target: int) -> int:
        """The state of ``source`` + ``word`` as a run of its own, cut out of ``target`` if that also has longer runs."""
        if self.length[source] + 1 == self.length[target]:
            return target
        copy = self._new(self.length[source] + 1)
        self.next[copy] = dict(self.next[target])
        self.link[copy] = self.link[target]
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def build(self, sequences: dict) -> "SuffixAutomaton":
        """Add the words of all items, given as item -> list of words."""
        for words in sequences.values():
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in sequences.items():  # once no state is split any more
            state = 0
            for word in words:
                state = up = self.next[state][word]
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if 0 < len(words) < self.window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole[state].append((len(words), item))
        return self

    def step(self, state: int, matched: int, word) -> tuple[int, int]:
        """State and longest matching length after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0

    def windows(self, state: int, matched: int):
        """(length, items) of the windows that end at the current word."""
        while state > 0:
            if self.length[self.link[state]] < self.window <= matched:
                yield self.window, self.items[state]
            for length, item in self.whole[state]:
                if length <= matched:
                    yield length, {item}
            state = self.link[state]
            matched = min(matched, self.length[state])

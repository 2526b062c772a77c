"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Automaton that accepts every contiguous word sequence of any item, using at most two states per input word.

    Each state represents the sequences that share the same end positions. ``lengths`` holds the length of the longest
    one, and ``links`` holds the suffix link: the state of their longest suffix that also ends at other positions.
    """

    window: int
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    # Each state's windows as ``{length: item ids}``, and the nearest state with windows along its suffix links.
    windows: dict[int, dict[int, set]] = field(default_factory=dict)
    nearest: list[int] = field(default_factory=list)

    @classmethod
    def of(
        cls, items: Sequence[tuple[object, Sequence[int]]], window: int
    ) -> SuffixAutomaton:
        """Build an automaton from ``(item id, words)`` pairs. An item shorter than ``window`` counts as one window."""
        automaton = cls(window)
        for _, words in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark_windows(item_id, words)
        automaton.nearest = nearest = [0] * len(automaton.links)
        for state in sorted(range(1, len(nearest)), key=automaton.lengths.__getitem__):
            nearest[state] = (
                state if state in automaton.windows else nearest[automaton.links[state]]
            )
        return automaton

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, set]]:
        """Yield ``(end position, window length, length of the longest match ending there, item ids)`` for each window
        found in ``words``. Every input word must occur in at least one item."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        nearest = self.nearest
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            window_state = nearest[state]
            while window_state:
                for length, item_ids in self.windows[window_state].items():
                    if length <= match_length:
                        yield end, length, match_length, item_ids
                window_state = nearest[links[window_state]]

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state(self.lengths[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _mark_windows(self, item_id: object, words: Sequence[int]) -> None:
        length, state = min(self.window, len(words)), 0
        for end, word in enumerate(words, start=1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if end >= length:
                self.windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )

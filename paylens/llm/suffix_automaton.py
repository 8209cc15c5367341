"""A generalised suffix automaton: a compact automaton that accepts every substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as per-state transitions (``moves``), suffix links and longest substring lengths.

    A window is a fixed-length n-gram, or an entire sequence if it is shorter. For each state, ``windows`` lists the
    (length, id) of the windows that are suffixes of its substrings. ``owners`` lists the sequences containing each one.
    """

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    windows: list[tuple[tuple[int, int], ...]]
    owners: list[tuple[int, ...]]

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]], window_size: int) -> Self:
        automaton = cls([{}], [-1], [0], [], [])
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = automaton._extend(state, token)
        automaton._mark_windows(sequences, window_size)
        return automaton

    def matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, window id, longest match length at end) for each window occurrence, ordered by end."""
        transitions, links, lengths, windows, _ = self
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            for length, window_id in windows[state]:
                if length <= match_length:
                    yield end - length, end, window_id, match_length

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _mark_windows(
        self, sequences: Sequence[Sequence[int]], window_size: int
    ) -> None:
        sequence_ids_by_window = defaultdict(list)
        for sequence_id, sequence in enumerate(sequences):
            state, length = 0, min(window_size, len(sequence))
            for end, token in enumerate(sequence, 1):
                state = self.moves[state][token]
                while self.lengths[self.links[state]] >= length:
                    state = self.links[state]
                if end >= length and sequence_ids_by_window[state, length][-1:] != [
                    sequence_id
                ]:
                    sequence_ids_by_window[state, length].append(sequence_id)

        # Windows with the same length and source sequences share an id, since matching need not distinguish them.
        window_entries = {}
        self.windows.extend([()] * len(self.moves))
        for (state, length), sequence_ids in sequence_ids_by_window.items():
            self.windows[state] += window_entries.setdefault(
                (length, tuple(sequence_ids)), ((length, len(window_entries)),)
            )
        self.owners.extend(sequence_ids for _, sequence_ids in window_entries)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.windows[state] += self.windows[self.links[state]]

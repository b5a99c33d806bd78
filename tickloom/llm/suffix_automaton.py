"""A generalised suffix automaton that accepts exactly the substrings of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """State 0 represents the empty string; every other state represents substrings with the same end positions.

    ``places[state]`` lists those positions as (sequence index, exclusive end), and ``longest[state]`` is the length
    of the state's longest substring. ``link[state]`` is the suffix link: the state of the longest suffix that has
    more end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for position, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, position)))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state:
                self.places[state].append(end_position)
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest indexed substring that ends at that token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def matches(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position sharing a suffix of at least ``min_length`` tokens with the match to that suffix's length."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state and length >= min_length:
            for end_position in self.places[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add({}, 0, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1

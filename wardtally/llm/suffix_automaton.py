"""A generalised suffix automaton that recognises every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton over sequences of non-negative token ids. State 0 is the empty substring.

    Attributes:
        places: Per state, the (sequence index, end offset) of each occurrence of its substrings.
        complete: Per state, the indices of the sequences that end there, provided that the match
            covers their full length.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        last_state = 0
        for sequence_id, sequence in enumerate(sequences):
            # A unique separator prevents matches from crossing into the next sequence.
            for token in [*sequence, -2 - sequence_id]:
                last_state = self._extend(last_state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        ids_by_end_state: list[list[int]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            states, _ = self.matching_statistics(sequence)
            ids_by_end_state[states[-1]].append(sequence_id)
            for end, state in enumerate(states, 1):
                for suffix in self._suffixes(state):
                    self.places[suffix].append((sequence_id, end))
        self.complete = [
            [
                sequence_id
                for suffix in self._suffixes(state)
                for sequence_id in ids_by_end_state[suffix]
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest matching substring ending at each token.

        The token -1 matches nothing.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._lengths
        states, lengths = [], []
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            lengths.append(length)
        return states, lengths

    def _suffixes(self, state: int) -> Iterator[int]:
        while state:
            yield state
            state = self._links[state]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[state] + 1)
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = suffix_links[new_state] = transitions[state][token]
        if lengths[target] > lengths[state] + 1:
            clone = self._add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[new_state] = clone
            while state >= 0 and transitions[state].get(token) == target:
                transitions[state][token] = clone
                state = suffix_links[state]
        return new_state

"""A generalised suffix automaton: the minimal automaton indexing all substrings of several sequences (Blumer, 1985)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton over integer sequences.

    State ``s`` represents the substrings that lead to it, with lengths in ``(length[link[s]], length[s]]``. The
    suffix link ``link[s]`` points to the state of their next shorter suffix. State 0 represents the empty string.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state({}, 0, self.length[state] + 1)
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        transitions = self._moves
        state = 0
        match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = self.link[state]
                match_length = self.length[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

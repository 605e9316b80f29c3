"""A generalised suffix automaton that finds windows of test items in a stream of words."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given items, using under two states per word.

    A *window* is ``window`` consecutive words of an item, or the entire item if it is shorter. Each
    window's state is marked with the names of the items that contain it. Words are integer ids.
    """

    def __init__(self, items: Sequence[tuple[str | None, Sequence[int]]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, word: int) -> int:
        """Append ``word`` to the prefix that ends in ``state``."""
        if word in self.moves[state]:
            return self._exact_move(state, word)
        new_state = self._add_state({}, _ROOT, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_move(state, word)
        return new_state

    def _exact_move(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _mark_windows(self, items: Sequence[tuple[str | None, Sequence[int]]]) -> None:
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__
        )
        window_states = list(range(len(self.moves)))
        for state in states_by_length:
            if self.lengths[self.links[state]] >= self.window:
                window_states[state] = window_states[self.links[state]]

        self.names: dict[int, list[str | None]] = {}
        for name, words in items:
            state = _ROOT
            for prefix_length, word in enumerate(words, 1):
                state = self.moves[state][word]
                if prefix_length >= min(self.window, len(words)):
                    self.names.setdefault(window_states[state], []).append(name)

        self.nearest_mark = [_ROOT] * len(self.moves)
        for state in states_by_length:
            marked_ancestor = self.nearest_mark[self.links[state]]
            self.nearest_mark[state] = state if state in self.names else marked_ancestor

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield every window match, ordered by end position.

        Each tuple holds the position of the last word, the window length, the length of the longest
        item substring ending at that position, and the window's key in ``names``.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        nearest_mark = self.nearest_mark
        state = match_length = 0
        for position, word in enumerate(words):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            marked_state = nearest_mark[state]
            while marked_state:
                window_length = min(lengths[marked_state], self.window)
                if window_length <= match_length:
                    yield position, window_length, match_length, marked_state
                marked_state = nearest_mark[links[marked_state]]

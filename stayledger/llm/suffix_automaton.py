"""A generalised suffix automaton: the smallest automaton that accepts every word n-gram of any input item.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985. It has at most two states and
three transitions per word. Each state represents the n-grams that share the same end positions. ``longest`` is the
length of the longest one, and the suffix link (``link``) points to the state of its longest suffix outside that set.
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    def __init__(self, items: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(state, word)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest n-gram that ends there and occurs in an item."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, ROOT)
            length = 0 if state == ROOT else length + 1
            yield state, length

    def window_states(self, item: list[int], width: int) -> Iterator[int]:
        """Yield the state of each window of exactly ``width`` words in ``item``, which must be an indexed item."""
        state = ROOT
        for n_words, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if n_words >= width:
                yield state

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._new_state({}, ROOT, self.longest[last] + 1)
        while last >= ROOT and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``source`` plus ``word``, cloning a state if necessary."""
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        while source >= ROOT and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

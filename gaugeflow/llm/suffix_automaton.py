"""A generalised suffix automaton over the words of test items (Blumer et al., 1987).

The automaton accepts every contiguous word sequence that occurs in an item and has at most two states per word.
While scanning a text word by word, it tracks the longest match ending at each position.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gaugeflow.llm.words import ASCII_NON_ALPHANUMERIC, split_words

_ROOT_STATE = 0


class SuffixAutomaton:
    """Matches item *windows*: any `max_words` consecutive words, or a `coverage` fraction of the item if shorter."""

    def __init__(
        self, items: list[tuple[str, str]], max_words: int, coverage: float
    ) -> None:
        words = split_words(
            pa.array([text for _, text in items], pa.large_string()),
            ASCII_NON_ALPHANUMERIC,
        )
        self.codes = {word: code for code, word in enumerate(words.vocabulary)}
        self._edges: list[dict[int, int]] = [{}]
        self._links, self._lengths = [_ROOT_STATE], [0]
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        for sequence in sequences:
            state = _ROOT_STATE
            for code in sequence:
                state = self._extend(state, code)

        # Maps state -> window length -> IDs of the items that contain that window.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for (item_id, _), sequence in zip(items, sequences):
            self._mark_windows(
                item_id, sequence, min(max_words, math.ceil(coverage * len(sequence)))
            )
        self.shortest_window = min(map(min, self._windows.values()), default=1)

        # Output links: for each state, the nearest suffix-link ancestor that has a window.
        self._shorter = [_ROOT_STATE] * len(self._edges)
        for state in sorted(range(len(self._edges)), key=self._lengths.__getitem__):
            link = self._links[state]
            self._shorter[state] = (
                link if link in self._windows else self._shorter[link]
            )

    def find_windows(self, codes: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield (start, exclusive end, item IDs) for each window match in a stream of word codes."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        for end, code in enumerate(codes, 1):
            while state != _ROOT_STATE and code not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(code, _ROOT_STATE)
            match_length = match_length + 1 if state != _ROOT_STATE else 0
            suffix_state = (
                state if match_length >= self.shortest_window else _ROOT_STATE
            )
            while suffix_state != _ROOT_STATE:
                for length, item_ids in self._windows.get(suffix_state, {}).items():
                    if length <= match_length:
                        yield end - length, end, item_ids
                suffix_state = self._shorter[suffix_state]

    def _add_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self._edges.append(edges)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._edges) - 1

    def _extend(self, last: int, code: int) -> int:
        """Append a word to the current item prefix and return its state, which may exist from an earlier item."""
        if code in self._edges[last]:
            return self._exact_successor(last, code)
        state = self._add_state(self._lengths[last] + 1, _ROOT_STATE, {})
        while code not in self._edges[last]:
            self._edges[last][code] = state
            last = self._links[last]
        if self._edges[last][code] != state:
            self._links[state] = self._exact_successor(last, code)
        return state

    def _exact_successor(self, state: int, code: int) -> int:
        """Return the successor of `state` on `code`, cloning it if it also represents longer sequences."""
        successor = self._edges[state][code]
        if self._lengths[successor] == self._lengths[state] + 1:
            return successor
        clone = self._add_state(
            self._lengths[state] + 1,
            self._links[successor],
            dict(self._edges[successor]),
        )
        self._links[successor] = clone
        while self._edges[state][code] == successor:
            self._edges[state][code] = clone
            state = self._links[state]
        return clone

    def _mark_windows(
        self, item_id: str, sequence: list[int], window_length: int
    ) -> None:
        state = _ROOT_STATE
        for end, code in enumerate(sequence, 1):
            state = self._edges[state][code]
            while self._lengths[self._links[state]] >= window_length:
                state = self._links[state]
            if end >= window_length:
                self._windows.setdefault(state, {}).setdefault(
                    window_length, set()
                ).add(item_id)

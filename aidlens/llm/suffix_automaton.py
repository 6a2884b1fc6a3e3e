"""A generalised suffix automaton that indexes every token substring of multiple templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A match of ``length`` tokens at offset ``start`` in a text and ``template_start`` in a template."""

    template: int
    start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """Finds common substrings between a text and any number of templates in a single pass over the text.

    A match must be at least ``min_length`` tokens long, or cover the whole of a shorter template.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]], min_length: int):
        self._moves: list[dict] = [{}]
        self._links, self._lengths = [-1], [0]
        self._shortest = [min(min_length, len(template)) for template in templates]
        prefixes = []
        for template_id, template in enumerate(templates):
            state = _ROOT
            for end, token in enumerate(template, 1):
                state = self._extend(state, token)
                prefixes.append((state, template_id, end))
        # Propagate end positions along suffix links: a state inherits those of every state that links to it.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, template_id, end in prefixes:
            while self._lengths[state] >= self._shortest[template_id]:
                self._ends[state].append((template_id, end))
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (tokens consumed, longest match length, state) wherever a match of at least ``min_length`` ends."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        alphabet = transitions[_ROOT]
        state = _ROOT
        length = 0
        for text_end, token in enumerate(tokens, 1):
            if token not in alphabet:
                state = length = _ROOT
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield text_end, length, state

    def maximal_matches(self, tokens: Iterable[Hashable]) -> list[Match]:
        """Return matches that meet the minimum length and cannot be extended, sorted by template and start."""
        min_length = min(self._shortest, default=1)
        match_lengths = {}
        for text_end, length, state in self.matching_statistics(tokens, min_length):
            seen = set()
            while length >= min_length:
                for template_id, template_end in self._ends[state]:
                    if (
                        length >= self._shortest[template_id]
                        and (template_id, template_end) not in seen
                    ):
                        seen.add((template_id, template_end))
                        match_lengths[
                            template_id, text_end - length, template_end - length
                        ] = length
                state = self._links[state]
                length = self._lengths[state]
        return sorted(
            Match(*location, length) for location, length in match_lengths.items()
        )

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

"""Detect licence notices in documents, including notices with edited or inserted text.

Each text is run through a suffix automaton built from the templates' words. Sufficiently long matches
are chained in template order, and a chain that covers enough of its template is reported as a notice.
The scan requires no shuffle and supports streaming DataFrames.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from aidlens.llm.corpus import select_texts
from aidlens.llm.license_templates import NOTICES, PHRASES, Template
from aidlens.llm.suffix_automaton import Match, SuffixAutomaton

_SPAN_TYPE = pa.struct(
    {
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.bool_(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass
class _MatchChain:
    """Matches that occur in the same order in a text and a template, and the template positions they cover."""

    start: int
    end: int = 0
    template_end: int = 0
    covered: set[int] = field(default_factory=set)

    def add(self, match: Match) -> None:
        self.end, self.template_end = (
            match.start + match.length,
            match.template_start + match.length,
        )
        self.covered.update(range(match.template_start, self.template_end))

    def precedes(self, match: Match) -> bool:
        return (
            self.end < match.start + match.length
            and self.template_end < match.template_start + match.length
        )


class LicenseScanner:
    """Labels documents with the licences whose ``templates`` they contain.

    Matches of at least ``min_match`` words are chained across gaps of at most ``max_gap`` words in the
    text, and a chain must cover at least ``min_coverage`` of its template. Words are runs of ASCII
    alphanumerics and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(
        self,
        templates: Sequence[Template] = PHRASES + NOTICES,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.6,
    ):
        self.templates = tuple(templates)
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self._words = [_words(template.text.encode()) for template in templates]
        if min_match < 1 or not all(self._words):
            raise ValueError("Matches and templates need at least one word")
        self._automaton = SuffixAutomaton(self._words, min_match)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, the sorted ``labels``, their ``spans`` and a ``score`` for each row.

        A span runs from ``start_word`` to ``end_word`` (zero-based, end-exclusive) and includes its template
        ``coverage``; the score is the maximum coverage. Texts without a notice, including null and empty ones,
        have no labels and score 0. Rows are scanned independently, so null and duplicate ids are preserved.
        """

        @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
        def find_notices(texts: pa.Array) -> pa.Array:
            tokenized = (_words(text.as_py()) for text in texts.cast(pa.large_binary()))
            return pa.array(
                [(len(words), sorted(self._spans(words))) for words in tokenized],
                _SCAN_RESULT_TYPE,
            )

        scanned = (
            select_texts(documents)
            .select("doc_id", find_notices("text").alias("scan"))
            .select("doc_id", "scan.*")
        )
        return scanned.withColumns(
            {
                "labels": sort_array(array_distinct("spans.label")),
                "score": coalesce(array_max("spans.coverage"), lit(0.0)),
            }
        )

    def _spans(self, words: list[bytes]) -> Iterator[tuple]:
        for template_index, matches in groupby(
            self._automaton.maximal_matches(words), lambda match: match.template
        ):
            template, template_words = (
                self.templates[template_index],
                self._words[template_index],
            )
            if template.phrase:
                full_matches = (
                    match for match in matches if match.length == len(template_words)
                )
                yield from (
                    (match.start, match.start + match.length, template.label, True, 1.0)
                    for match in full_matches
                )
                continue
            key_words = set(_words(template.key_words.encode()))
            for chain in self._chains(matches):
                coverage = len(chain.covered) / len(template_words)
                if coverage >= self.min_coverage and key_words <= {
                    template_words[pos] for pos in chain.covered
                }:
                    yield chain.start, chain.end, template.label, False, coverage

    def _chains(self, matches: Iterable[Match]) -> list[_MatchChain]:
        """Add each match, in text order, to the highest-coverage chain it can extend, or start a new chain."""
        chains, active_chains = [], []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self.max_gap
            ]
            if candidates := [
                chain for chain in active_chains if chain.precedes(match)
            ]:
                chain = max(candidates, key=lambda chain: len(chain.covered))
            else:
                chain = _MatchChain(match.start)
                chains.append(chain)
                active_chains.append(chain)
            chain.add(match)
        return chains


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()

"""Detect licence names and notices in documents.

All templates are compiled into one word-level suffix automaton. A single pass over a text gives
the longest template match ending at each word. A match of a complete name is reported as a
finding. Long matches against a notice are chained in order, allowing gaps where the wording was
edited, and a chain that covers enough of the notice is also reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardtally.llm.arrays import make_text_udf
from wardtally.llm.licence_templates import TEMPLATES, Template
from wardtally.llm.suffix_automaton import SuffixAutomaton
from wardtally.llm.words import Words
from wardtally.operators.columns import require_columns

MIN_COVERAGE = 0.6
MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 30

# A name alone may be just a mention, so it scores lower than any notice.
NAME_SCORE = 0.5

_SEPARATOR_BYTES = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_SCAN_SCHEMA = """n_words bigint, findings array<struct<
    first_word: bigint, last_word: bigint, template: int, label: string, score: double,
    covered: array<struct<start: int, end: int>>>>"""


class Finding(NamedTuple):
    """A detected template, with its position in the text and the template spans it covers."""

    first_word: int
    last_word: int
    template: int
    label: str
    score: float
    covered: list[tuple[int, int]]


class Match(NamedTuple):
    """An exact match between spans of a text and a notice, with its end offset in each."""

    end: int
    template_end: int
    length: int


class Chain(NamedTuple):
    """A sequence of matches that occur in the same order in a text and a notice."""

    words: int
    start: int
    end: int
    covered: list[tuple[int, int]]


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each document's full text for ``templates`` in one pass, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased, and are
    indexed from 0. Every occurrence of a name is reported, including overlapping ones. Overlapping
    notices are resolved by most matched words, then highest coverage, then template order. A null
    or empty text has no words and no findings. Extra columns are ignored, and empty input produces
    empty output.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
        ``findings`` in text order (see :class:`Finding`), and their highest ``score``, or 0 if
        there are none. A notice's score is its coverage fraction; a name's is ``NAME_SCORE``.
    """
    require_columns(documents, ["doc_id", "text"], "The corpus")
    scanner = Scanner(templates, min_coverage)
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))
    scan_udf = make_text_udf(
        lambda texts: pa.array(scanner.scan(texts), arrow_type), _SCAN_SCHEMA
    )
    scanned = documents.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    return scanned.withColumn("score", coalesce(array_max("findings.score"), lit(0.0)))


class Scanner:
    """Matches texts against licence templates using a suffix automaton over word ids."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = Words.of(
            pa.array([template.text for template in templates], "string"),
            _SEPARATOR_BYTES,
        )
        self._sizes = np.diff(words.offsets).tolist()
        if min(self._sizes, default=0) < 1:
            raise ValueError("There must be a template, and each must have a word")
        encoded = words.spellings().dictionary_encode()
        sequences = np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        self._templates = templates
        self._min_coverage = min_coverage
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._shortest_of_interest = np.array(
            [
                min(
                    [
                        MIN_MATCH_WORDS,
                        *(self._sizes[template_id] for template_id in complete_ids),
                    ]
                )
                for complete_ids in self._automaton.complete
            ]
        )

    def scan(self, texts: pa.Array) -> list[tuple[int, list[Finding]]]:
        """Return the word count and findings for each text."""
        words = Words.of(texts, _SEPARATOR_BYTES)
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        matches: dict[int, dict[int, list[Match]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for text_index, end, state, length, continues in self._stretches(words):
            for template_id in self._automaton.complete[state]:
                template = self._templates[template_id]
                size = self._sizes[template_id]
                if length >= size and not template.is_notice:
                    occurrence = end - size, end - 1, template_id, template.label
                    findings[text_index].append(
                        Finding(*occurrence, NAME_SCORE, [(0, size)])
                    )
            for template_id, template_end in (
                () if continues else self._automaton.places[state]
            ):
                long_enough = length >= min(MIN_MATCH_WORDS, self._sizes[template_id])
                if long_enough and self._templates[template_id].is_notice:
                    matches[text_index][template_id].append(
                        Match(end, template_end, length)
                    )
        for text_index, by_template in matches.items():
            findings[text_index] += self._notices(by_template)
        return list(zip(np.diff(words.offsets).tolist(), map(sorted, findings)))

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int, int, bool]]:
        """Find the positions where a name or a sufficiently long match ends.

        Returns:
            Tuples of text index, end offset, automaton state, match length, and whether the match
            continues at the next word.
        """
        tokens = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = np.insert(tokens, words.offsets[1:], -1)
        text_starts = words.offsets + np.arange(len(words.offsets))
        # One out-of-vocabulary word resets the automaton, so skip the rest of each such run.
        positions = np.flatnonzero((tokens >= 0) | (np.roll(tokens, 1) >= 0))
        statistics = self._automaton.matching_statistics(tokens[positions].tolist())
        states, lengths = (np.array(values, np.int64) for values in statistics)
        hits = np.flatnonzero(lengths >= self._shortest_of_interest[states])
        text_indices = np.searchsorted(text_starts, positions[hits], side="right") - 1
        ends = positions[hits] - text_starts[text_indices] + 1
        continues = lengths[hits + 1] > lengths[hits]
        return zip(
            *(
                array.tolist()
                for array in (
                    text_indices,
                    ends,
                    states[hits],
                    lengths[hits],
                    continues,
                )
            )
        )

    def _notices(self, matches: dict[int, list[Match]]) -> Iterator[Finding]:
        candidates = [
            (chain, template_id)
            for template_id, template_matches in matches.items()
            for chain in chain_matches(template_matches)
            if chain.words >= self._min_coverage * self._sizes[template_id]
        ]
        candidates.sort(
            key=lambda candidate: (
                -candidate[0].words,
                self._sizes[candidate[1]],
                candidate[1],
            )
        )
        used_positions: set[int] = set()
        for chain, template_id in candidates:
            if used_positions.isdisjoint(span := range(chain.start, chain.end)):
                used_positions.update(span)
                label = self._templates[template_id].label
                coverage = chain.words / self._sizes[template_id]
                yield Finding(
                    chain.start,
                    chain.end - 1,
                    template_id,
                    label,
                    coverage,
                    chain.covered,
                )


def chain_matches(matches: Sequence[Match]) -> list[Chain]:
    """Given a notice's matches in text order, return the highest-coverage chain ending at each."""
    chains: list[Chain] = []
    for end, template_end, length in matches:
        best = Chain(length, end - length, end, [(template_end - length, template_end)])
        for previous in reversed(chains):
            if end - length - previous.end > MAX_GAP_WORDS:
                break
            added_words = min(
                length, end - previous.end, template_end - previous.covered[-1][1]
            )
            if added_words > 0 and previous.words + added_words > best.words:
                covered = [
                    *previous.covered,
                    (template_end - added_words, template_end),
                ]
                best = Chain(previous.words + added_words, previous.start, end, covered)
        chains.append(best)
    return chains

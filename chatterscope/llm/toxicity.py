"""Score document toxicity from lexicon matches and their context.

Fuzzy matching finds misspelled terms. Each mention is weighted by its term's reliability at that edit distance and by
the surrounding words: quoted, reported or negated insults are down-weighted, and insults directed at someone are
up-weighted. ``toxicity_training`` learns the lexicon, weights and logistic coefficients from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from chatterscope.llm.boosting import sigmoid
from chatterscope.llm.frames import with_struct_fields
from chatterscope.llm.fuzzy_lexicon import FuzzyLexicon, Match
from chatterscope.llm.tasks import make_arrow_udf, cache_per_worker, to_utf8_bytes

# Matches words, including those obfuscated with symbols, and quotation marks.
_TOKEN = re.compile(r'\w+(?:[*@$!]+\w+)*|["“”„«»]')
_QUOTATION_MARKS = frozenset('"“”„«»')

# English, German, French and Spanish cue words for reported speech, negation and second-person address.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quoted quote word term slur insult "
    "sagte nannte schrieb wort dit traité écrit mot dijo llamó escribió palabra".split()
)
_NEGATION_WORDS = frozenset(
    "not never isn aren nicht kein keine pas jamais nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u dich dein bist tu toi vous tú eres usted".split()
)

# Context window size on each side of a mention, and maximum quotation length, in tokens.
_CONTEXT_TOKENS = 4
_MAX_QUOTATION_TOKENS = 60

# Weight multipliers for mentions that are quoted, reported, negated or addressed to someone.
_QUOTED = 0.15
_REPORTED = 0.3
_DENIED = 0.6
_ADDRESSED = 1.5

MENTIONS_SCHEMA = (
    "array<struct<place int, word string, term string, edits int, context double>>"
)


class Mention(NamedTuple):
    place: int
    word: str
    term: str
    edits: int
    context: float


def tokenize(text: bytes) -> list[str]:
    return _TOKEN.findall(text.decode(errors="replace").lower())


def _find_quoted_positions(tokens: Sequence[str]) -> set[int]:
    """Return the token positions inside quotations, ignoring any not closed within ``_MAX_QUOTATION_TOKENS``."""
    quoted_positions, quote_start = set(), None
    for position in compress(count(), map(_QUOTATION_MARKS.__contains__, tokens)):
        if quote_start is not None and position - quote_start <= _MAX_QUOTATION_TOKENS:
            quoted_positions.update(range(quote_start, position))
            quote_start = None
        else:
            quote_start = position
    return quoted_positions


def _score_context(tokens: Sequence[str], position: int, is_quoted: bool) -> float:
    before = tokens[max(position - _CONTEXT_TOKENS, 0) : position]
    after = tokens[position + 1 : position + 1 + _CONTEXT_TOKENS]
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(
        [*before, *after] if is_quoted else before
    )
    if is_quoted or is_reported:
        return (_QUOTED if is_quoted else 1.0) * (_REPORTED if is_reported else 1.0)
    if not _NEGATION_WORDS.isdisjoint(before[-3:]):
        return _DENIED
    return 1.0 if _SECOND_PERSON_WORDS.isdisjoint([*before, *after]) else _ADDRESSED


def find_mentions(
    tokens: Sequence[str],
    lexicon: FuzzyLexicon,
    allowlist: frozenset[str] = frozenset(),
) -> list[Mention]:
    """Return a mention, with its context score, for each token that matches a term and is not in ``allowlist``."""
    positions = [
        position
        for position in compress(count(), map(lexicon.match, tokens))
        if tokens[position] not in allowlist
    ]
    quoted_positions = _find_quoted_positions(tokens) if positions else ()
    return [
        Mention(
            position,
            tokens[position],
            *lexicon.match(tokens[position]),
            _score_context(tokens, position, position in quoted_positions),
        )
        for position in positions
    ]


def evidence_features(
    evidence: np.ndarray | float, n_tokens: np.ndarray | int
) -> np.ndarray:
    """Build the intercept, log evidence and log density features. Density uses a minimum text length of 100 tokens."""
    density = 100 * evidence / np.maximum(n_tokens, 100)
    return np.array([np.ones_like(evidence), np.log1p(evidence), np.log1p(density)]).T


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by term and edit distance, an allowlist of false-positive words, and the logistic coefficients."""

    weights: Mapping[Match, float]
    harmless: frozenset[str]
    coefficients: np.ndarray

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(dict(sorted(self.weights)))

    def score(self, text: bytes, lexicon: FuzzyLexicon) -> tuple[float, list[Mention]]:
        tokens = tokenize(text)
        candidates = find_mentions(tokens, lexicon, self.harmless)
        mentions = [
            mention
            for mention in candidates
            if (mention.term, mention.edits) in self.weights
        ]
        evidence = sum(
            (
                self.weights[mention.term, mention.edits] * mention.context
                for mention in mentions
            ),
            0.0,
        )
        return (
            float(
                sigmoid(evidence_features(evidence, len(tokens)) @ self.coefficients)
            ),
            mentions,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the ``mentions`` that contribute to it.

    Each row is scored independently using only its full text, so identical texts get the same score. A null or empty
    text has no mentions and gets the same baseline score as any other text without mentions.
    """
    get_model_and_lexicon = cache_per_worker(
        docs.sparkSession, lambda: (model, model.lexicon())
    )

    def score(text: bytes) -> tuple[float, list[Mention]]:
        scorer, lexicon = get_model_and_lexicon()
        return scorer.score(text, lexicon)

    return with_struct_fields(
        docs,
        make_arrow_udf(score, f"score double, mentions {MENTIONS_SCHEMA}")(
            to_utf8_bytes("text")
        ),
    )

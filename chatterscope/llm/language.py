"""Language identification with support for multilingual documents.

A document is modelled as a mixture: each word comes from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates the proportions. The top k languages are then refitted for increasing k, and
the set with the best penalised likelihood is selected, so an isolated foreign word does not add a language. A uniform
background component accounts for languages that were not seen in training.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chatterscope.llm.frames import with_struct_fields
from chatterscope.llm.tasks import (
    make_arrow_udf,
    cache_per_worker,
    slices,
    to_utf8_bytes,
)

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# Probability mass that each language reserves for unseen n-grams.
_UNSEEN_SMOOTHING = 0.02
# N-grams overlap, so their summed log-likelihoods overstate the evidence.
_DAMPING = 0.25
# Floor on a word's likelihood relative to its most likely language, since any word may be a name or a loanword.
_LOANWORD_PROBABILITY = 1e-3
_EM_STEPS = 50
_EM_TOLERANCE = 1e-3

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


def _ngrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk of words, the hash buckets of the 3-gram and 5-gram around each byte, and the word lengths."""
    for words in slices(text.lower().encode().translate(_LETTERS_ONLY).split(), 2**13):
        padded = b"  ".join([b"", *words, b"   "])
        letter_offsets = np.flatnonzero(
            np.frombuffer(padded, np.uint8, offset=2) != ord(" ")
        )
        # Read eight bytes at each offset, then shift out the bytes beyond the n-gram.
        fivegrams = (
            np.ndarray(len(padded) - 7, "<u8", padded, strides=1).take(letter_offsets)
            << 24
        )
        ngrams = np.array((fivegrams << 8 >> 40, fivegrams >> 24))
        yield (ngrams * _GOLDEN_RATIO >> 64 - _BUCKET_BITS).view(np.int64), np.fromiter(
            map(len, words), np.int64
        )


def fit_proportions(
    likelihoods: np.ndarray, weights: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Fit mixture proportions by EM from ``shares``. ``likelihoods`` is (components, words); ``weights`` sum to 1."""
    for _ in range(_EM_STEPS if len(shares) > 1 else 0):
        prev_shares = shares
        shares = shares * (likelihoods @ (weights / (shares @ likelihoods)))
        if abs(shares - prev_shares).max() < _EM_TOLERANCE:
            break
    return shares / shares.sum()


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets: one column per language, plus a final background column."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def _word_likelihoods(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return word likelihoods per component, relative to the best component, and word weights by byte length."""
        likelihoods, all_lengths = [], []
        for buckets, lengths in _ngrams(text):
            trigram_logp, fivegram_logp = self.log_probabilities.take(buckets, axis=0)
            word_logp = np.ascontiguousarray(
                np.add.reduceat(
                    trigram_logp + fivegram_logp, lengths.cumsum() - lengths
                ).T
            )
            likelihoods.append(
                np.exp(_DAMPING * (word_logp - word_logp.max(axis=0)))
                + _LOANWORD_PROBABILITY
            )
            all_lengths.append(lengths)
        lengths = np.concatenate(all_lengths)
        return (
            np.concatenate(likelihoods, axis=1, dtype=np.float64),
            lengths / lengths.sum(),
        )

    def identify(
        self, text: str, max_languages: int, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary known language, its share, and the selected components by descending share."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        likelihoods, weights = self._word_likelihoods(text)
        n_words = len(weights)
        all_shares = fit_proportions(
            likelihoods, weights, np.full(len(likelihoods), 1 / len(likelihoods))
        )
        ranked = np.argsort(-all_shares, kind="stable")

        # The full mixture bounds the likelihood of any subset, so most texts exit early after one language.
        upper_bound = n_words * (weights @ np.log(all_shares @ likelihoods))
        cost = penalty * math.log(n_words + 1)
        best_objective, best_shares = -math.inf, None
        for k in range(1, min(max_languages, len(ranked)) + 1):
            if upper_bound - k * cost <= best_objective:
                break
            top_likelihoods = likelihoods[ranked[:k]]
            shares = fit_proportions(top_likelihoods, weights, all_shares[ranked[:k]])
            objective = (
                n_words * (weights @ np.log(shares @ top_likelihoods)) - k * cost
            )
            if objective > best_objective:
                best_objective, best_shares = objective, shares

        labels = (*self.languages, UNDETERMINED)
        mixture = sorted(
            zip(ranked.tolist(), best_shares.tolist()), key=lambda pair: -pair[1]
        )
        fallback = [(component, 0.0) for component in ranked.tolist()]
        primary, score = next(
            pair for pair in mixture + fallback if pair[0] < len(self.languages)
        )
        return (
            labels[primary],
            score,
            [(labels[component], share) for component, share in mixture],
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(partial(np.zeros, _BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for buckets, _ in _ngrams(text.as_py().decode(errors="replace")):
                np.add.at(counts_by_language[language], buckets.ravel(), 1)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": buckets * len(languages) + languages.index(language),
                "n": counts[buckets],
            }
        )


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of the full ``text`` per ``lang``, skipping rows where either is null."""
    labelled = labelled.where(col("text").isNotNull() & col("lang").isNotNull())
    examples = labelled.select(col("lang").cast("string"), to_utf8_bytes("text"))
    languages = tuple(
        sorted(
            row.lang
            for row in examples.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, languages=languages), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_BUCKETS, len(languages)))
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())

    seen = np.flatnonzero(counts.any(axis=0))
    smoothed = (1 - _UNSEEN_SMOOTHING) * counts[:, seen] / counts[:, seen].sum(
        axis=0
    ) + _UNSEEN_SMOOTHING / _BUCKETS
    probabilities = np.column_stack((smoothed, np.full(_BUCKETS, 1 / _BUCKETS)))
    return LanguageModel(
        tuple(languages[i] for i in seen),
        np.ascontiguousarray(np.log(probabilities), np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_languages: int = 4, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the letters) and ``languages`` (all detected, with their shares).

    Each additional language must increase the log-likelihood by ``penalty`` times the log of the word count.
    Rows are classified independently, using only their full text. Returns ``und`` with score 0 if the text is null or
    has no letters, or if the model has no languages. Text that matches no known language gets the closest one with
    score 0. Ties are broken by language sort order.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    identify_udf = make_arrow_udf(
        lambda text: get_model().identify(
            text.decode(errors="replace"), max_languages, penalty
        ),
        "lang_pred string, score double, languages array<struct<lang string, share double>>",
    )
    return with_struct_fields(docs, identify_udf(to_utf8_bytes("text")))

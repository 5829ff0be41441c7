"""Train a toxicity model (lexicon, term weights and score calibration) from labelled documents.

Document text stays on the executors. Only tables whose size is bounded by the parameters are collected.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    log,
    when,
    xxhash64,
)

from chatterscope.llm.boosting import sigmoid
from chatterscope.llm.frames import scratch, with_struct_fields
from chatterscope.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon, Match
from chatterscope.llm.tasks import (
    make_arrow_udf,
    cache_per_worker,
    slices,
    to_utf8_bytes,
)
from chatterscope.llm.toxicity import (
    MENTIONS_SCHEMA,
    ToxicityModel,
    evidence_features,
    find_mentions,
    tokenize,
)
from chatterscope.llm.words import window_hashes, split_words

# Common English insults, included in the lexicon unless the labels indicate they are not toxic.
SEED_TERMS = tuple("""
    asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron pathetic scum scumbag stupid worthless
    """.split())

_STEM_LENGTHS = range(4, 10)
_MAX_TERM_LENGTH = 40
# Cap on a term's count within a single document.
_MAX_TERM_COUNT = 3
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a candidate term.
_MIN_RATIO = 10
_MIN_SIGNIFICANCE = 10
# A toxic document counts as explained once it has this many occurrences of selected terms.
_EXPLAINED_THRESHOLD = 2

# Prior on term weights: the multiplier applied per edit, and the strength of the prior in pseudo-documents.
_EDIT_DISCOUNT = 0.8
_PRIOR_DOCUMENTS = 1
_MIN_WEIGHT = 0.3
_MAX_HARMLESS_WORDS = 100_000

# Calibration coefficients used when there are no labels, and the strength of L2 regularization towards them.
_DEFAULT_COEFFICIENTS = (-4.0, 3.0, 3.0)
_RIDGE = 0.1


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, from 0 for short terms (to avoid false positives) to 2 for long ones."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return 0 if length < 5 else 1 if length < 8 else 2


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash and label so that near-duplicates do not dominate."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    min_hash = coalesce(
        array_min(window_hashes(split_words("text"), 5)), xxhash64("text")
    ).alias("family")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(min_hash, "toxic", to_utf8_bytes("text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select(xxhash64("family", "toxic").alias("example"), "toxic", "text")
    )


def _count_terms(text: bytes) -> dict[str, int]:
    """Count each word and stem in a text, capped at ``_MAX_TERM_COUNT``."""
    counts = defaultdict(int)
    for word, count in Counter(tokenize(text)).items():
        if 1 < len(word) <= _MAX_TERM_LENGTH:
            counts[word] += count
            for length in range(
                _STEM_LENGTHS.start, min(_STEM_LENGTHS.stop, len(word) + 1)
            ):
                counts[word[:length] + STEM_WILDCARD] += count
    return {
        term: count if count < _MAX_TERM_COUNT else _MAX_TERM_COUNT
        for term, count in counts.items()
    }


def _aggregate_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"form": pa.string(), "toxic": pa.bool_(), "votes": pa.int64()})
    for chunk in chain.from_iterable(map(slices, batches)):
        counts_by_label = defaultdict(Counter)
        for toxic, text in zip(chunk["toxic"].to_pylist(), chunk["text"].to_pylist()):
            counts_by_label[toxic].update(_count_terms(text))
        for toxic, counts in counts_by_label.items():
            yield pa.record_batch(
                [list(counts), [toxic] * len(counts), list(counts.values())],
                schema=schema,
            )


def _find_candidate_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return words and stems associated with toxic documents, ordered by significance and then specificity."""
    toxic_count = col("pro")
    clean_count = col("total") - col("pro")
    significance = sum(
        count * log(greatest(count, lit(1)) / (col("total") * rate))
        for count, rate in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    )
    ranked = (
        examples.mapInArrow(
            _aggregate_term_counts, "form string, toxic boolean, votes long"
        )
        .groupBy("form")
        .agg(
            F.sum(when(col("toxic"), col("votes"))).alias("pro"),
            F.sum("votes").alias("total"),
        )
        .where(
            (toxic_count / base_rate >= _MIN_RATIO * clean_count / (1 - base_rate))
            & (significance >= _MIN_SIGNIFICANCE)
        )
        .where(toxic_count > _MAX_TERM_COUNT)
        .orderBy(
            significance.desc(),
            col("form").endswith(STEM_WILDCARD),
            F.length("form").desc(),
            "form",
        )
    )
    return [row.form for row in ranked.limit(limit).collect()]


def _stem_covers_term(stem: str, term: str) -> bool:
    return stem.endswith(STEM_WILDCARD) and term.startswith(
        stem.removesuffix(STEM_WILDCARD)
    )


def _learn_terms(
    examples: DataFrame, base_rate: float, max_candidates: int
) -> list[str]:
    """Greedily select candidates that occur in a toxic document not yet explained by higher-ranked terms.

    This drops candidates that merely co-occur with toxic terms.
    """
    candidates = _find_candidate_terms(examples, base_rate, max_candidates)
    term_index = {term: index for index, term in enumerate(candidates)}

    def encode_counts(text: bytes) -> bytes:
        row = bytearray(len(term_index))
        for term in (term_counts := _count_terms(text)).keys() & term_index.keys():
            row[term_index[term]] = term_counts[term]
        return bytes(row)

    vectors = [
        row[0]
        for row in examples.where("toxic")
        .select(make_arrow_udf(encode_counts, "binary")("text"))
        .collect()
    ]
    doc_term_matrix = np.frombuffer(b"".join(vectors), np.uint8).reshape(
        len(vectors), len(candidates)
    )
    terms, coverage = [], np.zeros(len(vectors))
    for candidate, counts in zip(candidates, doc_term_matrix.T):
        overlaps = (
            _stem_covers_term(term, candidate) or _stem_covers_term(candidate, term)
            for term in terms
        )
        if counts[coverage < _EXPLAINED_THRESHOLD].any() and not any(overlaps):
            terms.append(candidate)
            coverage += counts
    return terms


def _find_harmless_words(mentions: DataFrame) -> frozenset[str]:
    """Find false positives from fuzzy matching ("closer" for "loser") or stem matching ("jerky" for "jerk")."""
    toxic, clean = (
        count_distinct(when(col("toxic") == label, col("example")))
        for label in (True, False)
    )
    word_counts = (
        mentions.where("word != term")
        .groupBy("word")
        .agg(toxic.alias("pro"), clean.alias("contra"))
    )
    harmless_df = word_counts.where("contra >= 2 AND contra >= pro").orderBy(
        desc("contra"), "word"
    )
    return frozenset(
        row.word for row in harmless_df.limit(_MAX_HARMLESS_WORDS).collect()
    )


def _compute_term_weight(
    n_toxic: np.ndarray, n_docs: np.ndarray, edits: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return how far the toxic rate of matching documents exceeds the base rate, smoothed and scaled to [0, 1]."""
    excess = (n_toxic - base_rate * n_docs) / (1 - base_rate)
    weight = (excess + _PRIOR_DOCUMENTS * _EDIT_DISCOUNT**edits) / (
        n_docs + _PRIOR_DOCUMENTS
    )
    return np.where(weight < _MIN_WEIGHT, 0.0, weight)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized towards the default coefficients."""
    default = np.array(_DEFAULT_COEFFICIENTS)
    coefficients = default
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probabilities) - _RIDGE * (
            coefficients - default
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(len(default))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, np.linalg.norm(step))
    return coefficients


def _fit_model(
    examples: DataFrame, max_edits: dict[str, int], base_rate: float
) -> ToxicityModel:
    """Fit the term weights and score calibration from each example's ``n_tokens`` and ``mentions``."""
    mentions = examples.select("example", "toxic", inline("mentions"))
    harmless = _find_harmless_words(mentions)
    harmless_df = examples.sparkSession.createDataFrame(
        pa.table({"word": pa.array(list(harmless), pa.string())})
    )
    hits = (
        mentions.join(broadcast(harmless_df), "word", "left_anti")
        .groupBy("example", "term", "edits")
        .agg(
            F.max(col("toxic").cast("int")).alias("toxic"),
            F.sum("context").alias("context"),
        )
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    by_match = hits.groupby(["term", "edits"], observed=True)["toxic"]
    n_toxic = by_match.sum().to_dict()
    n_docs = by_match.size().to_dict()
    matches = [
        Match(term, edits)
        for term, limit in max_edits.items()
        for edits in range(limit + 1)
    ]
    weights = {
        key: float(
            _compute_term_weight(
                n_toxic.get(key, 0), n_docs.get(key, 0), key.edits, base_rate
            )
        )
        for key in matches
    }

    # Calibrate on leave-one-out weights, since an unseen document's own label never contributes to its weights.
    loo_counts = (
        by_match.transform("sum") - hits["toxic"],
        by_match.transform("size") - 1,
    )
    evidence = (
        (hits["context"] * _compute_term_weight(*loo_counts, hits["edits"], base_rate))
        .groupby(hits["example"])
        .sum()
    )
    rows = examples.select("example", "toxic", "n_tokens").toArrow().sort_by("example")
    evidence = (
        evidence.reindex(rows["example"].to_numpy(), fill_value=0.0)
        .to_numpy(float)
        .round(9)
    )
    coefficients = _fit_logistic_regression(
        evidence_features(evidence, rows["n_tokens"].to_numpy()),
        rows["toxic"].to_numpy(),
    )
    return ToxicityModel(
        {key: weight for key, weight in weights.items() if weight},
        harmless,
        coefficients,
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = 10_000,
    max_candidates: int = 2_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents, sampled by hash from ``labels`` (``doc_id``, ``toxic``).

    The lexicon is the lower-case ``seed_terms`` and up to ``max_candidates`` learned words and stems, in any language.
    Labels with a null or no matching document are ignored, and a document with conflicting labels counts as toxic.
    With no labels, the model uses the seed terms and the default calibration.
    """
    with scratch(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(_sample_examples(docs, labels, max_examples))
        n_toxic, n_docs = examples.agg(count_if("toxic"), F.count("*")).first()
        base_rate = (n_toxic + 1) / (n_docs + 2)
        terms = [*seed_terms, *_learn_terms(examples, base_rate, max_candidates)]
        max_edits = {term: allowed_edits(term) for term in terms}
        get_lexicon = cache_per_worker(
            docs.sparkSession, lambda: FuzzyLexicon(max_edits)
        )

        def extract_features(text: bytes) -> tuple:
            tokens = tokenize(text)
            return len(tokens), find_mentions(tokens, get_lexicon())

        features = make_arrow_udf(
            extract_features, f"n_tokens long, mentions {MENTIONS_SCHEMA}"
        )("text")
        return _fit_model(
            materialize(with_struct_fields(examples, features).drop("text")),
            max_edits,
            base_rate,
        )

"""Offline training of the models that initialize the streaming jobs. All jobs take rows with a raw ``text`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatterscope.functions.text import DEFAULT_BUCKETS
from chatterscope.functions.vectors import TermSpace
from chatterscope.models import ClusterModel, TopicModel, UpdateRule
from chatterscope.operators import kmeans
from chatterscope.operators.tfidf import fit_idf, build_security_documents
from chatterscope.sources.lexicons import Lexicon
from chatterscope.sources.model_files import IdfStore, save_topics
from chatterscope.workspace import temporary_folder, write_table

PRETRAINING_PASSES = 10


def save_idf(
    texts: DataFrame, lexicon: Lexicon, store: IdfStore, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Fit inverse document frequencies on the security posts in ``texts``, and save them."""
    store.save(fit_idf(build_security_documents(texts, lexicon, buckets), buckets))


def refresh_idf(
    texts: DataFrame, lexicon: Lexicon, store: IdfStore, load_id: str
) -> None:
    """Update the IDF model with a load of texts and save a new version. Loads already applied are skipped."""
    model = store.load()
    if load_id not in model.loads:
        store.save(
            model.plus(
                fit_idf(
                    build_security_documents(texts, lexicon, model.buckets),
                    model.buckets,
                ),
                load_id,
            )
        )


def fit_topics(
    documents: DataFrame,
    initial_model: ClusterModel,
    passes: int,
    rule: UpdateRule = UpdateRule(),
) -> TopicModel:
    """Fit the IDF on a materialized table of documents, then train k-means on their TF-IDF vectors."""
    idf = fit_idf(documents, initial_model.dimensions)
    return TopicModel(
        idf,
        kmeans.train(documents, TermSpace(idf.weights), initial_model, passes, rule),
    )


def pretrain(
    texts: DataFrame,
    lexicon: Lexicon,
    initial_model: ClusterModel,
    output: str,
    passes: int = PRETRAINING_PASSES,
    rule: UpdateRule = UpdateRule(),
) -> None:
    """Train a topic model on the security posts in ``texts``, and save it with its IDF."""
    spark = texts.sparkSession
    with temporary_folder(spark, "documents") as folder:
        documents = write_table(
            build_security_documents(texts, lexicon, initial_model.dimensions).select(
                "buckets"
            ),
            folder,
        )
        save_topics(spark, fit_topics(documents, initial_model, passes, rule), output)

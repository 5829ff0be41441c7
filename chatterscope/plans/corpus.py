"""Queries that build and report on the offline corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterscope.jobs import corpus as jobs
from chatterscope.jobs.merges import LabelledCorpus
from chatterscope.jobs.relevance import classify_corpus
from chatterscope.operators import corpus
from chatterscope.operators.deliveries import split_by_time
from chatterscope.sources.corpus_csv import corpus_schema, read_csv, write_csv
from chatterscope.sources.dataset import Dataset
from chatterscope.streaming.appenders import CorpusReplay
from chatterscope.streaming.replay import replay_as_csv
from chatterscope.workspace import new_staging_path, temporary_folder

PREVIEW_POSITIONS = (*range(5), *range(10, 20))


def status_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled statuses into typed rows, resolving retweets and quarantining invalid fetches."""
    return jobs.flatten_statuses(
        Dataset(spark, data_dir).table("statuses"), new_staging_path(spark, "flatten")
    )


def corpus_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw corpus from each watchlist account's latest 1,000 statuses, and also write it as CSV."""
    data = Dataset(spark, data_dir)
    return jobs.collect_corpus(
        data.table("statuses"), data.watchlist(), new_staging_path(spark, "collect")
    )


def corpus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV cleaning job and return the processed corpus."""
    output_path = new_staging_path(spark, "processed")
    with temporary_folder(spark, "raw") as input_path:
        write_csv(Dataset(spark, data_dir).table("corpus_rows"), input_path)
        jobs.clean_corpus(spark, input_path, output_path, id_column="row_id")
    return read_csv(spark, output_path, corpus_schema("row_id"))


def corpus_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV labelling job and return the processed rows that contain a keyword."""
    data = Dataset(spark, data_dir)
    output_path = new_staging_path(spark, "filtered")
    with temporary_folder(spark, "processed") as input_path:
        write_csv(corpus.clean_rows(data.table("corpus_rows")), input_path)
        jobs.label_corpus(
            spark, input_path, data.keywords(), output_path, id_column="row_id"
        )
    return read_csv(spark, output_path, corpus_schema("row_id", labelled=True))


def corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full offline pipeline on raw crawls and read the filtered security corpus back from CSV."""
    data = Dataset(spark, data_dir)
    output_path = new_staging_path(spark, "prepare")
    jobs.prepare_corpus(
        data.table("statuses"), data.watchlist(), data.keywords(), output_path
    )
    return read_csv(
        spark, f"{output_path}/corpus", corpus_schema("status_id", labelled=True)
    )


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawled statuses into a labelled table in three out-of-order batches, retrying one."""
    data = Dataset(spark, data_dir)
    labelled_corpus = LabelledCorpus(
        spark, new_staging_path(spark, "labelled"), data.keywords()
    )
    oldest, middle, newest = split_by_time(data.table("statuses"), "fetched_at", 3)
    for batch in (oldest, newest, middle, oldest):
        labelled_corpus.merge(batch)
    return labelled_corpus.table.read()


def corpus_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported CSV records as typed rows, quarantine malformed ones, and return each record's outcome."""
    return jobs.load_exports(
        Dataset(spark, data_dir).table("csv_records"),
        new_staging_path(spark, "exports"),
    )


def corpus_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus as a stream of CSV files through the streaming job's keyword filter and text cleaner."""
    data = Dataset(spark, data_dir)
    job = CorpusReplay(spark, new_staging_path(spark, "corpus-replay"), data.lexicon())
    replay_as_csv(data.table("corpus_rows"), job)
    return job.table()


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus rows before and after cleaning and labelling, and rows with an unusable text or list field."""
    data = Dataset(spark, data_dir)
    return corpus.count_stages(data.table("corpus_rows"), data.keywords())


def corpus_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five corpus rows and rows 10 to 19, in both raw and cleaned form."""
    return corpus.preview(
        Dataset(spark, data_dir).table("corpus_rows"), PREVIEW_POSITIONS
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag and mentioned account in the full corpus and in the labelled rows."""
    data = Dataset(spark, data_dir)
    return corpus.count_entities(data.table("corpus_rows"), data.keywords())


def top_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 security posts by number of retweeting accounts."""
    data = Dataset(spark, data_dir)
    return corpus.most_retweeted(data.table("corpus_rows"), data.keywords())


def matcher_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the corpus rows matched by the strict streaming filter and the offline labeller for each keyword."""
    data = Dataset(spark, data_dir)
    return corpus.compare_matchers(data.table("corpus_rows"), data.keywords())


def matcher_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both keyword matchers against manual labels to check whether keywords alone are sufficient."""
    data = Dataset(spark, data_dir)
    return corpus.evaluate_matchers(
        data.table("corpus_rows"), data.table("relevance_labels"), data.keywords()
    )


def relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manual labels and predict the probability that each corpus row is about security."""
    data = Dataset(spark, data_dir)
    labels = data.table("relevance_labels")
    scores, _ = classify_corpus(
        data.table("corpus_rows"), labels, new_staging_path(spark, "relevance")
    )
    return scores

"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key row_hash _record _own_doc_key _doc_key score size count start spans host path line lines fingerprint "
    "component n_words clean_text removed_spans epoch position entry length hash statistics verdict odd.name"
).split()


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_document(doc_id, text, lang=None, source=None):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def corpus(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit("extra"), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and long texts, unusual whitespace, and duplicate rows and ids."""
    return [
        make_document(-7, None),
        make_document(900, ""),
        make_document(901, " \t\n\x0b\x0c\r ", "en", "a"),
        make_document(None, random_text("unnamed", 50), "en", "a"),
        make_document(None, random_text("also unnamed", 50), None, "b"),
        make_document(None, None) | {"n_chars": None},
        *[make_document(902, random_text("twice", 60), "en", None)] * 2,
        make_document(903, random_text("reused id", 45), "en", "a"),
        make_document(903, random_text("reused again", 45), "en", "b"),
        make_document(
            904,
            "Ünï\u00a0CÖDE\u2003😀 \x00 \x1c İ\r\nTab\tbed\x0bform\x0cfeed",
            "en",
            "é",
        ),
        make_document(905, "12 34 !?", "en", "a"),
        make_document(2**63 - 1, random_text("long", 30_000), "en", "a"),
    ]


def read_parquet_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def sort_tuples(rows):
    """Sort tuples with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

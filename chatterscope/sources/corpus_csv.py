"""Read and write the corpus as CSV, with RFC 4180 quoting, a header in every file and multiline fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from chatterscope.sources import schemas

# Multiline CSV is not splittable, so each file is kept small enough for a single task.
RECORDS_PER_FILE = 500_000

# Spark reads a quoted empty string as null unless nullValue is overridden. Unicode noncharacters do not occur in text.
_NULL_SENTINEL = "\uffff\ufffenull"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(schemas.CORPUS_COLUMNS))}\z"


def corpus_schema(id_column: str | None = None, labelled: bool = False) -> str:
    """Return the DDL schema of the five corpus columns, with an optional leading id and trailing keyword label."""
    id_prefix = f"{id_column} bigint, " if id_column else ""
    label_suffix = ", contain_keywords boolean" if labelled else ""
    return f"{id_prefix}{schemas.CORPUS}{label_suffix}"


def write_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write CSV files to a new directory, encoding null as an empty field and the empty string as a pair of quotes."""
    bool_columns = {
        name: initcap(col(name).cast("string"))
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    df.withColumns(bool_columns).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=records_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, detecting the line separator (LF or CRLF) from the first header.

    The job fails on a malformed record or a header that does not match the schema.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    return (
        spark.read.schema(schema).options(**_READ_OPTIONS, lineSep=line_sep).csv(path)
    )


def read_corpus_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``text`` of each corpus row, as CSV if any file name contains ``.csv`` and as Parquet otherwise."""
    file_names = (
        file.rpartition("/")[2] for file in spark.read.text(path).inputFiles()
    )
    if any(".csv" in name for name in file_names):
        corpus = read_csv(spark, path, corpus_schema())
    else:
        corpus = spark.read.schema(corpus_schema()).parquet(path)
    return corpus.select(col("tweet").alias("text"))


def stream_csv(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read LF-delimited CSV files as a stream, with the same parsing options as ``read_csv``."""
    return (
        spark.readStream.schema(schema)
        .options(**_READ_OPTIONS, lineSep="\n", maxFilesPerTrigger=files_per_batch)
        .csv(path)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each ``csv_text``, adding an ``outcome`` and, for ``ok`` records, the five parsed corpus columns.

    The other outcomes are ``malformed``, ``header`` and ``bad_flag``. The structure is validated with a regex because
    ``from_csv`` silently repairs stray and unclosed quotes.
    """
    record = col("csv_text")
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = col("fields")
    retweet_flag = lower(fields[1])
    outcome = (
        when(fields.isNull(), "malformed")
        .when(fields == lit(list(schemas.CORPUS_COLUMNS)), "header")
        .when(retweet_flag.isin("true", "false"), "ok")
        .otherwise("bad_flag")
    )
    columns = {name: fields[i] for i, name in enumerate(schemas.CORPUS_COLUMNS)} | {
        "retweet": retweet_flag == "true"
    }
    return (
        records.withColumn(
            "fields",
            when(record.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)),
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: when(col("outcome") == "ok", value)
                for name, value in columns.items()
            }
        )
        .drop("fields")
    )

"""DDL schemas for the input tables."""

MESSAGES = "post_id bigint, message_id bigint, published_at timestamp, received_at timestamp, account string, payload binary"
STATUSES = "status_id bigint, account string, created_at timestamp, fetched_at timestamp, body string"
CORPUS = "account string, retweet boolean, hash_tags string, user_mentions string, tweet string"
CORPUS_COLUMNS = ("account", "retweet", "hash_tags", "user_mentions", "tweet")
LINES = "line_id bigint, line_text string"
CENTERS = "cluster_id bigint, weight double, center array<double>"
HASHTAG_LIST = "array<struct<name:string,occurrences:bigint>>"

_SNAPSHOT = "snapshot_id bigint, run_id bigint, stored_at timestamp"

TABLES = {
    "messages": MESSAGES,
    "statuses": STATUSES,
    "corpus_rows": f"row_id bigint, {CORPUS}",
    "relevance_labels": "row_id bigint, relevant boolean",
    "csv_records": "record_id bigint, file_name string, csv_text string",
    "keywords": LINES,
    "stopwords": LINES,
    "watchlist": LINES,
    "start_centers": CENTERS,
    "cluster_snapshots": f"{_SNAPSHOT}, clusters array<struct<cluster_id:double,tweet:string>>",
    "hashtag_snapshots": f"{_SNAPSHOT}, hashtags {HASHTAG_LIST}",
    "embeddings": "vec_id bigint, embedding array<float>",
}

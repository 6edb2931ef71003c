"""Field names, status values and table schemas shared by all jobs."""

# The eight record fields, in source order (raw) and in storage order (clean).
RAW_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "ip_address",
    "date",
    "country",
)
CLEAN_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "country",
    "date",
    "ip_address",
)

# Status values of a publish attempt.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

TABLE_SCHEMAS = {
    "source_documents": "document_id bigint, feed_id bigint, received_at timestamp, body string",
    "topic_messages": (
        "offset_no bigint, partition_no bigint, topic string, message_ts timestamp, "
        "timestamp_type int, message_key binary, message_value binary"
    ),
    "topic_fetches": (
        "seq bigint, topic string, partition_no bigint, offset_no bigint, appended_at timestamp, "
        "fetched_at timestamp"
    ),
    "landing_lines": (
        "seq bigint, feed_id bigint, landed_at timestamp, file_name string, line string"
    ),
    "customer_records": (
        "seq bigint, feed_id bigint, ingest_ts timestamp, id string, first_name string, "
        "last_name string, email string, gender string, ip_address string, date_text string, "
        "country string"
    ),
    "publish_log": "seq bigint, feed_id bigint, log_date date, line string",
    "processed_ledger": (
        "seq bigint, feed_id bigint, ledger_date date, file_name string, line string"
    ),
    "daily_lines": "seq bigint, feed_id bigint, folder_date date, file_name string, line string",
}

CLEAN_RECORD_SCHEMA = ", ".join(f"{name} string" for name in CLEAN_FIELDS)

# `seq` defines row order. Tables use a bigint, but rows written by concurrent tasks have no global
# counter, so they use a composite sequence number that is compared lexicographically instead.
COMPOSITE_SEQ_TYPE = "array<bigint>"

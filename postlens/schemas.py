"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Raw feed messages, one JSON object per row, in arrival order.
STATUS_STREAM = StructType([
    StructField("msg_seq", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("author", StringType()),
    StructField("value", StringType()),
])

# Posts as stored in the day-partitioned archive.
POST_ARCHIVE = StructType([
    StructField("post_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("day", DateType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])

# Posts as produced by ingest: the posting time carries no zone.
INGESTED_POSTS = StructType([
    StructField("post_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("day", DateType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])

# The older layout: JSON envelopes stored under YYYY/MM/DD/ object keys.
ENVELOPE_ARCHIVE = StructType([
    StructField("object_key", StringType()),
    StructField("row_index", IntegerType()),
    StructField("text", StringType()),
])

SEARCH_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("keyword", StringType()),
    StructField("interval_label", StringType()),
    StructField("is_regex", BooleanType()),
])

TOPIC_TERMS = StructType([
    StructField("term_id", LongType()),
    StructField("topic", StringType()),
    StructField("term", StringType()),
    StructField("is_regex", BooleanType()),
])

# Columns of one stored envelope record in the older layout.
ENVELOPE_RECORD = StructType([StructField("text", StringType())])

# Per-author volume of one arrival day, as the streaming job stores it.
AUTHOR_VOLUME = StructType([
    StructField("author", StringType()),
    StructField("day", DateType()),
    StructField("messages", LongType()),
    StructField("day_messages", LongType()),
    StructField("share", DoubleType()),
])

# Shape of every topic report.
REPORT_COLUMNS = ["section", "rank", "token", "occurrences"]

"""Input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas

_SCHEMAS = {
    "status_stream": schemas.STATUS_STREAM,
    "post_archive": schemas.POST_ARCHIVE,
    "envelope_archive": schemas.ENVELOPE_ARCHIVE,
    "search_requests": schemas.SEARCH_REQUESTS,
    "topic_terms": schemas.TOPIC_TERMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``, with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))

"""Record folders: one JSON envelope per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.json import envelope


def envelopes(posts: DataFrame) -> DataFrame:
    """One ``envelope`` line per post row."""
    return posts.select(envelope(posts["text"]).alias("envelope"))


def write_records(posts: DataFrame, path: str, checkpoint: str | None = None,
                  trigger_seconds: float | None = None) -> StreamingQuery | None:
    """Write one envelope line per post to text files under ``path``.

    A batch input is appended in one job. A streaming input runs a query whose
    progress lives in ``checkpoint``: a failed batch is retried on restart from
    the last committed offsets, and the file sink's commit log keeps a restart
    from adding duplicates.
    """
    lines = envelopes(posts).withColumnRenamed("envelope", "value")
    if not posts.isStreaming:
        lines.write.mode("append").text(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming delivery needs a checkpoint folder")
    writer = lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a record folder back, one ``envelope`` row per line."""
    return spark.read.text(path).withColumnRenamed("value", "envelope")

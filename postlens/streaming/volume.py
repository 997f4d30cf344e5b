"""Per-author feed volume over the live stream, one row per author and closed day.

Counts are kept in state per UTC arrival day and author. A day is closed, and
its rows written, once the watermark (the newest arrival time less the allowed
lateness) passes the day's end; messages arriving later than that are not
counted. All rows of one day are emitted in the same micro-batch, so each
batch can add the day totals and shares itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.dates import utc_date
from postlens.operators.messages import day_shares


def closed_day_counts(raw: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming (author, day, messages) rows, appended once a day is closed.

    One-day tumbling windows start at midnight UTC whatever the session zone,
    since windows are aligned to the epoch.
    """
    authored = raw.filter(F.col("author").isNotNull()).withWatermark("arrived_at", lateness)
    per_window = (authored.groupBy(F.window("arrived_at", "1 day"), "author")
                  .agg(F.count(F.lit(1)).alias("messages")))
    return per_window.select("author", utc_date(F.col("window.start")).alias("day"), "messages")


def author_volume_stream(raw: DataFrame, path: str, checkpoint: str, lateness: str = "1 day",
                         trigger_seconds: float | None = None) -> StreamingQuery:
    """Write ``author_volumes`` rows for each closed day to a day-partitioned Parquet folder.

    A micro-batch that runs again after a failure rewrites only the days it
    closed (dynamic partition overwrite), with the same rows, so a restart
    adds nothing twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (day_shares(batch).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(path))
        finally:
            batch.unpersist()

    writer = (closed_day_counts(raw, lateness).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()

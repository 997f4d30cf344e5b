"""Continuous ingest that stores each message once, however far apart its copies arrive.

The stream remembers a digest of every kept message, without a time limit, in its
checkpointed state. That state grows with the feed, so a long-running deployment should
keep it on disk: set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
``RocksDBStateStoreProvider``.

Copies give the same archive row, except for posts without a posting time: these are
dated by the arrival of the copy with the lowest ``msg_seq``. Only they, a small part of
the feed, need to compare the copies that arrive in one increment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.operators.messages import ingested_rows
from postlens.sources.archive import write_archive

_KEY = ["author", "_digest"]
# pandas has no whole number that may be missing, so the row travels as text.
_UNTIMED = "post_id string, day string, lang string, text string"


def _earliest(key: tuple, copies: Iterator[pd.DataFrame], seen: Any) -> Iterator[pd.DataFrame]:
    """The copy with the lowest ``msg_seq`` of a message that was never seen before."""
    if seen.exists:
        return
    seen.update((True,))
    rows = pd.concat(list(copies)).sort_values("msg_seq")
    yield rows.head(1)[["post_id", "day", "lang", "text"]]


def first_posts(raw: DataFrame) -> DataFrame:
    """Archive rows of a message stream, one for all messages with the same author and value."""
    posts = ingested_rows(raw, ["msg_seq", "author", F.unhex(F.sha2("value", 256)).alias("_digest")])
    columns = schemas.INGESTED_POSTS.fieldNames()
    timed = posts.where(F.col("ts").isNotNull()).dropDuplicates(_KEY).select(columns)
    text = lambda c: F.col(c).cast("string").alias(c)
    untimed = (posts.where(F.col("ts").isNull()).select(*_KEY, "msg_seq", text("post_id"), text("day"), "lang", "text")
               .groupBy(*_KEY).applyInPandasWithState(_earliest, _UNTIMED, "seen boolean", "append", "NoTimeout"))
    return timed.unionByName(untimed.select(
        F.col("post_id").cast("long").alias("post_id"), F.lit(None).cast("timestamp_ntz").alias("ts"), F.to_date("day").alias("day"), "lang", "text"))


def first_delivery_stream(raw: DataFrame, archive_path: str, checkpoint: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Append each distinct kept message once to a day-partitioned archive.

    The result does not depend on how the feed is cut into increments, as long as messages
    arrive by ascending ``msg_seq``, nor on restarts: the sink's commit log and the state
    belong to the same checkpoint.
    """
    return write_archive(first_posts(raw), archive_path, checkpoint, trigger_seconds=trigger_seconds)

"""The day-partitioned post archive and the older envelope layout.

The archive stores posts as Parquet with one ``day=YYYY-MM-DD`` folder per day,
so a lookback reads only the folders of its days. The older layout stores JSON
envelopes under ``YYYY/MM/DD/`` folders, at any depth below the day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.functions.dates import day_prefix, key_day, lookback_range


def write_archive(posts: DataFrame, path: str, checkpoint: str | None = None,
                  max_records_per_file: int = 1_000_000,
                  trigger_seconds: float | None = None) -> StreamingQuery | None:
    """Append posts to the archive at ``path``, one subfolder per day.

    Earlier files are never rewritten. A batch is rebalanced by day first: the rows of
    a quiet day meet in one file, and a busy day is split over several tasks.
    A streaming input starts a query whose progress lives in ``checkpoint`` and
    returns it; its file sink's commit log keeps a restart from adding rows
    twice. Keep batch and streaming writes in separate archives: readers of a
    streaming sink follow its commit log and skip files written beside it.
    """
    if posts.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming archive write needs a checkpoint folder")
        writer = (posts.writeStream.format("parquet")
                  .option("path", path)
                  .option("checkpointLocation", checkpoint)
                  .option("maxRecordsPerFile", max_records_per_file)
                  .partitionBy("day")
                  .outputMode("append"))
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()
    (posts.hint("rebalance", "day").write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("day")
        .parquet(path))
    return None


def scan_archive(spark: SparkSession, path: str, schema=schemas.POST_ARCHIVE) -> DataFrame:
    """Read the archive at ``path`` with a declared schema; ``day`` comes from the folders.

    A root that exists but holds no files gives zero typed rows; a missing root
    is an error.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    if not _has_data_files(fs, jvm_path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    return stored.select(*schema.fieldNames())


def _has_data_files(fs, path) -> bool:
    it = fs.listFiles(path, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def write_day_folders(records: DataFrame, root: str, run: str | None = None) -> None:
    """Append envelope records under ``root/YYYY/MM/DD/`` by their ``day`` column.

    The records are written in one distributed pass, partitioned by day, into
    a new staging folder below ``root`` (its ``_`` prefix hides it from
    readers); each day's folder is then moved to ``<run>`` below its
    ``YYYY/MM/DD/`` prefix, which readers scan at any depth. A move is a single
    rename, so a day is either complete or absent. When ``run`` names a folder
    that already exists for a day, an earlier attempt of the same run delivered
    that day and it is left as it is, which makes a replayed run idempotent.
    Only the staging folder this call made is removed.
    """
    name = run or f"run-{uuid.uuid4().hex}"
    base = root.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    records.select("day", "text").write.partitionBy("day").parquet(staging)
    Path = records.sparkSession._jvm.org.apache.hadoop.fs.Path
    fs, _ = filesystem(records.sparkSession, staging)
    for status in fs.listStatus(Path(staging)):
        folder = status.getPath().getName()
        if not status.isDirectory() or not folder.startswith("day="):
            continue
        value = folder[len("day="):]
        if value == "__HIVE_DEFAULT_PARTITION__":
            continue
        target = Path(f"{base}/{day_prefix(dt.date.fromisoformat(value))}{name}")
        if fs.exists(target):
            continue
        fs.mkdirs(target.getParent())
        if not fs.rename(status.getPath(), target):
            raise OSError(f"could not move {status.getPath()} to {target}")
    fs.delete(Path(staging), True)


def select_day_prefixes(envelopes: DataFrame, interval: str | None = "Last 24h",
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Rows of an envelope table whose object key lies under a lookback day's folder.

    Each day of the lookback becomes a ``startswith`` filter on the key, which
    Parquet can use to skip row groups. Keys not starting with a valid date are
    never selected.
    """
    first, last = lookback_range(interval, as_of)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    cond = None
    for d in days:
        c = F.col("object_key").startswith(day_prefix(d))
        cond = c if cond is None else (cond | c)
    return (envelopes.filter(cond)
            .select("object_key", "row_index", key_day(F.col("object_key")).alias("day"), "text"))


def scan_day_prefixes(spark: SparkSession, root: str, interval: str | None = "Last 24h",
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Read the records stored under the day folders of a lookback, at any depth.

    Only the folders of the lookback's days are listed; days without a folder
    add nothing, and a lookback without any gives zero rows. ``object_key`` is
    the file path relative to ``root`` and ``row_index`` the row's position in
    its file.
    """
    first, last = lookback_range(interval, as_of)
    fs, qualified_root = filesystem(spark, root)
    jvm = spark._jvm
    folders = []
    for i in range((last - first).days + 1):
        d = first + dt.timedelta(days=i)
        p = f"{root.rstrip('/')}/{day_prefix(d)}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(p)):
            folders.append(p)
    return _read_records(spark, qualified_root, folders)


def scan_day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every record under ``root`` in the older layout, dated by its day folder."""
    _, qualified_root = filesystem(spark, root)
    return _read_records(spark, qualified_root, [root])


def filesystem(spark: SparkSession, root: str):
    base = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(base).toString().rstrip("/") + "/"


def _read_records(spark: SparkSession, qualified_root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], "object_key string, row_index int, day date, text string")
    df = (spark.read.schema(schemas.ENVELOPE_RECORD)
          .option("recursiveFileLookup", "true")
          .parquet(*folders))
    key = F.substring_index(F.col("_metadata.file_path"), qualified_root, -1)
    return df.select(
        key.alias("object_key"),
        F.col("_metadata.row_index").cast("int").alias("row_index"),
        key_day(key).alias("day"),
        F.col("text"),
    )

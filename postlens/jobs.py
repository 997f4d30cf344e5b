"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. The search jobs answer the demo
question "which posts mention 'orbit' in the week ending 2024-01-30, and what
do they say about it?"; pass other parameters to the functions in ``plans`` for
other questions. Jobs that write (ingest, archives, record folders) write into a
new folder below the session's shared checkpoint folder and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import messages as M
from postlens.operators import posts as P
from postlens.operators import tokens as K
from postlens.operators.ranking import rank_counts as rank_token_counts
from postlens.plans import (bursts, influence, intervals, leaders, legacy, report, requests, search, search_index, sessions,
                            trends, watchlist)
from postlens.session import work_folder
from postlens.sources import archive as A
from postlens.sources import records as R
from postlens.sources.daily import read_days
from postlens.sources.stream import read_status_stream as stream_of
from postlens.sources.tables import read_table
from postlens.streaming import deletions
from postlens.streaming import first_delivery as D
from postlens.streaming import ingest as I
from postlens.streaming import volume as V

DEMO_KEYWORD = "orbit"
DEMO_KEYWORDS = ("orbit", "lumen", "c++")
DEMO_PATTERN = "emb[e3]r|quartz drive"
DEMO_INTERVAL = "Last week"
DEMO_AS_OF = dt.date(2024, 1, 30)
DEMO_MARKER = "@"
DEMO_MAX_SHARE = 0.05
BATCH_BYTES = 1 << 30  # of the feed in one micro-batch


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_archive")


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return search.search_posts(_archive(spark, root), DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF)


def _status_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_of(spark, root, file_glob="status_stream.parquet", max_bytes_per_trigger=BATCH_BYTES)


def _sections_only(r: report.TopicReport) -> DataFrame:
    """The report's sections; the cached match set is released.

    The sections are ranked from a checkpoint taken when the report is built,
    so they no longer read the cached matches.
    """
    sections = r.sections
    r.unpersist()
    return sections


def _english(posts: DataFrame) -> DataFrame:
    return P.strip_emoji(P.filter_language(posts, ["en"]))


# Ingest and delivery.

def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feed into a fresh day-partitioned archive and read it back."""
    out = work_folder(spark, "ingest-stream")
    query = I.ingest_stream(_status_stream(spark, root),
                            f"{out}/archive", f"{out}/checkpoint")
    query.awaitTermination()
    return A.scan_archive(spark, f"{out}/archive", schemas.INGESTED_POSTS)


def first_delivery_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feed into a fresh archive that holds each message once; read it back."""
    out = work_folder(spark, "first-delivery-stream")
    D.first_delivery_stream(_status_stream(spark, root), f"{out}/archive", f"{out}/checkpoint").awaitTermination()
    return A.scan_archive(spark, f"{out}/archive", schemas.INGESTED_POSTS)


def live_archive_without_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feed into a fresh archive and read the posts that nobody deleted."""
    out = work_folder(spark, "live-archive")
    for query in deletions.archive_and_notices(_status_stream(spark, root), out, f"{out}/checkpoint"):
        query.awaitTermination()
    return deletions.live_posts(spark, out)


def standing_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feed into standing report counts of the watched topics; read the current ones."""
    out = work_folder(spark, "topic-counts")
    deletions.standing_topic_counts(_status_stream(spark, root), read_table(spark, root, "topic_terms"),
                                    f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return deletions.current_topic_counts(spark, f"{out}/changes")


def ingest_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole raw table in one batch into a fresh archive and read it back."""
    out = work_folder(spark, "ingest-backfill")
    A.write_archive(M.ingest_posts(read_table(spark, root, "status_stream")), out)
    return A.scan_archive(spark, out, schemas.INGESTED_POSTS)


def envelope_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream each kept post's envelope to a fresh record folder and read the lines back."""
    out = work_folder(spark, "envelope-feed")
    query = I.envelope_feed(_status_stream(spark, root),
                            f"{out}/records", f"{out}/checkpoint")
    query.awaitTermination()
    return R.read_records(spark, f"{out}/records")


def legacy_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store kept posts as envelopes under YYYY/MM/DD/ by arrival day, then read them back."""
    out = work_folder(spark, "legacy-ingest")
    A.write_day_folders(I.legacy_records(read_table(spark, root, "status_stream")), out)
    stored = A.scan_day_folders(spark, out)
    return stored.select("day", F.col("text").alias("envelope"))


def read_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw table as a stream in bounded increments into a fresh folder; read it back."""
    out = work_folder(spark, "status-stream")
    query = (_status_stream(spark, root)
             .writeStream.format("parquet")
             .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schemas.STATUS_STREAM).parquet(f"{out}/rows")


def write_records(spark: SparkSession, root: str) -> DataFrame:
    """Write one envelope line per archive post to a fresh record folder; read it back."""
    out = work_folder(spark, "records")
    R.write_records(_archive(spark, root), out)
    return R.read_records(spark, out)


def write_archive(spark: SparkSession, root: str) -> DataFrame:
    """Append the archive's posts to a fresh day-partitioned folder; read it back."""
    out = work_folder(spark, "archive")
    A.write_archive(_archive(spark, root), out)
    return A.scan_archive(spark, out)


def archive_without_replays(spark: SparkSession, root: str) -> DataFrame:
    """Write each archive post once to a fresh archive, so that replays no longer inflate reports."""
    out = work_folder(spark, "without-replays")
    A.write_archive(P.without_replays(_archive(spark, root)), out)
    return A.scan_archive(spark, out)


def purge_deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive without posts that the feed reported as deleted to a fresh archive."""
    out = work_folder(spark, "without-deleted")
    deleted = M.deleted_post_ids(read_table(spark, root, "status_stream"))
    A.write_archive(P.without_deleted(_archive(spark, root), deleted), out)
    return A.scan_archive(spark, out)


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """Build a day-partitioned archive from the post table and scan it with the declared schema."""
    return write_archive(spark, root)


def scan_day_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Envelope records under the day folders of the demo week."""
    return A.select_day_prefixes(read_table(spark, root, "envelope_archive"), DEMO_INTERVAL, DEMO_AS_OF)


def migrate_envelope_archive(spark: SparkSession, root: str) -> DataFrame:
    """Convert the envelope archive to plain post rows in a fresh day-partitioned folder."""
    out = work_folder(spark, "migrated")
    rows = legacy.migrate_envelope_archive(read_table(spark, root, "envelope_archive"))
    rows.write.partitionBy("day").parquet(out)
    migrated = spark.read.schema("object_key string, row_index int, text string, day date").parquet(out)
    return migrated.select("object_key", "row_index", "day", "text")


# Row operators.

def parse_statuses(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_statuses(read_table(spark, root, "status_stream"))


def keep_posts(spark: SparkSession, root: str) -> DataFrame:
    return M.keep_posts(M.parse_statuses(read_table(spark, root, "status_stream")))


def filter_language(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_language(_archive(spark, root))


def select_text(spark: SparkSession, root: str) -> DataFrame:
    return P.select_text(_archive(spark, root))


def to_envelope(spark: SparkSession, root: str) -> DataFrame:
    return M.to_envelope(_archive(spark, root))


def from_envelope(spark: SparkSession, root: str) -> DataFrame:
    return M.from_envelope(read_table(spark, root, "envelope_archive")).select("object_key", "row_index", "text")


def strip_emoji(spark: SparkSession, root: str) -> DataFrame:
    return P.strip_emoji(_archive(spark, root))


def clean_for_counting(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_for_counting(_archive(spark, root))


def clean_for_display(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_for_display(_archive(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return K.tokenize(_archive(spark, root))


def marker_tokens(spark: SparkSession, root: str) -> DataFrame:
    return K.marker_tokens(_archive(spark, root), DEMO_MARKER)


def match_keyword(spark: SparkSession, root: str) -> DataFrame:
    return P.match_keyword(_archive(spark, root), DEMO_KEYWORD)


def match_any(spark: SparkSession, root: str) -> DataFrame:
    return P.match_any(_archive(spark, root), DEMO_KEYWORDS)


def match_regex(spark: SparkSession, root: str) -> DataFrame:
    return P.match_regex(_archive(spark, root), DEMO_PATTERN)


def lookback_1d(spark: SparkSession, root: str) -> DataFrame:
    return P.lookback(_archive(spark, root), "Last 24h", DEMO_AS_OF)


def lookback_3d(spark: SparkSession, root: str) -> DataFrame:
    return P.lookback(_archive(spark, root), "Last 3 days", DEMO_AS_OF)


def lookback_7d(spark: SparkSession, root: str) -> DataFrame:
    return P.lookback(_archive(spark, root), "Last week", DEMO_AS_OF)


# Counting.

def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    return K.count_tokens(_archive(spark, root))


def rank_counts(spark: SparkSession, root: str) -> DataFrame:
    return rank_token_counts(K.count_tokens(_archive(spark, root)))


# One search.

def search_posts(spark: SparkSession, root: str) -> DataFrame:
    return _matches(spark, root)


def match_listing(spark: SparkSession, root: str) -> DataFrame:
    return search.match_listing(_matches(spark, root))


def match_count(spark: SparkSession, root: str) -> DataFrame:
    return search.match_count(_matches(spark, root))


def retweet_count(spark: SparkSession, root: str) -> DataFrame:
    return search.retweet_count(_matches(spark, root))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.mention_counts(_matches(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.hashtag_counts(_matches(spark, root))


def top_mentions(spark: SparkSession, root: str) -> DataFrame:
    return search.top_mentions(_matches(spark, root))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return search.top_hashtags(_matches(spark, root))


def topic_report(spark: SparkSession, root: str) -> DataFrame:
    return _sections_only(report.topic_report(_archive(spark, root), DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF))


def interval_reports(spark: SparkSession, root: str) -> DataFrame:
    return intervals.interval_reports(_archive(spark, root), DEMO_KEYWORD, DEMO_AS_OF)


def raw_search_posts(spark: SparkSession, root: str) -> DataFrame:
    posts = M.ingest_posts(read_table(spark, root, "status_stream"))
    return search.search_posts(posts, DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF)


def raw_topic_report(spark: SparkSession, root: str) -> DataFrame:
    posts = M.ingest_posts(read_table(spark, root, "status_stream"))
    return _sections_only(report.topic_report(posts, DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF))


# Batches of searches.

def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, root, "search_requests"))


def resolve_lookback(spark: SparkSession, root: str) -> DataFrame:
    return requests.resolve_lookback(read_table(spark, root, "search_requests"))


def request_reports(spark: SparkSession, root: str) -> DataFrame:
    posts = _english(_archive(spark, root))
    return requests.request_reports(posts, read_table(spark, root, "search_requests"))


def request_match_counts(spark: SparkSession, root: str) -> DataFrame:
    posts = _english(_archive(spark, root))
    return requests.request_match_counts(posts, read_table(spark, root, "search_requests"))


def watchlist_report(spark: SparkSession, root: str) -> DataFrame:
    posts = _english(_archive(spark, root))
    return watchlist.watchlist_report(posts, read_table(spark, root, "topic_terms"), DEMO_INTERVAL, DEMO_AS_OF)


def daily_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    posts = _english(_archive(spark, root))
    return watchlist.daily_topic_volume(posts, read_table(spark, root, "topic_terms"))


def watch_term_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that each watched topic's posts use more than others do, as candidates for its terms."""
    return watchlist.watch_term_suggestions(_english(_archive(spark, root)), read_table(spark, root, "topic_terms"))


def daily_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.daily_hashtag_counts(_english(_archive(spark, root)))


def archive_day_volume(spark: SparkSession, root: str) -> DataFrame:
    return watchlist.archive_day_volume(_archive(spark, root))


def hashtag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags of the demo day ranked by their rise over the six days before."""
    return trends.hashtag_trend(_english(_archive(spark, root)), DEMO_AS_OF)


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a hashtag was used far more than usual, to date the events behind a topic."""
    return bursts.hashtag_bursts(daily_hashtag_counts(spark, root))


def topic_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases that recur in a watched topic's posts more than chance explains."""
    return watchlist.topic_phrases(_english(_archive(spark, root)), read_table(spark, root, "topic_terms"))


# Results kept per day.

def archive_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Index every archive day by three-character sequences in a fresh folder; read it back."""
    out = work_folder(spark, "search-index")
    search_index.store_index_days(_english(_archive(spark, root)), out)
    return read_days(spark, out, search_index.INDEX)


def hashtag_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that dominate the archive in every lookback, from a fresh summary of each day."""
    out = work_folder(spark, "hashtag-days")
    leaders.store_hashtag_days(_english(_archive(spark, root)), out)
    return leaders.hashtag_leaders(spark, out)


def topic_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many authors posted about each watched topic in every lookback, from a fresh summary of each day."""
    out = work_folder(spark, "reach-days")
    posts = M.ingested_rows(read_table(spark, root, "status_stream"), ["author"])
    leaders.store_reach_days(posts, read_table(spark, root, "topic_terms"), out)
    return leaders.topic_reach(spark, out)


# Feed health.

def first_delivery_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of the raw table with repeated deliveries of a message removed."""
    return M.ingest_posts(M.first_deliveries(read_table(spark, root, "status_stream")))


def heavy_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors above 5% of all authored messages, to review before reports leave them out."""
    return M.heavy_authors(read_table(spark, root, "status_stream"), DEMO_MAX_SHARE).select("author", "messages", "share")


def influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts scored by how far accounts that are themselves retweeted retweet them."""
    return influence.influential_accounts(influence.retweet_links(read_table(spark, root, "status_stream")))


def account_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that mostly retweet each other, to see which circles carry a topic."""
    return influence.account_communities(influence.retweet_links(read_table(spark, root, "status_stream")))


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every author's posting sessions, to tell people who come and go from accounts that never stop."""
    return sessions.author_sessions(read_table(spark, root, "status_stream"))


def feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages per arrival day and outcome; unparsable ones are written to a fresh folder for repair."""
    judged = M.with_outcome(read_table(spark, root, "status_stream"))
    judged.filter(F.col("outcome") == "unparsable").drop("outcome").write.parquet(f"{work_folder(spark, 'feed-audit')}/unparsable")
    return M.daily_outcomes(judged)


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts per posting day and whole hours of delivery delay."""
    return M.delivery_lags(read_table(spark, root, "status_stream"))


def author_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages per author and arrival day with the author's share of the day."""
    return M.author_volumes(read_table(spark, root, "status_stream"))


def author_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feed into per-author volumes of closed days; read them back."""
    out = work_folder(spark, "author-volume-stream")
    query = V.author_volume_stream(_status_stream(spark, root), f"{out}/volume", f"{out}/checkpoint")
    query.awaitTermination()
    return (spark.read.schema(schemas.AUTHOR_VOLUME).parquet(f"{out}/volume")
            .select(*schemas.AUTHOR_VOLUME.fieldNames()))


def report_without_automated(spark: SparkSession, root: str) -> DataFrame:
    """The raw-feed topic report without authors above 5% of all authored messages."""
    raw = M.without_heavy_authors(read_table(spark, root, "status_stream"), DEMO_MAX_SHARE)
    return _sections_only(report.topic_report(M.ingest_posts(raw), DEMO_KEYWORD,
                                              DEMO_INTERVAL, DEMO_AS_OF))


# The older envelope archive.

def legacy_search_posts(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_search_posts(read_table(spark, root, "envelope_archive"),
                                      DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF)


def legacy_match_listing(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_match_listing(legacy_search_posts(spark, root))


def legacy_topic_report(spark: SparkSession, root: str) -> DataFrame:
    return _sections_only(legacy.legacy_topic_report(read_table(spark, root, "envelope_archive"),
                                                     DEMO_KEYWORD, DEMO_INTERVAL, DEMO_AS_OF))


def legacy_request_reports(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_request_reports(read_table(spark, root, "envelope_archive"),
                                         read_table(spark, root, "search_requests"))

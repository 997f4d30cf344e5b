"""Operators over raw feed messages and JSON envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import utc_date
from postlens.functions.json import (deleted_id, envelope, envelope_text, holds_object, parse_envelope, parse_fields,
                                     parse_notice_fields, starts_with_object, status_of, string_field)


def parsed_once(df: DataFrame, parsed: Column, name: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``name``, an expensive per-row value computed once.

    Filters on a projected value are pushed below the projection with the
    value's expression copied into every reference, so a JSON parse would run
    once per predicate that reads a field. A one-element explode is a barrier
    the optimizer does not push filters through: the value is computed once
    per row and later filters read the result.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def status_rows(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``s``, the typed status struct of each raw message."""
    once = parsed_once(raw, parse_fields(F.col("value")), "_fields", keep)
    return once.select(*keep, status_of(F.col("_fields")).alias("s"))


def parse_statuses(raw: DataFrame) -> DataFrame:
    """Typed status fields of each raw message; nulls where a message lacks them."""
    parsed = status_rows(raw, ["msg_seq"])
    return parsed.select("msg_seq", "s.post_id", "s.ts", "s.lang", "s.text")


def keep_posts(statuses: DataFrame) -> DataFrame:
    """Drop messages without a top-level text string (notices, malformed lines)."""
    return statuses.filter(F.col("text").isNotNull())


def ingest_posts(raw: DataFrame, languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Raw messages to archive posts: parse, keep texts in the languages, strip emoji.

    ``day`` is the UTC date of the posting time, or of the arrival time when the
    message carries no valid one. Works on batch and streaming input alike.
    """
    return ingested_rows(raw, [], languages)


def ingested_rows(raw: DataFrame, keep: list[str | Column], languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """The rows of ``ingest_posts`` after the ``keep`` columns of their messages."""
    kept = raw.select("arrived_at", "value", *keep)
    names = [c for c in kept.columns if c not in ("arrived_at", "value")]
    parsed = status_rows(kept, ["arrived_at", *names])
    posts = parsed.filter(F.col("s.text").isNotNull() & F.col("s.lang").isin(list(languages)))
    return posts.select(
        *names,
        F.col("s.post_id").alias("post_id"),
        F.col("s.ts").alias("ts"),
        F.coalesce(F.to_date(F.col("s.ts")), utc_date(F.col("arrived_at"))).alias("day"),
        F.col("s.lang").alias("lang"),
        T.strip_emoji(F.col("s.text")).alias("text"),
    )


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Raw messages without repeated deliveries: the earliest of each (author, value).

    The feed sometimes delivers one message twice, later and with a new
    ``msg_seq``. Messages are grouped by author and a digest of the value, so no long
    text is sorted or compared; the lowest ``msg_seq`` of each group names the row to
    keep. The minimum combines before the shuffle, so a message delivered many times
    is reduced where it is read. ``msg_seq`` must be unique.
    """
    first = raw.groupBy("author", F.sha2("value", 256)).agg(F.min("msg_seq").alias("msg_seq"))
    return raw.join(first.select("msg_seq"), "msg_seq", "left_semi")


def first_deliveries_stream(raw: DataFrame, max_redelivery: str = "3 days") -> DataFrame:
    """Streaming counterpart of ``first_deliveries``: one delivery of each message.

    A repeat is dropped when it arrives within ``max_redelivery`` of the
    delivery kept; the watermark bounds the state kept for that to the same
    span. When copies arrive in one micro-batch, which of them is kept is not
    defined; they carry the same value and differ only in arrival time.
    """
    return (raw.withWatermark("arrived_at", max_redelivery)
            .dropDuplicatesWithinWatermark(["author", "value"]))


_MICROS_PER_HOUR = 3_600_000_000
_NTZ_EPOCH = "1970-01-01 00:00:00"


def delivery_lags(raw: DataFrame, languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Kept posts per posting day and whole hours between posting and arrival.

    Only posts with a valid posting time count. ``lag_hours`` is rounded down,
    so a post that arrived before its stated time has a negative lag.
    """
    parsed = status_rows(raw, ["arrived_at"])
    kept = parsed.filter(F.col("s.text").isNotNull() & F.col("s.lang").isin(list(languages))
                         & F.col("s.ts").isNotNull())
    posted_micros = F.timestamp_diff("MICROSECOND", F.lit(_NTZ_EPOCH).cast("timestamp_ntz"), F.col("s.ts"))
    lag = F.floor((F.unix_micros(F.col("arrived_at")) - posted_micros) / F.lit(_MICROS_PER_HOUR))
    rows = kept.select(F.to_date(F.col("s.ts")).alias("day"), lag.cast("bigint").alias("lag_hours"))
    return rows.groupBy("day", "lag_hours").agg(F.count(F.lit(1)).alias("posts"))


def author_volumes(raw: DataFrame) -> DataFrame:
    """Messages per author and UTC arrival day, with the author's share of that day.

    ``day_messages`` counts the day's messages that have an author (notices have
    none and are left out); ``share`` is ``messages / day_messages``. A repeated
    delivery counts again, since it is load on the feed. The count per
    (author, day) combines on the map side, so an account that floods the feed
    reaches the shuffle as one partial count per task; the day totals are one
    row per day and join back without a window over all authors of a day.
    """
    authored = raw.filter(F.col("author").isNotNull())
    per_author = (authored.groupBy("author", utc_date(F.col("arrived_at")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("messages")))
    return day_shares(per_author)


def day_shares(per_author: DataFrame) -> DataFrame:
    """(author, day, messages) rows with the day's total and each author's share of it."""
    per_day = per_author.groupBy("day").agg(F.sum("messages").alias("day_messages"))
    joined = per_author.join(per_day, "day")
    return joined.select("author", "day", "messages", "day_messages",
                         (F.col("messages") / F.col("day_messages")).alias("share"))


def heavy_authors(raw: DataFrame, max_share: float) -> DataFrame:
    """Authors whose share of all authored messages is above ``max_share``: ``messages, share``.

    Shares add up to one, so at most ``floor(1 / max_share)`` authors pass: the
    result is small whatever the feed's size and may be broadcast.
    """
    if not 0 < max_share < 1:
        raise ValueError(f"max_share must lie strictly between 0 and 1, got {max_share}")
    per_author = (raw.filter(F.col("author").isNotNull())
                  .groupBy("author").agg(F.count(F.lit(1)).alias("messages")))
    total = raw.agg(F.count("author")).scalar()
    share = F.col("messages") / total
    return per_author.filter(share > F.lit(max_share)).select("author", "messages", share.alias("share"))


def without_heavy_authors(raw: DataFrame, max_share: float) -> DataFrame:
    """Raw messages except those of authors above ``max_share`` of the feed.

    Messages without an author (notices) stay; the ingest rules drop them later.
    """
    heavy = heavy_authors(raw, max_share)
    return raw.join(F.broadcast(heavy.select("author")), "author", "left_anti")


def with_outcome(raw: DataFrame, languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Raw messages with ``outcome``: what ingest does with each.

    ``kept`` and ``other_language`` are posts; ``deletion`` and ``limit`` are notices;
    ``no_text`` is any other object; ``unparsable`` does not start with a complete object.
    """
    once = parsed_once(raw, parse_notice_fields(F.col("value")), "_fields", raw.columns)
    text, lang = string_field(F.col("_fields.text")), string_field(F.col("_fields.lang"))
    outcome = (F.when(~starts_with_object(F.col("value"), F.col("_fields")), "unparsable")
               .when(text.isNotNull() & F.coalesce(lang.isin(list(languages)), F.lit(False)), "kept")
               .when(text.isNotNull(), "other_language")
               .when(holds_object(F.col("value"), F.col("_fields"), "delete"), "deletion")
               .when(holds_object(F.col("value"), F.col("_fields"), "limit"), "limit")
               .otherwise("no_text"))
    return once.select(*raw.columns, outcome.alias("outcome"))


def daily_outcomes(judged: DataFrame) -> DataFrame:
    """Messages per UTC arrival day and outcome."""
    return (judged.groupBy(utc_date(F.col("arrived_at")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def notice_ids(raw: DataFrame) -> DataFrame:
    """``post_id`` of each deletion notice; works on batch and streaming input alike."""
    notices = raw.where(F.col("value").contains('"delete"'))
    once = parsed_once(notices, parse_notice_fields(F.col("value")), "_fields", ["value"])
    ids = once.select(deleted_id(F.col("value"), F.col("_fields")).alias("post_id"))
    return ids.filter(F.col("post_id").isNotNull())


def deleted_post_ids(raw: DataFrame) -> DataFrame:
    """``post_id`` of every post that a deletion notice names, each once."""
    return notice_ids(raw).distinct()


def to_envelope(posts: DataFrame) -> DataFrame:
    """``post_id``, ``day`` and the compact JSON envelope of each post's text."""
    return posts.select("post_id", "day", envelope(F.col("text")).alias("envelope"))


def from_envelope(records: DataFrame, column: str = "text") -> DataFrame:
    """Replace ``column`` by the post text decoded from its envelope, or null."""
    others = [c for c in records.columns if c != column]
    once = parsed_once(records, parse_envelope(F.col(column)), "_envelope", others)
    decoded = once.select(*others, envelope_text(F.col("_envelope")).alias(column))
    return decoded.select(*records.columns)

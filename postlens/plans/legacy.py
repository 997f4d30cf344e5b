"""Searches and reports over the older envelope archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import key_day
from postlens.operators.messages import from_envelope
from postlens.functions.text import clean_for_display
from postlens.operators.posts import match_any
from postlens.plans import search as S
from postlens.plans.report import TopicReport, report_sections
from postlens.plans.requests import request_reports
from postlens.sources.archive import select_day_prefixes


def decoded(records: DataFrame) -> DataFrame:
    """Stored rows with their envelope decoded; rows that do not decode are dropped."""
    out = from_envelope(records, "text")
    return out.filter(F.col("text").isNotNull())


def migrate_envelope_archive(envelopes: DataFrame) -> DataFrame:
    """Plain post rows from the older archive, dated by the day folder of their key."""
    rows = decoded(envelopes)
    return rows.select("object_key", "row_index", key_day(F.col("object_key")).alias("day"), "text")


def legacy_search_posts(envelopes: DataFrame, keyword: S.Keywords, interval: str | None = "Last 24h",
                        as_of: dt.date | str | None = None, regex: bool = False) -> DataFrame:
    """Keyword search over the day folders of a lookback, decoding each envelope first."""
    chosen = decoded(select_day_prefixes(envelopes, interval, as_of))
    return match_any(chosen, keyword, regex).select("object_key", "row_index", "day", "text")


def legacy_match_listing(matches: DataFrame) -> DataFrame:
    """The cleaned listing of an envelope-archive match set."""
    return matches.select("object_key", "row_index", "day", clean_for_display(F.col("text")).alias("text"))


def legacy_topic_report(envelopes: DataFrame, keyword: S.Keywords, interval: str | None = "Last 24h",
                        as_of: dt.date | str | None = None, regex: bool = False) -> TopicReport:
    """The topic report over an envelope-archive match set."""
    matches = legacy_search_posts(envelopes, keyword, interval, as_of, regex).persist()
    single = matches.sparkSession.range(1).select()
    return TopicReport(matches=matches, sections=report_sections(matches, single),
                       listing=legacy_match_listing(matches))


def legacy_request_reports(envelopes: DataFrame, requests: DataFrame) -> DataFrame:
    """The topic report of every runnable request, answered from the envelope archive."""
    return request_reports(migrate_envelope_archive(envelopes), requests)

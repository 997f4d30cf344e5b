"""Spark analytics over a feed of short public posts.

The package ingests raw feed messages into a day-partitioned Parquet archive and
answers topic searches over it: which posts match a keyword within a calendar
lookback, and how often retweet markers, mentions and hashtags occur among them.
Every job is a DataFrame plan built from Spark's own functions.
"""

__version__ = "0.1.0"

"""Accounts by who retweets whom: their influence and the circles that they form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import strip_emoji
from postlens.operators.messages import status_rows
from postlens.session import checkpoint_root

DAMPING = 0.85
PRECISION = 5e-4  # greatest relative error of a score


def retweet_links(raw: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links``: how often an author retweeted an account by name."""
    posts = status_rows(raw, ["author"]).filter(
        F.col("author").isNotNull() & F.col("s.text").isNotNull() & (F.col("s.lang") == "en"))
    named = F.regexp_extract(strip_emoji(F.col("s.text")), "^RT @([A-Za-z0-9_]+):", 1)
    return (posts.select(F.col("author").alias("source"), named.alias("target")).filter(F.col("target") != "")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def influential_accounts(links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``account``, ``retweets`` and the PageRank ``score`` of every account in ``links``.

    What accounts without links hand out, and the share that all accounts get, are equal
    for everyone. They only scale the scores, so it is enough to start with 1 at each
    account, pass a damped share along the links until what is still on its way cannot
    matter, and divide by the sum. Each step is checkpointed to shared storage. Accounts
    grow with the feed, so their scores are shuffled and never broadcast.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    given = links.groupBy(F.col("source").alias("account")).agg(F.sum("links").alias("_given"))
    shares = links.join(given.hint("merge"), links["source"] == given["account"]).select(
        "source", "target", (damping * F.col("links") / F.col("_given")).alias("_share")).checkpoint()
    ends = links.select(F.col("source").alias("account"), F.lit(0).cast("long").alias("retweets")).unionByName(
        links.select(F.col("target").alias("account"), F.col("links").alias("retweets")))
    accounts = ends.groupBy("account").agg(F.sum("retweets").alias("retweets")).checkpoint()
    steps = [accounts.select("account", F.lit(1.0).alias("score"))]
    while True:
        passed = (shares.join(steps[-1].hint("merge"), F.col("source") == F.col("account"))
                  .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("_share") * F.col("score")).alias("score")).checkpoint())
        steps.append(passed)
        moving = passed.agg(F.sum("score")).first()[0] or 0.0
        if moving * damping / (1 - damping) <= PRECISION:
            break
    scores = reduce(DataFrame.unionByName, steps).groupBy("account").agg(F.sum("score").alias("score"))
    total = scores.agg(F.sum("score")).scalar()
    return accounts.join(scores.hint("merge"), "account").select("account", "retweets", (F.col("score") / total).alias("score"))


def account_communities(links: DataFrame, rounds: int = 20) -> DataFrame:
    """``account`` and ``community`` of every account with a link to another one.

    Accounts start with their own name as label. In each round all of them choose at once
    the label with most links to it, ties going to the smallest; an account's own label
    counts as often as its closest neighbour has links with it. Each round is checkpointed
    to shared storage.
    """
    checkpoint_root(links.sparkSession)
    apart = links.where("source <> target")
    both = apart.select("source", "target", "links").unionByName(apart.select(F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    near = both.groupBy(F.col("source").alias("account"), F.col("target").alias("other")).agg(F.sum("links").alias("links")).checkpoint()
    own = near.groupBy("account").agg(F.max("links").alias("links")).checkpoint()
    labels = own.select("account", F.col("account").alias("community"))
    for _ in range(rounds):
        votes = near.join(labels.withColumnRenamed("account", "other").hint("merge"), "other").select("account", "community", "links")
        votes = votes.unionByName(own.join(labels.hint("merge"), "account").select("account", "community", "links"))
        counted = votes.groupBy("account", "community").agg(F.sum("links").alias("links"))
        chosen = counted.groupBy("account").agg(F.min(F.struct((-F.col("links")).alias("fewest"), "community")).alias("best"))
        labels = chosen.select("account", "best.community").checkpoint()
    return labels

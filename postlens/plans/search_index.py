"""Searches that read only posts which can match, through an index of character sequences.

The index lists, for every day and every three consecutive characters, the posts that hold
them. A match of a keyword or pattern holds all sequences of its literal parts, so other
posts need not be tried.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import lookback, match_any
from postlens.sources.daily import only_day, store_days

INDEX = "day date, sequence string, post_id long"
LENGTH = 3

# What a Java pattern is made of: an escaped character, a class, a group's bracket, a
# quantifier or a single character.
_PARTS = re.compile(r"\\(?P<escaped>.)|(?P<set>\[\^?\]?(?:\\.|[^\]\\\[])*\])|(?P<quantifier>[?*+][?+]?|\{[^}]*\}[?+]?)|(?P<char>.)", re.S)


def character_sequences(text: Column) -> Column:
    """The distinct runs of three consecutive code points of a text."""
    run = lambda chars, i: F.concat(*(F.get(chars, i + k) for k in range(LENGTH)))
    runs = lambda chars: F.transform(F.sequence(F.lit(0), F.size(chars) - LENGTH), lambda i: run(chars, i))
    # The array of one text names its characters, which would be split again for every run.
    found = F.flatten(F.transform(F.array(F.split(text, "")), runs))
    return F.when(F.length(text) >= LENGTH, F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def literal_parts(pattern: str) -> list[list[str]]:
    """For each alternative of a Java pattern, texts that all its matches hold.

    Only what is certain counts: an alternative without such a text gives an empty list, and
    so does a pattern with flags, quotations or other notations that change what its
    characters mean. What is inside a group is left out.
    """
    if re.search(r"\(\?[^:]|\\[QExucpPkN0]|\[[^\]]*(?:\[|&&)", pattern):
        return [[]]
    found, run, depth = [[]], "", 0

    def end(dropped: int = 0) -> None:
        nonlocal run
        found[-1].append(run[:len(run) - dropped])
        run = ""

    for part in _PARTS.finditer(pattern):
        char = part["escaped"] if part["escaped"] and not part["escaped"].isalnum() else part["char"]
        if part["quantifier"]:
            end(dropped=0 if part["quantifier"][0] == "+" else 1)
        elif part["char"] in ("(", ")"):
            end()
            depth += 1 if part["char"] == "(" else -1
        elif depth or char is None or part["char"] in (".", "^", "$"):
            end()
        elif part["char"] == "|":
            end()
            found.append([])
        else:
            run += char
    end()
    return [[text for text in texts if len(text) >= LENGTH] for texts in found]


def store_index_days(posts: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Index ``day``, or every day of ``posts`` (``day``, ``post_id``, ``text``), below ``path``."""
    texts = only_day(posts, day).groupBy("day", "post_id").agg(F.collect_set("text").alias("texts"))
    sequences = F.array_distinct(F.flatten(F.transform("texts", character_sequences)))
    store_days(texts.select("day", "post_id", F.explode(sequences).alias("sequence")), path, "sequence")


def possible_posts(index: DataFrame, literals: list[list[str]]) -> DataFrame | None:
    """``day`` and ``post_id`` of posts that hold all literals of some alternative; None if any post may match."""
    wanted = [sorted({text[i:i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1)}) for texts in literals]
    if not all(wanted):
        return None
    count = lambda sequences: F.count_if(F.col("sequence").isin(sequences)) == len(sequences)
    held = index.where(F.col("sequence").isin(sorted(set().union(*wanted)))).groupBy("day", "post_id")
    return held.agg(reduce(or_, map(count, wanted)).alias("possible")).where("possible").select("day", "post_id")


def indexed_search(posts: DataFrame, index: DataFrame, keyword: str, interval: str | None = "Last 24h",
                   as_of: dt.date | str | None = None, regex: bool = False) -> DataFrame:
    """The posts of a lookback that match a keyword or Java pattern, trying only possible ones.

    ``posts`` are English and emoji-free, as the index was made from them.
    """
    recent = lookback(posts, interval, as_of)
    possible = possible_posts(lookback(index, interval, as_of), literal_parts(keyword) if regex else [[keyword]])
    if possible is not None:
        same = recent["day"].eqNullSafe(possible["day"]) & recent["post_id"].eqNullSafe(possible["post_id"])
        recent = recent.join(possible, same, "left_semi")
    return match_any(recent, [keyword], regex=regex).select("post_id", "ts", "day", "text")

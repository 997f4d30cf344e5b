"""Many keywords against one set of posts, in one distributed plan.

Each distinct keyword meets the posts once, however many searches ask for it:

* A literal keyword without white space matches exactly when it equals one of the
  post's white-space tokens. Posts are exploded to their distinct tokens and joined
  to the keywords on the token: a hash lookup per token, no regular expression.
* A literal phrase matches only if each of its words is a token of the post, so its
  first word finds the candidates the same way; the bounded pattern confirms.
* A pattern that only lists plain words is found by these words in the same way.
* Another pattern whose alternatives all start with plain characters is found by the words, or
  the first two characters of a word, that its matches start with; the pattern confirms.
* Another pattern, or a literal of white space only, has no such key. It is tried on the
  posts of the days that it is searched on. A day's posts are dealt into parts, and each
  pattern runs through one part after the other, so it is compiled once for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.match import bounded_pattern, first_word_keys, only_whole_words, term_alternative

_WS = "[ \\t\\n\\x0B\\f\\r]"


def match_terms(posts: DataFrame, terms: DataFrame, post_columns: Sequence[str] = ("text",), parts: int = 32) -> DataFrame:
    """Rows of ``posts`` matched by each distinct keyword of ``terms`` on its days.

    ``terms`` has ``term``, ``is_regex`` and ``day``; every term must be a valid, non-empty
    keyword or pattern. The result has these columns before ``post_columns``; a post
    appears once per term that it matches.
    """
    pattern = bounded_pattern(term_alternative(F.col("term"), F.col("is_regex")))
    word = F.get(F.filter(F.split(F.col("term"), _WS + "+"), lambda w: w != F.lit("")), 0)
    keys = F.when(F.col("is_regex"), first_word_keys(F.col("term"))).when(word.isNotNull(), F.array(word))
    # The keys alone decide for words; the pattern confirms all others.
    by_word = F.when(F.col("is_regex"), only_whole_words(F.col("term"))).otherwise(~F.col("term").rlike(_WS))
    terms = (terms.groupBy("term", "is_regex").agg(F.collect_set("day").alias("_days"))
             .select("*", pattern.alias("_pattern"), keys.alias("_keys"), by_word.alias("_by_word")))

    keyed = terms.filter(F.col("_keys").isNotNull()).withColumn("_key", F.explode("_keys"))
    starts = F.array_distinct(F.transform("_tokens", lambda t: F.concat(F.lit(" "), F.substring(t, 1, 2))))
    held = (posts.withColumn("_tokens", F.array_distinct(T.split_tokens(F.col("text"))))
            .withColumn("_held", F.concat("_tokens", starts)).drop("_tokens").select("*", F.explode("_held").alias("_key")))
    # A post that has several keys of a pattern meets it at the first of them only.
    once = (F.size("_keys") == 1) | (F.col("_key") == F.array_min(F.array_intersect("_keys", "_held")))
    by_token = (held.join(keyed, "_key").filter(F.array_contains("_days", F.col("day")) & once)
                .filter(F.col("_by_word") | F.regexp_like(F.col("text"), F.col("_pattern"))))

    patterns = (terms.filter(F.col("_keys").isNull()).withColumn("day", F.explode("_days"))
                .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    dealt = posts.withColumn("_part", F.pmod(F.hash("text"), F.lit(parts))).withColumnRenamed("day", "_day")
    here = (F.col("day") == F.col("_day")) & (patterns["_part"] == dealt["_part"])
    # The patterns come first: a merge join takes one of them at a time through a part's posts.
    by_pattern = patterns.hint("merge").join(dealt, here & F.regexp_like(F.col("text"), F.col("_pattern")))
    columns = ["term", "is_regex", "day", *post_columns]
    return by_token.select(columns).unionByName(by_pattern.select(columns))

"""Keyword matching: a keyword must be bounded by white space or the text's edges.

Keywords are literal unless the caller asks for a Java regular expression. A
literal is quoted with ``\\Q...\\E`` so that ``c++`` or a quote is plain text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A match needs ASCII white space or the start of the text before it, and
# ASCII white space or the very end of the text after it.
_BEFORE = "(?:^|\\s)"
_AFTER = "(?:\\s|\\z)"


def quote_literal(text: str) -> str:
    """Java-regex quoting of a literal string."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _as_list(keywords: str | Iterable[str]) -> list[str]:
    if isinstance(keywords, str):
        keywords = [keywords]
    items = list(keywords)
    if not items:
        raise ValueError("a search needs at least one keyword")
    for k in items:
        if k is None or not isinstance(k, str) or k == "":
            raise ValueError("keywords must be non-empty strings")
    return items


def keyword_pattern(keywords: str | Iterable[str], regex: bool = False) -> str:
    """The bounded search pattern for one keyword or any of several."""
    items = _as_list(keywords)
    alternatives = [f"(?:{k})" if regex else quote_literal(k) for k in dict.fromkeys(items)]
    return f"{_BEFORE}(?:{'|'.join(alternatives)}){_AFTER}"


def pattern_group(pattern: Column) -> Column:
    """A valid Java pattern as a group of its own.

    A quotation or a comment that is still open at the pattern's end would swallow the
    closing bracket, so ``\\E`` or a line break ends it first where that is needed.
    """
    plain, quoted, commented = (F.concat(F.lit("(?:"), pattern, F.lit(end)) for end in (")", "\\E)", "\n)"))
    return F.when(is_valid_pattern(plain), plain).when(is_valid_pattern(quoted), quoted).otherwise(commented)


def checked_patterns(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """The bounded search patterns of Java regular expressions; an invalid or empty one is an error."""
    items = _as_list(patterns)
    rows = spark.createDataFrame([(p,) for p in items], "p string").select(
        "p", is_valid_pattern(F.col("p")).alias("valid"), bounded_pattern(pattern_group(F.col("p"))).alias("bounded")).collect()
    for row in rows:
        if not row["valid"]:
            raise ValueError(f"not a valid pattern: {row['p']!r}")
    return [row["bounded"] for row in rows]


def any_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Whether a text holds any of the literal keywords, bounded.

    A cheap substring test comes first, so the pattern only runs on texts that contain one.
    """
    items = literal_terms(keywords)
    contains = reduce(or_, [F.instr(text, k) > 0 for k in items])
    return contains & text.rlike(keyword_pattern(items))


def term_alternative(term: Column, is_regex: Column) -> Column:
    """One alternative of a search pattern built from a keyword column."""
    quoted = F.concat(
        F.lit("\\Q"),
        F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
        F.lit("\\E"),
    )
    return F.when(is_regex, pattern_group(term)).otherwise(quoted)


def bounded_pattern(alternatives: Column) -> Column:
    """Wrap an alternation in the white-space boundaries of a search."""
    return F.concat(F.lit(_BEFORE + "(?:"), alternatives, F.lit(")" + _AFTER))


def is_valid_pattern(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression, evaluated on the JVM."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNotNull() & compiled.isNotNull()


def literal_terms(keywords: str | Iterable[str]) -> list[str]:
    """Distinct literal keywords, validated."""
    return list(dict.fromkeys(_as_list(keywords)))


# Plain characters that an alternative of a pattern starts with, patterns that consist of plain
# words, and plain characters that are a whole word.
_START = r"^[^.\[\]{}?*+^$\s]*"
_WORDS = r"^[^.\[\](){}?*+^$\\|\s]+(?:\|[^.\[\](){}?*+^$\\|\s]+)*\z"
_WHOLE = r"^[^.\[\]{}?*+^$\s]+(?:\s(?:[^?*+{]|\z)|\z)"


def only_whole_words(pattern: Column) -> Column:
    """Whether a Java pattern is one plain word or several with ``|`` between them.

    Bounded, it matches exactly the texts that have one of these words as a token.
    """
    return pattern.rlike(_WORDS)


def first_word_keys(pattern: Column) -> Column:
    """Keys of which every text that a bounded Java pattern matches has one; null if that is not certain.

    A key is a whole word, or a space and the first two characters of a word. Patterns with
    brackets or backslashes have none, since these can change what characters mean.
    """
    def key(part: Column) -> Column:
        start = F.regexp_extract(part, _START, 0)
        # A quantifier may leave out the character before it.
        sure = F.length(start) - part.rlike(_START + "[?*+{]").cast("int")
        return F.when(part.rlike(_WHOLE), start).when(sure >= 2, F.concat(F.lit(" "), F.substring(start, 1, 2)))

    keys = F.array_distinct(F.transform(F.split(pattern, "\\|", -1), key))
    return F.when(~pattern.rlike(r"[()\\]") & ~F.exists(keys, lambda k: k.isNull()), keys)

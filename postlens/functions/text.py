"""Text cleaning and tokenization as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points deleted from post text: the four emoji blocks
# U+1F600-1F64F, U+1F300-1F5FF, U+1F680-1F6FF and U+1F1E0-1F1FF (Java regex).
EMOJI_PATTERN = (
    "[\\x{1F600}-\\x{1F64F}\\x{1F300}-\\x{1F5FF}"
    "\\x{1F680}-\\x{1F6FF}\\x{1F1E0}-\\x{1F1FF}]+"
)

# Characters deleted before token counting: [ ] { } , \ ' "
COUNTING_DROP = "[]{},\\'\""

# Characters deleted for the result listing; commas stay: [ ] { } \ ' "
DISPLAY_DROP = "[]{}\\'\""

# ASCII white space: space, tab, LF, VT, FF, CR. Java's \s is exactly this set.
WHITESPACE_RUN = "\\s+"


def strip_emoji(text: Column) -> Column:
    """Delete every code point of the four emoji blocks, leaving nothing in its place."""
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def clean_for_counting(text: Column) -> Column:
    """Delete the eight punctuation characters that counting ignores."""
    return F.translate(text, COUNTING_DROP, "")


def clean_for_display(text: Column) -> Column:
    """Delete the seven punctuation characters the listing hides; commas stay."""
    return F.translate(text, DISPLAY_DROP, "")


def split_tokens(text: Column) -> Column:
    """Array of the non-empty runs of non-white-space characters of ``text``."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != F.lit(""))


def counting_tokens(text: Column) -> Column:
    """Tokens used for counting: punctuation deleted, then split on white space."""
    return split_tokens(clean_for_counting(text))

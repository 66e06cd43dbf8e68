"""Text expressions for tokenisation, tag lists and parsing raw lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline and all ASCII punctuation except the apostrophe.
TOKEN_SEPARATORS = r"""[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""

# Summary line prefixes: `12,"TAG OTHER-TAG",` if tagged, otherwise `12,`.
TAGGED_PREFIX_PATTERN = r'^[0-9]+,"([^"]*)",'
UNTAGGED_PREFIX_PATTERN = r"^[0-9]+,"

# Words containing any of these characters are unsuitable as word map labels.
LABEL_PUNCTUATION = ",.:;!?’“”"

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_fields(text: Column, separator: str) -> Column:
    """Split on a regex and drop empty fields. Null input returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def matches_fields(text: Column, pattern: str, count: int) -> Column:
    """Check that `text` is exactly `count` space-separated `pattern` matches. Never returns null.

    The atomic group keeps matching in linear time and constant stack space.
    """
    return F.coalesce(
        text.rlike(rf"\A *+(?>(?:{pattern})(?: ++|\z)){{{count}}}+\z"), F.lit(False)
    )


def tokenize(text: Column) -> Column:
    """Split into lowercase tokens, dropping punctuation except apostrophes and non-ASCII marks."""
    return split_fields(F.lower(text), TOKEN_SEPARATORS)


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace, preserving case and punctuation."""
    return split_fields(text, r"\s+")


def is_summary(line: Column, is_tagged: Column) -> Column:
    """Check that a line matches the summary format selected by `is_tagged`. Never returns null."""
    matches = F.when(is_tagged, line.rlike(TAGGED_PREFIX_PATTERN)).otherwise(
        line.rlike(UNTAGGED_PREFIX_PATTERN)
    )
    return F.coalesce(matches, F.lit(False))


def summary_tags(line: Column) -> Column:
    """Extract the tags from a tagged line, preserving order, duplicates and case."""
    return split_fields(F.regexp_extract(line, TAGGED_PREFIX_PATTERN, 1), " ")


def summary_text(line: Column, is_tagged: Column) -> Column:
    """Strip the id and tag prefix from a line and return the remaining text."""
    return F.when(
        is_tagged, F.regexp_replace(line, TAGGED_PREFIX_PATTERN, "")
    ).otherwise(F.regexp_replace(line, UNTAGGED_PREFIX_PATTERN, ""))


def decode_tags(scores: Column, tags: Column, threshold: float) -> Column:
    """Return the tags scoring strictly above `threshold`, in order, as a space-separated string."""
    predicted_tags = F.zip_with(
        scores, tags, lambda score, tag: F.when(score > threshold, tag)
    )
    return F.array_join(predicted_tags, " ")


def is_capitalised_word(word: Column) -> Column:
    """Check that a word is capitalised, has at least two characters and no `LABEL_PUNCTUATION`."""
    return word.rlike(rf"\A\p{{Lu}}[^{LABEL_PUNCTUATION}]+\z")

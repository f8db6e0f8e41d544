"""Hashtag extraction, keyword matching and tokenization for post text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, as_column, or_empty

# Word characters are Unicode letters, Unicode numbers and the underscore. The leading a-z is only an optimization. A
# letter outside the Basic Multilingual Plane is included so Java's lookbehind uses code points, not UTF-16 code units.
WORD_CHARACTER = "[a-z\\p{L}\\p{N}_\U00010000]"
HASHTAG = f"#(?<!{WORD_CHARACTER}#)(?={WORD_CHARACTER}*?[A-Za-z]){WORD_CHARACTER}+"

# URLs, mentions and hashtags are matched but not captured, so they are skipped.
_PLAIN_WORD = rf"https?://\S+|[@#]{WORD_CHARACTER}+|({WORD_CHARACTER}+)"


def hashtags(text: ColumnLike) -> Column:
    """Extract all hashtags with their leading ``#``, preserving order, case and duplicates.

    A hashtag is a ``#`` not preceded by a word character, followed by a sequence of word characters that contains
    at least one ASCII letter.
    """
    return or_empty(F.regexp_extract_all(text, F.lit(HASHTAG), 0))


def has_hashtag(text: ColumnLike) -> Column:
    return as_column(text).rlike(HASHTAG)


def matches_keyword(text: ColumnLike, keyword: str) -> Column:
    """Return whether the text contains the keyword as a whole word, ignoring ASCII case."""
    pattern = f"(?i:{re.escape(keyword)})"
    return as_column(text).rlike(
        f"{pattern}(?<!{WORD_CHARACTER}{pattern})(?!{WORD_CHARACTER})"
    )


def single_line(text: ColumnLike) -> Column:
    """Replace each line feed with a space. Carriage returns are preserved."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def words(text: ColumnLike) -> Column:
    """Tokenize the full text into lowercase words, excluding URLs, mentions and hashtags."""
    return or_empty(
        F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(_PLAIN_WORD), 1), "")
    )

"""Cleaning and tokenization of titles, tags and topics."""

from collections.abc import Callable
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
)

from viewtide.functions import ColumnOrName

# Unicode whitespace and the four ASCII separators, for use inside a regex character class. Java's \s
# omits most of these, including the no-break space and the ideographic space used in Japanese titles.
# Characters are listed individually because Java tests them all in one step but each range separately,
# which makes a class with several ranges many times slower.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"

_WORD_PATTERN = f"[^{WHITE_SPACE}]+"
_DISALLOWED_CHARS_PATTERN = f"[^{ascii_lowercase}{digits}|{WHITE_SPACE}]+"


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase text, keep only a-z, digits and whitespace, and replace pipes with spaces; null becomes ''.

    Whitespace is not trimmed or collapsed. Non-Latin scripts are removed rather than transliterated.
    """
    filtered = regexp_replace(
        lower(coalesce(text, lit(""))), _DISALLOWED_CHARS_PATTERN, ""
    )
    return replace(filtered, lit("|"), lit(" "))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an array of words, preserving order."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def title_length(clean_title: ColumnOrName) -> Column:
    """Count the characters in a cleaned title."""
    return length(clean_title).cast("long")


def tag_count(clean_tags: ColumnOrName) -> Column:
    """Count the words in cleaned tags. A two-word tag counts twice."""
    return regexp_count(clean_tags, lit(_WORD_PATTERN)).cast("long")


def corpus_line(clean_title: ColumnOrName, clean_tags: ColumnOrName) -> Column:
    """Build a video's corpus record by joining its cleaned title and tags with a space."""
    return concat(clean_title, lit(" "), clean_tags)


def pipe_join(values: ColumnOrName) -> Column:
    """Serialize an array in the catalogue's pipe-delimited format, skipping nulls; a null array becomes ''."""
    return concat_ws("|", values)


def tag_set(tags: ColumnOrName) -> Column:
    """Return the distinct tags in a pipe-delimited string, lowercased and trimmed of spaces."""
    return _split_distinct(lower(tags), trim)


def topic_set(topic_urls: ColumnOrName) -> Column:
    """Return the distinct last path segments of pipe-delimited topic URLs."""
    return _split_distinct(topic_urls, lambda url: substring_index(url, "/", -1))


def _split_distinct(
    delimited: ColumnOrName, normalize: Callable[[Column], Column]
) -> Column:
    parts = split(coalesce(delimited, lit("")), r"\|")
    return array_remove(
        array_distinct(transform(parts, lambda part: normalize(part))), ""
    )

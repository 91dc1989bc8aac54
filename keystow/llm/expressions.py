"""String and array column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    translate,
    when,
)

from keystow.functions.names import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_text(value: Column | str) -> Column:
    """Cast a column to string. A ``str`` argument is treated as an exact column name."""
    return (column(value) if isinstance(value, str) else value).cast("string")


def text_or_empty(value: Column | str) -> Column:
    """Like ``as_text``, but replace null with an empty string."""
    return coalesce(as_text(value), lit(""))


def to_valid_utf8(value: Column | str) -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8, which Arrow rejects, with U+FFFD."""
    return make_valid_utf8(text_or_empty(value))


def matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text into ``WORD_PATTERN`` matches. Splitting on one character avoids a regex match per word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the regex matches in the text."""
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: for pure ASCII, lower() gives the same result without a per-character map lookup.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key from a column or column name by wrapping it in a struct."""
    return struct(as_text(value).alias("name"))


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are <= ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_bit = log2(array_size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)

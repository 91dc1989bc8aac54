"""Dictionary-free tokenizers. Each returns an array of terms indexed by position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    when,
    zip_with,
)

# One Han character, or a maximal run of other letters and numbers.
WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def words(text: Column) -> Column:
    """Split text into lowercase words, one token per Han character (the default analyser)."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def keyword(text: Column) -> Column:
    """Return the whole value as a single exact-match term."""
    return when(text.isNotNull(), array(text))


def ngrams(text: Column, size: int) -> Column:
    """Return all n-grams of ``size`` code points, preserving case and whitespace.

    A single regex pass with a lookahead runs in linear time, whereas calling ``substring`` at
    each offset would rescan the text from the start.
    """
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def bigrams(terms: Column) -> Column:
    """Return each pair of adjacent terms, joined by a space."""
    count = greatest(array_size(terms) - 1, lit(0))
    left_terms = F.slice(terms, 1, count)
    right_terms = F.slice(terms, 2, count)
    return zip_with(
        left_terms, right_terms, lambda left, right: concat(left, lit(" "), right)
    )


def han_runs(text: Column) -> Column:
    """Extract the maximal runs of consecutive Han characters."""
    return regexp_extract_all(text, lit(r"\p{IsHan}+"), 0)

"""Document quality rules, with failures recorded as a bitmask.

Scanning the text is the expensive step, so it runs once and produces a ledger: a table of each
document's metrics and one failure bit per rule. A policy is a mask over those bits, so changing
the policy or running rule ablations needs only the ledger. Only built-in Spark functions are used.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from keystow.functions.names import column
from keystow.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    matches,
    text_or_empty,
    split_words,
)
from keystow.llm.rows import ROW, with_pushdown_barrier, unpack_rows, pack_row

# SQL failure condition for each rule. Order determines bit position, so add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "duplicate_lines": "100 * dup_line_chars > 30 * line_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_replacements > word_chars",
    "many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules used to reject documents."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown quality rules: {unknown}")

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to this policy's rules."""
        return col("failed_bits").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )


MINIMAL_POLICY = Policy("1", ("few_words", "repeated_words"))
STANDARD_POLICY = Policy("2", tuple(name for name in RULES if name != "many_words"))


def quality_ledger(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id, quality metrics and ``failed_bits`` for each input row.

    Null text is treated as empty: all its metrics are 0 and it fails ``few_words``. Null and
    duplicate ids are preserved, other columns are dropped, and empty input returns no rows. The
    cost per text is that of sorting its words, and no shuffle is needed.
    """
    ledger = _evaluate_rules(docs, column(id_column), text_column)
    return ledger.withColumnRenamed(ROW, id_column)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, comma-separated ``failed_rules`` and version for a policy."""
    failed_rules = [
        when(col("failed_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": concat_ws(",", *failed_rules),
            "policy": lit(policy.version),
        }
    )


def rule_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Summarize the impact of each ``rule`` in the policy. An empty ledger returns no rows.

    ``n_failed`` counts the documents failing the rule. ``n_regained`` and ``words_regained`` count
    the documents and words that removing only this rule would recover. ``overlap_bits`` marks the
    other rules failed by any of the failing documents, and ``implied_bits`` those failed by all.
    """
    failure_counts = ledger.groupBy(policy.failures().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_bits = map_from_arrays(
        lit(list(policy.rules)), lit([RULE_BITS[name] for name in policy.rules])
    ).cast("map<string,long>")
    bits, bit = col("bits"), col("bit")
    fails = bits.bitwiseAND(bit) != 0
    sole_failure = bits == bit
    other_bits = bits.bitwiseXOR(bit)
    return (
        failure_counts.select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(when(fails, col("documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(sole_failure, col("documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(when(sole_failure, col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            coalesce(bit_or(when(fails, other_bits)), lit(0)).alias("overlap_bits"),
            coalesce(bit_and(when(fails, other_bits)), lit(0)).alias("implied_bits"),
        )
    )


def filter_by_quality(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return rows that pass the policy, unchanged and including duplicates, without a shuffle."""
    return unpack_rows(
        _evaluate_rules(docs, pack_row(), text_column).filter(policy.failures() == 0)
    )


def _evaluate_rules(
    docs: DataFrame, passthrough: Column, text_column: str
) -> DataFrame:
    text_df = docs.select(
        passthrough.alias(ROW), text_or_empty(text_column).alias("text")
    )
    df = text_df.withColumns(
        {
            "words": split_words("text"),
            # Drop lowercase letters and whitespace (most of the text) to speed up repeated scans.
            "notable": array_join(matches("text", r"[^\p{Ll}\p{Lo}\s]+"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    df = df.withColumns(
        {
            "windows": _sorted_ngrams(col("words")),
            "word_chars": _count_characters("words"),
            "line_chars": _count_characters("lines"),
            "first_lines": array_distinct("lines"),
        }
    )
    df = df.withColumn("twins", _adjacent_duplicate_indices(col("windows")))
    df = df.withColumn("repeats", _repeated_ngram_starts(col("windows"), col("twins")))
    metrics_df = df.select(
        ROW,
        *(value.cast("long").alias(name) for name, value in _metric_columns().items()),
    )
    bits = (
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    return with_pushdown_barrier(metrics_df).withColumn(
        "failed_bits", reduce(operator.add, bits).cast("long")
    )


def _metric_columns() -> dict[str, Column]:
    return {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": count_matches("notable", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size("first_lines"),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size("lines"),
        "line_chars": col("line_chars"),
        "dup_line_chars": col("line_chars") - _count_characters("first_lines"),
        "n_letters": col("word_chars") - count_matches("notable", r"[^\p{L}\p{M}]"),
        "n_capitals": count_matches("notable", r"\p{Lu}"),
        "n_bullet_lines": size(F.filter("lines", _is_bullet)),
        "n_ellipsis_lines": size(F.filter("lines", _ends_with_ellipsis)),
        "n_replacements": count_matches("notable", "\N{REPLACEMENT CHARACTER}"),
    }


def _is_bullet(line: Column) -> Column:
    return line.rlike(r"^\s*[-*•‣◦]\s")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(string.whitespace))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_characters(array_column: str) -> Column:
    return length(array_join(array_column, ""))


def _sorted_ngrams(words: Column) -> Column:
    """Return word n-grams with their ``start`` offsets, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - (_NGRAM_SIZE - 1), lit(0))
    word_slices = [
        F.slice(words, i + 1, count).alias(f"word_{i}") for i in range(_NGRAM_SIZE)
    ]
    starts = F.slice(sequence(lit(0), count), 1, count).alias("start")
    return sort_array(arrays_zip(*word_slices, starts))


def _adjacent_duplicate_indices(ngrams: Column) -> Column:
    """Return the indices of sorted n-grams that have the same words as the next n-gram."""

    def equals_next(index: Column) -> Column:
        ngram = get(ngrams, index)
        next_ngram = get(ngrams, index + 1)
        # Compare the last word first, since adjacent sorted n-grams most often differ there.
        fields = [f"word_{i}" for i in reversed(range(_NGRAM_SIZE))]
        return reduce(
            operator.and_, (ngram[field] == next_ngram[field] for field in fields)
        )

    return F.filter(sequence(lit(0), size(ngrams)), equals_next)


def _repeated_ngram_starts(ngrams: Column, duplicate_indices: Column) -> Column:
    """Return the sorted start offsets of repeated n-grams. An offset may appear twice."""

    def get_pair_starts(index: Column) -> Column:
        return array(get(ngrams, index)["start"], get(ngrams, index + 1)["start"])

    return sort_array(flatten(transform(duplicate_indices, get_pair_starts)))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the given sorted offsets, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_NGRAM_SIZE)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

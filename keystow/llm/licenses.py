"""Licence notice detection using an exact set-similarity join of text blocks and templates.

A block matches a template if it contains at least ``threshold`` of the template's distinct words.
Words are sorted by block frequency across the corpus, rarest first, and candidates are pruned by:

* prefix filter: the block must contain a word from the template's prefix (its rarest words);
* length filter: the block must have at least as many words as the minimum overlap;
* positional filter: enough words must remain on both sides after the first shared word.

The filters produce no false negatives, and the remaining pairs are verified. Words outside the
template vocabulary cannot contribute to an overlap, so they are dropped during the scan. Broadcast
and collected data is bounded by the size of the templates. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from keystow.functions.names import column
from keystow.llm.expressions import lower_ascii, matches, text_or_empty
from keystow.llm.license_templates import PHRASES, TEMPLATES, Template
from keystow.llm.rows import with_pushdown_barrier
from keystow.workspace import materialize

# Words consist of digits, ASCII letters and any non-ASCII characters. Separators are enumerated
# because Java's regex engine uses a lookup table for those, but tests ranges in turn per character.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# A block ends at a line break after a sentence, before a blank line, or next to a line too long to
# be hard-wrapped. A hard-wrapped sentence stays in a single block.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n|(?<=[^\n]{120}\n)|(?=[^\n]{120}))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score``.

    Word offsets are zero-based. A mention is an exact phrase match, with its ``word`` offset and
    ``label``. A notice is a block that matches a template, with the block's starting ``word``
    offset, ``n_words``, ``label`` and ``containment``. If a block matches several templates in one
    family, the highest containment is chosen, with ties broken by longest template and then list
    order. ``labels`` holds the sorted, distinct labels of all mentions and notices. ``score`` is 1
    if there is a mention, otherwise the highest containment, or 0 if nothing matches.

    Null texts are treated as empty and produce empty arrays. Null and duplicate ids are preserved,
    other columns are dropped, and empty input returns no rows. Each text is scanned once, in
    near-linear time, and is not shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not templates or not all(
        map(_words, [*phrases, *(template.text for template in templates)])
    ):
        raise ValueError(
            "there must be a template, and every template and phrase needs a word"
        )
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    texts_df = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    scanned_df = materialize(
        _scan_texts(texts_df, vocabulary, phrases), "license_blocks"
    )
    blocks_df = scanned_df.select("row", inline("blocks"))
    notices_df = _best_match_per_family(
        containment_join(blocks_df, templates, threshold)
    )

    joined_df = scanned_df.join(notices_df, "row", "left").withColumn(
        "notices", coalesce("notices", array())
    )
    labels = array_union(col("mentions.label"), col("notices.label"))
    mention_score = (size("mentions") > 0).cast("double")
    return joined_df.select(
        col("id").alias(id_column),
        "n_words",
        "mentions",
        "notices",
        sort_array(labels).alias("labels"),
        greatest(mention_score, array_max("notices.containment")).alias("score"),
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Return one row per (block, template) pair with a containment of at least ``threshold``.

    ``blocks`` must be materialized, and its ``tokens`` must be distinct words from the template
    vocabulary. Adds the ``template`` index, ``label``, ``family``, ``overlap`` and ``containment``.
    """
    vocabulary = _sort_vocabulary_by_frequency(blocks, templates)
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary, 1)}
    entries, prefix_words = [], set()
    for template_index, template in enumerate(templates):
        ranks = sorted({rank_by_word[word] for word in _words(template.text)})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefix_words.update(vocabulary[rank - 1] for rank in prefix)
        entries.append(
            (
                template_index,
                template.label,
                template.family,
                min_overlap,
                ranks,
                prefix,
            )
        )
    prefix_index_df = _build_prefix_index(blocks, entries)

    ranks = transform(
        "tokens", lambda word: array_position(lit(vocabulary), word).cast("int")
    )
    candidates_df = with_pushdown_barrier(
        blocks.filter(
            exists("tokens", lambda word: word.isin(sorted(prefix_words)))
        ).withColumn("ranks", sort_array(ranks))
    ).select("*", posexplode("ranks").alias("place", "rank"))

    min_overlap = col("needed")
    shared_ranks = array_intersect("ranks", "template_ranks")
    is_long_enough = size("ranks") >= min_overlap
    max_overlap = least(
        size("ranks") - col("place"), size("template_ranks") - col("template_place")
    )
    # Keep each pair only at its first shared word to deduplicate without a shuffle.
    is_first_shared = array_min(shared_ranks) == col("rank")
    return (
        candidates_df.join(broadcast(prefix_index_df), "rank")
        .filter(
            is_long_enough
            & (max_overlap >= min_overlap)
            & is_first_shared
            & (size(shared_ranks) >= min_overlap)
        )
        .select(
            *blocks.columns,
            "template",
            "label",
            "family",
            size(shared_ranks).alias("overlap"),
            (size(shared_ranks) / size("template_ranks")).alias("containment"),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _scan_texts(
    texts: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each text's ``mentions`` and its ``blocks``, filtered to the template vocabulary.

    The flattened ``words`` array is only built for texts that contain every word of some phrase.
    """
    search_terms = sorted(set(vocabulary).union(*map(_words, phrases)))

    def summarize_block(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            array_distinct(F.filter(words, lambda word: word.isin(search_terms))).alias(
                "found"
            ),
        )

    def build_block(block: Column, offset: Column) -> Column:
        return struct(
            offset.alias("word"),
            block["n_words"].alias("n_words"),
            F.filter(block["found"], lambda word: word.isin(vocabulary)).alias(
                "tokens"
            ),
        )

    block_words = transform(
        split("text", _BLOCK_END), lambda text: matches(lower_ascii(text), WORD)
    )
    phrase_conditions = (
        _contains_all_words("found", _words(phrase)) for phrase in phrases
    )
    may_have_mention = reduce(operator.or_, phrase_conditions, lit(False))
    tokenized_df = (
        texts.withColumn("split", block_words)
        .withColumn("blocks", transform("split", summarize_block))
        .withColumn("found", flatten("blocks.found"))
        .withColumn("words", when(may_have_mention, flatten("split")))
    )
    mentions = concat(
        array().cast("array<struct<word:long,label:string>>"),
        *(_find_mentions(_words(phrase), label) for phrase, label in phrases.items()),
    )
    sizes = col("blocks.n_words")
    blocks = zip_with("blocks", _block_offsets(sizes), build_block)
    return tokenized_df.select(
        "id",
        aggregate(sizes, lit(0).cast("long"), operator.add).alias("n_words"),
        sort_array(mentions).alias("mentions"),
        F.filter(blocks, lambda block: size(block["tokens"]) > 0).alias("blocks"),
    ).withColumn("row", monotonically_increasing_id())


def _block_offsets(sizes: Column) -> Column:
    """Compute each block's word offset using a prefix sum whose stride doubles on each pass."""

    def scan_step(sums: Column, pass_index: Column) -> Column:
        stride = F.pow(2, pass_index).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    passes = sequence(lit(0), log2(size(sizes)).cast("int"))
    return zip_with(aggregate(passes, sizes, scan_step), sizes, operator.sub)


def _contains_all_words(words: Column | str, phrase: list[str]) -> Column:
    return reduce(operator.and_, (array_contains(words, word) for word in phrase))


def _find_mentions(phrase: list[str], label: str) -> Column:
    """Return the word offset and label of each exact match of the phrase."""
    words = col("words")

    def match_at(word: Column, position: Column) -> Column:
        is_match = word == phrase[0]
        for offset, next_word in enumerate(phrase[1:], 1):
            is_match &= get(words, position + offset) == next_word
        mention = struct(position.cast("long").alias("word"), lit(label).alias("label"))
        return when(is_match, mention)

    has_all_words = _contains_all_words(words, phrase)
    return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
        array()
    )


def _sort_vocabulary_by_frequency(
    blocks_df: DataFrame, templates: Sequence[Template]
) -> list[str]:
    counts = dict(blocks_df.select(explode("tokens")).groupBy("col").count().collect())
    vocabulary = {word for template in templates for word in _words(template.text)}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(blocks_df: DataFrame, entries: list[tuple]) -> DataFrame:
    """Build an inverted index with one row per word in each template's prefix."""
    column_names = ("template", "label", "family", "needed", "template_ranks", "prefix")
    entry_structs = array(*(struct(*map(lit, entry)) for entry in entries))
    templates_df = blocks_df.sparkSession.range(0, 1, 1, 1).select(
        inline(entry_structs).alias(*column_names)
    )
    return templates_df.select(
        "*", posexplode("prefix").alias("template_place", "rank")
    )


def _best_match_per_family(matched_df: DataFrame) -> DataFrame:
    """Collect the best match per block and family into a ``notices`` array for each ``row``.

    The array size is bounded by the blocks in that row's text.
    """
    sort_key = struct(
        "containment", "overlap", (-col("template")).alias("listed"), "label"
    )
    best_df = matched_df.groupBy("row", "word", "n_words", "family").agg(
        F.max(sort_key).alias("best")
    )
    notice = struct("word", "n_words", "best.label", "best.containment")
    return best_df.groupBy("row").agg(sort_array(collect_list(notice)).alias("notices"))

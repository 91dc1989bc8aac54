"""Text analysis: tokenise documents into searchable terms."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from keystow.errors import LoadRefused
from keystow.functions import text as tokenisers
from keystow.functions.names import (
    Names,
    column,
    columns,
    parse_names,
    quoted,
    require_columns,
)
from keystow.operators.dictionary import Dictionary
from keystow.operators.documents import ID_COLUMN
from keystow.operators.matching import every_match, longest_matches
from keystow.operators.term_batches import count_terms, gather_positions, map_term_lists
from keystow.workspace import materialize

# Maps each analysed field to its analyser names.
Analysers = Mapping[str, Sequence[str]]

NGRAM_SIZES = (1, 2)

# Target occurrences per task when diffing term lists. Each takes on the order of 100 bytes.
COMPARED_PER_TASK = 500_000

# Maps each analyser name to a function that builds term arrays from a text column.
PLAIN_ANALYSERS = {
    "standard": lambda text: [tokenisers.words(text)],
    "keyword": lambda text: [tokenisers.keyword(text)],
    "ngram": lambda text: [tokenisers.ngrams(text, size) for size in NGRAM_SIZES],
}
DICTIONARY_ANALYSERS = {"ik_max_word": every_match, "ik_smart": longest_matches}


def parse_analysers(pairs: Names) -> dict[str, list[str]]:
    """Read ``field:analyser`` pairs, such as ``"name:ngram,bio:ik_smart"``."""
    supported = [*PLAIN_ANALYSERS, *DICTIONARY_ANALYSERS]
    analysers: dict[str, list[str]] = {}
    for pair in parse_names(pairs):
        field, colon, analyser = pair.partition(":")
        if not (field and colon) or field.startswith("."):
            raise LoadRefused(f"expected field:analyser, got {pair!r}")
        if analyser not in supported:
            raise LoadRefused(f"unknown analyser {analyser!r}; choose from {supported}")
        analysers = combine_analysers(analysers, {field: [analyser]})
    return analysers


def combine_analysers(first: Analysers, second: Analysers) -> dict[str, list[str]]:
    """Merge two analyser mappings, deduplicating the analysers for each field."""
    return {
        field: sorted({*first.get(field, ()), *second.get(field, ())})
        for field in {**first, **second}
    }


def needs_dictionary(analysers: Analysers) -> bool:
    """Return whether any analyser uses dictionary-based segmentation."""
    return any(
        name in DICTIONARY_ANALYSERS for names in analysers.values() for name in names
    )


def analysis_settings(analysers: Analysers) -> dict:
    """Return index settings for the analysers that are not built into the search server.

    Dictionary analysers are omitted because the server's segmentation plugin provides them.
    """
    if not any("ngram" in names for names in analysers.values()):
        return {}
    tokenizer = {
        "type": "ngram",
        "min_gram": min(NGRAM_SIZES),
        "max_gram": max(NGRAM_SIZES),
    }
    analyser = {"type": "custom", "tokenizer": "ngram"}
    return {
        "analysis": {"tokenizer": {"ngram": tokenizer}, "analyzer": {"ngram": analyser}}
    }


def require_text_fields(df: DataFrame, fields: Collection[str]) -> None:
    """Raise ``LoadRefused`` if any of ``fields`` is missing or is not a string column."""
    require_columns(df, fields, "analysed")
    non_string = [
        name for name in fields if not isinstance(df.schema[name].dataType, StringType)
    ]
    if non_string:
        raise LoadRefused(f"only string columns can be analysed, not {non_string}")


def term_lists(
    documents: DataFrame,
    analysers: Analysers,
    dictionary: Dictionary | None = None,
    key: str = ID_COLUMN,
) -> DataFrame:
    """Tokenise documents in one pass into rows of ``key``, ``field``, ``terms`` and ``positions``.

    A field ``f`` produces ``f`` (default analysis), ``f.keyword`` and ``f.<analyser>``. If
    ``positions`` is empty, a term's position is its index in ``terms``.
    """
    require_text_fields(documents, analysers)
    if dictionary is None and needs_dictionary(analysers):
        raise LoadRefused(
            f"the analysers {list(DICTIONARY_ANALYSERS)} need a dictionary"
        )

    subfields = []

    def add_subfield(
        subfield: str, terms: Column, positions: Column | None = None
    ) -> None:
        positions = array().cast("array<int>") if positions is None else positions
        exprs = {"field": lit(subfield), "terms": terms, "positions": positions}
        subfields.append(struct(*(expr.alias(name) for name, expr in exprs.items())))

    for field, names in analysers.items():
        add_subfield(field, tokenisers.words(column(field)))
        rules = {}
        for name in sorted({"keyword", *names}):
            if name in PLAIN_ANALYSERS:
                for terms in PLAIN_ANALYSERS[name](column(field)):
                    add_subfield(f"{field}.{name}", terms)
            else:
                segments_col = f"_segments_{len(subfields)}"
                rules[segments_col] = DICTIONARY_ANALYSERS[name]
                add_subfield(
                    f"{field}.{name}",
                    col(segments_col)["terms"],
                    col(segments_col)["positions"],
                )
        if rules:
            documents = dictionary.segment(documents, field, **rules)
    return documents.select(column(key), inline(array(*subfields)))


def explode_term_lists(lists: DataFrame) -> DataFrame:
    """Explode ``term_lists`` output into one row per occurrence, with ``term`` and ``position``."""
    other_cols = columns(
        name for name in lists.columns if name not in ("terms", "positions")
    )
    pairs = posexplode(arrays_zip("terms", "positions")).alias("_index", "_pair")
    return lists.select(*other_cols, pairs).select(
        *other_cols,
        col("_pair.terms").alias("term"),
        coalesce("_pair.positions", "_index").alias("position"),
    )


def analyze_fields(
    documents: DataFrame,
    analysers: Analysers,
    dictionary: Dictionary | None = None,
    key: str = ID_COLUMN,
) -> DataFrame:
    """Return one row of ``key``, ``field``, ``term`` and ``position`` per term occurrence."""
    return explode_term_lists(term_lists(documents, analysers, dictionary, key))


def explode_terms_and_bigrams(df: DataFrame, keep_cols: Names = None) -> DataFrame:
    """Explode ``terms`` and its ``bigrams`` into rows of ``position`` and ``part``.

    Spark interprets lambdas, so on a full corpus this is faster than building a bigram array.
    """
    passthrough_cols = columns(parse_names(keep_cols))
    terms = col("terms")
    zipped = arrays_zip(
        terms.alias("term"), F.slice(terms, 2, array_size(terms)).alias("next")
    )
    term_and_bigram = array("_at.term", concat("_at.term", lit(" "), "_at.next"))
    return (
        df.select(*passthrough_cols, posexplode(zipped).alias("position", "_at"))
        .select(*passthrough_cols, "position", explode(term_and_bigram).alias("part"))
        .filter(col("part").isNotNull())
    )


def term_positions(df: DataFrame, keep_cols: Names, terms: Column) -> DataFrame:
    """Return one row per input row and distinct ``term``, with ``term_count`` and ``positions``.

    Each document is a single row, so no shuffle is needed.
    """
    terms_df = df.select(*columns(parse_names(keep_cols)), terms.alias("_terms"))
    schema = StructType(terms_df.schema.fields[:-1]).add("term", StringType())
    schema = schema.add("positions", ArrayType(IntegerType()))
    return map_term_lists(terms_df, gather_positions, schema).select(
        *columns(parse_names(keep_cols)),
        "term",
        F.size("positions").cast("long").alias("term_count"),
        "positions",
    )


def field_postings(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return postings with term ``positions``, sorted by ``field``, ``term`` and document id.

    The range partitioning includes the id, so a frequent term's postings span multiple tasks.
    """
    texts = [
        struct(lit(name).alias("field"), column(name).alias("text")) for name in fields
    ]
    by_field = documents.select(ID_COLUMN, inline(array(*texts)))
    postings = term_positions(
        by_field, [ID_COLUMN, "field"], tokenisers.words("text")
    ).drop("term_count")
    # Materialise first so that sampling for range boundaries does not tokenise every text again.
    return materialize(postings, "postings").orderBy("field", "term", ID_COLUMN)


def ngram_positions(
    texts: DataFrame, key: str, text_col: str, sizes: Sequence[int] = NGRAM_SIZES
) -> DataFrame:
    """Return ``term_positions`` for character n-grams. Positions are code point offsets."""
    ngrams_by_size = array(
        *(tokenisers.ngrams(column(text_col), size) for size in sizes)
    )
    return term_positions(texts, key, explode(ngrams_by_size))


def term_statistics(documents: DataFrame, group_col: str, terms: Column) -> DataFrame:
    """Compute document frequency, total count and maximum per-document count by group and term.

    Each input row is one document. Only partial aggregates per distinct term are shuffled.
    """
    counts_ddl = "term string, doc_count long, total_count long, max_count long"
    schema = f"{quoted(group_col)} {documents.schema[group_col].dataType.simpleString()}, {counts_ddl}"
    terms_df = documents.select(column(group_col), terms.alias("_terms"))
    partial_counts = map_term_lists(terms_df, count_terms, schema)
    return partial_counts.groupBy(column(group_col), "term").agg(
        F.sum("doc_count").alias("doc_count"),
        F.sum("total_count").alias("total_count"),
        F.max("max_count").alias("max_count"),
    )


def term_changes(
    old: DataFrame, new: DataFrame, written_ids: DataFrame | None = None
) -> DataFrame:
    """Diff ``old`` and ``new`` term lists, returning the occurrences to ``remove`` and ``add``.

    If ``written_ids`` is given, all other documents in ``old`` are treated as unchanged.

    Term lists are shuffled whole and exploded only once both versions of a document are
    co-located. Spark would size partitions by the compressed lists, which are many times larger
    when exploded, so the partition count is derived from the term count instead.
    """
    # Counting before the join gives an upper bound and avoids a second shuffle of the lists.
    max_terms = old.unionByName(new).agg(F.sum(array_size("terms"))).first()[0] or 0
    num_partitions = max(
        old.sparkSession.sparkContext.defaultParallelism,
        -(-max_terms // COMPARED_PER_TASK),
    )
    if written_ids is not None:
        old = old.join(written_ids, ID_COLUMN, "left_semi")
    combined = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    net_changes = (
        explode_term_lists(combined.repartition(num_partitions, ID_COLUMN))
        .groupBy(ID_COLUMN, "field", "term", "position")
        .agg(F.sum("_sign").alias("_sign"))
    )
    action = when(col("_sign") > 0, "add").otherwise("remove")
    return (
        net_changes.filter(col("_sign") != 0).withColumn("action", action).drop("_sign")
    )

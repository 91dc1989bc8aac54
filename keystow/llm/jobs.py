"""Jobs that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from keystow.llm import quality
from keystow.llm.embedding_dedup import find_embedding_duplicates
from keystow.llm.expressions import text_or_empty
from keystow.llm.html_extraction import extract_main_text, fit_labeller
from keystow.llm.language_id import LanguageModel, fit_languages, predict_languages
from keystow.llm.licenses import scan_licenses
from keystow.llm.line_dedup import remove_boilerplate
from keystow.llm.mixing import Mixture, MixtureConfig
from keystow.llm.model_store import Arrays, load_or_fit
from keystow.llm.sharding import assign_shards, write_shards
from keystow.llm.simhash import simhash_groups
from keystow.llm.tokenization import encode_texts, read_merges
from keystow.llm.vocabulary import read_tokens, vocabulary_path
from keystow.operators.partitioning import repartition_small_scan
from keystow.plans.inputs import table
from keystow.workspace import materialize, new_folder_path

SHARDS = 8
RECIPE = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Train a language ID model on two thirds of the documents and predict for all of them.

    The remaining third is flagged ``held_out``. Documents with a null ID belong to neither split.
    If ``store`` is given, the model is cached in that directory and reused without retraining.
    """
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1

    def fit() -> Arrays:
        vocabulary = read_tokens(vocabulary_path(LANGUAGE_PIECES, tokenizer_dir))
        return fit_languages(
            table(spark, data_dir, "documents").filter(~is_held_out), vocabulary
        ).arrays()

    model = LanguageModel.of(load_or_fit(spark, store, "languages", fit))
    return predict_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = remove_boilerplate(
        table(spark, data_dir, "documents"), site="source", counted=True
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def page_texts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract the main text of each page using a labeller trained on a sample of the same crawl.

    If ``store`` is given, the labeller is cached in that directory and reused without retraining.
    """
    pages_df = table(spark, data_dir, "pages").select("page_id", "url", "html")
    labeller = load_or_fit(
        spark, store, "block_labeller", lambda: fit_labeller(pages_df)
    )
    extracted_df = extract_main_text(repartition_small_scan(pages_df), labeller)
    return extracted_df.drop("html").withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token IDs and decoded bytes."""
    return tokenize_documents(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ``ids``, token count and round-trip SHA-256 hashes for each document."""
    merges = read_merges(vocabulary_path(TOKEN_RANKS, tokenizer_dir))
    return encode_texts(docs_df, merges, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to 8 shards of similar byte size, co-locating identical texts.

    Null text is treated as an empty string. Returns a manifest read back from the written shards.
    """
    content = text_or_empty("text").cast("binary")
    size_bytes = (octet_length(content) + 1).cast("long")
    assigned_df = assign_shards(
        table(spark, data_dir, "documents"), SHARDS, content, size_bytes
    )
    return write_shards(assigned_df, output or new_folder_path(spark, "shards")).select(
        "doc_id",
        size_bytes.alias("size"),
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned or quoted in each document, with their word positions."""
    scanned_df = scan_licenses(_read_texts(spark, data_dir))
    mentioned_labels = sort_array(array_distinct("mentions.label"))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(mentioned_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        size("notices").cast("long").alias("n_notices"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.98 and flag one per cluster as ``kept``."""
    clusters_df = find_embedding_duplicates(
        table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clusters_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a 1.5x mixture with 5:2:1 weights and at most 2 epochs."""
    return Mixture(table(spark, data_dir, "documents"), RECIPE).amounts()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, results under two policies, and failed rules.

    For documents that fail exactly one rule, ``n_regained`` is the total number of documents that
    the standard policy would keep without that rule.
    """
    metrics_df = materialize(
        quality.quality_ledger(_read_texts(spark, data_dir)), "quality_ledger"
    )
    results_df = quality.apply_policy(
        metrics_df.withColumn("base_failed", quality.MINIMAL_POLICY.failures() != 0),
        quality.STANDARD_POLICY,
    )
    # Small enough to broadcast: one row per rule.
    ablations_df = broadcast(
        quality.rule_ablations(metrics_df, quality.STANDARD_POLICY)
    )
    return results_df.join(
        ablations_df, col("failed_rules") == col("rule"), "left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_bits",
        "failed_rules",
        "policy",
        "n_regained",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (3-word shingles) are within Hamming distance 2."""
    clusters_df = simhash_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_DISTANCE
    )
    return clusters_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


JOBS = (
    page_texts,
    language_predictions,
    quality_verdicts,
    license_scan,
    boilerplate_removal,
    simhash_duplicates,
    embedding_duplicates,
    source_mix,
    balanced_shards,
    token_round_trip,
)

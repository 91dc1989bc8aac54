"""Corpus pipeline from raw documents to token ids: filter, clean, deduplicate, mix and tokenize.

Each stage consumes the full output of the previous one. Its result is materialized in the
session's shared directory, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from keystow.llm.jobs import MAX_DISTANCE, RECIPE, SHINGLE_WORDS, tokenize_documents
from keystow.llm.line_dedup import remove_boilerplate
from keystow.llm.mixing import Mixture
from keystow.llm.quality import filter_by_quality
from keystow.llm.simhash import drop_near_duplicates
from keystow.operators.partitioning import repartition_small_scan
from keystow.plans.inputs import table
from keystow.workspace import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_quality(repartition_small_scan(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source. No documents are dropped."""
    return _with_char_count(remove_boilerplate(docs, site="source"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two rows with its id."""
    return _with_char_count(Mixture(docs, RECIPE).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded bytes."""
    return tokenize_documents(repartition_small_scan(docs))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))

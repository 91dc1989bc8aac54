"""Extract the main text of web pages with a recurrent block labeller.

Each page is encoded as a sequence of text blocks with tag path and hashed word features. A
bidirectional LSTM labels the sequence, so each block is classified with the full page as context.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, octet_length, sort_array

from keystow.llm import bilstm
from keystow.llm.batches import byte_lengths, register_pickle_by_value, slice_by_size
from keystow.llm.expressions import to_valid_utf8
from keystow.llm.html_features import Outline, structure_features, hashed_word_features
from keystow.llm.html_training import (
    MAIN_TEXT_MARKER,
    SyntheticPageGenerator,
    labels_from_markup,
)
from keystow.llm.rows import hash_fraction

register_pickle_by_value(__name__)

_HTML_BYTES_PER_BATCH = 1 << 20
# Backpropagation is truncated to this many blocks. Inference has no sequence length limit.
_TRAINING_SEQUENCE_LENGTH = 96


def fit_labeller(
    pages_df: DataFrame,
    max_sample_pages: int = 300,
    max_page_bytes: int = 500_000,
    num_synthetic_pages: int = 3000,
    steps: int = 500,
    seed: int = 0,
    html_column: str = "html",
) -> bilstm.Weights:
    """Train a fixed-size block labeller without labelled data; see ``html_training``.

    Uses a hash-based sample of up to ``max_sample_pages`` pages of at most ``max_page_bytes`` each,
    plus ``num_synthetic_pages`` pages generated from their text. If the input is empty, only
    synthetic pages are used. Training is deterministic for a given input and seed.
    """
    sample_rate = 2 * max_sample_pages / max(pages_df.count(), 1)
    sample_df = (
        pages_df.select(to_valid_utf8(html_column).alias("html"))
        .filter(
            (hash_fraction("html") < sample_rate)
            & (octet_length("html") <= max_page_bytes)
        )
        .distinct()
        .orderBy(hash_fraction("html"))
        .limit(max_sample_pages)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = train_labeller(
                batch["pages"][0].as_py(), num_synthetic_pages, steps, seed
            )
            np.savez(buffer := io.BytesIO(), **weights)
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    # Train in a task to limit NumPy to the task's cores; extra threads slow down small matrix ops.
    collected_df = sample_df.agg(sort_array(collect_list("html")).alias("pages"))
    return dict(
        np.load(
            io.BytesIO(collected_df.mapInArrow(fit, "weights binary").first().weights)
        )
    )


def train_labeller(
    html_docs: Sequence[str], num_synthetic_pages: int, steps: int, seed: int
) -> bilstm.Weights:
    """Train the labeller on a small page sample and synthetic pages generated from its text."""
    outlines = [Outline(source) for source in html_docs]
    labelled_pages = [
        (page, labels) for page in outlines if (labels := labels_from_markup(page))
    ]
    main_texts = [
        block.text
        for page, labels in labelled_pages
        for block in compress(page.blocks, labels)
    ]
    non_link_texts = [
        block.text for page in outlines for block in page.blocks if not block.link_share
    ]

    generator = SyntheticPageGenerator(
        main_texts if 2 * len(labelled_pages) > len(outlines) else non_link_texts, seed
    )
    for page in (Outline(generator.page()) for _ in range(num_synthetic_pages)):
        labelled_pages.append(
            (page, [block.text.startswith(MAIN_TEXT_MARKER) for block in page.blocks])
        )
        page.blocks = [
            block._replace(text=block.text.lstrip(MAIN_TEXT_MARKER))
            for block in page.blocks
        ]
    rng = np.random.default_rng(seed)
    return bilstm.train(_build_training_examples(labelled_pages, rng), steps, rng)


def extract_main_text(
    pages_df: DataFrame, labeller: bilstm.Weights, html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column containing the main text of each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Long or malformed pages are parsed in full. Null pages and
    pages without main text produce an empty string. Duplicate rows are preserved, empty input
    returns no rows, and no shuffle is required.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_docs in batches:
            for batch_slice in slice_by_size(
                byte_lengths(html_docs), _HTML_BYTES_PER_BATCH
            ):
                yield extract_main_text_batch(
                    html_docs[batch_slice].to_pylist(), labeller
                )

    return pages_df.withColumn("text", extract(to_valid_utf8(html_column)))


def extract_main_text_batch(
    html_docs: Sequence[str], labeller: bilstm.Weights
) -> pa.StringArray:
    """Extract the main text of each page in a batch."""
    pages = [Outline(source) for source in html_docs]
    texts, block_counts = _block_texts(pages)
    features = np.hstack([structure_features(pages), hashed_word_features(texts)])
    is_main = bilstm.compute_logits(labeller, features, block_counts) > 0
    offsets = np.append(0, np.cumsum(is_main))[np.append(0, np.cumsum(block_counts))]
    main_blocks = pa.ListArray.from_arrays(
        offsets.astype(np.int32), texts.filter(is_main)
    )
    return pc.binary_join(main_blocks, "\n")


def _block_texts(pages: Sequence[Outline]) -> tuple[pa.StringArray, np.ndarray]:
    texts = pa.array(
        [block.text for page in pages for block in page.blocks], pa.string()
    )
    return texts, np.array([len(page.blocks) for page in pages], np.int64)


def _build_training_examples(
    labelled_pages: Sequence[tuple[Outline, list[bool]]], rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    pages, labels = zip(*labelled_pages)
    texts, block_counts = _block_texts(pages)
    # Permute word features for about half the blocks so unseen vocabulary cannot outweigh structure.
    word_features = hashed_word_features(texts)
    keep_mask = rng.random((len(texts), 1)) < 0.5
    features = np.hstack(
        [
            structure_features(pages),
            np.where(keep_mask, word_features, rng.permutation(word_features)),
        ]
    )
    return [
        (
            page_features[start : start + _TRAINING_SEQUENCE_LENGTH],
            np.float32(page_labels[start : start + _TRAINING_SEQUENCE_LENGTH]),
        )
        for page_features, page_labels in zip(
            np.split(features, np.cumsum(block_counts)), labels
        )
        for start in range(0, len(page_labels), _TRAINING_SEQUENCE_LENGTH)
    ]

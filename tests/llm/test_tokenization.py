import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from keystow.llm import tokenization
from keystow.llm.prefix_encoder import BpeVocabulary, PrefixEncoder
from keystow.llm.vocabulary import vocabulary_path
from tests.llm.plain import public_encoding
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = ["the", "'ll", "re", "  ", *"as' \n\xa0\x1c0-é😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def merges():
    return tokenization.read_merges(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_reference_bpe(name):
    merges = tokenization.read_merges(vocabulary_path(name))
    rng = random.Random(0)
    concatenated_tokens = [
        b"".join(rng.choices(merges.tokens, k=4)).replace(b" ", b"")
        for _ in range(3000)
    ]
    texts = [text.decode(errors="ignore") for text in concatenated_tokens]
    texts += [
        unit * count
        for unit in ("a", "-", "=", "0", " ", "\n", "ab")
        for count in range(70)
    ]
    characters = map(
        chr, [*range(0x800), *range(0x2000, 0x3100), *range(0xE000, 0x40000, 41)]
    )
    texts += [f"a{character}{character} {character}1" for character in characters]
    encoded = PrefixEncoder(merges).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        public_encoding(name).encode_ordinary(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encoding_is_independent_of_batching(merges, texts):
    encoded = PrefixEncoder(merges).encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [
        public_encoding().encode_ordinary(text) for text in texts
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(before=TEXTS, old=TEXTS, new=TEXTS, after=TEXTS)
def test_incremental_edit_matches_full_reencoding(merges, before, old, new, after):
    encoder = PrefixEncoder(merges)
    text = before + old + after
    table = encoder.edited(
        text, encoder.table(text), len(before), len(before + old), new
    )
    assert table == encoder.table(before + new + after)
    assert encoder.ids(table) == public_encoding().encode_ordinary(before + new + after)


def test_edit_recomputes_only_nearby_entries(merges):
    class CountingEncoder(PrefixEncoder):
        computed = 0

        def extend(self, table, piece):
            self.computed += len(piece) - len(table)
            return super().extend(table, piece)

    text = "many words " * 500 + "x" * 5000
    table = PrefixEncoder(merges).table(text)
    encoder = CountingEncoder(merges)
    encoder.edited(text, table, len(text), len(text), "yz")
    assert encoder.computed == 2
    encoder.edited(text, table, 2000, 2001, "Q")
    assert encoder.computed < 20


def test_rejects_vocabulary_with_invalid_merge_order():
    with pytest.raises(ValueError, match="not the merge"):
        BpeVocabulary.of([*(bytes([byte]) for byte in range(256)), b"abc"])


def test_stored_encodings_support_appends_and_edits(spark, merges):
    docs = spark.createDataFrame(
        [(1, "naïve token"), (2, None), (3, "it'")], ["doc_id", "text"]
    )
    editable_df = tokenization.encode_editable(docs, merges)
    appended_df = tokenization.append_texts(
        editable_df, merges, when(col("doc_id") != 2, "s 😀!")
    )
    edited_df = tokenization.edit_texts(appended_df, merges, lit(5), lit(3), lit("ly"))
    texts = ["naïvelykens 😀!", "ly", "it's ly"]
    encode = public_encoding().encode_ordinary
    expected = [(n, text, encode(text)) for n, text in enumerate(texts, 1)]
    assert collect_sorted_rows(edited_df, "doc_id", "text", "ids") == expected


def test_decoding_returns_bytes_or_null(spark, merges):
    valid_ids = public_encoding().encode_ordinary("é😀")
    partial_utf8_id = merges.tokens.index(b"\xc3")
    id_lists = [valid_ids, [partial_utf8_id], [], None, [None], [-1], [60000]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    decoded = [
        value
        for _, value in collect_sorted_rows(tokenization.decode_ids(encoded_df, merges))
    ]
    assert decoded == ["é😀".encode(), b"\xc3", b"", None, None, None, None]


def test_encoding_replaces_invalid_utf8_and_does_not_shuffle(spark, merges):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 'a' AS name, CAST(X'61FF' AS STRING) AS body")
    encoded_df = tokenization.encode_texts(docs, merges, True, "name", "body")
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert collect_sorted_rows(encoded_df, "name", "decoded") == [
        ("a", "a\N{REPLACEMENT CHARACTER}".encode())
    ]

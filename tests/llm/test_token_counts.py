"""Tests for token counts, using the tokenizer library as the reference."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.byte_level import ByteLevelFile, symbols_of
from orderloom.llm.token_counts import count_merges, with_token_counts
from tests.llm import corpus
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\n\t\r\x00\x1c\x85\xa0\N{EN SPACE}\N{IDEOGRAPHIC SPACE}stmdSa19½!.<é中😀",
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "re",
        "ve",
        "ll",
        "the",
        "<|endoftext|>",
        "<|endoftext",
    ],
]


@pytest.fixture(scope="module")
def tokenizer():
    return corpus.library_tokenizer()


@pytest.fixture(scope="module")
def file(spark):
    return ByteLevelFile.read(spark)


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == 0


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(text=st.text())
def test_pre_tokenization_matches_library(tokenizer, file, text):
    unique_pieces, piece_indices, _ = file.pieces(pa.array([text.encode()]))
    expected = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    assert list(map(symbols_of, unique_pieces[piece_indices[:-1]])) == expected


def test_token_counts_match_library(spark, tokenizer):
    texts = corpus.generate_random_strings(EDGE_CASE_FRAGMENTS, 4000, 12)
    texts += [None, "", "a" * 100_001, " " * 50_000, corpus.generate_text(0, 300_000)]
    counts = corpus.collect_by_doc_id(
        with_token_counts(corpus.documents(spark, texts)), "n_tokens"
    )
    assert counts == [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    corpus.assert_only_adds_columns(
        with_token_counts, corpus.make_edge_case_documents(spark, "text"), "n_tokens"
    )
    # A deliberately invalid UTF-8 sequence, constructed for this test.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert with_token_counts(invalid_utf8_df).select("n_tokens").first()[0] == 3


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelFile.read(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_counts_query(spark, tokenizer, medium_dir):
    texts = corpus.stored_texts(medium_dir)
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in enumerate(counts)
    ]
    assert_same_rows(queries.token_counts(spark, medium_dir), expected)

"""Tests for sequence packing: lossless token id round trips and Hilbert curve ordering."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.packing import assemble_sequences, hilbert_indices, pack_documents
from tests.llm import corpus
from tests.llm.test_token_counts import EDGE_CASE_FRAGMENTS
from tests.support import assert_same_rows, sorted_rows


def encode_texts(texts: list) -> list[bytes]:
    encodings = corpus.library_tokenizer().encode_batch([text or "" for text in texts])
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_indices(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_reconstruct_documents_and_fill_sequences(spark, many_partitions):
    texts = [
        *corpus.generate_random_strings(EDGE_CASE_FRAGMENTS, 500, 30),
        *["a copy"] * 300,
        None,
        corpus.generate_text(0, 50_000),
    ]
    pieces = pack_documents(
        corpus.documents(spark, texts), end_id=1, sequence_tokens=100
    )
    rows = pieces.orderBy("sequence_id", "offset").collect()
    reconstructed = [b""] * len(texts)
    global_offset = 0
    expected = encode_texts(texts)
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(global_offset, 100)
        assert row.offset + row.length <= 100 and len(row.ids) == 4 * row.length > 0
        assert 4 * row.start == len(reconstructed[row.doc_id])
        assert 4 * row.doc_tokens == len(expected[row.doc_id])
        reconstructed[row.doc_id] += row.ids
        global_offset += row.length
    assert reconstructed == expected
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(rows))


@pytest.mark.parametrize(
    "words, last", [(9, [257, 1]), (10, [257, 257, 1, 0, 0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    pieces = pack_documents(
        corpus.documents(spark, [" a" * words]), end_id=1, sequence_tokens=8
    )
    sequences = assemble_sequences(pieces, pad_id=0, sequence_tokens=8).orderBy(
        "sequence_id"
    )
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences.collect()]
    assert actual == [[257] * 8, last]


def test_documents_are_grouped_by_topic_regardless_of_partitioning(spark):
    topics = [
        " red blue green pink",
        " cat dog bird fish",
        " one two six ten",
        " tea rice egg pie",
    ]
    texts = [
        topics[n % 4] * 20 + noise
        for n, noise in enumerate(
            corpus.generate_random_strings([" and", " of", " it"], 200, 3)
        )
    ]
    docs = corpus.documents(spark, texts)
    pieces = pack_documents(docs, end_id=1).orderBy("sequence_id", "offset").collect()
    topic_changes = sum(
        prev.doc_id % 4 != curr.doc_id % 4 for prev, curr in pairwise(pieces)
    )
    assert topic_changes < 20
    assert_same_rows(pack_documents(docs.repartition(7), end_id=1), pieces)


def test_handles_edge_case_rows(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_edge_case_documents(spark, "two words")
    )
    expected_lengths = [(1, 3), (1, 2), (None, 3), (None, 1), (2, 1), (3, 1)]
    pieces = pack_documents(docs.union(docs), end_id=1).collect()
    assert_same_rows([(row.doc_id, row.length) for row in pieces], expected_lengths * 2)
    assert len({row.offset for row in pieces}) == 12
    assert pack_documents(docs.limit(0), end_id=1).collect() == []


def test_packed_pieces_query_matches_reference_tokenizer(spark, small_dir):
    encoded_docs = encode_texts(corpus.stored_texts(small_dir))
    pieces = sorted_rows(queries.packed_pieces(spark, small_dir))
    assert sum(4 * piece[2] for piece in pieces) == sum(map(len, encoded_docs))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )

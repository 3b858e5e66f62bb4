"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm import queries
from orderloom.llm.decontamination import (
    WuManber,
    drop_contaminated,
    with_benchmark_overlap,
)
from tests.llm import corpus
from tests.support import assert_matches_reference_sql, frame

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("window, part_bytes", [(10, 10**6), (4, 10**6), (6, 500)])
def test_overlap_matches_brute_force(spark, window, part_bytes):
    fragments = ["a ", "A, ", "b\n", "b_", "É ", "é ", "7-"]
    items = [
        (n, text)
        for n, text in enumerate(corpus.generate_random_strings(fragments, 40, 25))
        if len(text) > 6
    ]
    items += [
        items[0],
        (items[1][0], "Lonely"),
        (None, "no name"),
        (90, None),
        (91, " ... "),
    ]
    texts = corpus.generate_random_strings(
        [*fragments, *(text for _, text in items[:3])], 150, 40, seed=1
    )
    texts += [
        None,
        "",
        "LONELY!",
        "no",
        "name",
        "it has no name",
        "a " * 20_000 + items[2][1],
    ]
    result = with_benchmark_overlap(
        corpus.documents(spark, texts),
        frame(spark, ITEM_SCHEMA, items),
        window_words=window,
        part_bytes=part_bytes,
    )
    expected = [brute_force_overlap(text, items, window) for text in texts]
    assert list(map(tuple, corpus.collect_by_doc_id(result, "overlap"))) == expected


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1000, size=(500, 10))
    words = rng.integers(1000, size=100_000)
    words[777:787] = patterns[42]
    matcher = WuManber(patterns)
    assert [indices.tolist() for indices in matcher.find(words)] == [[777], [42]]
    assert matcher.shifts.mean() > 7
    assert len(matcher.stops(sliding_window_view(words, 10))) < 500


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs = corpus.make_edge_case_documents(spark, "a leak")
    items = frame(spark, ITEM_SCHEMA, [(1, "leak")])
    corpus.assert_only_adds_columns(
        lambda df: with_benchmark_overlap(df, items), docs, "overlap"
    )
    assert drop_contaminated(docs, items).count() == 4
    assert drop_contaminated(docs, items.limit(0)).count() == 6


def test_contamination_query_matches_reference_sql(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir)
    assert not result.where("contaminated").isEmpty()
    assert_matches_reference_sql(
        result, corpus.open_corpus(medium_dir), "benchmark_contamination"
    )

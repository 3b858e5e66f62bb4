"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderloom.llm import queries
from orderloom.llm.index_lists import PostingList
from orderloom.llm.jaccard import JaccardJoin
from tests.llm import corpus
from tests.support import assert_matches_reference_sql, assert_same_rows, frame


def get_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_pairs(texts: list, join: JaccardJoin) -> list[tuple]:
    shingle_sets = [get_shingles(text, join.words) for text in texts]
    return [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= join.percent * len(left | right)
    ]


def brute_force_groups(texts: list, join: JaccardJoin) -> list[tuple]:
    component_ids = list(range(len(texts)))
    for left_id, right_id, *_ in brute_force_pairs(texts, join):
        min_label, max_label = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return [
        (n, len(get_shingles(text, join.words)), component_ids[n])
        for n, text in enumerate(texts)
    ]


def generate_near_duplicates(vocab_size: int) -> list[str]:
    """Generate texts by successive small edits, so many pairs are near any similarity threshold."""
    rng = random.Random(vocab_size)
    texts = [
        corpus.generate_text(size, size, vocab_size)
        for size in (3, 8, 20, 34, 66, 70, 130)
    ]
    while len(texts) < 350:
        words = rng.choice(texts).split()
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        new_words = corpus.generate_text(
            len(texts), rng.randrange(3), vocab_size
        ).split()
        words[position : position + rng.randrange(4)] = new_words
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "join, vocabulary",
    [
        (JaccardJoin(4, 85), 5000),
        (JaccardJoin(slab_tokens=800), 3),
        (JaccardJoin(1, 30), 300),
    ],
)
def test_groups_match_brute_force(spark, many_partitions, join, vocabulary):
    texts = generate_near_duplicates(vocabulary) + [
        None,
        None,
        "",
        " \t",
        " \t",
        "Ab\nC",
        "ab c",
        "É",
        "é",
    ]
    groups = join.groups(corpus.documents(spark, texts)).drop("blob")
    assert_same_rows(groups, brute_force_groups(texts, join))


@pytest.mark.parametrize(
    "join", [JaccardJoin(4, 85), JaccardJoin(2, 70, slab_tokens=800)]
)
def test_pairs_match_brute_force(spark, join):
    texts = list(dict.fromkeys(generate_near_duplicates(40)))
    assert_same_rows(
        join.pairs(corpus.documents(spark, texts)), brute_force_pairs(texts, join)
    )


def test_link_counts_match_brute_force(spark):
    join, texts = JaccardJoin(4, 85), generate_near_duplicates(40)
    texts += texts[:20] + [None, None, "", " ", "only copies", "only copies", "alone"]
    degrees = Counter(
        doc_id for pair in brute_force_pairs(texts, join) for doc_id in pair[:2]
    )
    docs = corpus.with_clashing_columns(corpus.documents(spark, texts))
    assert_same_rows(
        join.link_counts(docs), [(n, degrees[n]) for n in range(len(texts))]
    )
    assert join.link_counts(docs.limit(0)).collect() == []


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"x{n}" for n in range(20)]
    long_text = corpus.generate_text(0, 150_000, 10**9)
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text} {corpus.generate_text(1, 30_000, 10**9)}",
    ]
    groups = JaccardJoin(1, 85).groups(corpus.documents(spark, texts))
    assert corpus.collect_by_doc_id(groups, "component_id") == [0, 0, 2, 3, 3, 5]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_tiles = JaccardJoin._tiles

    def count_tiles(join, families):
        tiles = original_tiles(join, families)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(JaccardJoin, "_tiles", count_tiles)
    texts = [f"{corpus.generate_text(0, 100)} copy{n}" for n in range(3000)]
    groups = JaccardJoin(slab_tokens=1000).groups(corpus.documents(spark, texts))
    assert set(corpus.collect_by_doc_id(groups, "component_id")) == {0}
    assert tile_counts == [0]


def test_posting_list_skips_blocks_by_size_and_position():
    postings = PostingList()
    for member, (size, position) in enumerate(
        [(70, 0), (90, 6), (90, 5), (100, 0), (100, 12)]
    ):
        postings.add(member, size, position)
    assert list(postings.candidates(size=100, rest=100, percent=80)) == [2, 3]
    assert list(postings.candidates(size=100, rest=88, percent=80)) == [2]


def test_handles_edge_case_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A b"),
        (7, "a  b"),
        (7, "c"),
        (None, "d"),
        (8, None),
    ]
    docs = corpus.with_clashing_columns(frame(spark, "doc_id long, text string", rows))
    assert_same_rows(
        JaccardJoin().groups(docs).drop("blob"),
        [
            (5, 1, 5),
            (5, 1, 5),
            (None, 1, 5),
            (7, 1, 5),
            (7, 1, 7),
            (None, 1, None),
            (8, 0, 8),
        ],
    )
    expected = [(*row, *corpus.CLASHING_COLUMNS) for row in [rows[0], *rows[4:]]]
    assert_same_rows(JaccardJoin().keep_one_per_group(docs), expected)
    assert JaccardJoin().groups(docs.limit(0)).collect() == []


def test_near_duplicate_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_reference_sql(
        result, corpus.open_corpus(medium_dir), "near_duplicate_groups"
    )

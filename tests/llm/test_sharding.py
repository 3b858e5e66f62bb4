"""Tests for shard balance, skew from duplicates, and rebalancing via the stored slot map."""

import zlib
from collections import Counter

import pytest

from orderloom.llm import queries
from orderloom.llm.execution import stage
from orderloom.llm.sharding import SlotMap, rebalance_slots, rebalance
from tests.llm import corpus
from tests.support import assert_same_rows


def compute_shard_imbalance(rows: list, num_shards: int) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) == set(range(num_shards))
    return (max(shard_sizes.values()) - min(shard_sizes.values())) / (
        shard_sizes.total() / num_shards
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    spark, store, many_partitions
):
    texts = [corpus.generate_text(n // 2, 5 + n // 2 % 30) for n in range(4000)] + [
        "hot " * 25
    ] * 2000
    docs = stage(corpus.documents(spark, texts))
    rows = rebalance(docs, store, shards=8).manifest(docs).orderBy("doc_id").collect()
    assert compute_shard_imbalance(rows, 8) < 0.01
    assert all(rows[n].shard == rows[n + 1].shard for n in range(0, 4000, 2))
    assert len({row.shard for row in rows[4000:]}) == 8
    for shard in range(8):
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_rebalance_updates_slot_map_and_retains_versions(spark, store):
    docs = stage(
        corpus.documents(
            spark, [corpus.generate_text(n, 5 + n % 30) for n in range(5000)]
        )
    )
    initial_map = rebalance(docs, store, shards=9)
    assert rebalance(docs, store, shards=9) == initial_map and initial_map.version == 1
    expanded_map = rebalance(docs, store, shards=10)
    before, after = (
        slot_map.manifest(docs).orderBy("doc_id").collect()
        for slot_map in (initial_map, expanded_map)
    )
    moved_bytes = sum(
        new.size for old, new in zip(before, after) if old.shard != new.shard
    )
    assert compute_shard_imbalance(after, 10) <= 0.01 and moved_bytes < 0.11 * sum(
        row.size for row in after
    )
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]
    assert (SlotMap.load(store, 1), SlotMap.load(store)) == (initial_map, expanded_map)
    assert SlotMap.load(store, 3) is None


def test_removing_shard_reassigns_only_its_slots():
    assert rebalance_slots(
        [0, 1, 2, 2, 2], [5, 3, 4, 2, 0], shards=2, tolerance=0.01
    ) == [0, 1, 1, 0, 0]


def test_written_shards_round_trip_all_rows(spark, store, tmp_path):
    docs = corpus.make_edge_case_documents(spark, "long " * 500_000)
    slot_map = rebalance(docs, store, shards=3)
    slot_map.write(docs, f"{tmp_path}/shards")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), slot_map.assign(docs))


def test_handles_edge_case_rows(spark, store):
    docs = corpus.make_edge_case_documents(spark, "é")
    assert Counter(rebalance(docs.limit(0), store, 4).shard_of) == dict.fromkeys(
        range(4), 1024
    )
    corpus.assert_only_adds_columns(
        lambda df: rebalance(df, store, 4).assign(df), docs, "virtual_slot", "shard"
    )
    manifest_rows = rebalance(docs, store, 1).manifest(docs.union(docs)).collect()
    assert sorted(row.size for row in manifest_rows) == [8] * 6 + [10] * 4 + [13] * 2
    assert sorted(row.position for row in manifest_rows) == list(range(12))
    with pytest.raises(ValueError, match="slots"):
        rebalance(docs, store, 5000)


def test_balanced_shards_query(spark, medium_dir):
    rows = queries.balanced_shards(spark, medium_dir).orderBy("doc_id").collect()
    encoded_texts = [text.encode() for text in corpus.stored_texts(medium_dir)]
    assert [row[1:4] for row in rows] == [
        (len(data) + 8, zlib.crc32(data), "bytes") for data in encoded_texts
    ]
    assert compute_shard_imbalance(rows, 24) < 0.01

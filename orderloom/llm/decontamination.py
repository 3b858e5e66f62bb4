"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern search.

The patterns are all word n-grams of the benchmark items. A shift table over word blocks determines
how far the search can skip. When the shift is zero, the hash of the last block selects a bucket of
candidate n-grams, which are verified word by word. See Wu and Manber, "A Fast Algorithm for
Multi-Pattern Searching" (1994).

The lookup tables are broadcast and the search runs map-side, so it needs no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blobs import join_lookup, content_hash
from orderloom.llm.execution import map_texts, stage, to_utf8_bytes
from orderloom.llm.text_batches import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    struct_array,
)
from orderloom.operators.frames import union_all, unique_column_name
from orderloom.operators.ordered import OrderedRows

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 16 << 20
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_TYPE = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_BLOCK_WORDS = 3
_LANE_WORDS = 128
# The golden ratio as a 64-bit fraction, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    name: str = "overlap",
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add a struct column describing the n-gram overlap between each ``text`` and a benchmark.

    The benchmark has ``item_id`` and ``text`` columns. The struct contains ``n_words``,
    ``hit_words`` (sorted positions of the words in any matching n-gram) and ``item_ids`` (sorted
    string IDs of the matched items). Words are runs of digits, case-insensitive letters and
    non-ASCII characters. An item shorter than ``window_words`` is treated as a single n-gram.

    A document or item with null or empty text has no words and matches nothing. Items that share
    an ID count as one; an item with a null ID contributes to ``hit_words`` but not ``item_ids``.
    All rows are preserved, including duplicates, and only an existing ``name`` column is replaced.

    At most ``part_bytes`` of the benchmark, plus one item, are collected and broadcast at a time.
    A larger benchmark produces the same result but takes one pass over the documents per chunk.
    """

    def build_overlap_column(chunk_df: DataFrame) -> Column:
        matcher = _BenchmarkMatcher(chunk_df.toArrow(), window_words)
        return map_texts(docs_df.sparkSession, matcher, _OVERLAP_TYPE, F.col("text"))

    first_chunk, *remaining_chunks = _split_benchmark(benchmark_df, part_bytes)
    overlap_df = docs_df.withColumn(name, build_overlap_column(first_chunk))
    if not remaining_chunks:
        return overlap_df

    def find_chunk_hits(chunk_df: DataFrame) -> DataFrame:
        chunk_overlap_df = docs_df.select(
            content_hash("text").alias("blob"),
            F.inline(F.array(build_overlap_column(chunk_df))),
        )
        return stage(chunk_overlap_df.where(F.size("hit_words") > 0).distinct())

    hits_df = union_all(map(find_chunk_hits, remaining_chunks))
    hits_by_blob_df = hits_df.groupBy("blob").agg(
        F.collect_list(F.struct("hit_words", "item_ids"))
    )
    extra_hits_column = unique_column_name("_more", overlap_df)

    def merge_field(field: str) -> Column:
        first_chunk_values = F.col(name)[field]
        merged_values = F.sort_array(
            F.array_union(
                first_chunk_values, F.flatten(F.col(extra_hits_column)[field])
            )
        )
        return F.coalesce(merged_values, first_chunk_values).alias(field)

    overlap = F.struct(
        F.col(name)["n_words"].alias("n_words"),
        merge_field("hit_words"),
        merge_field("item_ids"),
    )
    return (
        join_lookup(
            overlap_df, content_hash("text"), hits_by_blob_df, extra_hits_column
        )
        .withColumn(name, overlap)
        .drop(extra_hits_column)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the other rows unchanged."""
    overlap_column = unique_column_name("_overlap", docs_df)
    overlap_df = with_benchmark_overlap(
        docs_df, benchmark_df, overlap_column, **options
    )
    return overlap_df.where(F.size(F.col(overlap_column)["hit_words"]) == 0).drop(
        overlap_column
    )


def _split_benchmark(benchmark_df: DataFrame, part_bytes: int) -> list[DataFrame]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items_df]
    with_offsets_df = stage(
        OrderedRows.of(items_df, [], ["item_id", "text"])
        .sum_before(before=item_bytes)
        .rows
    )
    return [
        with_offsets_df.where(F.col("before").between(start, start + part_bytes - 1))
        for start in range(0, total_bytes, part_bytes)
    ]


class WuManber:
    """Searches a sequence of word IDs for distinct patterns of equal length."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = max(16, (8 * len(patterns)).bit_length())
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        # Blocks closer to a pattern's end have smaller shifts; write them last to keep the minimum.
        for end in range(self.block, self.length + 1):
            self.shifts[_hash(patterns[:, end - self.block : end], self.bits)] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(words) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(words, self.length)
        starts = self.stops(windows)
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        starts = np.repeat(starts, counts)
        candidates = self.bucketed[concat_ranges(bucket_starts, counts)]
        is_match = (windows[starts] == self.patterns[candidates]).all(axis=1)
        return starts[is_match], candidates[is_match]

    def stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows that the shift table cannot rule out.

        The scan is vectorized: the text is split into lanes whose cursors advance as one array.
        """
        suffixes = windows[:, -self.block :]
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[_hash(suffixes[cursors], self.bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket ID) and prefix hash (order within the bucket) into a key."""
        suffix_hash = _hash(windows[:, -self.block :], self.bits)
        return suffix_hash << 32 | _hash(windows[:, : -self.block], 32)


def _hash(blocks: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(blocks), np.uint64)
    for words in blocks.T:
        hashes = (hashes + words.astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class _BenchmarkMatcher:
    """Matches benchmark n-grams, using one searcher per length so short items don't cap shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        words, offsets = split_words(items["text"].combine_chunks(), _SEPARATORS)
        self.vocabulary = words.unique()
        self.item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = _lookup_indices(items["item_id"].combine_chunks(), self.item_ids)
        word_ids = _lookup_indices(words, self.vocabulary)
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window_words)
        self.searches = []
        for length in np.unique(window_lengths[window_lengths > 0]):
            row_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[row_indices] - length + 1
            windows = sliding_window_view(word_ids, length)[
                concat_ranges(offsets[row_indices], window_counts)
            ]
            patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
            pattern_items = np.repeat(item_indices[row_indices], window_counts)[
                np.argsort(pattern_indices)
            ]
            items_by_pattern = list_array(
                sizes_to_offsets(np.bincount(pattern_indices)), pattern_items
            )
            self.searches.append((WuManber(patterns), items_by_pattern))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, _SEPARATORS)
        word_ids = _lookup_indices(words, self.vocabulary)
        is_hit = np.zeros(len(word_ids), bool)
        doc_item_pairs = [np.empty((0, 2), np.int64)]
        for searcher, items_by_pattern in self.searches:
            starts, pattern_indices = searcher.find(word_ids)
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = starts + searcher.length <= offsets[doc_indices + 1]
            is_hit[starts[within_doc, None] + np.arange(searcher.length)] = True
            doc_indices, pattern_indices = np.unique(
                np.column_stack([doc_indices, pattern_indices])[within_doc], axis=0
            ).T
            pattern_items = items_by_pattern.take(pattern_indices)
            doc_item_pairs.append(
                np.column_stack(
                    [
                        doc_indices[pattern_items.value_parent_indices()],
                        pattern_items.flatten(),
                    ]
                )
            )
        distinct_pairs = np.unique(np.concatenate(doc_item_pairs), axis=0)
        doc_indices, item_indices = distinct_pairs[distinct_pairs[:, 1] >= 0].T
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        positions = hits - np.repeat(offsets[:-1], np.diff(hit_offsets))
        item_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        return struct_array(
            n_words=np.diff(offsets),
            hit_words=list_array(hit_offsets, positions.astype(np.int32)),
            item_ids=list_array(item_offsets, self.item_ids.take(item_indices)),
        )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()

"""Compute a text's set of word shingles as sorted 64-bit hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession

from orderloom.llm.execution import map_texts
from orderloom.llm.text_batches import (
    list_array,
    sizes_to_offsets,
    split_words,
    struct_array,
)

_WHITE_SPACE = b" \t\n\v\f\r"
# The golden ratio as a 64-bit fraction, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(
    spark: SparkSession, text: Column, words: int, share: float = 1.0
) -> Column:
    """Return a struct of the set's ``size`` and its ``tokens`` in the lowest ``share`` of hash space.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words``
    words yields one shingle, and a text with no words yields none.
    """
    highest = min(int(share * 2**64), 2**64 - 1) - 2**63
    shingle_batch = partial(_shingle_sets, words=words, highest=highest)
    return map_texts(
        spark, shingle_batch, "struct<size: bigint, tokens: array<bigint>>", text
    )


def _shingle_sets(texts: pa.Array, words: int, highest: int) -> pa.Array:
    all_words, offsets = split_words(texts, _WHITE_SPACE)
    encoded = all_words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that short texts form one full shingle and no shingle spans two texts.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], words), 0
    )
    shingles = np.zeros(len(padded) - words + 1, np.uint64)
    for position in range(words):
        shingles = (
            shingles + padded[position : position + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + words * np.arange(len(texts))
    shingle_counts = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    set_sizes, sampled_tokens = [], []
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        tokens = np.sort(shingles[start : start + count].view(np.int64))
        is_first_occurrence = np.ones(count, bool)
        is_first_occurrence[1:] = tokens[1:] != tokens[:-1]
        set_sizes.append(np.count_nonzero(is_first_occurrence))
        sampled_tokens.append(tokens[is_first_occurrence & (tokens <= highest)])
    return struct_array(
        size=np.array(set_sizes, np.int64),
        tokens=list_array(
            sizes_to_offsets([len(tokens) for tokens in sampled_tokens]),
            np.concatenate(sampled_tokens),
        ),
    )

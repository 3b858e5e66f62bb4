"""Count byte-pair encoding (BPE) tokens without materializing them.

Each piece starts as a linked list with one symbol per byte. The lowest-ranked adjacent pair is
popped from a heap and merged until no mergeable pair remains. The token count is the initial symbol
count minus the number of merges. No token IDs are looked up or emitted, and there is no shuffle.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.byte_level import ByteLevelFile, PieceCache, symbols_of
from orderloom.llm.execution import map_texts
from orderloom.llm.text_batches import TEXT_TERMINATOR


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, name: str = "n_tokens"
) -> DataFrame:
    """Add the byte-level BPE token count of each row's full ``text``.

    No BOS or EOS token is added, and a special token inside a text counts as one. Null or empty
    text counts as 0. All rows are kept, including duplicates; only the column ``name`` is replaced.
    """
    counter = _TokenCounter(ByteLevelFile.read(docs.sparkSession, tokenizer_path))
    return docs.withColumn(
        name, map_texts(docs.sparkSession, counter, "bigint", F.col("text"))
    )


def count_merges(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count a piece's BPE merges in O(n log n), merging lowest rank first, then leftmost."""
    get_rank = ranks.get
    # The empty symbol is a sentinel for both ends and a tombstone for merged symbols. It never merges.
    symbols = [*piece, ""]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(piece)))
    pair_ranks = enumerate(map(get_rank, pairwise(piece)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        merge_count += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return merge_count


class _TokenCounter:
    def __init__(self, file: ByteLevelFile):
        self.file = file
        self.counts = PieceCache(
            self._count, {TEXT_TERMINATOR: 0} | dict.fromkeys(file.special_ids, 1)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        distinct_pieces, piece_indices, offsets = self.file.pieces(texts)
        counts = np.array(self.counts.of(distinct_pieces), np.int64)
        return pa.array(np.add.reduceat(counts[piece_indices], offsets[:-1]))

    def _count(self, piece: bytes) -> int:
        return len(piece) - count_merges(symbols_of(piece), self.file.merge_ranks)

"""Executor-side step of the Jaccard join: probe the posting lists of one tile of a pivot group.

*Index-level skipping.* A posting list is split into blocks of equal-sized sets, each sorted by the
position of the list's token. Scanning a block stops at the first entry positioned too late to reach
the required overlap, and blocks that fail the length filter are skipped entirely.

*Answer-level skipping.* Each set's distance to the pivot is known, so the distance between two sets
can be derived from just the tokens in which they differ from the pivot.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa

EDGE_SCHEMA = "left bigint, right bigint, shared bigint"


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Return whether the Jaccard similarity is at least ``percent``. Accepts numbers or Columns."""
    return (100 + percent) * overlap >= percent * (size + other_size)


class PostingList:
    """The sets whose prefix contains a given token. Sets must be added in ascending size order."""

    def __init__(self):
        self.sizes: list[int] = []
        self.blocks: list[list[tuple[int, int]]] = []

    def add(self, set_idx: int, size: int, position: int) -> None:
        if not self.sizes or self.sizes[-1] != size:
            self.sizes.append(size)
            self.blocks.append([])
        insort(self.blocks[-1], (position, set_idx))

    def candidates(self, size: int, rest: int, percent: int) -> Iterator[int]:
        """Yield candidate matches for a set with ``rest`` tokens remaining, including this one."""
        for block_idx in range(
            bisect_left(self.sizes, -(-percent * size // 100)), len(self.sizes)
        ):
            min_overlap = -(
                -percent * (size + self.sizes[block_idx]) // (100 + percent)
            )
            if min_overlap > rest:
                return
            entries = self.blocks[block_idx]
            cutoff = bisect_right(
                entries, self.sizes[block_idx] - min_overlap, key=itemgetter(0)
            )
            yield from map(itemgetter(1), entries[:cutoff])


def find_edges_in_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Return the similarity edges between a tile's two ``slab`` blocks, or within its only one.

    If ``spanning``, already connected sets are not compared, so there are fewer edges than sets.
    Sets flagged as ``settled`` start out connected through the pivot.
    """
    columns = tile.sort_by([("size", "ascending"), ("set_id", "ascending")]).to_pydict()
    set_ids = columns["set_id"]
    sizes = columns["size"]
    block_ids = columns["slab"]
    pivot_diffs = list(map(frozenset, columns["difference"]))
    pivot_idx = len(set_ids)
    parents = [
        pivot_idx if matches_pivot else i
        for i, matches_pivot in enumerate(columns["settled"])
    ]
    parents.append(pivot_idx)

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    inverted_index: dict[tuple[int, int], PostingList] = defaultdict(PostingList)
    edges = []
    for set_idx, (size, block_id, entries) in enumerate(
        zip(sizes, block_ids, columns["entries"])
    ):
        other_block_id = sum(columns["tile"][set_idx]) - block_id
        candidates = set()
        for entry in entries:
            if posting_list := inverted_index.get((other_block_id, entry["token"])):
                candidates.update(posting_list.candidates(size, entry["rest"], percent))
        diff = pivot_diffs[set_idx]
        for other_idx in candidates:
            if spanning and find_root(other_idx) == find_root(set_idx):
                continue
            other_diff = pivot_diffs[other_idx]
            distance = len(other_diff) + len(diff) - 2 * len(diff & other_diff)
            overlap = (size + sizes[other_idx] - distance) // 2
            if meets_jaccard_threshold(overlap, size, sizes[other_idx], percent):
                parents[find_root(other_idx)] = find_root(set_idx)
                left, right = sorted((set_ids[set_idx], set_ids[other_idx]))
                edges.append({"left": left, "right": right, "shared": overlap})
        for entry in entries:
            if entry["indexed"]:
                inverted_index[block_id, entry["token"]].add(
                    set_idx, size, size - entry["rest"]
                )
    schema = pa.schema(dict.fromkeys(["left", "right", "shared"], pa.int64()))
    return pa.Table.from_pylist(edges, schema)

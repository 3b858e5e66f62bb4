"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves
in best-bin-first order. The number of leaves to probe is calibrated by running an exact search for
a sample of queries and increasing the number until it reaches the target recall.

Adjacent leaves are grouped into cells. A cell's indexed vectors and queries are both split into
blocks, and each task compares a pair of blocks (a tile), so a skewed leaf spans many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.execution import stage, ship_package
from orderloom.llm.kmeans_tree import KMeansTree
from orderloom.operators.frames import integer_array

SAMPLE_VALUES = 1 << 21
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95
_PROBE_GROWTH_FACTOR = 1.2
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)
_PROBES_TYPE = pa.list_(pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())}))


@dataclass(frozen=True)
class Calibration:
    """The number of ``leaves`` to probe per query, and the ``recall`` measured at that setting."""

    leaves: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A vector index of (``vec_id``, ``embedding``) rows, staged in shared storage with leaf ids.

    Both indexing and search drop rows with a null id, and rows whose vector is null, is all zeros,
    contains a null or non-finite value, or doesn't have the index's most common dimension. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and an empty
    index returns no results.
    """

    rows: DataFrame
    tree: KMeansTree
    leaf_rows: np.ndarray
    dimensions: int
    block_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        leaf_size: int = 32,
        sample_values: int = SAMPLE_VALUES,
        block_rows: int = 2048,
    ) -> "TreeIndex":
        """Index every vector, fitting the tree on a sample of at most ``sample_values`` scalars."""
        ship_package(embeddings.sparkSession)
        length_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, n_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = _deduplicate_vectors(embeddings, dimensions)
        sample = _sample_by_hash(
            vectors, n_rows, max(sample_values // dimensions, 1)
        ).toArrow()
        tree = KMeansTree.fit(
            _to_matrix(sample["vector"], dimensions), branching, leaf_size
        )

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(batch, dimensions)))

        index_df = stage(vectors.withColumn("leaf", assign_leaf("vector")))
        leaf_sizes = np.zeros(tree.leaves, np.int64)
        for leaf, size in index_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(index_df, tree, leaf_sizes, dimensions, block_rows)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Tune the leaves probed to reach ``target_recall`` on up to ``sample_size`` queries."""
        valid_queries = _deduplicate_vectors(queries, self.dimensions)
        sampled_queries = stage(
            _sample_by_hash(valid_queries, valid_queries.count(), sample_size)
        )
        leaf_ranks = {
            vec_id: np.argsort(list(self.tree.best_bin_first(np.array(vector))))
            for vec_id, vector in sampled_queries.collect()
        }
        ground_truth = self._search(sampled_queries, k, self.tree.leaves).collect()
        hit_ranks = np.array(
            [leaf_ranks[row.query_id][row.leaf] for row in ground_truth] or [0]
        )
        n_probes = 1
        while (
            np.mean(hit_ranks < n_probes) < target_recall
            and n_probes < self.tree.leaves
        ):
            n_probes = min(math.ceil(n_probes * _PROBE_GROWTH_FACTOR), self.tree.leaves)
        return Calibration(n_probes, float(np.mean(hit_ranks < n_probes)))

    def search(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``score`` is the exact distance, with ties broken by the smaller id. A query never matches
        the row with its own id. Each query probes ``n_probes`` leaves (calibrated by default), then
        continues if needed until it has seen ``k`` other rows or exhausted the index.
        """
        n_probes = n_probes or self.calibrate(queries, k).leaves
        neighbours = self._search(
            _deduplicate_vectors(queries, self.dimensions), k, n_probes
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        tree = self.tree
        leaf_sizes = self.leaf_rows
        dimensions = self.dimensions
        leaf_cells = (np.cumsum(leaf_sizes) - leaf_sizes) // self.block_rows

        @F.arrow_udf("array<struct<cell: int, leaves: array<int>>>")
        def assign_probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for query in _to_matrix(batch, dimensions):
                    yield pa.array(
                        [
                            _select_probes(
                                tree, leaf_sizes, leaf_cells, query, n_probes, k
                            )
                        ],
                        _PROBES_TYPE,
                    )

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _nearest_in_tile(query_block, index_block, dimensions, k)

        probes_df = stage(
            queries.select("vec_id", "vector", F.inline(assign_probes("vector")))
        )
        index_df = self.rows.withColumn(
            "cell", integer_array(leaf_cells)[F.col("leaf")]
        )
        # Safe to broadcast: one row per cell, so the size is bounded by the number of leaves.
        grid = F.broadcast(
            self._blocks(probes_df, "across").join(
                self._blocks(index_df, "down"), "cell"
            )
        )
        tile_keys = ["cell", "across", "down"]
        candidates = (
            _replicate_to_tiles(probes_df.join(grid, "cell"), "across", "down")
            .groupBy(*tile_keys)
            .cogroup(
                _replicate_to_tiles(
                    index_df.join(grid, "cell"), "down", "across"
                ).groupBy(*tile_keys)
            )
            .applyInArrow(
                search_tile, "query_id bigint, vec_id bigint, score double, leaf int"
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    def _blocks(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / self.block_rows).alias(output_col)
        )


def _replicate_to_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
    """Hash rows into this side's blocks and replicate them for each block of the other side."""
    salted_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id", "cell"), F.col(block_col))
    )
    return salted_df.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid)


def _deduplicate_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_embeddings(embeddings).where(
        F.size("vector") == dimensions
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_by_hash(vectors: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows by the hash of their id."""
    unit_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    return (
        vectors.where(unit_hash * n_rows <= 2 * sample_size + 20)
        .orderBy(unit_hash, "vec_id")
        .limit(sample_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, dimensions)


def _select_probes(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    leaf_cells: np.ndarray,
    query: np.ndarray,
    n_probes: int,
    k: int,
) -> list[dict]:
    """Return the leaves to probe for one query, grouped by cell."""
    leaves_by_cell, n_candidates = {}, 0
    for n_probed, leaf in enumerate(tree.best_bin_first(query), 1):
        leaves_by_cell.setdefault(leaf_cells[leaf], []).append(leaf)
        n_candidates += leaf_sizes[leaf]
        if n_probed >= n_probes and n_candidates > k:
            break
    return [{"cell": cell, "leaves": leaves} for cell, leaves in leaves_by_cell.items()]


def _nearest_in_tile(
    query_block: pa.Table, index_block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in this tile, within the leaves it probes."""
    if not (query_block.num_rows and index_block.num_rows):
        return _NEIGHBOUR_SCHEMA.empty_table()
    queries, vectors = (
        _to_matrix(block["vector"], dimensions) for block in (query_block, index_block)
    )
    query_ids, vec_ids = (
        block["vec_id"].to_numpy() for block in (query_block, index_block)
    )
    leaves = index_block["leaf"].to_numpy()
    probes = query_block["leaves"].combine_chunks()
    probe_queries = probes.value_parent_indices().to_numpy()
    probe_leaves = probes.flatten().to_numpy()

    # Ranking by matrix product is subject to rounding error, so shortlist candidates with a
    # tolerance and rerank them by exact distance.
    sq_norms = np.square(vectors).sum(axis=1)
    approx_scores = np.full((len(queries), len(vectors)), np.inf)
    for leaf in np.unique(leaves):
        query_idx = probe_queries[probe_leaves == leaf]
        vec_idx = np.flatnonzero(leaves == leaf)
        approx_scores[np.ix_(query_idx, vec_idx)] = (
            sq_norms[vec_idx] - 2 * queries[query_idx] @ vectors[vec_idx].T
        )
    approx_scores[query_ids[:, None] == vec_ids] = np.inf
    kth = min(k, len(vec_ids)) - 1
    max_sq_norm = sq_norms.max()
    results = []
    for query_id, query, query_scores in zip(query_ids, queries, approx_scores):
        cutoff = np.partition(query_scores, kth)[kth] + 1e-10 * (
            max_sq_norm + query @ query
        )
        candidates = np.flatnonzero((query_scores <= cutoff) & (query_scores < np.inf))
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        order = np.lexsort((vec_ids[candidates], distances))[:k]
        top_k = candidates[order]
        results.append(
            (
                np.full(len(top_k), query_id),
                vec_ids[top_k],
                distances[order],
                leaves[top_k],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )

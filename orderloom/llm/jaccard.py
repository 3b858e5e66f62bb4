"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017), adapted for Spark:

1. Deduplicate identical texts, and prune sets with too many shingles found in no other set.
2. Add each remaining set to the posting lists of its rarest shingles.
3. Choose the most central set of each list as its *pivot*. Full comparisons are only made against
   pivots; every other set is stored as its symmetric difference from the pivot.
4. Probe each pivot's posting lists with positional filtering, and derive each set's matches from
   the pivot's results and the differences (see ``index_lists``).

Nothing is truncated or approximated. Shingles are compared by their 64-bit hashes.

A pivot group (the sets that share a pivot) can be any size, as it is split into bounded tiles. When
clustering, sets that match their pivot are never compared with each other, so cost is linear in the
number of near-duplicates. Only sets that share rare shingles but don't match the pivot cost more.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.blobs import content_hash, select_representative_rows
from orderloom.llm.execution import delete_staged, stage
from orderloom.llm.index_lists import (
    EDGE_SCHEMA,
    meets_jaccard_threshold,
    find_edges_in_tile,
)
from orderloom.llm.shingles import shingle_set
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup
from orderloom.runtime import get_shuffle_partitions

# The prefilter samples this multiple of the number of unique shingles needed to prune a set.
_PREFILTER_MARGIN = 1.5
# Fixed per-set overhead, in tokens, so that tiles stay bounded even when differences are tiny.
_SET_WEIGHT = 100
# A block of fewer than about 100 sets is not worth the task overhead.
_MIN_BLOCK_WEIGHT = 100 * _SET_WEIGHT


@dataclass(frozen=True)
class JaccardJoin:
    """Find near-duplicate documents (``doc_id``, ``text``) by the similarity of their shingle sets.

    Two documents match if their ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. Null text or text with no words matches nothing, not even its exact duplicates.
    Only the text is compared, so ids may be duplicated or null. Other columns are ignored, and
    empty input gives empty output. A task holds at most twice ``slab_tokens`` tokens at a time.
    """

    words: int = 5
    percent: int = 80
    slab_tokens: int = 250_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent runs from 1 to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``blob`` for each input row.

        ``component_id`` is the smallest non-null ``doc_id`` in the row's connected component,
        including its own. ``blob`` is the content hash of the text.
        """
        texts = self._distinct_texts(docs)
        sets = self._sets(docs, texts)
        pivot_groups = self._families(sets)
        roots = connected_components(
            self._links(pivot_groups, spanning=True).select("left", "right")
        )
        members = stage(
            sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
                "blob", "doc_id", F.coalesce("root", "set_id").alias("root")
            )
        )
        min_doc_ids = members.groupBy("root").agg(F.min("doc_id").alias("lowest"))
        member_components = lookup(members, min_doc_ids, "root").select(
            "blob", "lowest"
        )
        text_components = stage(
            texts.join(member_components, "blob", "left").select(
                "blob", "size", F.coalesce("lowest", "doc_id").alias("lowest")
            )
        )
        delete_staged(texts, sets, pivot_groups, members)
        doc_hashes = docs.select("doc_id", content_hash("text").alias("blob"))
        return lookup(doc_hashes, text_components, "blob").selectExpr(
            "doc_id",
            "size as n_shingles",
            "if(size > 0, lowest, doc_id) as component_id",
            "blob",
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to a single unchanged row per group, keeping the one with the smallest id."""
        representatives = (
            self.groups(docs).where("doc_id <=> component_id").select("blob", "doc_id")
        )
        return select_representative_rows(
            docs, stage(representatives.distinct()), "doc_id"
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all matches of distinct texts: ``doc_id``, ``other_id``, ``shared``, ``jaccard``.

        Each text is identified by the smallest id among its exact duplicates, and the smaller id of
        a pair comes first. Unlike ``groups``, the output is quadratic in the group size.
        """
        return self._all_links(docs).selectExpr(
            "if(right_id < left_id, right_id, left_id) as doc_id",
            "if(right_id < left_id, left_id, right_id) as other_id",
            "shared",
            "shared / (left_size + right_size - shared) as jaccard",
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Exact duplicates are counted without being paired. Distinct texts cost as much as ``pairs``.
        """
        size = shingle_set(docs.sparkSession, F.col("text"), self.words, share=0)[
            "size"
        ]
        doc_hashes = stage(
            docs.select(
                "doc_id", content_hash("text").alias("blob"), size.alias("size")
            )
        )
        copy_counts = (
            doc_hashes.where("size > 0")
            .groupBy("blob")
            .agg(F.count("*").alias("copies"))
        )
        symmetric_edges = self._all_links(docs).selectExpr(
            "stack(2, left_blob, right_blob, right_blob, left_blob) as (own, blob)"
        )
        neighbour_counts = lookup(symmetric_edges, copy_counts, "blob").select(
            "own", "copies"
        )
        counts_per_text = (
            copy_counts.selectExpr("blob", "copies - 1 as links")
            .union(neighbour_counts)
            .groupBy("blob")
            .agg(F.sum("links").alias("links"))
        )
        counts_per_doc = lookup(doc_hashes, counts_per_text, "blob", "left")
        return counts_per_doc.selectExpr("doc_id", "coalesce(links, 0) as n_links")

    def _all_links(self, docs: DataFrame) -> DataFrame:
        """Return all edges between distinct texts, with each side's id, size and content hash."""
        sets = self._sets(docs, self._distinct_texts(docs))
        edges = self._links(self._families(sets), spanning=False).distinct()
        vertices = sets.select("set_id", "doc_id", "size", "blob")
        for side in ("left", "right"):
            side_vertices = vertices.toDF(
                side, f"{side}_id", f"{side}_size", f"{side}_blob"
            )
            edges = lookup(edges, side_vertices, side)
        return edges

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's smallest id, set size and tokens sampled by hash range."""
        sample_fraction = _PREFILTER_MARGIN * (100 - self.percent) / 100
        shingles = shingle_set(
            docs.sparkSession, F.col("text"), self.words, sample_fraction
        )
        return stage(
            docs.select(
                content_hash("text").alias("blob"), "doc_id", shingles.alias("found")
            )
            .groupBy("blob")
            .agg(F.min("doc_id").alias("doc_id"), F.first("found").alias("found"))
            .select(
                F.monotonically_increasing_id().alias("text_no"),
                "blob",
                "doc_id",
                "found.*",
            )
        )

    def _sets(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the full shingle sets of the texts that could have a match.

        The number of sampled tokens unique to a set is a lower bound on its total unique tokens.
        That is enough to prune most texts, so their full sets are never shuffled.
        """
        unique_token_counts = (
            texts.select("text_no", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.min("text_no").alias("text_no"), F.count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("text_no")
            .agg(F.count("*").alias("own"))
        )
        candidates = texts.join(unique_token_counts, "text_no", "left").where(
            f"size > 0 and 100 * (size - coalesce(own, 0)) >= {self.percent} * size"
        )
        candidate_keys = stage(candidates.select("blob", "doc_id"))
        shingles = shingle_set(docs.sparkSession, F.col("text"), self.words)
        return stage(
            select_representative_rows(
                docs.select("doc_id", "text"), candidate_keys, "doc_id"
            )
            .select(
                content_hash("text").alias("blob"), "doc_id", shingles.alias("found")
            )
            .select(
                F.monotonically_increasing_id().alias("set_id"),
                "blob",
                "doc_id",
                "found.*",
            )
        )

    def _index_entries(self, sets: DataFrame) -> DataFrame:
        """Build inverted index entries for each set's prefix, with tokens ranked rarest first.

        ``rest`` is the number of tokens from the current one to the end of the set. Matching sets
        share the posting list for their first common token and the smaller set's size bucket. The
        smaller set is ``indexed`` there, meaning it could still match a set of its own size.
        """
        tokens = sets.select("set_id", "size", F.explode("tokens").alias("token"))
        shared_tokens = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .where("holders > 1")
        )
        set_window = Window.partitionBy("set_id")
        size, remaining = F.col("size"), F.col("rest")
        min_match_size = F.expr(f"({self.percent} * size + 99) div 100")
        size_buckets = F.sequence(_size_bucket(min_match_size), _size_bucket(size))
        is_indexed = meets_jaccard_threshold(remaining, size, size, self.percent) & (
            F.col("size_class") == _size_bucket(size)
        )
        reverse_position = F.row_number().over(
            set_window.orderBy(F.desc("holders"), "token")
        )
        return stage(
            lookup(tokens, shared_tokens, "token")
            .withColumn("rest", reverse_position.cast("long"))
            .withColumn(
                "centrality", F.sum(F.log("holders")).over(set_window) / F.sqrt(size)
            )
            .where(remaining >= min_match_size)
            .withColumn("size_class", F.explode(size_buckets))
            .withColumn("indexed", is_indexed)
            .drop("holders")
        )

    def _families(self, sets: DataFrame) -> DataFrame:
        """Return one row per (set, pivot), with its index entries and symmetric ``difference``."""
        entries = self._index_entries(sets)
        posting_keys = ["token", "size_class"]
        is_indexed = F.col("indexed")
        most_central = F.max(F.when(is_indexed, F.struct("centrality", "set_id")))
        posting_lists = (
            entries.groupBy(*posting_keys)
            .agg(
                most_central["set_id"].alias("pivot"),
                F.min(F.when(is_indexed, F.col("size"))).alias("smallest"),
                F.count("*").alias("length"),
            )
            .where("length > 1 and pivot is not null")
        )
        members = (
            lookup(entries, posting_lists, posting_keys)
            .where(
                meets_jaccard_threshold(
                    F.col("rest"), F.col("size"), F.col("smallest"), self.percent
                )
            )
            .groupBy("set_id", "pivot")
            .agg(F.collect_list(F.struct("token", "rest", "indexed")).alias("entries"))
            .join(sets.select("set_id", "size", "tokens"), "set_id")
        )
        pivots = sets.selectExpr(
            "set_id as pivot", "size as pivot_size", "tokens as pivot_tokens"
        )
        symmetric_diff = F.concat(
            F.array_except("tokens", "pivot_tokens"),
            F.array_except("pivot_tokens", "tokens"),
        )
        pivot_diffs = lookup(members, pivots, "pivot").withColumn(
            "difference", symmetric_diff
        )
        pivot_groups = stage(pivot_diffs.drop("tokens", "pivot_tokens"))
        delete_staged(entries)
        return pivot_groups

    def _links(self, pivot_groups: DataFrame, spanning: bool) -> DataFrame:
        """Return all edges or, if ``spanning``, a subset with the same connected components."""
        overlap = F.expr("(size + pivot_size - size(difference)) div 2")
        matches_pivot = meets_jaccard_threshold(
            overlap, F.col("size"), F.col("pivot_size"), self.percent
        )
        pivot_edges = pivot_groups.where(
            matches_pivot & (F.col("set_id") != F.col("pivot"))
        ).select(
            F.least("set_id", "pivot").alias("left"),
            F.greatest("set_id", "pivot").alias("right"),
            overlap.alias("shared"),
        )
        percent = self.percent

        def find_edges(tile: pa.Table) -> pa.Table:
            return find_edges_in_tile(tile, percent, spanning)

        tiles = self._tiles(
            pivot_groups.withColumn("settled", matches_pivot & F.lit(spanning))
        )
        return pivot_edges.union(
            tiles.groupBy("pivot", "tile").applyInArrow(find_edges, EDGE_SCHEMA)
        )

    def _tiles(self, pivot_groups: DataFrame) -> DataFrame:
        """Split pivot groups into blocks (``slab``) and replicate sets to block pairs (``tile``).

        Sets already connected to the pivot (``settled``) get separate blocks, numbered last, which
        are never paired with each other. Work per tile is quadratic, so blocks only reach their
        size limit once a group is large enough to occupy every task.
        """
        weight = F.size("difference") + F.size("entries") + _SET_WEIGHT
        target_weight = (
            F.sum(weight) / get_shuffle_partitions(pivot_groups.sparkSession) ** 0.5
        )
        capacity = F.least(
            F.greatest(target_weight, F.lit(_MIN_BLOCK_WEIGHT)), F.lit(self.slab_tokens)
        )

        def count_blocks(condition: Column) -> Column:
            return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

        block_counts = pivot_groups.groupBy("pivot").agg(
            count_blocks(~F.col("settled")).alias("open"),
            count_blocks(F.col("settled")).alias("closed"),
        )
        block_expr = "if(settled, open + pmod(xxhash64(set_id), closed), pmod(xxhash64(set_id), open))"
        return (
            lookup(pivot_groups, block_counts.where("open > 0"), "pivot")
            .withColumn("slab", F.expr(block_expr))
            .withColumn(
                "other",
                F.expr("explode(sequence(0, open + if(settled, 0, closed) - 1))"),
            )
            .withColumn("tile", F.sort_array(F.array("slab", "other")))
            .select(
                "pivot",
                "tile",
                "slab",
                "set_id",
                "size",
                "settled",
                "entries",
                "difference",
            )
        )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes by powers of two, so that no set is compared with a much larger pivot."""
    return F.length(F.bin(size))

"""Predefined corpus queries over a directory with ``documents``, ``benchmark`` and ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import with_benchmark_overlap
from orderloom.llm.jaccard import JaccardJoin
from orderloom.llm.language import LanguageModel
from orderloom.llm.neighbours import TreeIndex
from orderloom.llm.packing import pack_documents
from orderloom.llm.pii import PiiModel
from orderloom.llm.pii_finders import FINDERS
from orderloom.llm.secret_scan import BASE_RULES, with_secrets
from orderloom.llm.sharding import rebalance
from orderloom.llm.spans import format_spans
from orderloom.llm.token_counts import with_token_counts
from orderloom.sources.extracts import read_table
from orderloom.storage.store import TableStore

END_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "overlap.n_words",
        "bigint(size(overlap.hit_words)) as n_hit",
        "bigint(size(overlap.item_ids)) as n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) as items_sha256",
        "size(overlap.hit_words) > 0 as contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(words=4, percent=85).groups(docs).drop("blob")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context ``limit``."""
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return TreeIndex.build(embeddings).search(
        embeddings.where("vec_id % 100 = 0"), k=10
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, target: str | None = None
) -> DataFrame:
    """Assign each document to a size-balanced shard, with its position in the shard as ``slot``.

    The slot map is stored under ``target``, by default a new work directory. ``grown_shard`` is
    always null: a row's assignment after adding a shard depends on byte sizes, not on its key.
    """
    docs = read_table(spark, data_dir, "documents")
    slot_map = rebalance(docs, TableStore.at(spark, target), shards)
    return slot_map.manifest(docs).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "position as slot",
        "int(null) as grown_shard",
        "virtual_slot",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, END_ID, tokenizer_path=tokenizer_path)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture, holding out 25% for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    return (
        LanguageModel.fit(docs.where(~is_held_out))
        .identify(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            F.col("language.lang").alias("lang_pred"),
            "language.score",
            F.to_json("language.mixture").alias("mixture"),
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the ``certain`` ones."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("found", lambda span: span["certain"])
    kinds = [finder.kind for finder in FINDERS if finder.certain]
    return _summarize_spans(
        PiiModel.fit(docs).find(docs, "found"), certain_spans, kinds
    )


def exposed_secrets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the base rule findings.

    The ledger is stored under ``target``; by default it starts empty in a new work directory.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("found", lambda span: span["kind"].isin(kinds))
    scanned_df = with_secrets(docs, TableStore.at(spark, target), name="found")
    return _summarize_spans(scanned_df, base_spans, kinds)


def _summarize_spans(
    docs: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return docs.select("doc_id", "found", base_spans.alias("base")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )

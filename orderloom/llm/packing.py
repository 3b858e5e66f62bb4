"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and
mapped to a Hilbert curve index. Documents are range-sorted by that index and concatenated, and the
token stream is split into fixed-length sequences. Only the last sequence needs padding.

Texts are tokenized once. The sort and cumulative sum use only keys and lengths. Duplicates share a
key, so they are spread across ranges by id to avoid skew. The result is independent of partitioning.
"""

from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.byte_level import ByteLevelFile, PieceCache, symbols_of
from orderloom.llm.execution import map_texts, stage
from orderloom.llm.text_batches import TEXT_TERMINATOR, list_array, struct_array
from orderloom.operators.ordered import OrderedRows

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
_HASHED_DIMENSIONS = 1021
_CURVE_DIMENSIONS = 6
_CURVE_BITS = 10
_PROJECTION_SEED = 0


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and split them into pieces at sequence boundaries.

    Each document's tokens are followed by ``end_id``; a null or empty text yields only that id. Each
    piece has ``doc_id``, its ``start`` in the document, ``length``, ``ids`` as little-endian 32-bit
    integers, the document's ``doc_tokens`` and ``curve_key``, its ``sequence_id`` and its ``offset``
    in that sequence.

    Ties on the key are broken by id, nulls first. Duplicate rows are packed separately, other
    columns are ignored, and empty input yields no pieces.
    """
    spark = docs.sparkSession
    encoder = _Encoder(ByteLevelFile.read(spark, tokenizer_path), end_id)
    encoded_col = map_texts(
        spark, encoder, "struct<ids: binary, curve_key: bigint>", F.col("text")
    )
    encoded_df = stage(
        docs.select("doc_id", encoded_col.alias("found")).selectExpr(
            "doc_id",
            "found.*",
            f"length(found.ids) div {ID_BYTES} as doc_tokens",
            "xxhash64(found.ids) as content",
        )
    ).selectExpr("*", "_metadata.file_name as file", "_metadata.row_index as file_row")
    row_key = ["file", "file_row"]
    ordered_rows = OrderedRows.of(
        encoded_df.drop("ids"), [], ["curve_key", "doc_id", "content", *row_key]
    )
    offsets_df = ordered_rows.sum_before(place=F.col("doc_tokens")).rows.select(
        *row_key, "place"
    )
    seq_len = int(sequence_tokens)
    sequence_ids_sql = (
        f"sequence(place div {seq_len}, (place + doc_tokens - 1) div {seq_len})"
    )
    return (
        encoded_df.join(offsets_df, row_key)
        .withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .withColumn("start", F.expr(f"greatest(sequence_id * {seq_len} - place, 0)"))
        .withColumn(
            "end", F.expr(f"least((sequence_id + 1) * {seq_len} - place, doc_tokens)")
        )
        .selectExpr(
            "doc_id",
            "start",
            "end - start as length",
            f"substring(ids, start * {ID_BYTES} + 1, (end - start) * {ID_BYTES}) as ids",
            "doc_tokens",
            "sequence_id",
            f"(place + start) % {seq_len} as offset",
            "curve_key",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        sequence_tokens - F.col("length")
    )
    padding = F.unhex(
        F.repeat(F.lit(_serialize_ids([pad_id]).hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def hilbert_indices(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of ``bits``-bit coordinates.

    Uses the transform from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # The interleaved bits now form the Gray code of the key.
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _serialize_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """Encodes a batch of texts into token ids and Hilbert curve keys."""

    def __init__(self, file: ByteLevelFile, end_id: int):
        self.file = file
        special_ids = {TEXT_TERMINATOR: end_id} | file.special_ids
        self.ids = PieceCache(
            self._encode,
            {piece: _serialize_ids([special_ids[piece]]) for piece in special_ids},
        )
        shape = (_HASHED_DIMENSIONS, _CURVE_DIMENSIONS)
        self.projection = np.random.default_rng(_PROJECTION_SEED).choice(
            [-1.0, 1.0], shape
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        distinct_pieces, piece_indices, offsets = self.file.pieces(texts)
        piece_ids = pa.array(self.ids.of(distinct_pieces), pa.binary()).take(
            piece_indices
        )
        ids = pc.binary_join(list_array(offsets, piece_ids), b"")
        return struct_array(ids=ids, curve_key=self._curve_keys(ids))

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.file.content).model

    def _encode(self, piece: bytes) -> bytes:
        return _serialize_ids(
            [token.id for token in self._model.tokenize(symbols_of(piece))]
        )

    def _curve_keys(self, ids: pa.Array) -> np.ndarray:
        hashed_docs = (
            np.frombuffer(doc, "<u4") % _HASHED_DIMENSIONS for doc in ids.to_pylist()
        )
        counts = [
            np.bincount(tokens, minlength=_HASHED_DIMENSIONS) for tokens in hashed_docs
        ]
        # The square root down-weights frequent tokens. Rounding to integers keeps the sums exact,
        # so keys do not depend on batching.
        vectors = np.rint(16 * np.sqrt(counts))
        points = (
            vectors @ self.projection / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        coords = (np.tanh(points) + 1) / 2 * (2**_CURVE_BITS - 1)
        return hilbert_indices(coords, _CURVE_BITS)

"""Language identification for documents that may be multilingual.

Each language is a distribution over hashed byte n-grams, counted over all labelled text. A document
is a mixture in which each short segment comes from one language. Expectation-maximisation estimates
the mixture weights, and a language is selected only if it improves the likelihood by more than a
penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (TACL 2014).

An extra background component, uniform over all n-grams, accounts for text in unknown languages.
Training shuffles only counts, the model size depends only on the number of languages, and
inference needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.execution import map_texts, configure_text_udfs, to_utf8_bytes
from orderloom.llm.text_batches import (
    TEXT_TERMINATOR,
    SPACE,
    iter_slices,
    concat_texts,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from orderloom.operators.frames import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.65

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# The golden ratio as a 32-bit fraction, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of a language's probability mass spread uniformly over all n-grams, seen or unseen.
_SMOOTHING = 0.1
_SEGMENT_BYTES = 32
_ITERATIONS = 8
# Log-likelihood gain required to add a language, on top of half the log of the segment count.
_PENALTY = 4.0
_NON_LETTERS = (
    bytes(byte for byte in range(128) if not chr(byte).isalpha()) + TEXT_TERMINATOR
)
_LETTERS_ONLY = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_MIXTURE_TYPE = "array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with a row of n-gram log-probabilities per language, sorted by name."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

        Raises ``ValueError`` if there are more than ``max_languages`` labels, to bound model size.
        """
        labelled_docs = docs.where(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
        )
        if labelled_docs.select("lang").distinct().count() > max_languages:
            raise ValueError(f"there are more than {max_languages} language labels")
        configure_text_udfs(docs.sparkSession)
        totals = (
            labelled_docs.mapInArrow(
                _count_ngrams, "lang string, bucket bigint, total bigint"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        languages = totals["lang"].unique().sort()
        counts = np.zeros((len(languages), _BUCKETS))
        lang_indices = pc.index_in(totals["lang"], value_set=languages)
        counts[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
            "total"
        ].to_numpy()
        probs = (1 - _SMOOTHING) * counts / counts.sum(axis=1, keepdims=True)
        return cls(
            languages.to_pylist(),
            np.log(probs + _SMOOTHING / _BUCKETS, dtype=np.float32),
        )

    def identify(self, docs: DataFrame, output_col: str = "language") -> DataFrame:
        """Add a struct of ``lang``, ``score`` and ``mixture``, using only each row's full ``text``.

        ``mixture`` lists the selected languages by descending ``share``. ``lang`` is the known
        language with the largest share, with ties broken by likelihood and then by name. ``score``
        is that share, or 0 if the text resembles no known language. Null text and text without
        letters get ``und`` with score 0, as does all text if the model has no languages.
        All rows are preserved, including duplicates. An existing ``output_col`` is overwritten.
        """
        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang"),
            F.lit(0.0).alias("score"),
            F.array().cast(_MIXTURE_TYPE).alias("mixture"),
        )
        if self.languages:
            result_type = (
                f"struct<lang: string, score: double, mixture: {_MIXTURE_TYPE}>"
            )
            inferred = map_texts(
                docs.sparkSession, self._infer, result_type, F.col("text")
            )
            prediction = F.when(F.col("text").rlike(r"\p{L}"), inferred).otherwise(
                prediction
            )
        return docs.withColumn(output_col, prediction)

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Return the unchanged rows whose top known language scores at least ``min_score``.

        If ``languages`` is given, the top language must also be one of them.
        """
        temp_col = unique_column_name("_language", docs)
        is_allowed = F.col(temp_col)["lang"].isin(
            *(self.languages if languages is None else languages)
        )
        condition = is_allowed & (F.col(temp_col)["score"] >= min_score)
        return self.identify(docs, temp_col).where(condition).drop(temp_col)

    def _infer(self, texts: pa.Array) -> pa.Array:
        log_likelihoods, offsets = self._evidence(texts)
        weights = choose_mixtures(log_likelihoods, offsets)[:-1].T
        doc_log_likelihoods = np.add.reduceat(
            log_likelihoods[:-1], offsets[:-1], axis=1
        ).T
        order = np.lexsort((-doc_log_likelihoods, -weights.round(3)))
        weights = np.take_along_axis(weights, order, axis=1).clip(0, 1)
        labels = pa.array(self.languages, pa.string())
        is_selected = weights > 0
        mixture = struct_array(
            lang=labels.take(order[is_selected]), share=weights[is_selected]
        )
        return struct_array(
            lang=labels.take(order[:, 0]),
            score=weights[:, 0],
            mixture=list_array(sizes_to_offsets(is_selected.sum(axis=1)), mixture),
        )

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (component, segment) log-likelihood matrix and each text's segment offset."""
        buckets, offsets = _ngram_buckets(texts)
        n_segments = np.maximum(np.diff(offsets) // _SEGMENT_BYTES, 1)
        starts = concat_ranges(offsets[:-1], n_segments, _SEGMENT_BYTES)
        per_language = [
            np.add.reduceat(log_probs.take(buckets).sum(axis=0), starts)
            for log_probs in self.log_probabilities
        ]
        uniform = (
            -np.log(_BUCKETS) * len(_NGRAM_ORDERS) * np.diff(starts, append=offsets[-1])
        )
        # N-grams overlap, so divide by the number covering each byte to count it only once.
        return np.array([*per_language, uniform]) / sum(
            _NGRAM_ORDERS
        ), sizes_to_offsets(n_segments)


def choose_mixtures(log_likelihoods: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Estimate (component, document) mixture weights from (component, segment) log-likelihoods.

    Uses greedy forward selection: each document starts with its most likely component, then adds
    others by descending weight in the full mixture until the penalised likelihood stops improving.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -100)
    )
    doc_indices = np.arange(len(offsets) - 1)
    component_scores = np.add.reduceat(np.log(likelihoods), offsets[:-1], axis=1)
    best_components = component_scores.argmax(axis=0)
    best_scores = component_scores.max(axis=0)
    best_weights = np.zeros(component_scores.shape)
    best_weights[best_components, doc_indices] = 1
    full_weights, _ = _run_em(likelihoods, offsets, np.ones(component_scores.shape))
    penalty = _PENALTY + np.log(np.diff(offsets)) / 2
    active = np.ones(len(doc_indices), bool)
    for candidate in np.argsort(
        -(full_weights + 2 * best_weights), axis=0, kind="stable"
    )[1:]:
        component_mask = (best_weights > 0).astype(float)
        component_mask[candidate, doc_indices] = 1
        weights, scores = _run_em(likelihoods, offsets, component_mask)
        active &= scores - penalty > best_scores
        if not active.any():
            break
        best_weights[:, active], best_scores[active] = (
            weights[:, active],
            scores[active],
        )
    return best_weights


def _run_em(
    likelihoods: np.ndarray, offsets: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's selected components and return weights and log-likelihoods."""
    n_segments = np.diff(offsets)
    weights = component_mask / component_mask.sum(axis=0)
    for _ in range(_ITERATIONS):
        joint = likelihoods * np.repeat(weights, n_segments, axis=1)
        marginal = joint.sum(axis=0)
        weights = np.add.reduceat(joint / marginal, offsets[:-1], axis=1) / n_segments
    return weights, np.add.reduceat(np.log(marginal), offsets[:-1])


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets.

    Texts are lowercased first, and each run of ASCII non-letters is collapsed to a single space.
    """
    data, offsets = concat_texts(
        pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())
    )
    values = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = values != SPACE
    keep_mask[1:] |= values[:-1] != SPACE
    keep_mask[offsets[:-1][~np.logical_or.reduceat(keep_mask, offsets[:-1])]] = True
    positions = np.flatnonzero(keep_mask)
    values = values[positions].astype(np.uint32)
    offsets = np.searchsorted(positions, offsets)
    ngrams, buckets = values, []
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1]] = int.from_bytes(b" " * (order - 1))
        ngrams = prefixes << 8 | values
        if order in _NGRAM_ORDERS:
            buckets.append(ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS))
    return np.array(buckets, np.intp), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        has_letter = pc.match_substring_regex(
            batch["text"].cast(pa.large_string()), r"\pL"
        )
        for lang in batch["lang"].unique().to_pylist():
            mask = pc.and_(pc.equal(batch["lang"], lang), has_letter)
            for texts in iter_slices(batch["text"].filter(mask)):
                totals[lang] += np.bincount(
                    _ngram_buckets(texts)[0].ravel(), minlength=_BUCKETS
                )
    for lang, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "total": counts[buckets],
            }
        )

"""Detect PII using weak supervision, without labelled examples.

Finders generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts each combination of votes and context features across the corpus. From that fixed-size table,
expectation-maximisation estimates each labeler's reliability, and a logistic classifier is trained
on the resulting labels. The classifier is then applied as a column expression.

Texts are processed row by row using only built-in functions and are never shuffled.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.pii_finders import FINDERS, KINDS, Finder
from orderloom.llm.spans import sort_spans, let, mask_spans, find_matches, prefix_scan
from orderloom.llm.weak_labels import aggregate_votes, fit_logistic
from orderloom.operators.frames import unique_column_name

# Prior estimate of each labeler's accuracy.
LABELER_PRIORS = {
    "strict_form": 0.9,
    "repetition": 0.9,
    "listed": 0.9,
    "unlisted": 0.7,
    "impersonal": 0.9,
    "cue": 0.95,
    "counter_cue": 0.95,
}
# Context features the classifier uses in addition to the votes, as (match field, regex) pairs.
_CONTEXT_FEATURES = {
    "opens_sentence": ("before", r"(?:^|[.!?]\s|\n)\z"),
    "follows_colon": ("before", r":\s*\z"),
    "closes_clause": ("after", r"^(?:[.,;!?\n]|\z)"),
    "precedes_capital": ("after", r"^ \p{Lu}"),
}
# Base rate caps, keyed by ``Finder.certain``. A span from an uncertain finder needs its own positive
# votes, no matter how many of that finder's other spans have them.
_MAX_BASE_RATES = {True: 0.99, False: 0.4}


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler ``reliabilities`` and the PII classifier trained from them.

    The classifier has one bias per finder and one weight per signal (votes, then context features).
    """

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit the model on all candidate spans in the ``text`` column.

        If there are no candidates, the model accepts only ``certain`` spans.
        """
        pattern_rows = sorted(
            docs.select(F.inline(_find_candidates(F.col("text"))))
            .groupBy("finder", "signals")
            .count()
            .collect()
        )
        finder_one_hot = np.eye(len(FINDERS))[[row.finder for row in pattern_rows]]
        signals = np.reshape(
            [row.signals for row in pattern_rows],
            (-1, len(LABELER_PRIORS) + len(_CONTEXT_FEATURES)),
        )
        counts = np.array([row["count"] for row in pattern_rows], float)
        reliabilities, soft_labels = aggregate_votes(
            signals[:, : len(LABELER_PRIORS)],
            finder_one_hot,
            counts,
            guesses=np.array(list(LABELER_PRIORS.values())),
            highest_rates=np.array(
                [_MAX_BASE_RATES[finder.certain] for finder in FINDERS]
            ),
        )
        coefficients = fit_logistic(
            np.hstack([finder_one_hot, signals]), soft_labels, counts
        ).tolist()
        reliability_by_labeler = dict(zip(LABELER_PRIORS, reliabilities.tolist()))
        return cls(
            reliability_by_labeler,
            coefficients[: len(FINDERS)],
            coefficients[len(FINDERS) :],
        )

    def find(self, docs: DataFrame, name: str = "personal_data") -> DataFrame:
        """Add the PII spans (``kind``, ``start``, ``end``, ``certain``) found in each full ``text``.

        Certain spans are well-formed e-mail and IP addresses, card numbers and international phone
        numbers; they are kept regardless of votes, and different kinds may overlap. Other spans are
        kept if the classifier accepts them and they are not nested in another span. Spans are
        sorted by start, then kind.

        A null or empty text has no spans. All rows are preserved, including duplicates; only an
        existing column called ``name`` is overwritten.
        """
        accepted = F.filter(
            _find_candidates(F.col("text")),
            lambda span: span["certain"] | (self._log_odds(span) > 0),
        )
        return docs.withColumn(
            name, sort_spans(_drop_uncertain_nested_spans(accepted), KINDS)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that ``find`` detects in ``text`` with its kind, such as ``[EMAIL]``.

        Overlapping or adjacent spans are merged and use the first span's kind. All rows are
        preserved. Other columns and texts without spans, including null and empty ones, are unchanged.
        """
        spans_column = unique_column_name("_personal_data", docs)
        redacted_text = mask_spans(
            F.col("text"),
            F.col(spans_column),
            lambda span: F.format_string("[%s]", F.upper(span["kind"])),
        )
        return (
            self.find(docs, spans_column)
            .withColumn("text", redacted_text)
            .drop(spans_column)
        )

    def _log_odds(self, span: Column) -> Column:
        terms = (span["signals"][i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.biases)[span["finder"]])


def _find_candidates(text: Column) -> Column:
    """Return all candidate spans, with ``finder``, ``start``, ``end``, ``certain`` and ``signals``."""

    def run_finder(finder_index: int, finder: Finder) -> Column:
        def build_candidate(match: Column) -> Column:
            votes = _apply_labelers(finder, match)
            features = (
                match[field].rlike(pattern).cast("int")
                for field, pattern in _CONTEXT_FEATURES.values()
            )
            return F.struct(
                F.lit(finder_index).alias("finder"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (F.lit(finder.certain) & (votes["strict_form"] > 0)).alias("certain"),
                F.array(
                    *(votes[labeler] for labeler in LABELER_PRIORS), *features
                ).alias("signals"),
            )

        return F.transform(find_matches(text, finder.pattern), build_candidate)

    candidates_by_hint = [
        F.when(
            text.rlike(hint), F.concat(*(run_finder(*entry) for entry in group))
        ).otherwise(F.array())
        for hint, group in groupby(
            enumerate(FINDERS), key=lambda indexed_finder: indexed_finder[1].hint
        )
    ]
    return F.concat(*candidates_by_hint)


def _apply_labelers(finder: Finder, match: Column) -> dict[str, Column]:
    """Return each labeler's vote on a match: 1 for PII, -1 for not PII, 0 to abstain."""

    def regex_indicator(field: str, pattern: str | None) -> Column:
        return match[field].rlike(pattern).cast("int") if pattern else F.lit(0)

    well_formed = finder.check(match["value"]) if finder.check else F.lit(None)
    in_gazetteer = regex_indicator("value", finder.listed)
    return {
        "strict_form": F.coalesce(2 * well_formed.cast("int") - 1, F.lit(0)),
        "repetition": -regex_indicator(
            "value", r"^(\p{L}++) \1$|^\D*+(\d)(?:\D*+\2)++$"
        ),
        "listed": in_gazetteer,
        "unlisted": in_gazetteer - 1 if finder.needs_listing else F.lit(0),
        "impersonal": -regex_indicator("value", finder.impersonal),
        "cue": regex_indicator("before", finder.cue),
        "counter_cue": -regex_indicator("before", finder.counter_cue),
    }


def _drop_uncertain_nested_spans(candidates: Column) -> Column:
    """Convert candidates to spans, dropping uncertain ones nested inside another span."""
    kinds = F.lit([finder.kind for finder in FINDERS])
    sorted_entries = F.sort_array(
        F.transform(
            candidates,
            lambda span: F.struct(
                F.array(
                    span["start"], -span["end"], -span["certain"].cast("int")
                ).alias("order"),
                F.struct(
                    kinds[span["finder"]].alias("kind"),
                    *(
                        span[field].alias(field)
                        for field in ("start", "end", "certain")
                    ),
                ).alias("span"),
            ),
        )
    )

    def drop_nested(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["certain"]
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            ),
        )

    return let(F.transform(sorted_entries, lambda entry: entry["span"]), drop_nested)

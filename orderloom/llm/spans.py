"""Find regex matches and their positions using column expressions that run entirely in the JVM.

A span is a struct of ``kind``, ``start`` and ``end`` (exclusive), as zero-based code point offsets.
"""

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "struct<kind: string, start: int, end: int>"
# The first control character delimits matches; the second replaces any delimiter already in the text.
_FENCE, _STAND_IN = "\x01", "\x02"
_CONTEXT_CHARS = 32
# A fixed-width encoding maps character indices directly to byte offsets. Decoding strips one
# leading byte order mark.
_FIXED_WIDTH = "UTF-32"
_CHAR_BYTES = 4
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise recompute it at each reference inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return let(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern in a text of any length.

    Each match has ``start``, ``end`` and ``value``, plus a short context of unmatched text
    ``before`` and ``after`` it.
    """
    sanitized_text = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
    # Unmatched and matched segments alternate; the cumulative sum of their lengths gives the offsets.
    segments = F.split(
        F.regexp_replace(sanitized_text, pattern, f"{_FENCE}$0{_FENCE}"), _FENCE
    )

    def build_matches(parts: Column, ends: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1
        )
        return F.transform(
            match_indices,
            lambda i: F.struct(
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                parts[i].alias("value"),
                F.substring(parts[i - 1], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(parts[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.length(part))
        return let(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: build_matches(parts, ends),
        )

    return let(segments, locate_matches)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by their kind's position in ``kinds``. Extra fields are preserved."""
    kind_order = F.array(*map(F.lit, kinds))
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.array_position(kind_order, span["kind"]).alias("rank"),
            span.alias("span"),
        ),
    )
    return F.transform(F.sort_array(keyed_spans), lambda entry: entry["span"])


def mask_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with its ``label``. Spans must be sorted by start.

    Overlapping or adjacent spans are merged and use the first span's label. The text is read once
    regardless of the number of spans, and is returned unchanged if there are none.
    """

    def build_masked_text(
        encoded: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                encoded, start * _CHAR_BYTES + 1, (end - start) * _CHAR_BYTES
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), _FIXED_WIDTH)

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            starts_group = (i == 0) | (span["start"] > prev_end)
            return F.when(
                starts_group, F.concat(slice_text(prev_end, span["start"]), label(span))
            )

        suffix = slice_text(
            F.array_max(max_ends), (F.length(encoded) / _CHAR_BYTES).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def mask(sorted_spans: Column) -> Column:
        encoded = F.encode(text, _FIXED_WIDTH)
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        masked_text = let(
            encoded,
            lambda data: let(
                max_ends, lambda ends: build_masked_text(data, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )

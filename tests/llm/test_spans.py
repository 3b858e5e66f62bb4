"""Tests for span masking against a character-by-character reference implementation."""

import random

from pyspark.sql import functions as F

from orderloom.llm.spans import SPAN_TYPE, mask_spans, find_matches
from tests.llm import corpus
from tests.support import frame


def mask_all(spark, cases: list[tuple]) -> list:
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs = frame(spark, f"doc_id long, text string, spans array<{SPAN_TYPE}>", rows)
    masked_text = mask_spans(F.col("text"), F.col("spans"), lambda span: span["kind"])
    return corpus.collect_by_doc_id(docs.withColumn("text", masked_text), "text")


def mask_by_character(text: str, spans: list[tuple]) -> str:
    kinds = [None] * len(text)
    for kind, start, end in reversed(spans):
        kinds[start:end] = [kind] * (end - start)
    return "".join(
        ("" if previous_kind else kind) if kind else character
        for character, kind, previous_kind in zip(text, kinds, [None, *kinds])
    )


def test_masking_matches_reference_for_random_spans_in_multibyte_text(spark):
    rng, cases = random.Random(0), []
    for _ in range(300):
        text = "".join(rng.choices("aé語😀\ufeff\x00\n", k=rng.randrange(1, 30)))
        starts = sorted(rng.choices(range(len(text)), k=rng.randrange(5)))
        ends = [min(start + rng.randrange(1, 7), len(text)) for start in starts]
        cases.append((text, list(zip("WXYZ", starts, ends))))
    assert mask_all(spark, cases) == [mask_by_character(*case) for case in cases]


def test_texts_without_spans_are_unchanged(spark):
    assert mask_all(spark, [(None, []), ("", []), ("a", None)]) == [None, "", "a"]


def test_masks_long_text_with_many_spans(spark):
    text = F.repeat(F.lit("é😀 1234 "), (F.col("id") + 100_000).cast("int"))
    result = mask_spans(text, find_matches(text, "[0-9]+"), lambda span: F.lit("#"))
    assert spark.range(1).select(result).first()[0] == "é😀 # " * 100_000


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # Deliberately malformed UTF-8: an invalid byte and a truncated multibyte character.
    docs = frame(spark, "data binary", [(b"\xff a \xe8\xaa 1234 b",)])
    text = F.col("data").cast("string")
    result = mask_spans(text, find_matches(text, "[0-9]+"), lambda span: F.lit("#"))
    assert docs.select(result).first()[0] == "\ufffd a \ufffd # b"

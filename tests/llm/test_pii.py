"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.pii import PiiModel
from orderloom.llm.weak_labels import aggregate_votes, fit_logistic
from tests.llm import corpus
from tests.support import assert_same_rows, executed_plan, frame


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_all(docs):
    return PiiModel.fit(docs).find(docs)


def find_pii_spans(spark, texts: list) -> list:
    return corpus.collect_by_doc_id(
        find_all(corpus.documents(spark, texts)), "personal_data"
    )


def test_certain_spans_match_reference_rules(spark):
    fragments = [
        *"@@...  --+_(a😀\n\x01",
        "0",
        "1.",
        "25.",
        "0255.",
        "256",
        "4242",
        "+49 ",
        "x@y.z",
    ]
    texts = corpus.generate_random_strings(
        [*fragments, "4242 4242 4242 4242"], 4000, 25
    ) + [None, "a@b.c_d@e.f"]
    detected = [
        [span[:3] for span in spans if span.certain]
        for spans in find_pii_spans(spark, texts)
    ]
    assert detected == list(map(plain_spans, texts))
    assert {span[0] for spans in detected for span in spans} == set(REFERENCE_RULES)


def test_detects_pii_in_very_long_texts(spark):
    prefixes = [
        "a" * 10**6 + " @",
        "1 " * 10**5,
        "1" * 10**6,
        "A" + "a" * 10**6 + " B",
        "+1" * 10**4,
    ]
    texts = [f"{prefix}, a@b.c" for prefix in prefixes] + [
        "a@b.c, " * 30_000,
        "a@b" + ".c" * 10**5,
    ]
    detected = find_pii_spans(spark, texts)
    assert list(map(len, detected)) == [1, 1, 1, 1, 1, 30_000, 1]
    assert [spans[-1].end for spans in detected] == [
        len(text.rstrip(", ")) for text in texts
    ]


def test_classifier_adds_spans_supported_by_weak_labels(spark):
    cases = {
        "Please ask Mary Johnson about it.": [("name", "Mary Johnson")],
        "Contact John Smith today": [("name", "John Smith")],
        "Dear Mr. Xavier Quill, welcome": [("name", "Xavier Quill")],
        "call me on (415) 555-0134 tonight": [("phone", "(415) 555-0134")],
        "phone: 4155550134": [("phone", "4155550134")],
        "call +1 (415) 555-0134": [("phone", "+1 (415) 555-0134")],
        "her SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "he lives at 12 Elm Street now": [("address", "12 Elm Street")],
        "write to jo [at] mail [dot] test": [("email", "jo [at] mail [dot] test")],
        "we flew to New York for the Annual Meeting": [],
        "Quarterly Report 3 Key Findings": [],
        "order number 4155550134, part 900-00-1234": [],
        "it ran at 1700000000 and said Bla Bla": [],
    }
    detected = find_pii_spans(spark, list(cases))
    for (text, expected), spans in zip(cases.items(), detected):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([1, -1], 20_000, p=[0.3, 0.7])
    votes = true_labels[:, None] * np.where(
        rng.random((20_000, 5)) < true_accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes[:10_000], axis=0, return_counts=True)
    ones = np.ones((len(patterns), 1))
    accuracies, labels = aggregate_votes(
        patterns, ones, counts, np.full(5, 0.75), np.array([0.99])
    )
    assert accuracies == pytest.approx(true_accuracies, abs=0.03)
    bias, *weights = fit_logistic(np.hstack([ones, patterns]), labels, counts)
    held_out = votes[10_000:]
    expected = true_labels[10_000:] > 0
    majority_accuracy = np.mean((held_out.sum(axis=1) > 0) == expected)
    assert (
        np.mean((held_out @ weights + bias > 0) == expected) > majority_accuracy + 0.03
    )


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs = corpus.make_edge_case_documents(spark, "Mary Johnson at a@b.test")
    corpus.assert_only_adds_columns(find_all, docs, "personal_data")
    untrained_spans = (
        PiiModel.fit(docs.limit(0)).find(docs).selectExpr("inline(personal_data)")
    )
    assert_same_rows(untrained_spans, [("email", 16, 24, True)] * 2)


def test_redaction_only_replaces_pii_with_type_placeholders(spark):
    cases = {
        "😀 a@b.test from 10.1.2.3": "😀 [EMAIL] from [IP]",
        "Please ask Mary Johnson about it.": "Please ask [NAME] about it.",
        "x@10.1.2.3 or 4242 4242 4242 4242.": "[EMAIL] or [CARD].",
        "clean": "clean",
        "": "",
        None: None,
    }
    rows = [(None, text, "own") for text in cases] * 2
    docs = frame(spark, "doc_id long, text string, _personal_data string", rows)
    docs = corpus.with_clashing_columns(docs)
    model = PiiModel.fit(docs)
    expected = [
        (None, text, "own", *corpus.CLASHING_COLUMNS) for text in cases.values()
    ] * 2
    assert_same_rows(model.redact(docs), expected)
    assert model.redact(docs.limit(0)).collect() == []


def test_personal_data_query_matches_reference_without_python_udfs_or_shuffles(
    spark, medium_dir
):
    expected = []
    for doc_id, spans in enumerate(map(plain_spans, corpus.stored_texts(medium_dir))):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = queries.personal_data(spark, medium_dir)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Exchange", executed_plan(result))

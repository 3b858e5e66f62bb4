"""Tests for language identification: held-out accuracy, mixed and undetermined languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.language import LanguageModel, choose_mixtures
from orderloom.sources.extracts import read_table
from tests.llm import corpus
from tests.support import assert_same_rows, frame

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", " ", " "],
    "bb": ["sch", "ür", "ei", "ng", "ab", " ", " "],
    "cc": ["жа", "ро", "ми", "ст", "ы", " ", " "],
}


def sample(lang: str, size: int, seed: int = 99) -> str:
    text = "".join(corpus.generate_random_strings(SYLLABLES[lang], size, 4, seed))
    return " ".join(text.split()).encode()[:size].decode(errors="ignore") + " "


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(sample(lang, 2000, seed), lang) for lang in SYLLABLES for seed in range(5)]
    rows += [(None, "dd"), ("123", "dd"), (sample("aa", 100), None)]
    return LanguageModel.fit(frame(spark, "text string, lang string", rows))


def identify_languages(spark, model, texts) -> list:
    return corpus.collect_by_doc_id(
        model.identify(corpus.documents(spark, texts)), "language"
    )


def test_recovers_mixture_proportions(spark, model):
    mixtures = [{"aa": 1.0}, {"bb": 0.7, "aa": 0.3}, {"cc": 0.5, "aa": 0.4, "bb": 0.1}]
    texts = [
        "".join(sample(lang, int(4000 * mixture[lang])) for lang in mixture)
        for mixture in mixtures
    ]
    for prediction, expected in zip(identify_languages(spark, model, texts), mixtures):
        assert [component.lang for component in prediction.mixture] == list(expected)
        assert dict(prediction.mixture) == pytest.approx(expected, abs=0.02)
        assert (prediction.lang, prediction.score) == prediction.mixture[0]
    assert (
        corpus.collect_by_doc_id(
            model.keep_identified(corpus.documents(spark, texts)), "text"
        )
        == texts[:2]
    )


def test_language_is_added_to_mixture_only_if_gain_exceeds_penalty():
    def compute_proportions(gain: float) -> list[float]:
        log_likelihoods = np.array([[0.0] * 19 + [-gain], [-30.0] * 19 + [0.0]])
        return choose_mixtures(log_likelihoods, np.array([0, 20]))[:, 0].tolist()

    assert compute_proportions(8) == [1, 0]
    assert compute_proportions(30) == pytest.approx([0.95, 0.05])


def test_prediction_uses_full_text(spark, model):
    texts = [sample("aa", 50_000) + sample("bb", 50_000) * 30, "KALO", "Жа"]
    assert [
        prediction.lang for prediction in identify_languages(spark, model, texts)
    ] == ["bb", "aa", "cc"]


def test_texts_in_no_known_language_score_zero_and_are_dropped(spark, model):
    texts = [
        None,
        "",
        "12 + 3 — 😀",
        "完全に別の言語で書かれた文章です" * 9,
        sample("aa", 300),
    ]
    predictions = identify_languages(spark, model, texts)
    assert model.languages == ["aa", "bb", "cc"]
    assert predictions[:3] == [("und", 0, [])] * 3
    assert predictions[3].lang in model.languages and predictions[3].score == 0
    docs = corpus.documents(spark, texts)
    assert corpus.collect_by_doc_id(model.keep_identified(docs), "text") == texts[4:]
    assert model.keep_identified(docs, languages=["bb"]).isEmpty()


def test_handles_edge_case_rows_ties_and_empty_training_data(spark, model):
    corpus.assert_only_adds_columns(
        model.identify, corpus.make_edge_case_documents(spark, "kalo"), "language"
    )
    tied_df = frame(spark, "text string, lang string", [("same", "y"), ("same", "x")])
    assert (
        identify_languages(spark, LanguageModel.fit(tied_df), ["same"])[0].lang == "x"
    )
    assert identify_languages(spark, LanguageModel.fit(tied_df.limit(0)), ["same"]) == [
        ("und", 0, [])
    ]
    with pytest.raises(ValueError, match="labels"):
        LanguageModel.fit(tied_df, max_languages=1)


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_table(spark, medium_dir, "documents")
    predictions = queries.document_languages(spark, medium_dir)
    joined_df = predictions.join(docs, "doc_id")
    is_correct = [
        row.lang == row.lang_pred for row in joined_df.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
    mislabelled_df = joined_df.withColumn(
        "lang", F.expr("if(held_out, 'xx', lang)")
    ).select(docs.columns)
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)

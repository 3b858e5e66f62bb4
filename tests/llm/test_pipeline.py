"""Per-stage and end-to-end tests for the corpus pipeline."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.execution import stage
from orderloom.runtime import shared_folder
from tests.llm import corpus
from tests.llm.test_language import sample
from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = sample("aa", 3000, seed=1)
    benchmark_text = sample("aa", 200, seed=2)
    frame(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    texts = {
        1: original,
        2: original,
        3: original + "kalo",
        4: None,
        5: "",
        6: "1234 5678",
        7: sample("aa", 900, seed=3) + benchmark_text,
        # Fake password for this test.
        8: sample("aa", 900, seed=4) + "password=madeupmadeup",
        9: sample("aa", 400_000, seed=5),
    }
    rows = [
        (doc_id, text, "aa", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, sample("aa", 900, seed=6), None, None, None)]
    docs = input_docs = corpus.with_clashing_columns(
        frame(spark, DOCUMENT_SCHEMA, rows)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_ids_by_stage = [[1, 1, 2, 3, 7, 8, 9], [1, 7, 8, 9], [1, 8, 9], [1, 8, 9]]
    for (name, transform), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = stage(transform(spark, docs, str(tmp_path)))
        output_rows = docs.orderBy("doc_id").collect()
        assert docs.dtypes == input_docs.dtypes, name
        assert [row.doc_id for row in output_rows] == [None, *expected_ids], name
        assert all(
            list(row[5:]) == corpus.CLASHING_COLUMNS for row in output_rows
        ), name
    assert output_rows[2].text.endswith("[REDACTED]") and output_rows[2].n_chars == len(
        output_rows[2].text
    )
    packed_lengths = pack(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length")
    tokenizer = corpus.library_tokenizer()
    expected_lengths = {
        row.doc_id: len(tokenizer.encode(row.text)) + 1 for row in output_rows
    }
    assert dict(packed_lengths.collect()) == expected_lengths


def test_each_stage_handles_empty_input(spark, small_dir):
    for name, transform in corpus_pipeline.STAGES:
        assert (
            transform(spark, frame(spark, DOCUMENT_SCHEMA, []), small_dir).collect()
            == []
        ), name


def test_pipeline_packs_most_documents_into_full_sequences(spark, medium_dir):
    packed_df = corpus_pipeline.run(spark, medium_dir)
    assert 750 < packed_df.select("doc_id").distinct().count() < 927
    lengths = (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length"))
        .orderBy("sequence_id")
        .collect()
    )
    assert {row[1] for row in lengths[:-1]} == {2048}


def test_pipeline_leaves_no_intermediate_corpus_copies(spark, small_dir):
    work_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(work_dir.rglob("part-*.parquet"))
    packed_df = corpus_pipeline.run(spark, small_dir)
    new_files = set(work_dir.rglob("part-*.parquet")) - existing_files
    corpus_files = {
        file for file in new_files if {"text", "ids"} & set(pq.read_schema(file).names)
    }
    assert corpus_files == {Path(urlparse(uri).path) for uri in packed_df.inputFiles()}

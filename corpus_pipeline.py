"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve their input columns, including extra columns with any name.
Inputs may contain nulls in any column and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.execution import delete_staged, stage_step
from orderloom.llm.jaccard import JaccardJoin
from orderloom.llm.language import LanguageModel
from orderloom.llm.packing import pack_documents
from orderloom.llm.queries import END_ID
from orderloom.llm.secret_scan import redact_secrets
from orderloom.sources.extracts import read_table
from orderloom.storage.store import TableStore


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least 65% of their text in one of the languages found in ``lang``.

    The language is predicted from the text, so a null or incorrect label does not drop a document.
    Texts that are null or have no letters are dropped. Without training labels, the result is empty.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity over five-word shingles. Duplicate rows are kept
    once. Texts without words are not clustered and are kept.
    """
    return JaccardJoin(words=5, percent=80).keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and update ``n_chars`` for modified texts."""
    return redact_secrets(docs, TableStore.at(spark), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids."""
    return pack_documents(docs, END_ID).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage and reading it back.

    Each staged output is deleted once the next is written, so corpus copies do not accumulate.
    """
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_step(stage_fn, spark, docs, sf_dir)
        if previous_docs is not source:
            delete_staged(previous_docs)
    return docs

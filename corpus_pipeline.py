"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the input table directory. Every stage except the last
returns only the columns of the documents table. Empty input produces empty output. Very long texts are processed
and written in full, without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.llm.corpus import DOCUMENT_COLUMNS, read_table
from swellframe.llm.decontamination import drop_leaks
from swellframe.llm.jaccard_join import drop_near_duplicates
from swellframe.llm.jobs import SOURCE_WEIGHTS, write_and_verify_tokens
from swellframe.llm.language_id import filter_by_language_score, train_language_model
from swellframe.llm.mixing import mix_sources
from swellframe.llm.scaling import stored
from swellframe.session import new_work_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and keep documents written mostly in one of its languages.

    Drops texts that are null, contain no letters or mix languages too heavily. If no row has a ``lang``, only the
    first two checks apply. Rows are not filtered on their own ``lang``, null or not. Duplicates get the same result.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Identical rows count as duplicates. Texts without words are not clustered and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains 80% of a benchmark item's five-word shingles. Null texts are kept."""
    return drop_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the target source weights. Texts without words are dropped."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicate and empty ones, to token files and return the read-back verification.

    Files are written to the new directory set by ``spark.swellframe.tokenFolder``, or by default to one under the
    session's shared directory.
    """
    output_dir = spark.conf.get(
        "spark.swellframe.tokenFolder", None
    ) or new_work_folder(spark, "tokens")
    return write_and_verify_tokens(docs, output_dir)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

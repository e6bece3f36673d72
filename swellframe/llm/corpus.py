"""Helpers for reading corpus tables, normalizing document text and deriving document keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.operators.joins import estimate_size_bytes

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Word delimiters, written for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Normalized document text. Null becomes an empty string, and invalid UTF-8 becomes the replacement character.
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# Composite key that identifies and orders documents, even with null or duplicate ids. Rows with the same id and text
# count as one document, and documents with a null id sort last.
DOCUMENT_KEY = ["_id", "_version"]
NULL_ID_SENTINEL = f"{2**63 - 1}L"
DOCUMENT_KEY_EXPRS = [
    f"coalesce(CAST(doc_id AS BIGINT), {NULL_ID_SENTINEL}) AS _id",
    "xxhash64(doc_id, coalesce(CAST(text AS STRING), '')) AS _version",
]

_MIN_REPARTITION_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``: documents, benchmark or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's `DOCUMENT_KEY`, ``doc_id`` and normalized ``text``."""
    return documents.selectExpr(*DOCUMENT_KEY_EXPRS, "doc_id", f"{TEXT} AS text")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select each row's `DOCUMENT_KEY`, nesting the original row in a ``_columns`` struct to avoid name collisions."""
    return documents.selectExpr(*DOCUMENT_KEY_EXPRS, "struct(*) AS _columns")


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition input read from a few small files so that it uses all cores; return larger inputs unchanged."""
    spark = documents.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = (
        _MIN_REPARTITION_BYTES
        < estimate_size_bytes(documents)
        < n_cores * split_bytes / 2
    )
    return (
        documents.repartition(n_cores)
        if is_small and len(documents.inputFiles()) < n_cores / 2
        else documents
    )

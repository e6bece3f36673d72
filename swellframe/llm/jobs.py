"""Jobs that run each operator with production parameters on a full corpus, read from a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import literal, is_in
from swellframe.llm.chat import digest_chats, format_chats, validate_chats
from swellframe.llm.corpus import TEXT, WHITE_SPACE, repartition_small_input, read_table
from swellframe.llm.decontamination import find_leaks
from swellframe.llm.exact_copies import find_exact_duplicates, normalised_text_sql
from swellframe.llm.importance import sample_by_importance, fit_importance
from swellframe.llm.jaccard_join import cluster_near_duplicates
from swellframe.llm.language_id import identify_languages, train_language_model
from swellframe.llm.license_scan import scan_licenses
from swellframe.llm.license_texts import BASE_PHRASES
from swellframe.llm.line_runs import remove_repeated_lines
from swellframe.llm.mixing import plan_mix
from swellframe.llm.periodic_runs import find_periodic_runs
from swellframe.llm.repeated_passages import remove_repeated_passages
from swellframe.llm.scaling import stored
from swellframe.llm.secret_ledger import BASE_RULES, SecretLedger
from swellframe.llm.token_files import read_tokens, write_tokens
from swellframe.llm.words import NOT_ALPHANUMERIC
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import join_summary
from swellframe.session import new_work_folder

# Weights assigned to sources in code point order, cycling as needed.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# Hold out 20% of the documents from training to evaluate the language model.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, TRUE)"


def report_chats(turns: DataFrame) -> DataFrame:
    """Format and materialize each conversation, then return its digests and turn-order validation result."""
    formatted = stored(format_chats(turns))
    return join_summary(digest_chats(formatted), validate_chats(formatted), ["conv_id"])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans for all rules."""
    scanned = SecretLedger(spark, new_work_folder(spark, "ledger")).scan(
        read_table(spark, data_dir, "documents")
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def format_spans_sql(findings: str) -> str:
        return f"array_join(transform({findings}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_findings = f"filter(findings, span -> {is_in('span.kind', kinds)})"
    counts = (
        f"bigint(size(filter(findings, span -> span.kind = {literal(kind)}))) AS n_{kind}"
        for kind in kinds
    )
    digest = f"sha2({format_spans_sql(base_findings)}, 256) AS base_sha256"
    return scanned.selectExpr(
        "doc_id", *counts, digest, f"{format_spans_sql('findings')} AS spans"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates (ignoring whitespace) is kept, and their digest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = repartition_small_input(documents).selectExpr(
        "doc_id", f"sha2({normalised_text_sql()}, 256) AS text_sha256"
    )
    digests = grouped(digests, ["doc_id"], {"text_sha256": "min(text_sha256)"})
    return join_summary(find_exact_duplicates(documents), digests, ["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with reweighted sources."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matching benchmark items, and maximum containment."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    leak_stats = grouped(
        leaks, ["doc_id"], {"_n_items": "count(1)", "_containment": "max(containment)"}
    )
    return join_summary(documents.select("doc_id"), leak_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "_n_items IS NOT NULL AS contaminated",
        "coalesce(_n_items, 0) AS n_items",
        "coalesce(_containment, 0) AS containment",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of one or more lines, returning each document's remaining text and removed runs."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"), min_lines=1)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and read back the location and checksum of each document's token ids."""
    return write_and_verify_tokens(
        read_table(spark, data_dir, "documents"), new_work_folder(spark, "tokens")
    )


def write_and_verify_tokens(
    documents: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(documents, folder, tokenizer_file, END_OF_DOCUMENT_ID)
    return read_tokens(documents.sparkSession, folder).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, excluding ``held_out`` documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.where(f"NOT {IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte passages found in an earlier document, and hash the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's word similarity to the benchmark, and rank those selected in a 10% importance sample."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_importance(
        documents,
        read_table(spark, data_dir, "benchmark"),
        max_words=1,
        n_buckets=10_000,
    )
    return sample_by_importance(documents, model, share=0.1, min_words=20, seed=2024)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count and positions for the three base licenses, all labels, and top similarity."""

    def labels_sql(matches: str) -> str:
        return f"array_join(sort_array(array_distinct({matches}.label)), ',')"

    base_matches = f"filter(licenses, found -> found.template < {len(BASE_PHRASES)})"
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        f"bigint(regexp_count({TEXT}, {literal(f'[^{NOT_ALPHANUMERIC}]+')})) AS n_words",
        f"bigint(size({base_matches})) AS n_base",
        f"array_min({base_matches}.start) AS first_word",
        f"array_max({base_matches}.start) AS last_word",
        f"{labels_sql(base_matches)} AS base_labels",
        f"{labels_sql('licenses')} AS labels",
        "coalesce(array_max(licenses.similarity), 0D) AS score",
    )


def report_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each row's periodic run count, its longest run, and digests of all runs and of the collapsed text."""
    longest_run = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period)))"
    serialized_runs = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    # Skip single spaces: they are the most common separator and need no replacement.
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    return (
        find_periodic_runs(documents, min_words=12)
        .selectExpr("*", f"{longest_run} AS longest")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "-longest.shortness AS length",
            "longest.period",
            "-1000 * longest.shortness DIV longest.period AS exponent_milli",
            f"sha2({serialized_runs}, 256) AS runs_sha256",
            f"sha2(trim(regexp_replace(collapsed, {literal(whitespace_pattern)}, ' ')), 256) AS collapsed_sha256",
        )
    )

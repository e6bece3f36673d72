"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import pushdown_barrier, literal
from swellframe.llm.corpus import TEXT, WHITE_SPACE, repartition_small_input
from swellframe.llm.scaling import (
    BitmapFilter,
    join_salted_groups,
    add_salt,
    aggregate_salted,
    stored,
)


def normalised_text_sql(ignored: str | None = WHITE_SPACE) -> str:
    """Build SQL that removes the ``ignored`` characters (the body of a regex character class) from the text."""
    return f"regexp_replace({TEXT}, {literal(f'[{ignored}]')}, '')" if ignored else TEXT


def find_exact_duplicates(
    documents: DataFrame, ignored: str | None = WHITE_SPACE, prefix_chars: int = 64
) -> DataFrame:
    """Find exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Texts are duplicates if they are identical after removing the ``ignored`` characters. Each group keeps the document
    whose original text has the most code points, breaking ties by smallest id; ``keep_id`` is that document's id.

    A document has no duplicates if its length is unique, or if the hash of its first ``prefix_chars`` characters is
    unique for that length. Only the remaining documents are reread and fully hashed with SHA-256. No text is shuffled.

    Null and empty texts are equal, and long texts are not truncated. Null ids sort last in ties. Repeated rows are
    duplicates of each other, so at most one is ``kept``. Other columns are ignored, and empty input gives empty output.
    """
    body_sql = pushdown_barrier(_body=normalised_text_sql(ignored))
    texts = repartition_small_input(documents.select("doc_id", "text"))
    fingerprints = stored(
        texts.selectExpr("doc_id", body_sql).selectExpr(
            "doc_id",
            "monotonically_increasing_id() AS _row",
            "octet_length(_body) AS _length",
            f"xxhash64(left(_body, {prefix_chars})) AS _prefix",
        )
    )
    same_length = _rows_with_duplicate_keys(add_salt(fingerprints, "_row"), ["_length"])
    candidate_filter = BitmapFilter(
        _rows_with_duplicate_keys(same_length, ["_length", "_prefix"]), "doc_id"
    )

    unique_docs = candidate_filter.held_back(fingerprints).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "TRUE AS kept"
    )
    hashed = candidate_filter.passing(texts).selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS _row",
        f"length({TEXT}) AS _n_chars",
        f"unhex(sha2({normalised_text_sql(ignored)}, 256)) AS _digest",
    )
    return unique_docs.unionByName(
        _resolve_duplicates_by_digest(add_salt(stored(hashed), "_row"))
    )


def _rows_with_duplicate_keys(salted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_groups = (
        aggregate_salted(salted, keys, {"_size": "count(1)"})
        .where("_size > 1")
        .drop("_size")
    )
    return join_salted_groups(salted, duplicate_groups, keys, "left_semi")


def _resolve_duplicates_by_digest(salted: DataFrame) -> DataFrame:
    canonical_row_sql = (
        "min(struct(-_n_chars AS shortness, doc_id IS NULL AS lacks_id, doc_id, _row))"
    )
    groups = aggregate_salted(
        salted, ["_digest"], {"group_size": "count(1)", "_best": canonical_row_sql}
    )
    return join_salted_groups(salted, groups, ["_digest"]).selectExpr(
        "doc_id", "_best.doc_id AS keep_id", "group_size", "_row = _best._row AS kept"
    )

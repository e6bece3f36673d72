"""Tests for exact deduplication."""

from swellframe.llm.exact_copies import find_exact_duplicates
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df
from tests.support import assert_rows


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows()
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, rows)),
        [row[:4] for row in brute_force.exact_copies(rows)],
    )


def test_distinguishes_texts_with_same_length_and_prefix(spark):
    rows = [
        (1, "a" * 500 + "b"),
        (2, "a" * 500 + "c"),
        (3, "a" * 500 + "c"),
        (4, "a" * 500 + " c"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows), ignored=None)
    assert_rows(
        result_df, [(1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()

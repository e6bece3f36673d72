"""Tests for removing repeated runs of lines."""

import os.path
import random

import pytest

from swellframe.llm.line_runs import (
    remove_repeated_lines,
    build_suffix_array,
    with_common_prefixes,
)
from swellframe.llm.scaling import stored
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df
from tests.support import assert_rows, make_df, rows_of


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(25)] + [
        [1] * 13,
        [1, 2] * 6,
        [1, 2] * 6,
    ]
    rows = [
        (n, 0, pos, len(sequence), sequence[pos - 1] if pos else None, [sequence[pos]])
        for n, sequence in enumerate(sequences)
        for pos in range(len(sequence))
    ]
    lines = make_df(
        spark,
        rows,
        "_id bigint, _version bigint, at int, end int, before bigint, ranks array<bigint>",
    )
    suffixes = sorted((sequences[n][pos:], n, pos) for n, _, pos, *_ in rows)
    expected = [
        (
            rank,
            n,
            pos,
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, n, pos) in enumerate(suffixes)
    ]
    assert_rows(
        with_common_prefixes(build_suffix_array(lines)).select(
            "place", "_id", "at", "lcp"
        ),
        expected,
    )


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_removal_matches_brute_force_on_edge_cases(spark, min_lines):
    rng = random.Random(4)
    lines = ["a", "b", "c", "", " ", "long" * 50, "LONG" * 60]
    rows = make_edge_case_rows() + [
        (2000 + n, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for n in range(25)
    ]
    actual = remove_repeated_lines(make_documents_df(spark, rows), min_lines).drop(
        "runs"
    )
    assert_rows(actual, brute_force.without_repeated_lines(rows, min_lines, 200))


def test_reports_maximal_run_with_source_document(spark):
    rows = [(7, "head\na\nb\nc\nd"), (9, "other\na\nb\n\nc\nd\ntail\nb")]
    actual = rows_of(
        remove_repeated_lines(make_documents_df(spark, rows)).where("doc_id = 9")
    )
    run = {"start": 1, "end": 6, "n_lines": 4, "n_copies": 2, "source_id": 7}
    assert actual == [(9, 8, 5, [run], "other\ntail\nb")]


def test_reports_length_copy_count_and_source_for_runs_up_to_1000_lines(spark):
    rng = random.Random(6)
    lines = [f"line {n}" for n in range(1000)]
    texts = [
        lines,
        ["preface", *lines, "index"],
        lines[:300] + lines[250:700],
        lines[990:] + ["index"],
        ["echo"] * 70,
    ]
    texts += [["header", *rng.choices("abc ", k=rng.randint(0, 6))] for _ in range(300)]
    rows = list(enumerate(map("\n".join, texts)))
    actual = stored(remove_repeated_lines(make_documents_df(spark, rows), min_lines=1))
    assert_rows(
        actual.where("doc_id = 1").selectExpr("inline(runs)"), [(1, 1001, 1000, 2, 0)]
    )
    assert_rows(
        actual.selectExpr("doc_id", "inline(runs)"),
        brute_force.find_maximal_line_runs(rows),
    )
    assert_rows(actual.drop("runs"), brute_force.without_repeated_lines(rows, 1, 200))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()

"""Tests for license scanning by diagonal voting. The documents and their edited notices are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swellframe.llm.alignment import find_approximate_matches
from swellframe.llm.license_scan import scan_licenses
from swellframe.llm.license_texts import NOTICES, Template
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import assert_rows, rows_of


def collect_license_matches(df):
    return rows_of(df.selectExpr("doc_id", "inline(licenses)").drop("template"))


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", min_size=4, max_size=70),
    st.text("abcd", max_size=90),
    st.integers(0, 3),
)
def test_alignment_matches_full_edit_distance_matrix(pattern, words, max_edits):
    assert list(
        find_approximate_matches(pattern, words, max_edits)
    ) == brute_force.approximate_matches(pattern, words, max_edits)


@pytest.mark.parametrize("gram_words", [1, 8])
def test_diagonal_voting_matches_brute_force(spark, any_limits, gram_words):
    rng = random.Random(gram_words)
    notice = " ".join(
        rng.choices("may not use this work but as it is free".split(), k=30)
    )

    def generate_fragment():
        return (
            apply_random_edits(rng, notice, rng.randint(0, 14))
            if rng.random() < 0.6
            else random_text(rng, rng.randint(0, 9))
        )

    rows = [
        (n, " ".join(generate_fragment() for _ in range(rng.randint(1, 5))))
        for n in range(150)
    ]
    expected = [
        (doc_id, start, end, "own", 1 - edits / 30)
        for doc_id, text in rows
        for start, end, edits in brute_force.approximate_matches(
            notice.split(), text.split(), max_edits=6
        )
    ]
    actual = scan_licenses(
        make_documents_df(spark, rows), [Template("own", notice, 0.8)], gram_words
    )
    assert len({row[4] for row in expected}) == 7
    assert_rows(collect_license_matches(actual), expected)


def test_distinguishes_similar_notices_in_code_comments(spark):
    rows = [
        (n, "/* Copyright Someone\n * " + notice.text.upper().replace("\n", "\n * "))
        for n, notice in enumerate(NOTICES)
    ]
    notice_matches = [
        match
        for match in collect_license_matches(
            scan_licenses(make_documents_df(spark, rows))
        )
        if match[2] - match[1] > 9
    ]
    assert_rows(
        [(doc_id, start, *rest) for doc_id, start, _, *rest in notice_matches],
        [(n, 2, notice.label, 1.0) for n, notice in enumerate(NOTICES)],
    )


def test_finds_all_phrase_occurrences_by_exact_word_match(spark):
    rows = [
        (1, "MIT-license mit\nLICENSE. The GNU Lesser General_Public License"),
        (
            2,
            "submit license, mit licenses, mit the license, general public, apache\xa0license, license mit",
        ),
        (3, "mit"),
        (4, "license"),
    ]
    expected = [
        (1, 0, 2, "mit"),
        (1, 2, 4, "mit"),
        (1, 6, 10, "lgpl"),
        (1, 7, 10, "gpl"),
    ]
    assert_rows(
        collect_license_matches(
            scan_licenses(make_documents_df(spark, rows).coalesce(1))
        ),
        [(*row, 1.0) for row in expected],
    )


def test_edge_case_rows_keep_columns_and_are_scanned_independently(spark):
    long_text = random_text(random.Random(0), 200_000) + " Apache License"
    extra_rows = [
        (7000, "mit license"),
        (7000, "mit license"),
        (7000, "x mit license"),
        (None, "cc-by-sa"),
        (7001, long_text),
    ]
    rows = make_edge_case_rows() + extra_rows
    documents = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS licenses", "2 AS _stretches"
    )
    actual = scan_licenses(documents)
    assert actual.columns == [*documents.drop("licenses").columns, "licenses"]
    assert_rows(actual.select("doc_id", "text"), rows)
    expected_positions = [(7000, 0), (7000, 0), (7000, 1), (None, 0), (7001, 200_000)]
    assert_rows(
        [match[:2] for match in collect_license_matches(actual)], expected_positions
    )


def test_empty_input_or_template_list_returns_no_matches(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert_rows(
        scan_licenses(make_documents_df(spark, [(1, "mit license")]), []).select(
            "licenses"
        ),
        [([],)],
    )
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(make_documents_df(spark, []), [Template("mute", "...")])

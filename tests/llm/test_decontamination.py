"""Tests for detecting benchmark contamination in documents."""

import random
from fractions import Fraction

import pytest

from swellframe.llm import decontamination
from swellframe.llm.decontamination import drop_leaks, find_leaks, leaks_per_item
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def make_contaminated_data():
    rng = random.Random(2)
    items = [(n, random_text(rng, rng.randint(8, 90))) for n in range(40)]
    rows = make_edge_case_rows()
    for n in range(160):
        leaked_text = apply_random_edits(rng, rng.choice(items)[1], n % 4)
        leaked_text = (
            leaked_text.upper().replace(" ", ",\n") if n % 5 == 0 else leaked_text
        )
        rows.append(
            (
                2000 + n,
                f"{random_text(rng, rng.choice([0, 30, 2000]))} {leaked_text} {random_text(rng, rng.choice([0, 200]))}",
            )
        )
    rows += [
        (None, items[0][1]),
        (3000, items[1][1]),
        (3000, items[1][1]),
        (3000, "clean"),
    ]
    return rows, [
        *items,
        items[1],
        (None, items[2][1]),
        (50, None),
        (51, ""),
        (52, "one two"),
    ]


def make_items_df(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id bigint, text string"))


def test_find_leaks_matches_brute_force(spark, any_limits):
    rows, items = make_contaminated_data()
    expected = brute_force.find_contamination(rows, items, Fraction(4, 5))
    assert 60 < len(expected) < 160
    assert_rows(
        find_leaks(make_documents_df(spark, rows), make_items_df(spark, items)),
        expected,
    )


def test_drops_only_contaminated_rows(spark):
    rows, items = make_contaminated_data()
    documents_df = make_documents_df(spark, rows)
    clean_df = drop_leaks(
        documents_df, make_items_df(spark, items), min_containment=0.5
    )
    assert clean_df.columns == documents_df.columns
    expected = [
        row
        for row in rows
        if not brute_force.find_contamination([row], items, Fraction(1, 2))
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)


def test_item_shorter_than_shingle_requires_full_match(spark, any_limits):
    # The items and documents are synthetic.
    items = [
        (1, "Who wrote Kato?"),
        (2, "Zebu"),
        (3, "海浪有多高？"),
        (4, "a b c d"),
        (5, "a b c d e f"),
        (6, "?!"),
    ]
    rows = [
        (1, f"{random_text(random.Random(1), 3000)} WHO,\nwrote kato"),
        (2, "zebu, zebu"),
        (3, "问：海浪有多高？答：三米。"),
        (4, "a b c d"),
        (5, "a b c d e f"),
        (6, "kato wrote who?! zebus a b c"),
    ]
    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 4, 1), (5, 5, 2)]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_items_df(spark, items)
    assert_rows(
        find_leaks(documents_df, benchmark_df),
        [(doc_id, item_id, n, n, 1.0) for doc_id, item_id, n in expected],
    )
    assert_rows(drop_leaks(documents_df, benchmark_df).select("doc_id"), [(6,)])


def test_shared_question_stem_generates_no_candidates(spark, monkeypatch):
    # The questions are synthetic.
    rng = random.Random(8)
    stem = "which one of the following statements about the passage above is most likely true"
    items = [
        (n, f"{stem} q{n} {random_text(rng, rng.randint(3, 30))}") for n in range(500)
    ]
    rows = [
        (
            n,
            f"{random_text(rng, 40)} {stem if n >= 30 else items[n % 3][1]} {random_text(rng, 40)}",
        )
        for n in range(2000)
    ]
    original_verify = decontamination._verified
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    leaks_df = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    assert_rows(leaks_df.select("doc_id", "item_id"), [(n, n % 3) for n in range(30)])
    assert candidate_counts == [30]


def test_finds_item_in_unsegmented_text_and_warns_on_common_phrase(spark):
    # The items and documents are synthetic.
    items = [(1, "明天外海的浪有多高"), (2, "The")]
    rows = [
        (0, "请问明天外海的浪有多高呢"),
        (1, "外海的浪明天有多高"),
        *((n, f"the {n}") for n in range(2, 40)),
    ]
    with pytest.warns(UserWarning, match="Item 2 is in 38 of 40 documents"):
        leaks_df = find_leaks(
            make_documents_df(spark, rows), make_items_df(spark, items)
        )
    assert [tuple(row) for row in leaks_per_item(leaks_df).collect()] == [
        (2, 38),
        (1, 1),
    ]


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    rows = [(1, "one two three four five six")]
    assert find_leaks(
        make_documents_df(spark, []), make_items_df(spark, rows)
    ).isEmpty()
    assert (
        drop_leaks(make_documents_df(spark, rows), make_items_df(spark, [])).count()
        == 1
    )

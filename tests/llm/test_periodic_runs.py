"""Tests for periodic run detection using a Re-Pair grammar. The repetitive texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swellframe.llm.grammar import _replace_pairs, re_pair
from swellframe.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from swellframe.llm.words import numbered
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df, random_text
from tests.support import assert_rows, get_physical_plan, rows_of


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word sequence with nested repeats, some of them truncated."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    words = [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 4)
    ]
    return words[: rng.randint(1 + len(words) // 2, len(words))]


def generate_morphic_text(rules: dict[str, str], length: int) -> str:
    text = "a"
    while len(text) < length:
        text = "".join(map(rules.get, text))
    return " ".join(text)


def assert_matches_brute_force(spark, rows, min_words):
    actual = [
        (
            doc_id,
            n_words,
            [tuple(run.values()) for run in runs],
            re.findall(brute_force.WORD_PATTERN, collapsed),
        )
        for doc_id, n_words, runs, collapsed in rows_of(
            find_periodic_runs(make_documents_df(spark, rows), min_words)
        )
    ]
    tokenized = [
        (doc_id, re.findall(brute_force.WORD_PATTERN, text or ""))
        for doc_id, text in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, len(words), *brute_force.periodic_runs(words, min_words))
            for doc_id, words in tokenized
        ],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=80))
def test_grammar_has_single_derivation_with_consistent_rule_expansions(text):
    rules = re_pair(numbered(np.array(text)), np.array([0, len(text)]))
    assert sorted(rules.places + rules.boundary.repeat(rules.n_uses)) == list(
        range(1, len(text))
    )
    assert rules.length.max() == len(text)
    for rule, length in enumerate(rules.length):
        assert (
            len(
                {
                    tuple(text[pos : pos + length])
                    for pos in rules.places_of(np.array([rule]))
                }
            )
            == 1
        )
    unequal_pair_counts = Counter(pair for pair in pairwise(text) if pair[0] != pair[1])
    assert rules.n_uses.max() >= max(unequal_pair_counts.values(), default=1)


def test_long_periodic_run_compresses_to_few_rules():
    assert len(re_pair(np.arange(300_000) % 30, np.array([0, 300_000])).length) < 60


def test_growing_prefixes_need_few_passes_and_preserve_runs(spark):
    def generate_growing_prefixes(n_lines):
        return [word for length in range(1, n_lines) for word in range(length)]

    symbols = np.array(generate_growing_prefixes(600))
    assert len(list(_replace_pairs(symbols, np.ones_like(symbols)))) < 100
    assert_matches_brute_force(
        spark, [(1, " ".join(map(str, generate_growing_prefixes(70))))], 12
    )


@pytest.mark.parametrize("min_words", [2, 12])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(0, 4))) for _ in range(400)
    ]
    texts += [
        generate_morphic_text({"a": "ab", "b": "a"}, 3000),
        generate_morphic_text({"a": "ab", "b": "ba"}, 4096),
    ]
    texts += [
        " ".join(rng.choices("ab", k=3000)),
        "a " * 11,
        "a " * 12,
        "a b c d e f " * 2,
        "a A " * 6,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), min_words)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), 12)


def test_detects_very_long_period_across_entire_document(spark):
    period = random_text(random.Random(1), 150_000)
    ((_, n_words, runs, collapsed),) = rows_of(
        find_periodic_runs(make_documents_df(spark, [(1, f"go {period}\n{period} .")]))
    )
    assert (n_words, runs) == (
        300_002,
        [{"start": 1, "length": 300_000, "period": 150_000}],
    )
    assert collapsed == f"go {period} ."


def test_collapse_preserves_whitespace_and_columns_without_shuffle(spark):
    rows = [
        (1, " Title\n\n" + "buy\tnow " * 7 + "\nEnd é\n"),
        (2, None),
        (2, ""),
        (None, "no  loop\n"),
    ]
    documents = make_documents_df(spark, rows)
    collapsed = collapse_periodic_runs(documents)
    assert collapsed.columns == documents.columns
    assert get_physical_plan(collapsed).count("Exchange") == get_physical_plan(
        documents
    ).count("Exchange")
    assert_rows(
        collapsed.select("doc_id", "text"),
        [(1, " Title\n\nbuy\tnow \nEnd é\n"), *rows[1:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_periodic_runs(make_documents_df(spark, [])).isEmpty()

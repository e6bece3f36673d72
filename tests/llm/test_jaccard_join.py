"""Tests for the prefix tree and the Jaccard similarity join built on it."""

import random
from fractions import Fraction

import numpy as np
import pytest

from swellframe.llm import jaccard_join
from swellframe.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from swellframe.llm.prefix_tree import find_similar_sets
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    "n_tokens, least",
    [(8, Fraction(1, 2)), (30, Fraction(4, 5)), (900, Fraction(17, 20))],
)
def test_prefix_tree_matches_all_pairs_comparison(n_tokens, least):
    rng = random.Random(n_tokens)
    sets = [
        set(rng.sample(range(n_tokens), rng.randint(n_tokens // 2, n_tokens)))
        | {1000 + n // 2}
        for n in range(80)
    ]
    sets += [{5000}, {5001}]
    indexed, probes = np.arange(20, 82), np.arange(60)
    results = find_similar_sets(
        [np.array(sorted(tokens)) for tokens in sets], indexed, probes, least
    )
    pairs = ((a, b) for a in indexed for b in probes if a != b)
    expected = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])
    }
    assert (
        expected
        and {(member, probe) for member, matches in results for probe in matches}
        == expected
    )


@pytest.mark.parametrize(
    "n_words, least, tile_weight",
    [(4, Fraction(17, 20), 400_000), (2, Fraction(1, 2), 3000)],
)
def test_clustering_matches_brute_force_on_edge_cases(
    spark, n_words, least, tile_weight
):
    rng = random.Random(5)
    edit_chain = [random_text(rng, 120)]
    base_text = random_text(rng, 150)
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    rows = make_edge_case_rows() + list(
        enumerate(
            edit_chain[::-1]
            + [apply_random_edits(rng, base_text, n % 4) for n in range(150)],
            2000,
        )
    )
    documents = make_documents_df(spark, rows)
    expected = brute_force.find_near_duplicates(rows, n_words, least)
    assert_rows(
        cluster_near_duplicates(
            documents, n_words, float(least), tile_weight, count_links=True
        ),
        expected,
    )
    # With only two or three sets per tile, most edges are found in the second search pass.
    assert_rows(
        cluster_near_duplicates(documents, n_words, float(least), 700),
        [row[:3] for row in expected],
    )


def test_near_duplicates_are_shuffled_at_most_twice_regardless_of_cluster_size(
    spark, monkeypatch
):
    original_links = jaccard_join._links
    n_shuffled = []
    template = random_text(random.Random(6), 60)

    def links_spy(members, *args):
        n_shuffled[-1] += members.selectExpr("sum(size(tiles))").first()[0]
        return original_links(members, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    original_conf = dict(spark.conf.getAll)
    for n_pages in (1000, 4000):
        n_shuffled.append(0)
        pages = make_documents_df(
            spark, [(n, f"{template} page {n}") for n in range(n_pages)]
        )
        assert_rows(
            cluster_near_duplicates(pages, tile_weight=20_000)
            .groupBy("component_id")
            .count(),
            [(0, n_pages)],
        )
        assert n_pages <= n_shuffled[-1] <= 2 * n_pages
    assert spark.conf.getAll == original_conf


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:20])),
        (2, " ".join(words[:20])),
        (1, " ".join(words[5:])),
        (None, " ".join(words)),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    documents = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows(deduplicated.select("doc_id"), [(1,), (2,), (5,), (6,), (6,)])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()

"""Tests for mixing sources according to target weights."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from swellframe.llm import jobs
from swellframe.llm.corpus import DOCUMENT_KEY_EXPRS, read_table
from swellframe.llm.mixing import mix_sources, plan_mix
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.samples import make_documents_df
from tests.support import assert_rows, rows_of, read_table_rows

SAMPLING_HASH_EXPR = "xxhash64(0L, _id, _version)"


def expected_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["B"] * 4 + ["a"] * 60 + ["b"] * 1500 + ["c"] * 200 + ["é"] * 400 + [None] * 90
    )
    rows = [
        (n, "w\t" * rng.choice([2, 5, 40, 200]), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        rows[70],
        (None, "x y", "a"),
        (-1, None, "b"),
        (-2, " ", "mute"),
        (-3, "w " * 30_000, "b"),
    ]


def test_source_sizes_are_within_half_a_document_of_capped_targets(spark, rows):
    documents = make_documents_df(spark, rows, ", source string")
    plan = rows_of(plan_mix(documents, [5, 2, 1]))
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    assert Counter(row[:2] for row in plan) == Counter(
        (n, len((text or "").split())) for n, text, _ in rows
    )

    names = ["B", "a", "b", "c", "mute", "é", None]
    plan_by_source = {
        name: [row for row in plan if source_by_doc_id[row[0]] == name]
        for name in names
    }
    sizes = {name: sum(row[1] for row in plan_by_source[name]) for name in names}
    for name, target in expected_targets(
        sizes, dict(zip(names, [5, 2, 1] * 3))
    ).items():
        assert all(
            row[2] == sizes[name] and row[3] == pytest.approx(target)
            for row in plan_by_source[name]
        )
        assert (
            abs(sum(row[4] for row in plan_by_source[name]) - target)
            <= max(row[1] for row in plan_by_source[name]) / 2
        )
        assert len({row[5] for row in plan_by_source[name] if row[1]}) <= 2
    assert all(row[4] == row[1] * row[5] <= 3 * row[1] for row in plan)

    mixed = mix_sources(documents.repartition(5), [5, 2, 1])
    assert mixed.columns == documents.columns
    assert_rows(
        mixed.select("doc_id"), [(row[0],) for row in plan for _ in range(row[5])]
    )


def test_source_mix_job_matches_reference_pareto_sampling(spark, given_tables):
    # The reference implementation uses Spark only for the random numbers.
    hashes = read_table(spark, given_tables, "documents").selectExpr(
        "doc_id", *DOCUMENT_KEY_EXPRS
    )
    draws = {
        key: (h % 2**64 // 2**12 + 0.5) / 2**52
        for key, h in rows_of(hashes.selectExpr("doc_id", SAMPLING_HASH_EXPR))
    }
    sizes_by_source, expected = defaultdict(dict), []
    for row in read_table_rows(given_tables, "documents"):
        sizes_by_source[row["source"]][row["doc_id"]] = len(
            re.findall(WORD_PATTERN, row["text"] or "")
        )
    names = sorted(sizes_by_source, key=lambda name: (name is None, name or ""))
    totals = {name: sum(sizes_by_source[name].values()) for name in names}
    for name, target in expected_targets(
        totals, dict(zip(names, cycle([5, 2, 1])))
    ).items():
        sizes, (full_epochs, remainder) = sizes_by_source[name], divmod(
            target, totals[name]
        )
        normalizer = sum(size * math.log(1 + size) for size in sizes.values())
        inclusion_probs = {
            key: min(remainder * math.log(1 + size) / normalizer, 1)
            for key, size in sizes.items()
        }
        odds_ratios = {
            key: draws[key] / (1 - draws[key]) * (1 - p) / p if p else math.inf
            for key, p in inclusion_probs.items()
        }
        for key in sorted(sizes, key=lambda key: (odds_ratios[key], key)):
            copies = (
                int(full_epochs + (sizes[key] / 2 < remainder)) if sizes[key] else 0
            )
            expected.append(
                (
                    key,
                    sizes[key],
                    totals[name],
                    float(target),
                    copies * sizes[key],
                    copies,
                )
            )
            remainder -= sizes[key]
    assert_rows(jobs.source_mix(spark, given_tables), expected)


def test_documents_are_sampled_in_proportion_to_importance(spark):
    rows = [(n, "w " * (1 + 2 * (n % 2)), "only") for n in range(6000)] + [
        (-1, "w " * 12_000, "unwanted")
    ]
    plan = plan_mix(
        make_documents_df(spark, rows, ", source string"),
        {"only": 1},
        budget=0.25,
        importance="size",
    )
    rates = dict(rows_of(plan.groupBy("size").avg("copies")))
    assert rates == {
        1: pytest.approx(0.2, abs=0.03),
        3: pytest.approx(0.6, abs=0.03),
        12_000: 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, [], ", source string"), [1]).isEmpty()

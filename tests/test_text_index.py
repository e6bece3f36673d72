"""Searches against the persisted text index return the same results as a full catalog scan."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swellframe import limits
from swellframe.catalog.registry import Registry
from swellframe.catalog.text_index import TextIndex
from swellframe.errors import QueryError
from swellframe.jobs.tables import NOW, read_table
from swellframe.sources.files import Files
from tests.support import assert_rows, make_df, rows_of
from tests.workload import workload

ENTRY_SCHEMA = (
    "datasource_id string, name string, description string, tags array<string>"
)
SEARCHES = [
    "wave",
    "WAVE  ørlith",
    "ørlith\twave wave",
    "wa ve",
    "波",
    "波高 coast",
    "😀😀😀😀",
    "s-1",
    "1",
    "name 3",
    "text",
    "n" * 129,
    "n" * 130,
    "wave nowhere",
    "tag",
    "wave%",
    "",
    " \n",
    None,
    "new",
]


def reference_search(entries: list[tuple], searches: list, limit: int) -> list[tuple]:
    def find_matching_ids(search: str) -> list[str]:
        return sorted(
            key
            for key, *texts, tags in entries
            if all(
                any(
                    word in (field or "").lower()
                    for field in (key, *texts, *(tags or ()))
                )
                for word in search.split()
            )
        )

    results = [
        (search, find_matching_ids(search.lower()))
        for search in searches
        if search and search.split()
    ]
    return [(search, len(ids), ids[:limit]) for search, ids in results]


def make_searches_df(spark, searches: list):
    return make_df(spark, [(search,) for search in searches], "words string")


def assert_index_is_current(registry: Registry) -> None:
    results_df = Registry(registry.spark, registry.root).search(
        make_searches_df(registry.spark, SEARCHES), "words", 5
    )
    entries = rows_of(
        registry.entries.read().select("datasource_id", "name", "description", "tags")
    )
    assert_rows(results_df, reference_search(entries, SEARCHES, 5))


@pytest.fixture
def registry(spark, awkward_tables, tmp_path):
    registry = Registry(spark, str(tmp_path / "registry"))
    registry.seed(read_table(spark, awkward_tables, "datasources"))
    return registry


def test_search_matches_full_scan_across_blocks_and_segments(
    spark, tmp_path, any_limits
):
    rng = random.Random(11)

    def generate_text(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices("abcÉ", k=rng.randrange(1, 7))) for _ in range(n_words)
        )

    entries = {
        f"{i:04d}": (generate_text(1), generate_text(4), [generate_text(1), None])
        for i in range(700)
    }
    searches = [generate_text(rng.randrange(1, 4)) for _ in range(300)]

    def make_catalog_df():
        return make_df(
            spark, [(key, *texts) for key, texts in entries.items()], ENTRY_SCHEMA
        )

    index = TextIndex(spark, str(tmp_path)).rebuilt(make_catalog_df())
    for _ in range(2):
        changed_ids = [f"{i:04d}" for i in rng.sample(range(750), 120)]
        entries = {
            key: texts for key, texts in entries.items() if key not in changed_ids
        }
        entries |= {key: (None, generate_text(3), None) for key in changed_ids[:80]}
        index = index.updated(
            make_catalog_df(),
            make_df(spark, [(key,) for key in changed_ids * 2], "datasource_id string"),
        )
    assert_rows(
        index.search(make_searches_df(spark, searches), "words", 7),
        reference_search(rows_of(make_catalog_df()), searches, 7),
    )
    assert pq.read_table(tmp_path / index.segments[-1] / "slots").num_rows == 80


def test_index_stays_in_sync_with_catalog_changes(spark, registry, awkward_tables):
    requests_df = read_table(spark, awkward_tables, "write_requests")
    with pytest.raises(QueryError, match="no search index"):
        registry.search(make_searches_df(spark, SEARCHES), "words", 5)
    registry.index_texts()
    registry.register(requests_df)
    registry.update(requests_df)
    registry.delete(
        make_df(spark, [("series-1",), ("series-12",)], "datasource_id string")
    )
    assert_index_is_current(registry)
    registry.sweep(NOW)
    assert_index_is_current(registry)
    registry.index_texts()
    assert len(registry.entries.version.notes["text_index"]) == 1
    registry.seed(registry.entries.read().limit(0))
    assert_index_is_current(registry)


def test_failed_commit_leaves_catalog_and_index_consistent(
    spark, registry, awkward_tables, monkeypatch
):
    registry.index_texts()
    files_before = set(Path(registry.root, "text_index").rglob("*.parquet"))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        original_publish = Files.publish_text
        patched.setattr(
            Files,
            "publish_text",
            lambda *args: 1 / 0 if "/entries/" in args[1] else original_publish(*args),
        )
        registry.apply_log(read_table(spark, awkward_tables, "write_requests"))
    assert_index_is_current(registry)
    assert files_before < set(Path(registry.root, "text_index").rglob("*.parquet"))


def test_common_words_do_not_shuffle_a_row_per_search_and_block(spark, tmp_path):
    words = [f"word{letter}" for letter in "abcdefghi"]
    entries = [
        (f"{i:05d}", None, " ".join(words[i % 2 :]), None) for i in range(64 * 200)
    ]
    searches = [
        " ".join(terms) for size in range(1, 10) for terms in combinations(words, size)
    ]
    index = TextIndex(spark, str(tmp_path)).rebuilt(
        make_df(spark, entries, ENTRY_SCHEMA)
    )
    with workload(spark, {limits.SEARCHES_PER_TASK.setting: 100}) as metrics:
        results = rows_of(index.search(make_searches_df(spark, searches), "words", 2))
    match_strides = {search: 2 if words[0] in search else 1 for search in searches}
    assert_rows(
        results,
        [
            (search, len(entries) // stride, ["00000", f"{stride:05d}"])
            for search, stride in match_strides.items()
        ],
    )
    assert max(metrics.shuffles) < len(searches) * 200 / 2


def test_numbered_id_search_avoids_quadratic_shuffle(spark, tmp_path):
    ids = [f"run-{i:011b}" for i in range(2048)]
    index = TextIndex(spark, str(tmp_path)).rebuilt(
        make_df(spark, [(key, None, None, None) for key in ids], ENTRY_SCHEMA)
    )
    with workload(spark) as metrics:
        assert_rows(
            index.search(make_searches_df(spark, ids), "words", 2),
            [(key, 1, [key]) for key in ids],
        )
    assert max(metrics.shuffles) < 40 * len(ids)

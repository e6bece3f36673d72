"""Tests for column-wise suffix array construction and the passage deduplication built on it."""

import os.path
import random

import numpy as np
import pyarrow as pa
import pytest

from swellframe.llm.collection_bwt import NO_SYMBOL, sorted_suffixes
from swellframe.llm.relays import RelayNetwork, unpack_messages
from swellframe.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df
from tests.support import assert_rows


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0abcdefgh\xfe"])
def test_sorted_suffixes_match_naive_sort(tmp_path, chunk_rows, alphabet):
    rng = random.Random(chunk_rows)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(20)]
    matrix = np.array(
        [list(string.rjust(10, bytes([NO_SYMBOL]))) for string in strings], np.uint8
    )
    chunks = sorted_suffixes(matrix, f"file:{tmp_path}", chunk_rows=chunk_rows)
    actual = [row for chunk in chunks for row in zip(*chunk)]

    suffixes = sorted(
        (string[start:], n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    expected = [
        (
            matrix[n, -len(suffix) - 1],
            len(os.path.commonprefix([suffix, prev_suffix])),
            n * 256 + len(suffix),
        )
        for (suffix, n, start), (prev_suffix, *_) in zip(suffixes, [(b"",), *suffixes])
    ]
    assert actual == expected
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "min_bytes, settings",
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "crowd": 3}),
        (12, {"block_bytes": 100_000}),
    ],
)
def test_passage_removal_matches_brute_force_on_edge_cases(spark, min_bytes, settings):
    rows = make_edge_case_rows()
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_bytes, **settings
    )
    assert_rows(actual, brute_force.without_repeated_passages(rows, min_bytes))


def test_multi_hop_routing_and_multi_collection_buckets_do_not_change_results(
    spark, monkeypatch
):
    monkeypatch.setattr("swellframe.llm.repeated_passages._PIECES_PER_COLLECTION", 16)
    actual = remove_repeated_passages(
        make_documents_df(spark, make_edge_case_rows()), block_bytes=30_000, fan_out=3
    )
    assert_rows(
        actual, brute_force.without_repeated_passages(make_edge_case_rows(), 50)
    )


@pytest.mark.parametrize("n_places, n_hops", [(1, 1), (8, 1), (50, 2), (100, 3)])
def test_relay_network_delivers_all_messages_within_fan_out_limit(n_places, n_hops):
    network = RelayNetwork(n_places, fan_out=8)
    nodes = range(n_places)
    messages_by_node = {
        a: pa.Table.from_pylist(
            [
                {"sender": a, "receiver": b, "payload": bytes([a, b]) * (b % 3)}
                for b in nodes
            ]
        )
        for a in nodes
    }
    assert network.n_hops == n_hops
    for hop in range(n_hops):
        batches = [
            network.parcels(messages, hop) for messages in messages_by_node.values()
        ]
        assert max(map(len, batches)) <= 8
        batches = pa.concat_tables(batches)
        messages_by_node = {
            node: unpack_messages(batches.filter(batches["stop"].to_numpy() == node))
            for node in set(batches["stop"].to_pylist())
        }
    delivered = [
        (node, *message.values())
        for node, messages in messages_by_node.items()
        for message in messages.to_pylist()
    ]
    assert sorted(delivered) == [
        (b, a, b, bytes([a, b]) * (b % 3)) for b in nodes for a in nodes
    ]


def test_passage_must_reach_min_length_within_one_document(spark):
    passage = bytes(range(48, 98)).decode()
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, passage),
        (4, f"#{passage[:49]}#"),
        (5, f"!{passage}é"),
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).where(
        "size(removed) > 0"
    )
    assert_rows(actual, [(5, 53, [{"start": 1, "end": 51}], "!é".encode())])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_input_shorter_than_one_window_is_unchanged(spark, rows):
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        brute_force.without_repeated_passages(rows, 50),
    )
